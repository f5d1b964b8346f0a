"""Shared corpus and tokenizer fixtures."""

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tests.llm.building import (
    BENCHMARK,
    generate_edge_case_documents,
    generate_edge_case_pages,
    write_corpus,
)
from tilth.llm.jobs import PACKED_END_ID, TOKENIZER_FILE
from tilth.llm.tokens import Encoder


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small corpus with nulls, duplicates, very long texts and conflicting column names."""
    data_dir = tmp_path_factory.mktemp("awkward corpus")
    return write_corpus(
        data_dir, generate_edge_case_documents(), BENCHMARK, generate_edge_case_pages()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an empty version of every corpus table."""
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def encoder() -> Encoder:
    """Return an encoder for the byte-level tokenizer."""
    return Encoder.named(TOKENIZER_FILE, PACKED_END_ID)


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls `tokenizers` directly and adds no EOS token."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
