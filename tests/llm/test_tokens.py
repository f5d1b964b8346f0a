"""Tests that the encoder's token IDs match the tokenizers library. All texts are synthetic."""

import os
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tilth.llm.tokens import Encoder

TRICKY_TEXT = st.text("ast'rel 1.\n\t\r\x00\x1c\x85\xa0é中 \U0001f600") | st.text()


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300)
@example(texts=[""])
@example(texts=["a \uffff b", "<|endoftext|>", "  a  ", "it 's", "é é  é"])
@given(texts=st.lists(TRICKY_TEXT, min_size=1))
def test_matches_reference_on_arbitrary_text(encoder, ids_of, texts):
    assert encode(encoder, texts) == [[*ids_of(text), 2] for text in texts]


def test_matches_reference_on_sample_documents_and_long_whitespace(
    encoder, ids_of, sample_dir
):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[
        :300
    ]
    for texts in (documents, ["\n" * 1_100_000 + "a b"]):
        assert encode(encoder, texts) == [[*ids_of(text), 2] for text in texts]


def test_non_byte_level_tokenizer_is_used_unmodified():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert encode(Encoder(path, 70_000), ["Two  Words", ""]) == [
        [*expected, 70_000],
        [70_000],
    ]
