"""Tests for document splitting and sequence packing. All texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm.building import documents, generate_text
from tilth.llm import jobs, packing
from tilth.llm.corpus import read_corpus_table


@settings(max_examples=200)
@given(lengths=st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_includes_longest_remaining_piece_and_maximises_fill(lengths):
    remaining = Counter(lengths)
    for content, n_bins in packing.plan_bins(remaining, 20):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            subset_sums = {
                sum(subset)
                for size in range(12)
                for subset in combinations(others, size)
            }
            max_fill = longest + max(
                total for total in subset_sums if longest + total <= 20
            )
            assert (
                longest in content
                and content <= remaining
                and sum(content.elements()) == max_fill
            )
            remaining = remaining - content
    assert not remaining


def test_plans_billions_of_pieces_in_few_steps_with_little_padding():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**10 // (length + 200)) + 1 for length in range(1, 1025)
    }
    plan = list(packing.plan_bins(counts, 1024))
    min_bins = sum(length * count for length, count in counts.items()) / 1024
    assert len(plan) < 5000 and sum(n_bins for _, n_bins in plan) < 1.001 * min_bins


def test_rejects_piece_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(packing.plan_bins({9: 1}, 8))


def test_pieces_cover_documents_and_are_packed_contiguously(spark, corpus_dir, ids_of):
    expected = []
    for row in read_corpus_table(spark, corpus_dir, "documents").collect():
        ids = np.array([*ids_of(row.text), 2], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            expected.append(
                (row.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = jobs.packed_pieces(spark, corpus_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequence_lengths = Counter()
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id] <= 1024 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.01 * sequence_lengths.total() / 1024 + 1


def test_sequences_preserve_tokens_regardless_of_partitioning(spark, encoder, ids_of):
    texts = [generate_text(seed, seed) for seed in range(40)]

    def build_sequences(partitions):
        pieces_df = packing.tokenise_and_split(
            documents(spark, texts).repartition(partitions), encoder, 32
        )
        return sorted(packing.assemble_sequences(packing.pack(pieces_df, 32)).collect())

    rows, pieces = build_sequences(1), {}
    assert rows == build_sequences(5)
    for row in rows:
        ids = np.frombuffer(row.ids, encoder.id_type).tolist()
        pieces |= {
            (p.doc_id, p.piece): ids[p.offset : p.offset + p.length] for p in row.pieces
        }
    restored = [token for key in sorted(pieces) for token in pieces[key]]
    assert restored == [token for text in texts for token in (*ids_of(text), 2)]
