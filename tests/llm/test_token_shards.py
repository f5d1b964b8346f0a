"""Tests for the keyed permutation, token shard writes and resumable reads. Texts are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.building import documents, generate_text
from tilth.llm import jobs
from tilth.llm.corpus import read_corpus_table
from tilth.llm.feistel import Permutation
from tilth.llm.token_shards import Layout, read_sequences, write_token_shards
from tilth.sources.task_files import TaskFolder

TEXTS = [generate_text(seed, seed % 50) for seed in range(120)]


def write(spark, output_dir, encoder, key="key", partitions=3, passes=4):
    df = documents(spark, TEXTS).repartition(partitions)
    options = {"sequence_length": 16, "shard_sequences": 50, "passes": passes}
    return write_token_shards(df, str(output_dir), encoder, key, **options)


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )


def test_permutation_decorrelates_adjacent_indices_in_large_domain():
    positions = Permutation(10**15, "key").forward(np.arange(20_000)) / 10**15
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    assert np.histogram(positions, 10, (0, 1))[0].min() > 1800
    with pytest.raises(ValueError, match="from 0 to 9"):
        Permutation(10, "key").forward(np.array([10]))


def test_output_is_deterministic_per_key_across_partitions_and_passes(
    spark, tmp_path, encoder
):
    layout = write(spark, tmp_path / "a", encoder)
    write(spark, tmp_path / "b", encoder, partitions=1, passes=1)
    write(spark, tmp_path / "c", encoder, key="other", passes=1)
    shards = read_shard_bytes(tmp_path / "a")
    assert (
        shards == read_shard_bytes(tmp_path / "b") != read_shard_bytes(tmp_path / "c")
    )
    assert len(shards) == layout.n_shards > 8 and {
        len(shard) for shard in shards[:-1]
    } == {1600}
    with pytest.raises(FileExistsError):
        write(spark, tmp_path / "a", encoder)


def test_reading_resumes_at_any_slot(spark, tmp_path, encoder):
    layout = write(spark, tmp_path, encoder)
    all_bytes = b"".join(read_shard_bytes(tmp_path))
    for slot in (0, 1, 49, 50, 123, layout.n_sequences - 1, layout.n_sequences):
        blocks = read_sequences(TaskFolder(str(tmp_path)), slot)
        assert (
            b"".join(block.tobytes() for block in blocks)
            == all_bytes[slot * layout.stride :]
        )


def test_every_document_can_be_restored_from_shards(
    spark, corpus_dir, tmp_path, ids_of
):
    manifest = sorted(jobs.training_order(spark, corpus_dir, str(tmp_path)).collect())
    shard_dir = tmp_path / "training_order"
    layout = Layout.read(TaskFolder(str(shard_dir)))
    shards = read_shard_bytes(shard_dir)
    assert [row.slot for row in manifest] == list(range(layout.n_sequences))
    assert sum(row.n_tokens for row in manifest) == layout.n_tokens

    sequences = {}
    for row in manifest:
        sequences[row.sequence_no] = shards[row.shard][row.byte_offset :][
            : layout.stride
        ]
        assert zlib.crc32(sequences[row.sequence_no]) == row.bytes_crc32
    ids = np.frombuffer(b"".join(map(sequences.get, sorted(sequences))), "<u2")
    index = (
        spark.read.parquet(f"{shard_dir}/documents.parquet")
        .orderBy("first_token")
        .collect()
    )
    restored = [
        (row.doc_id, ids[row.first_token :][: row.n_tokens].tolist()) for row in index
    ]
    input_rows = read_corpus_table(spark, corpus_dir, "documents").collect()
    expected = [(row.doc_id, [*ids_of(row.text), layout.end_id]) for row in input_rows]
    assert sorted(restored, key=repr) == sorted(expected, key=repr)
    assert set(ids[layout.n_tokens :]) <= {layout.end_id}
