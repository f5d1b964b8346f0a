"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are concatenated in id order, each followed by an end-of-document token, and split into
fixed-length sequences. A keyed permutation assigns each sequence a slot, and each shard covers a
range of slots. Shards contain only little-endian token ids at a fixed stride, so a trainer can read
them sequentially and resume from just a slot number. The same documents and key always produce
byte-identical output.

The output folder contains ``shard-NNNNNN.bin``, the ``documents.parquet`` index, and
``layout.json``, which is written last as the completion marker.
"""

import json
import posixpath
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, get, spark_partition_id

from tilth.folders import Folder
from tilth.functions.columns import nested_literal
from tilth.llm.batches import (
    Batches,
    build_binary_array,
    flatten_to_bytes,
    split_batches_by_size,
    lengths_to_offsets,
    split_batches_by_key,
)
from tilth.llm.corpus import select_keyed_texts
from tilth.llm.feistel import Permutation
from tilth.llm.tokens import SLICE_BYTES, Encoder
from tilth.sources.task_files import TaskFolder
from tilth.workspace import eager_shuffle_cleanup, scratch_folder

_LAYOUT_FILE = "layout.json"
_READ_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Layout:
    """Metadata needed to read the shards. The corpus's last sequence is padded with ``end_id``."""

    tokenizer: str
    id_type: str
    end_id: int
    key: str
    sequence_length: int
    shard_sequences: int
    n_tokens: int

    @classmethod
    def read(cls, folder: TaskFolder) -> "Layout":
        """Read the layout from a fully written shard folder."""
        with folder.open(_LAYOUT_FILE) as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def permutation(self) -> Permutation:
        """The permutation that maps a sequence's index in the corpus to its slot."""
        return Permutation(self.n_sequences, self.key)


def shard_name(shard: int) -> str:
    """Return the file name for a shard."""
    return f"shard-{shard:06d}.bin"


def _stage_tokens(
    documents: DataFrame, encoder: Encoder, path: str
) -> tuple[DataFrame, int]:
    """Stage each document's ``ids`` as Parquet and compute its global ``first_token`` offset."""
    spark = documents.sparkSession
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenise_batches(batches: Batches) -> Batches:
        token_offset = 0
        for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "first_token": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": build_binary_array(ids, offsets),
                }
            )
            token_offset += len(ids)

    # Break ties by source partition to spread duplicate rows across range partitions.
    texts = select_keyed_texts(documents).withColumn("origin", spark_partition_id())
    ordered = texts.orderBy("document.doc_id", "document.text_hash", "origin")
    tokens = ordered.select("document.doc_id", "text").mapInArrow(
        tokenise_batches,
        "doc_id bigint, first_token bigint, n_tokens bigint, ids binary",
    )
    tokens = tokens.withColumn("range_no", spark_partition_id())
    tokens.write.parquet(path, compression="zstd")
    staged = spark.read.schema(tokens.schema).parquet(path)
    sizes = dict(staged.groupBy("range_no").sum("n_tokens").collect())
    partition_offsets = lengths_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    ).tolist()
    first_token = col("first_token") + get(
        nested_literal(partition_offsets, "array<bigint>"), "range_no"
    )
    return (
        staged.withColumn("first_token", first_token).drop("range_no"),
        partition_offsets[-1],
    )


def _split_into_fragments(
    batch: pa.RecordBatch, layout: Layout, shards: range
) -> pa.RecordBatch:
    """Split documents at sequence boundaries and return the fragments in ``shards`` with offsets."""
    data, byte_offsets = flatten_to_bytes(batch["ids"])
    ids = data.view(layout.id_type)
    seq_len = layout.sequence_length
    offsets = byte_offsets // ids.itemsize
    first_token = batch["first_token"].to_numpy()
    n_fragments = (
        (first_token + np.diff(offsets) - 1) // seq_len - first_token // seq_len + 1
    )
    doc_idx = np.repeat(np.arange(len(batch)), n_fragments)
    seq_idx = (
        first_token[doc_idx] // seq_len
        + np.arange(len(doc_idx))
        - lengths_to_offsets(n_fragments)[doc_idx]
    )
    start = np.maximum(first_token[doc_idx], seq_idx * seq_len)
    shard, slot_in_shard = np.divmod(
        layout.permutation.forward(seq_idx), layout.shard_sequences
    )
    bounds = np.append(offsets[doc_idx] + start - first_token[doc_idx], len(ids))
    fragments = pa.record_batch(
        {
            "shard": shard,
            "at": slot_in_shard * seq_len + start % seq_len,
            "ids": build_binary_array(ids, bounds),
        }
    )
    return fragments.filter((shard >= shards.start) & (shard < shards.stop))


def _write_shard_range(
    staged: DataFrame, layout: Layout, shards: range, folder: TaskFolder
) -> None:
    def split_documents(batches: Batches) -> Batches:
        return (_split_into_fragments(batch, layout, shards) for batch in batches)

    def write_partition(batches: Batches) -> Batches:
        itemsize = np.dtype(layout.id_type).itemsize
        for shard, shard_batches in groupby(
            split_batches_by_key(batches, "shard"),
            lambda batch: batch["shard"][0].as_py(),
        ):
            remaining_slots = layout.n_sequences - shard * layout.shard_sequences
            n_ids = (
                min(remaining_slots, layout.shard_sequences) * layout.sequence_length
            )
            buffer = np.full(n_ids, layout.end_id, layout.id_type).view(np.uint8)
            for batch in shard_batches:
                data, offsets = flatten_to_bytes(batch["ids"])
                byte_positions = batch["at"].to_numpy() * itemsize
                for position, fragment in zip(
                    byte_positions, np.split(data, offsets[1:-1]), strict=True
                ):
                    buffer[position : position + len(fragment)] = fragment
            with folder.create(shard_name(shard)) as stream:
                stream.write(buffer)
            yield pa.record_batch({"shard": [shard]})

    # Slots are contiguous, so partition boundaries can be computed without sampling.
    shuffle_partitions = int(
        staged.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(len(shards), shuffle_partitions)
    partition_id = floor(
        (col("shard") - shards.start) * n_partitions / len(shards)
    ).cast("int")
    fragments = staged.select("first_token", "ids").mapInArrow(
        split_documents, "shard bigint, at bigint, ids binary"
    )
    partitioned = fragments.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shard")
    partitioned.mapInArrow(write_partition, "shard bigint").write.save(
        format="noop", mode="append"
    )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    encoder: Encoder,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    passes: int = 4,
) -> Layout:
    """Write documents as token shards. The folder must not already contain a complete shard set.

    Shards are written sequentially in ``passes`` ranges, so only one range's tokens occupy executor
    disks at a time. Each task holds one shard in memory. An empty document yields a single
    end-of-document token, duplicate rows are all written, and empty input produces no shards.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.has(_LAYOUT_FILE):
        raise FileExistsError(f"{folder} already holds token shards")
    with eager_shuffle_cleanup(spark), scratch_folder(spark) as scratch:
        staged, n_tokens = _stage_tokens(
            documents, encoder, posixpath.join(scratch, "tokens")
        )
        sizes = (sequence_length, shard_sequences, n_tokens)
        layout = Layout(encoder.name, encoder.id_type.str, encoder.end_id, key, *sizes)
        shards_per_pass = -(-layout.n_shards // passes) or 1
        for first_shard in range(0, layout.n_shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.n_shards)
            )
            _write_shard_range(staged, layout, shards, TaskFolder.of(spark, folder))
        staged.drop("ids").write.parquet(
            target.child("documents.parquet"), mode="overwrite"
        )
    target.create_text(_LAYOUT_FILE, json.dumps(asdict(layout), indent=2))
    return layout


def read_sequences(
    folder: TaskFolder, first_slot: int = 0, end_slot: int | None = None
) -> Iterator[np.ndarray]:
    """Yield sequences in training order from ``first_slot``, as arrays with one row per sequence.

    Intended for use by the trainer; does not require a Spark session.
    """
    layout = Layout.read(folder)
    end_slot = (
        layout.n_sequences if end_slot is None else min(end_slot, layout.n_sequences)
    )
    rows_per_block = max(1, _READ_BYTES // layout.stride)
    while first_slot < end_slot:
        shard, slot_in_shard = divmod(first_slot, layout.shard_sequences)
        count = min(layout.shard_sequences - slot_in_shard, end_slot - first_slot)
        with folder.open(shard_name(shard)) as stream:
            stream.seek(slot_in_shard * layout.stride)
            for rows_read in range(0, count, rows_per_block):
                n_rows = min(rows_per_block, count - rows_read)
                data = stream.read(n_rows * layout.stride)
                yield np.frombuffer(data, layout.id_type).reshape(
                    n_rows, layout.sequence_length
                )
        first_slot += count


def load_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Load one row per sequence: ``slot``, ``shard``, ``sequence_no`` (corpus index) and ``ids``."""
    source = TaskFolder.of(spark, folder)
    layout = Layout.read(source)

    def read_partition(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            first_slot = shard * layout.shard_sequences
            for block in read_sequences(
                source, first_slot, first_slot + layout.shard_sequences
            ):
                slots = np.arange(first_slot, first_slot + len(block))
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(block), shard),
                        "sequence_no": layout.permutation.backward(slots),
                        "ids": build_binary_array(
                            block, np.arange(len(block) + 1) * block.shape[1]
                        ),
                    }
                )
                first_slot += len(block)

    schema = "slot bigint, shard bigint, sequence_no bigint, ids binary"
    return spark.range(layout.n_shards).mapInArrow(read_partition, schema)
