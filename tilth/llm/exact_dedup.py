"""Exact deduplication as a stateful stream over an append-only table of documents.

Texts are duplicates if they are identical after removing ASCII whitespace. For each digest, the
state store on the executors' disks keeps the first document's id and locator (file path and row
index). The state contains no text and never expires. When a digest recurs, both texts are fetched
by locator and compared in full, so a hash collision never merges different texts.
"""

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    get,
    isnull,
    length,
    lit,
    pmod,
    raise_error,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tilth.folders import Folder
from tilth.functions.columns import nested_literal
from tilth.llm.corpus import text_or_empty
from tilth.llm.text import sha256_hex, remove_white_space
from tilth.operators.joins import null_safe_join
from tilth.session import default_settings
from tilth.sources.schemas import Table
from tilth.sources.sinks import write_table
from tilth.sources.tables import stream_table, require_table_path
from tilth.streaming.runner import STATE_STORE_SETTINGS, build_stream_writer
from tilth.workspace import scratch_folder

DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"})

_DECISIONS = (
    "digest binary, doc_id bigint, n_chars int, locator struct<file: string, row: bigint>,"
    " first_id bigint, is_copy boolean, colliding_text string"
)
# Size of the file pruning bitmap in 64-bit words, fixed regardless of the number of files.
_FILE_WORDS = 2**14


def _row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _stream_documents_with_state(
    documents: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Union each micro-batch's documents with the state entries for their digests."""
    incoming = documents.select(
        unhex(digest(remove_white_space(text_or_empty()))).alias("digest"),
        struct(
            current_timestamp().alias("batch_time"),
            _row_locator(),
            "doc_id",
            length(text_or_empty()).alias("n_chars"),
        ).alias("entry"),
    )
    # Both sides of the union reuse this shuffle of narrow rows, so each text is hashed only once.
    incoming = incoming.repartition("entry.locator")
    state = incoming.groupBy("digest").agg(F.min("entry").alias("first"))
    return incoming.unionByName(state, allowMissingColumns=True)


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position % 64`` set."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
    )


def _file_pruning_filter(locators: DataFrame) -> Column:
    """Build a predicate for files that may contain a locator. Spark applies it to the file listing.

    False positives occur only when a path hashes to the same bit as that of a referenced file.
    """

    def get_bitmap_position(path_column: str) -> tuple[Column, Column]:
        path_hash = xxhash64(path_column)
        return pmod(shiftright(path_hash, 6), _FILE_WORDS).cast("int"), _bit_mask(
            path_hash
        )

    word_index, bit = get_bitmap_position("locator.file")
    bitmap_words = dict(locators.groupBy(word_index).agg(bit_or(bit)).collect())
    bitmap = nested_literal(
        [bitmap_words.get(index, 0) for index in range(_FILE_WORDS)], "array<bigint>"
    )
    word_index, bit = get_bitmap_position("_metadata.file_path")
    return get(bitmap, word_index).bitwiseAND(bit) != 0


def _fetch_normalised_texts(
    locators: DataFrame, source_path: str, scratch_dir: str
) -> DataFrame:
    """Fetch the normalised text at each locator, reading only files that may contain one."""
    block_key = xxhash64("locator.file", shiftright("locator.row", 6)).alias("block")
    bit = _bit_mask(col("locator.row"))
    # One bitmask per 64 rows usually makes the locators small enough for a broadcast join.
    masks = locators.groupBy(block_key).agg(bit_or(bit).alias("mask"))
    masks = write_table(masks, posixpath.join(scratch_dir, "masks"))
    documents = locators.sparkSession.read.schema(DOCUMENTS.ddl).parquet(source_path)
    texts = documents.filter(_file_pruning_filter(locators)).select(
        _row_locator(), text_or_empty()
    )
    matched = texts.join(
        masks, (block_key == masks.block) & (masks.mask.bitwiseAND(bit) != 0), "semi"
    )
    normalised = matched.select(
        "locator", remove_white_space(col("text")).alias("content")
    )
    return write_table(normalised, posixpath.join(scratch_dir, "contents"))


def _flag_duplicates(batch: DataFrame, source_path: str, scratch_dir: str) -> DataFrame:
    """Flag each document in a batch that duplicates the first document with the same digest."""
    incoming = batch.filter(col("entry").isNotNull()).select("digest", "entry.*")
    first_seen = batch.filter(col("first").isNotNull()).select(
        "digest",
        col("first.doc_id").alias("first_id"),
        col("first.locator").alias("origin"),
    )
    joined = write_table(
        incoming.join(first_seen, "digest"), posixpath.join(scratch_dir, "seen")
    )
    is_candidate = col("locator") != col("origin")
    candidates = joined.filter(is_candidate)
    locators = candidates.select(explode(array("locator", "origin")).alias("locator"))
    texts = _fetch_normalised_texts(locators, source_path, scratch_dir)
    text_pairs = candidates.join(texts, "locator", "left").join(
        texts.toDF("origin", "first_content"), "origin", "left"
    )
    is_duplicate = coalesce(
        col("content") == col("first_content"),
        raise_error(
            lit(f"a file that was read from {source_path} has changed or gone")
        ),
    )
    flagged = text_pairs.withColumn("is_copy", is_duplicate).withColumn(
        "colliding_text", when(~col("is_copy"), col("content"))
    )
    originals = joined.filter(~is_candidate).withColumn("is_copy", lit(False))
    return originals.unionByName(flagged, allowMissingColumns=True).select(
        "digest",
        "doc_id",
        "n_chars",
        "locator",
        "first_id",
        "is_copy",
        "colliding_text",
    )


def start(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    every: str | None = None,
    digest: Callable[[Column], Column] = sha256_hex,
) -> StreamingQuery:
    """Start deciding on the rows of ``documents.parquet`` that the state in ``folder`` lacks.

    Files may be added to the table but must not change, since the locators point into them.
    ``digest`` turns a normalised text into hexadecimal. Each batch has a folder of its own, so one
    that is sent again after a stop replaces its decisions.
    """
    source_path = require_table_path(spark, data_dir, DOCUMENTS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark) as scratch_dir:
            path = posixpath.join(scratch_dir, "batch")
            batch.write.parquet(path)
            # Use the outer session: the stream's lacks AQE, which handles digest skew in joins.
            flagged = _flag_duplicates(
                spark.read.schema(batch.schema).parquet(path), source_path, scratch_dir
            )
            write_table(
                flagged, posixpath.join(folder, "decisions", f"batch={batch_id}")
            )

    stream = _stream_documents_with_state(
        stream_table(spark, data_dir, DOCUMENTS), digest
    )
    with default_settings(spark, STATE_STORE_SETTINGS):
        return (
            build_stream_writer(stream, folder, every)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplication decision recorded for each document at ingestion time.

    ``is_copy`` marks a duplicate of document ``first_id``. On a hash collision,
    ``colliding_text`` contains the document's normalised text.
    """
    output_folder = Folder(spark, folder)
    if not output_folder.has("decisions"):
        return spark.createDataFrame([], _DECISIONS)
    return (
        spark.read.schema(_DECISIONS)
        .parquet(output_folder.child("decisions"))
        .drop("batch")
    )


def select_canonical_documents(decisions_df: DataFrame) -> DataFrame:
    """Return each document with ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    A duplicate group's canonical document has the most code points, then the smallest id. A later
    document can rank higher, so this is computed from all decisions so far. Exactly one row per
    group is kept, even if it has identical copies. Blank and null texts form one group.
    """
    group_keys = ["digest", "colliding_text"]
    sort_key = struct(-col("n_chars"), isnull("doc_id"), "doc_id", "locator")
    groups = decisions_df.groupBy(*group_keys).agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return null_safe_join(decisions_df, groups, group_keys, "inner").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("locator") == col("keeper.locator")).alias("kept"),
        "digest",
    )
