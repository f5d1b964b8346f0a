"""Remove lines that occur in many documents, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes, which are range-partitioned and sorted by document and
position. One pass over each key then finds its first occurrence in each document and in the corpus.
The result is a run-length encoded bitmap per document and contains no text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    equal_null,
    first,
    flatten,
    isnotnull,
    lag,
    length,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tilth.llm.corpus import select_keyed_rows, select_keyed_texts
from tilth.llm.text import lower_ascii, strip_white_space
from tilth.workspace import checkpoint_rows

_KEY_COLUMNS = ("hash_high", "hash_low")
# Expected number of sampled occurrences for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 50


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _explode_line_hashes(documents: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(documents).select(
        "document", posexplode(transform(_split_lines(col("text")), strip_white_space))
    )
    keyed_lines = lines.filter(length("col") >= min_length).withColumn(
        "key", lower_ascii(col("col"))
    )
    return keyed_lines.select(
        xxhash64("key").alias("hash_high"),
        xxhash64(lit(1), "key").alias("hash_low"),
        "document",
        col("pos").alias("position"),
    )


def _aggregate_hot_keys(occurrences: DataFrame, n_partitions: int) -> DataFrame:
    """Compute the exact document count and first occurrence of keys that would skew a partition.

    Sampling only decides which keys are treated as hot and does not affect the final result. A hot
    key must make up a minimum share of the sample, so there are at most about two per partition.
    """
    sample_size = 2 * n_partitions * _SAMPLES_PER_HOT_KEY
    sample_modulus = -(-occurrences.count() // sample_size) or 1
    sample = occurrences.filter(
        pmod(xxhash64("document", "position"), lit(sample_modulus)) == 0
    )
    hot_keys = (
        sample.groupBy(*_KEY_COLUMNS)
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    by_key_and_document = occurrences.join(
        broadcast(hot_keys), list(_KEY_COLUMNS), "semi"
    ).groupBy(*_KEY_COLUMNS, "document")
    return (
        by_key_and_document.agg(F.min("position").alias("position"))
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("hot_documents"),
            F.min(struct("document", "position")).alias("hot_first"),
        )
    )


def _with_document_frequency(occurrences: DataFrame) -> DataFrame:
    """Return each occurrence with its key's ``n_documents`` and a corpus-wide ``is_first`` flag."""
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    with_hot_stats = occurrences.join(
        broadcast(_aggregate_hot_keys(occurrences, n_partitions)),
        list(_KEY_COLUMNS),
        "left",
    )
    # Salt hot keys by document to spread them across partitions. Other keys get a constant salt.
    salt = when(isnotnull("hot_documents"), xxhash64("document")).otherwise(0)
    partitioned = (
        with_hot_stats.withColumn("slice", salt)
        .repartitionByRange(*_KEY_COLUMNS, "slice")
        .sortWithinPartitions(*_KEY_COLUMNS, "slice", "document", "position")
    )
    key_window = Window.partitionBy(*_KEY_COLUMNS, "slice")
    ordered_window = key_window.orderBy("document", "position")
    location = struct("document", "position")
    is_first_in_document = ~equal_null(lag("document").over(ordered_window), "document")
    annotated = partitioned.withColumns(
        {
            "opens_document": is_first_in_document,
            "first": first(location).over(ordered_window),
        }
    )
    return annotated.select(
        "document",
        "position",
        coalesce("hot_documents", count_if("opens_document").over(key_window)).alias(
            "n_documents"
        ),
        (location == coalesce("hot_first", "first")).alias("is_first"),
    )


def build_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = True,
) -> DataFrame:
    """Return the ``document`` key and keep bitmap (``flips``) of each document with lines to drop.

    A line's key is the line trimmed of ASCII whitespace, with A to Z lowercased. Lines are dropped
    if their key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. With ``keep_first``, the first occurrence by id and position is kept. Duplicate rows
    count as one document, and null ids sort first here.

    ``flips`` lists the zero-based positions at which the bit changes. The bitmap starts as "keep",
    so ``[0, 2, 7, 8]`` drops lines 0, 1 and 7.
    """
    occurrences = _with_document_frequency(
        checkpoint_rows(_explode_line_hashes(documents, min_length))
    )
    dropped_lines = occurrences.filter(col("n_documents") >= min_documents)
    if keep_first:
        dropped_lines = dropped_lines.filter(~col("is_first"))
    dropped_positions = dropped_lines.groupBy("document").agg(
        collect_set("position").alias("gaps")
    )
    next_positions = transform("gaps", lambda position: position + 1)
    run_boundaries = concat(
        array_except("gaps", next_positions), array_except(next_positions, "gaps")
    )
    return dropped_positions.select(
        "document", sort_array(run_boundaries).alias("flips")
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text counts as one empty line. A document without a bitmap keeps all its lines.
    """
    joined = select_keyed_rows(documents).join(
        bitmaps.hint("shuffle_hash"), "document", "left"
    )
    lines = col("lines")
    flips = coalesce("flips", array().cast("array<int>"))
    kept_runs = zip_with(
        array_prepend(F.filter(flips, lambda _, index: index % 2 == 1), 0),
        array_append(F.filter(flips, lambda _, index: index % 2 == 0), size(lines)),
        lambda start, end: F.slice(lines, start + 1, end - start),
    )
    with_lines = joined.withColumn("lines", _split_lines(col("row.text")))
    return with_lines.withColumn("kept", flatten(kept_runs)).select(
        "row",
        size(lines).cast("bigint").alias("n_lines"),
        (size(lines) - size("kept")).cast("bigint").alias("n_dropped"),
        array_join("kept", "\n").alias("kept_text"),
    )


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = True,
) -> DataFrame:
    """Remove the lines flagged by ``build_keep_bitmaps`` from each document.

    Documents left blank by the removal are dropped. Documents with no lines removed are returned
    unchanged. If an ``n_chars`` column exists, it is updated to match the new text.
    """
    bitmaps = build_keep_bitmaps(documents, min_documents, min_length, keep_first)
    updated_row = col("row").withField("text", col("kept_text"))
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(n_chars_type)
        )
    is_unchanged = col("n_dropped") == 0
    remaining = apply_bitmaps(documents, bitmaps).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    rows = remaining.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    )
    return rows.select("row.*")
