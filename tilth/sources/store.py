"""Crash-safe Parquet tables with incremental batch updates.

An update writes only the changed rows, as a new part of the table. A small commit file then lists
the active parts and records the job's progress. Uncommitted writes from an interrupted job are
never read. A store supports only one writer at a time.

Tables used for lookups are sorted and written with small Parquet pages. A lookup pushes its key
ranges down to the scan, which skips all pages outside them. A Bloom filter is applied before the
key join, so few rows unaffected by the batch are shuffled.
"""

import json
import logging
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
)

from tilth.folders import Folder
from tilth.operators.joins import null_safe_join, natural_join, split_by_bloom_filter
from tilth.operators.ordering import max_row_per_key
from tilth.operators.reshape import union_by_name
from tilth.sources.schemas import Table
from tilth.workspace import checkpoint_rows

_log = logging.getLogger(__name__)

# A row with this column set to true is a tombstone: it deletes all rows for its key.
TOMBSTONE_COLUMN = "_removed"

_COMMITS_DIR = "_commits"
# Increment whenever jobs start to depend on data that older stores do not contain.
_FORMAT_VERSION = 2
# Tables with more parts than this are compacted to keep reads fast.
_MAX_PARTS = 12
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1024}
_NUM_LOOKUP_RANGES = 64
# Above this many values, nearly all gaps between them fall inside a range and cannot be skipped.
_MAX_MULTI_RANGE_VALUES = 16 * _NUM_LOOKUP_RANGES


@dataclass(frozen=True)
class KeyedTable(Table):
    """A stored table. Writes replace all rows for each key, or append if the table has no keys.

    ``sorted_by`` is the lookup column. If the table has keys, it must be one of them.
    """

    keys: tuple[str, ...] = ()
    sorted_by: str | None = None


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)


def _is_in_ranges(column: Column, ranges: list[tuple]) -> Column:
    """Build a binary-search predicate that tests whether a value is in any of the sorted ranges."""
    if len(ranges) < 2:
        return column.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    is_lower = column < upper[0][0]
    return is_lower & _is_in_ranges(column, lower) | ~is_lower & _is_in_ranges(
        column, upper
    )


def _build_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter that covers all of a column's values with a bounded number of tight ranges.

    High-cardinality lookups use a single range, since testing each row against several would cost
    far more time than skipping a few pages saves.
    """
    grouped = keys_df.repartitionByRange(_NUM_LOOKUP_RANGES, column).groupBy(
        spark_partition_id()
    )
    distinct_count = approx_count_distinct(column).alias("values")
    stats = grouped.agg(
        F.min(column), F.max(column), distinct_count, bool_or(isnull(column))
    ).collect()
    ranges = sorted((low, high) for _, low, high, *_ in stats if low is not None)
    if sum(row["values"] for row in stats) > _MAX_MULTI_RANGE_VALUES:
        ranges = [(ranges[0][0], ranges[-1][1])]
    has_null = any(row[-1] for row in stats)
    return _is_in_ranges(col(column), ranges) | isnull(column) & has_null


class Store:
    """A job's tables in one directory, as of the last commit plus this instance's own writes.

    ``progress`` is the value recorded by the last commit, or None for a new store.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        commits = self._folder.names(_COMMITS_DIR)
        state = (
            json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}"))
            if commits
            else {}
        )
        if state and state.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"another version of the library wrote {path}; start a new store"
            )
        self.version: int = state.get("version", 0)
        self.progress: Any = state.get("progress")
        self._parts: dict[str, list[str]] = state.get("parts", {})

    def read(self, table: KeyedTable, matching: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table's current rows, unaffected by later writes.

        If ``matching`` is given, semi-join the snapshot to it on all of its columns.
        """
        return _drop_tombstones(
            self._newest(table, self._parts.get(table.name, []), matching)
        )

    def summarise(
        self, table: KeyedTable, group_columns: list[Column], aggregates: list[Column]
    ) -> DataFrame:
        """Return one row per key, with ``group_columns`` and ``aggregates`` over its current rows.

        ``group_columns`` must be constant across a key's current rows. Unlike grouping the result
        of ``read``, this aggregates each part before any shuffle.
        """
        rows = union_by_name(self._layers(table, self._parts.get(table.name, [])))
        per_part_df = rows.groupBy(
            *table.keys, "_layer", TOMBSTONE_COLUMN, *group_columns
        ).agg(*aggregates)
        return _drop_tombstones(
            max_row_per_key(per_part_df, table.keys, ["_layer"])
        ).drop("_layer")

    def write(
        self, table: KeyedTable, rows: DataFrame, is_sorted: bool = False
    ) -> DataFrame:
        """Write rows and return them as stored. Other readers see them only after ``commit``.

        Set ``is_sorted`` to skip the sort when the rows are already ordered by ``sorted_by``.
        """
        part = self._write_part(table, rows, is_sorted)
        parts = [*self._parts.get(table.name, []), part]
        self._parts[table.name] = (
            self._folded(table, parts) if len(parts) > _MAX_PARTS else parts
        )
        return _drop_tombstones(self._read_part(table, part))

    def commit(self, progress: Any = None) -> None:
        """Atomically commit all pending writes along with the job's JSON-serializable progress."""
        version = self.version + 1
        state = {
            "format": _FORMAT_VERSION,
            "version": version,
            "progress": progress,
            "parts": self._parts,
        }
        self._folder.create_text(
            f"{_COMMITS_DIR}/{version:012}.json", json.dumps(state)
        )
        self.version, self.progress = version, progress
        _log.info("committed version %d of %s", self.version, self._folder.path)

    def unused_parts(self, table: KeyedTable) -> list[str]:
        """Return inactive part directories, which can be deleted while no job uses the store."""
        parts = (f"{table.name}/{name}" for name in self._folder.names(table.name))
        active_parts = self._parts.get(table.name, [])
        return [self._folder.child(part) for part in parts if part not in active_parts]

    def _write_part(
        self, table: KeyedTable, rows: DataFrame, is_sorted: bool = False
    ) -> str:
        part = f"{table.name}/{self.version + 1:012}-{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST({name} AS {data_type})" for name, data_type in table.columns.items()
        ]
        tombstone_expr = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in rows.columns
            else f"false AS {TOMBSTONE_COLUMN}"
        )
        rows = rows.selectExpr(*cast_exprs, tombstone_expr)
        if table.sorted_by and not is_sorted:
            # The secondary sort columns spread skewed values across range partitions.
            rows = rows.orderBy(table.sorted_by, *table.keys or table.columns)
        options = _SMALL_PAGE_OPTIONS if table.sorted_by else {}
        rows.write.options(**options).parquet(self._folder.child(part))
        return part

    def _read_part(self, table: KeyedTable, part: str | None) -> DataFrame:
        schema = f"{table.ddl}, {TOMBSTONE_COLUMN} boolean"
        if part is None:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(self._folder.child(part))

    def _layers(self, table: KeyedTable, parts: list[str]) -> list[DataFrame]:
        """Read each part with its index in ``_layer``, or one empty layer if there are no parts."""
        return [
            self._read_part(table, part).withColumn("_layer", lit(index))
            for index, part in enumerate(parts or [None])
        ]

    def _newest(
        self, table: KeyedTable, parts: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest part containing it, including tombstones."""
        layers = self._layers(table, parts)
        if matching is None or not parts:
            rows = union_by_name(layers)
        else:
            cast_exprs = [
                col(name).cast(table.columns[name]) for name in matching.columns
            ]
            keys_df = checkpoint_rows(matching.select(*cast_exprs).distinct())
            if table.sorted_by in keys_df.columns:
                range_filter = _build_range_filter(keys_df, table.sorted_by)
                layers = [layer.filter(range_filter) for layer in layers]
            candidates_df, _ = split_by_bloom_filter(union_by_name(layers), keys_df)
            rows = natural_join(candidates_df, keys_df, "semi")
        if table.keys and len(layers) > 1:
            latest_layer_df = (
                union_by_name(layers[1:])
                .groupBy(*table.keys)
                .agg(F.max("_layer").alias("_top"))
            )
            unchanged_df = rows.limit(0)
            if matching is None:
                rows, unchanged_df = split_by_bloom_filter(
                    union_by_name(layers[:-1]),
                    union_by_name(layers[1:]).select(*table.keys),
                )
                # Rows in the latest part cannot have been superseded, so they skip the join.
                unchanged_df = union_by_name([unchanged_df, layers[-1]])
            rows = null_safe_join(rows, latest_layer_df, table.keys, "left")
            rows = union_by_name(
                [unchanged_df, rows.filter(col("_layer") == coalesce("_top", lit(0)))]
            )
        return rows.select(*table.columns, TOMBSTONE_COLUMN)

    def _folded(self, table: KeyedTable, parts: list[str]) -> list[str]:
        """Compact the delta parts into one, including the base part once they reach its size."""
        base_size, *delta_sizes = map(self._folder.size, parts)
        retained_parts = parts[:1] if sum(delta_sizes) < base_size else []
        rows = self._newest(table, parts[len(retained_parts) :])
        return [
            *retained_parts,
            self._write_part(table, rows if retained_parts else _drop_tombstones(rows)),
        ]
