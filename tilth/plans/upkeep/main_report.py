"""Incremental updates to the main report, with a log of the values that each delivery changed.

The report is stored in long format, one row per cell, and upserted by watershed, year and practice.
A cover file therefore never affects the tillage columns, and the source tables are not rescanned.
"""

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tilth import domain
from tilth.functions.aggregates import strict_sum_where
from tilth.functions.labels import is_cover_crop, report_crop, residue_class
from tilth.operators.joins import natural_join
from tilth.operators.reshape import spread, union_by_name
from tilth.plans.editions import select_newer_exports
from tilth.plans.measures import union_practices
from tilth.plans.reports.wide import COVER_COLUMN, WATERSHED_COLUMNS
from tilth.plans.reports.writer import WATERSHED_WIDE, Report, ReportWriter
from tilth.sources.deliveries import is_export
from tilth.sources.exports import EXPORT_ROWS
from tilth.sources.store import TOMBSTONE_COLUMN, KeyedTable, Store
from tilth.workspace import cached, checkpoint_rows

_KEY_COLUMNS = {"id_huc8": "string", "year": "int", "practice": "string"}
_KEYS = tuple(_KEY_COLUMNS)
_CELL_COLUMNS = {
    "id_huc8": "string",
    "year": "int",
    "crop": "string",
    "column_name": "string",
}
_CELL = tuple(_CELL_COLUMNS)
# Tolerance in acres for floating-point differences caused by summation order.
_TOLERANCE = 1e-6

CELLS = KeyedTable(
    "cells",
    _KEY_COLUMNS | _CELL_COLUMNS | {"acres": "double"},
    keys=_KEYS,
    sorted_by="id_huc8",
)
# The current source file for each delivered watershed, year and practice.
HOLDERS = KeyedTable(
    "holders",
    _KEY_COLUMNS | {"source_file": "string", "exported_at": "timestamp_ntz"},
    keys=_KEYS,
    sorted_by="id_huc8",
)
# Change log across all deliveries. Delivery numbers start at 1.
CHANGES = KeyedTable(
    "changes",
    _CELL_COLUMNS
    | {
        "change_kind": "string",
        "old_acres": "double",
        "new_acres": "double",
        "delivery": "int",
    },
)
# Delivered records that cannot be upserted because their watershed code or year is null.
REJECTED_RECORDS = KeyedTable(
    "rejected_records",
    {**EXPORT_ROWS.columns, "modified_at": "timestamp_ntz"},
    keys=("file_path", "modified_at"),
)

_PUBLISHED_REPORT = replace(WATERSHED_WIDE, kept=False, published=True)
_PUBLISHED_CHANGES = Report(
    "delivery_changes", _CELL, "new_acres", kept=False, published=True
)


def _is_reported() -> Column:
    return (col("practice") != domain.COVER) | is_cover_crop("class_label")


def _report_totals(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate both practices into report rows, additionally grouping by ``extra_keys``.

    Each acreage column has a ``has_COLUMN`` flag to distinguish a null total from a missing cell.
    """
    is_cover = col("practice") == domain.COVER
    label = when(is_cover, domain.COVER_CROP).otherwise(residue_class("class_label"))
    column_filters = {
        name: _is_reported() & col("label").eqNullSafe(column_label)
        for name, column_label in WATERSHED_COLUMNS.items()
    }
    acres = [
        strict_sum_where("area_acres", col(name)).alias(name) for name in column_filters
    ]
    presence_flags = [bool_or(name).alias(f"has_{name}") for name in column_filters]
    return (
        rows.withColumns({"crop": report_crop("crop"), "label": label})
        .withColumns(column_filters)
        .groupBy(*WATERSHED_WIDE.order, *extra_keys)
        .agg(*acres, *presence_flags)
    )


def _unpivot_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Unpivot totals to one row per existing cell, preserving row order and ``extra_keys``."""

    def build_cell(name: str) -> Column:
        cell = struct(lit(name).alias("column_name"), col(name).alias("acres"))
        return when(col(f"has_{name}"), cell)

    is_cover = col("column_name").isin(*COVER_COLUMN)
    cells = inline(array(*map(build_cell, WATERSHED_COLUMNS)))
    return (
        totals.select(*WATERSHED_WIDE.order, *extra_keys, cells)
        .filter(col("column_name").isNotNull())
        .withColumn("practice", when(is_cover, domain.COVER).otherwise(domain.TILLAGE))
    )


def _pivot_cells(cells: DataFrame) -> DataFrame:
    columns = {name: name for name in WATERSHED_COLUMNS}
    return spread(cells, WATERSHED_WIDE.order, "column_name", "acres", columns)


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'filled', 'blanked' and 'revised' cells, treating missing cells as null."""
    joined = natural_join(
        old.select(*_CELL, col("acres").alias("old_acres")),
        new.select(*_CELL, col("acres").alias("new_acres")),
        "full",
    )
    before = col("old_acres")
    after = col("new_acres")
    kind = (
        when(before.isNull() & after.isNotNull(), "filled")
        .when(before.isNotNull() & after.isNull(), "blanked")
        .when(F.abs(after - before) > _TOLERANCE, "revised")
    )
    return joined.filter(kind.isNotNull()).select(
        *_CELL, kind.alias("change_kind"), before, after
    )


def _commit_edition(store: Store, delivery: int) -> None:
    store.commit({"edition": uuid.uuid4().hex, "delivery": delivery})


def initialize_store(
    store: Store,
    cover: DataFrame,
    tillage: DataFrame,
    copies_dir: str,
    publish_dir: str,
) -> None:
    """Initialize a new store with the report built from the source tables, and publish it.

    The report is sorted once, and that order is reused to write the store's cells and both copies.
    """
    rows = union_practices(cover, tillage).withColumnRenamed("huc8", "id_huc8")
    with cached(
        WATERSHED_WIDE.in_order(_report_totals(rows.filter(_is_reported())))
    ) as totals:
        store.write(CELLS, _unpivot_totals(totals), is_sorted=True)
        _commit_edition(store, 0)
        writer = ReportWriter(
            rows.sparkSession, copies_dir, publish_dir, store.progress["edition"]
        )
        report = totals.select(*WATERSHED_WIDE.order, *WATERSHED_COLUMNS)
        writer.store_ranged(_PUBLISHED_REPORT, report)


def _with_practice(records: DataFrame) -> DataFrame:
    """Add a ``practice`` column, emitting each record once per practice its file name matches."""
    return union_practices(
        records.filter(is_export(domain.COVER)).drop("tillage_method"),
        records.filter(is_export(domain.TILLAGE)).drop("winter_cover"),
    ).withColumnsRenamed({"huc8": "id_huc8", "file_path": "source_file"})


def apply_delivery(
    store: Store, report: DataFrame, records: DataFrame, file_times: DataFrame
) -> DataFrame:
    """Upsert the delivered watershed-years and log the resulting changes in a single commit.

    ``file_times`` maps each ``file_path`` to its ``modified_at``. The latest file takes precedence,
    including files applied earlier. Superseded files, and files redelivered with the same name and
    values, leave the latest change set in place. ``records`` is scanned several times, so
    materialize it first.

    ``report`` is a copy of the store's current report. It is returned with only the delivered
    watershed-years rebuilt, which avoids pivoting all the other cells again.
    """
    has_keys = col("huc8").isNotNull() & col("year").isNotNull()
    store.write(
        REJECTED_RECORDS, records.filter(~has_keys).join(file_times, "file_path")
    )
    delivered = _with_practice(records.filter(has_keys))
    totals = checkpoint_rows(_report_totals(delivered, "practice", "source_file"))
    candidates = totals.select(*_KEYS, "source_file").distinct()
    current_exports = store.read(HOLDERS, matching=candidates.select(*_KEYS))
    timestamped = candidates.join(
        file_times.toDF("source_file", "exported_at"), "source_file"
    )
    newer_exports = store.write(
        HOLDERS, select_newer_exports(timestamped, current_exports, _KEYS)
    ).drop("exported_at")
    if newer_exports.isEmpty():
        store.commit(store.progress)
        return report

    watershed_years = newer_exports.select("id_huc8", "year")
    existing = checkpoint_rows(
        natural_join(store.read(CELLS, matching=watershed_years), newer_exports, "left")
    )
    old = existing.filter(isnotnull("source_file"))
    unchanged = existing.filter(isnull("source_file"))
    cells = natural_join(newer_exports, _unpivot_totals(totals, "source_file"), "left")
    # A cover file with no cover crop yields no cells, so a tombstone deletes the existing ones.
    new = store.write(CELLS, cells.withColumn(TOMBSTONE_COLUMN, isnull("column_name")))
    last_delivery = store.progress["delivery"]
    changes = store.write(
        CHANGES, diff_cells(old, new).withColumn("delivery", lit(last_delivery + 1))
    )
    is_redelivery = (
        changes.isEmpty()
        and natural_join(newer_exports, current_exports, "anti").isEmpty()
    )
    _commit_edition(store, last_delivery if is_redelivery else last_delivery + 1)
    return union_by_name(
        [
            natural_join(report, watershed_years, "anti"),
            _pivot_cells(union_by_name([unchanged, new])),
        ]
    )


def read_current_report(store: Store) -> DataFrame:
    """Read the current main report from the store in wide format."""
    return _pivot_cells(store.read(CELLS))


def read_latest_changes(store: Store) -> DataFrame:
    """Read the change set of the latest delivery."""
    changes = store.read(CHANGES)
    return changes.filter(col("delivery") == store.progress["delivery"]).drop(
        "delivery"
    )


def publish_edition(
    store: Store, report: DataFrame, copies_dir: str, publish_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Publish the store's ``report``, then its latest change set, and return both as written.

    Copies that are already at the current edition are not rewritten.
    """
    writer = ReportWriter(
        report.sparkSession, copies_dir, publish_dir, store.progress["edition"]
    )
    published = writer.store(_PUBLISHED_REPORT, report)
    return published, writer.store(_PUBLISHED_CHANGES, read_latest_changes(store))
