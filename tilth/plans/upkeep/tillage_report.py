"""Incremental refresh of the stored three-class tillage report from each month's new exports.

The store also keeps partial aggregates (sums and a row count) for every source-class cell. These
are enough to merge new rows into the report's sums and mean, so older exports are never rescanned.
"""

from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    substring_index,
    trunc,
    when,
    xxhash64,
)

from tilth.functions.aggregates import strict_sum
from tilth.operators.joins import null_safe_join, natural_join
from tilth.operators.reshape import union_by_name
from tilth.plans.editions import WATERSHED_YEAR
from tilth.plans.measures import MEASURES
from tilth.plans.reports.watershed import (
    TILLAGE_CELL,
    prepare_report_rows,
    tillage_report,
)
from tilth.session import run_concurrently
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS
from tilth.sources.store import KeyedTable, Store
from tilth.workspace import cached, checkpoint_rows

# All measures are stored as sums, including cropland. All classes of a watershed, year and crop
# are upserted together, because a report row may depend on several of them.
CELL_SUMS = KeyedTable(
    "cell_sums",
    {
        "huc8": "string",
        "year": "int",
        "tillage_method": "string",
        "crop": "string",
        "row_count": "bigint",
        **dict.fromkeys(MEASURES, "double"),
    },
    keys=("huc8", "year", "crop"),
    sorted_by="huc8",
)
TILLAGE_REPORT = KeyedTable(
    "tillage_report",
    {
        "id_huc8": "string",
        "year": "int",
        "tillage_method": "string",
        "crop": "string",
        "tillage_acres": "double",
        "row_crop_acres": "double",
        "tillage_percent": "double",
        "tillage_percent_estimated": "double",
    },
    keys=("id_huc8", "year", "crop"),
)
# A batch is the rows of one export within one input file, identified by a digest of those rows.
LOADED_BATCHES = KeyedTable(
    "loaded_portions",
    {
        "month": "date",
        "exported_at": "timestamp_ntz",
        "source_file": "string",
        "input_file": "string",
        "digest": "decimal(38, 0)",
    },
    sorted_by="month",
)
_BATCH_KEYS = (*EXPORT_METADATA_COLUMNS, "input_file")


def loaded_months(store: Store) -> list[date]:
    """Return the first day of each ``exported_at`` month loaded into the report."""
    return [date.fromisoformat(month) for month in store.progress or []]


def _upsert_aggregates(
    store: Store, tillage: DataFrame, watershed_years: DataFrame
) -> None:
    """Upsert the cell sums and report rows for the watershed-years in ``tillage``.

    The sums are sorted once, and both tables reuse those range partitions without another shuffle.
    """
    incoming = (
        prepare_report_rows(tillage)
        .withColumn("row_count", lit(1))
        .select(*CELL_SUMS.columns)
    )
    existing = store.read(CELL_SUMS, matching=watershed_years)
    totals = [strict_sum(name).alias(name) for name in ("row_count", *MEASURES)]
    merged = union_by_name([incoming, existing]).groupBy(*TILLAGE_CELL).agg(*totals)
    with cached(merged.orderBy(*CELL_SUMS.keys)) as sums:
        store.write(CELL_SUMS, sums, is_sorted=True)
        cells = sums.withColumn(
            "cropland_acres", col("cropland_acres") / col("row_count")
        )
        store.write(TILLAGE_REPORT, tillage_report(cells))


def _export_month() -> Column:
    """Truncate ``exported_at`` to the month. Null timestamps default to January 1970."""
    return trunc(
        coalesce(col("exported_at").cast("date"), lit(date(1970, 1, 1))), "month"
    )


def _batch_contents(tillage: DataFrame) -> DataFrame:
    """Return one row per batch and watershed-year, with a partial sum of the batch's ``digest``."""
    row_hash = xxhash64(*tillage.drop("input_file").columns).cast("decimal(20, 0)")
    grouped = tillage.groupBy(
        _export_month().alias("month"), *_BATCH_KEYS, *WATERSHED_YEAR
    )
    return grouped.agg(F.sum(row_hash).alias("digest"))


def _batch_load_status(store: Store, contents: DataFrame) -> DataFrame:
    """Flag each batch as ``is_loaded``, ``has_changed`` since loading, or neither if it is new."""
    incoming = contents.groupBy("month", *_BATCH_KEYS).agg(
        F.sum("digest").alias("digest")
    )
    loaded = store.read(
        LOADED_BATCHES, matching=incoming.select("month", *EXPORT_METADATA_COLUMNS)
    ).select(
        *EXPORT_METADATA_COLUMNS,
        col("input_file").alias("loaded_file"),
        col("digest").alias("loaded_digest"),
    )
    name, loaded_name = (
        substring_index(file, "/", -1) for file in ("input_file", "loaded_file")
    )
    is_loaded = (
        count_if((name == loaded_name) & (col("digest") == col("loaded_digest"))) > 0
    )
    in_same_file = count_if(col("input_file") == col("loaded_file")) > 0
    grouped = null_safe_join(incoming, loaded, EXPORT_METADATA_COLUMNS, "left").groupBy(
        *incoming.columns
    )
    return grouped.agg(
        is_loaded.alias("is_loaded"), (in_same_file & ~is_loaded).alias("has_changed")
    )


def load_new_months(
    store: Store, tillage: DataFrame, months_per_commit: int = 12
) -> None:
    """Load new rows into the report, oldest months first. ``tillage`` must include ``input_file``.

    An export may span multiple files and runs. A batch is skipped only if the same rows were
    loaded from a file with the same name, so a file may be moved, or rewritten with additional
    exports. Raises ``ValueError`` if a file is rewritten with different rows for a loaded export.

    A backlog is committed ``months_per_commit`` at a time, which limits the work lost on failure.
    """
    contents = checkpoint_rows(_batch_contents(tillage))
    batches = checkpoint_rows(_batch_load_status(store, contents))
    changed_file = F.max(when(col("has_changed"), col("input_file"))).alias(
        "changed_file"
    )
    month_statuses = batches.groupBy("month", "is_loaded").agg(changed_file).collect()
    if changed := {status.changed_file for status in month_statuses} - {None}:
        raise ValueError(
            f"loaded exports have changed in {sorted(changed)}; start a new store"
        )
    if any(status.is_loaded for status in month_statuses):
        loaded = batches.filter("is_loaded").select(*_BATCH_KEYS)
        tillage, contents = (
            natural_join(df, loaded, "anti") for df in (tillage, contents)
        )
    pending_months = sorted(
        status.month for status in month_statuses if not status.is_loaded
    )
    for months in batched(pending_months, months_per_commit):
        new_batches = batches.filter(col("month").isin(*months) & ~col("is_loaded"))
        watershed_years = contents.filter(col("month").isin(*months)).select(
            *WATERSHED_YEAR
        )
        run_concurrently(
            tillage.sparkSession,
            partial(
                _upsert_aggregates,
                store,
                tillage.filter(_export_month().isin(*months)),
                watershed_years,
            ),
            partial(store.write, LOADED_BATCHES, new_batches),
        )
        store.commit(sorted({*(store.progress or []), *map(str, months)}))
