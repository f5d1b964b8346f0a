"""Upserts of delivered records into the stored tillage rows, keyed by watershed and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tilth.functions.aggregates import known_sum
from tilth.operators.joins import natural_join
from tilth.plans.editions import select_newer_exports
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS, WATERSHED_TILLAGE
from tilth.sources.store import KeyedTable, Store

_KEYS = ("huc8", "year")

# For delivered rows, ``source_file`` and ``exported_at`` are the file's path and modification time.
TILLAGE_ROWS = KeyedTable(
    "tillage_rows", {**WATERSHED_TILLAGE.columns, "delivered": "boolean"}, keys=_KEYS
)
# The current source file for each delivered watershed-year.
CURRENT_EXPORTS = KeyedTable(
    "holders",
    {
        name: WATERSHED_TILLAGE.columns[name]
        for name in (*_KEYS, *EXPORT_METADATA_COLUMNS)
    },
    keys=_KEYS,
    sorted_by="huc8",
)
# Delivered records that cannot be upserted because their watershed code or year is null.
REJECTED_RECORDS = KeyedTable(
    "rejected_records", WATERSHED_TILLAGE.columns, keys=EXPORT_METADATA_COLUMNS
)


def seed_store(store: Store, tillage: DataFrame) -> None:
    """Seed a new store from the source tillage table. Do nothing if it is already initialized."""
    if store.version == 0:
        store.write(TILLAGE_ROWS, tillage.withColumn("delivered", lit(False)))
        store.commit()


def merge_records(store: Store, records: DataFrame, file_times: DataFrame) -> None:
    """Replace each delivered watershed-year with its records from the latest file, in one commit.

    ``file_times`` maps each ``file_path`` to its ``modified_at``. Previously merged files are also
    compared, so a redelivery or a late-arriving older file is a no-op. The same commit stores each
    file's rejected records. ``records`` is scanned several times, so materialize it first.
    """
    records = records.withColumnRenamed("file_path", "source_file")
    file_times = file_times.toDF("source_file", "exported_at")
    has_keys = col("huc8").isNotNull() & col("year").isNotNull()
    delivered = records.filter(has_keys)
    candidates = (
        delivered.select(*_KEYS, "source_file")
        .distinct()
        .join(file_times, "source_file")
    )
    current_exports = store.read(CURRENT_EXPORTS, matching=delivered.select(*_KEYS))
    newer_exports = store.write(
        CURRENT_EXPORTS, select_newer_exports(candidates, current_exports, _KEYS)
    )
    replacements = natural_join(delivered, newer_exports, "inner")
    store.write(TILLAGE_ROWS, replacements.withColumn("delivered", lit(True)))
    store.write(
        REJECTED_RECORDS, records.filter(~has_keys).join(file_times, "source_file")
    )
    store.commit()


def describe_store(store: Store) -> DataFrame:
    """Return the delivered file, row count and total known acres for each stored watershed-year."""
    delivered_file = when(col("delivered"), col("source_file")).alias("delivered_file")
    totals = [
        count("*").alias("row_count"),
        known_sum("area_acres").alias("known_acres"),
    ]
    return store.summarise(TILLAGE_ROWS, [delivered_file], totals)
