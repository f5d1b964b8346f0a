"""Export versioning: list the exports of each watershed-year and identify the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tilth.operators.joins import null_safe_join
from tilth.operators.ordering import max_row_per_key
from tilth.operators.reshape import union_by_name
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS

WATERSHED_YEAR = ("huc8", "year")


def distinct_exports(df: DataFrame) -> DataFrame:
    """Return one row per watershed, year and export, dropping rows with null keys or metadata."""
    return df.select(*WATERSHED_YEAR, *EXPORT_METADATA_COLUMNS).dropna().distinct()


def flag_latest_export(totals: DataFrame, exports: DataFrame) -> DataFrame:
    """Add ``is_newest`` to per-export totals, flagging the latest export of each watershed-year.

    The latest is chosen from all ``exports``, including those without totals. Totals with a null
    code or year are dropped.
    """
    export = struct(*EXPORT_METADATA_COLUMNS)
    latest = exports.groupBy(*WATERSHED_YEAR).agg(F.max(export).alias("newest"))
    joined = null_safe_join(totals, latest, WATERSHED_YEAR, "inner")
    return joined.select(*totals.columns, (export == col("newest")).alias("is_newest"))


def select_newer_exports(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the latest incoming export per key, unless the existing one is at least as recent."""
    candidates = union_by_name(
        [
            incoming.withColumn("held", lit(False)),
            existing.withColumn("held", lit(True)),
        ]
    )
    return (
        max_row_per_key(candidates, keys, [*EXPORT_METADATA_COLUMNS, "held"])
        .filter(~col("held"))
        .drop("held")
    )
