"""Deduplicate the cost-share log and map its records to a watershed and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilth.functions.codes import get_parent_code
from tilth.functions.labels import is_cover_crop_practice
from tilth.operators.ordering import max_row_per_key

# The row that sorts last by these columns is the current version of a record.
_DEDUP_ORDER = (
    "recorded_at",
    "applied_amount_total",
    "applied_year",
    "huc12_code",
    "practice_name",
)


def current_records(cost_share_log: DataFrame) -> DataFrame:
    """Return the latest full row per record, breaking timestamp ties on the other columns."""
    return max_row_per_key(cost_share_log, ["record_id"], _DEDUP_ORDER)


def with_report_keys(records: DataFrame) -> DataFrame:
    """Add the report keys (``id_huc8`` and ``year``) and ``amount`` to cost-share records."""
    return records.withColumns(
        {
            "id_huc8": get_parent_code("huc12_code"),
            "year": col("applied_year"),
            "amount": col("applied_amount_total"),
        }
    )


def cover_crop_funding(records: DataFrame) -> DataFrame:
    """Filter cost-share records to cover-crop practices and add the report keys."""
    return with_report_keys(records.filter(is_cover_crop_practice()))
