"""Incrementally compare cover-crop cost share to observed acres as records and updates arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tilth import domain
from tilth.functions.aggregates import strict_sum
from tilth.operators.reshape import union_by_name
from tilth.plans.funding import cover_crop_funding
from tilth.plans.reports.comparison import observed_acres
from tilth.plans.upkeep.cost_share import read_existing_records, upsert_records
from tilth.sources.store import TOMBSTONE_COLUMN, KeyedTable, Store
from tilth.streaming.runner import start_store_stream
from tilth.workspace import checkpoint_rows

_GROUP_KEYS = ["id_huc8", "year"]

COMPARISON = KeyedTable(
    "cost_share_comparison",
    {
        "id_huc8": "string",
        "year": "int",
        "records": "bigint",
        "cost_share_amount": "double",
        "observed_acres": "double",
    },
    keys=tuple(_GROUP_KEYS),
)
# The current records in each group, keyed by group so it can be re-aggregated without a full scan.
COMPARED_RECORDS = KeyedTable(
    "compared_records",
    {"id_huc8": "string", "year": "int", "record_id": "bigint", "amount": "double"},
    keys=(*_GROUP_KEYS, "record_id"),
    sorted_by="id_huc8",
)


def _filter_comparable_rows(df: DataFrame) -> DataFrame:
    return df.filter(
        col("id_huc8").isNotNull() & col("year").between(*domain.COMPARED_YEARS)
    )


def _to_compared_records(records_df: DataFrame) -> DataFrame:
    return _filter_comparable_rows(cover_crop_funding(records_df)).select(
        *COMPARED_RECORDS.columns
    )


def _apply_batch(observed: DataFrame, store: Store, batch: DataFrame) -> None:
    """Upsert a micro-batch and recompute the old and new groups of each changed record.

    Totals are fully recomputed because subtracting old amounts would accumulate rounding errors.
    """
    existing_df = checkpoint_rows(read_existing_records(store, batch))
    changed_df = upsert_records(store, batch, existing_df)
    upserts_df = _to_compared_records(changed_df)
    previous_df = _to_compared_records(
        existing_df.join(changed_df, "record_id", "semi")
    )
    deletes_df = previous_df.join(upserts_df, list(COMPARED_RECORDS.keys), "anti")
    delta_df = checkpoint_rows(
        union_by_name(
            [
                upserts_df.withColumn(TOMBSTONE_COLUMN, lit(False)),
                deletes_df.withColumn(TOMBSTONE_COLUMN, lit(True)),
            ]
        )
    )
    store.write(COMPARED_RECORDS, delta_df)
    affected_keys_df = delta_df.select(_GROUP_KEYS).distinct()
    funding_df = store.read(COMPARED_RECORDS, matching=affected_keys_df)
    totals_df = funding_df.groupBy(_GROUP_KEYS).agg(
        count("*").alias("records"), strict_sum("amount").alias("cost_share_amount")
    )
    comparison_df = affected_keys_df.join(totals_df, _GROUP_KEYS, "left").join(
        observed, _GROUP_KEYS, "left"
    )
    store.write(
        COMPARISON, comparison_df.withColumn(TOMBSTONE_COLUMN, col("records").isNull())
    )


def start(
    cost_share_df: DataFrame,
    cover_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming the cost-share log. Cover data is static and aggregated once at startup."""
    observed = checkpoint_rows(_filter_comparable_rows(observed_acres(cover_df)))
    return start_store_stream(
        cost_share_df, output_dir, partial(_apply_batch, observed), every
    )
