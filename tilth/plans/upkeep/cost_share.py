"""Incremental upserts into the table of current cost-share records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, year

from tilth.operators.reshape import union_by_name
from tilth.plans.funding import current_records
from tilth.sources.schemas import COST_SHARE
from tilth.sources.store import KeyedTable, Store

CURRENT_RECORDS = KeyedTable(
    "current_records", COST_SHARE.columns, keys=("record_id",), sorted_by="record_id"
)


def read_existing_records(store: Store, batch: DataFrame) -> DataFrame:
    """Read the stored records whose ``record_id`` appears in the batch."""
    return store.read(CURRENT_RECORDS, matching=batch.select("record_id"))


def upsert_records(
    store: Store, batch: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Upsert and return the batch's new and updated records. The caller must commit.

    A stored row is only replaced by a newer version, so duplicate and stale rows are ignored. Pass
    the result of ``read_existing_records`` as ``existing`` if it has already been read.
    """
    existing = read_existing_records(store, batch) if existing is None else existing
    incoming = batch.select(*COST_SHARE.columns, lit(False).alias("held"))
    candidates = union_by_name([incoming, existing.withColumn("held", lit(True))])
    return store.write(
        CURRENT_RECORDS, current_records(candidates).filter(~col("held"))
    )


def apply_log(store: Store, log: DataFrame, years_per_batch: int = 5) -> None:
    """Upsert a change log in batches by ``recorded_at`` period, committing after each batch."""
    period = floor(year("recorded_at") / years_per_batch)
    for (period_id,) in (
        log.select(period.alias("period")).distinct().orderBy("period").collect()
    ):
        upsert_records(store, log.filter(period.eqNullSafe(period_id)))
        store.commit()
