"""Pair each watershed's cover and tillage exports made within 24 hours of each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, expr
from pyspark.sql.streaming import StreamingQuery

from tilth import domain
from tilth.operators.joins import natural_join
from tilth.operators.reshape import union_by_name
from tilth.plans.measures import union_practices
from tilth.sources.store import KeyedTable, Store
from tilth.streaming.runner import start_store_stream
from tilth.workspace import checkpoint_rows

DELIVERIES = KeyedTable(
    "deliveries",
    {
        "practice": "string",
        "huc8": "string",
        "source_file": "string",
        "exported_at": "timestamp_ntz",
        "day": "date",
    },
    sorted_by="day",
)
PAIRS = KeyedTable(
    "export_pairs",
    {
        "huc8": "string",
        "cover_file": "string",
        "cover_exported_at": "timestamp_ntz",
        "tillage_file": "string",
        "tillage_exported_at": "timestamp_ntz",
        "gap_seconds": "bigint",
    },
)


def _explode_adjacent_days(df: DataFrame) -> DataFrame:
    """Explode each row into three, with ``day`` set to the previous, same and next day."""
    days = array(*[date_add("day", offset) for offset in (-1, 0, 1)])
    return df.withColumn("day", explode(days))


def _select_practice_deliveries(deliveries: DataFrame, practice: str) -> DataFrame:
    return deliveries.filter(col("practice") == practice).select(
        "huc8",
        "day",
        col("source_file").alias(f"{practice}_file"),
        col("exported_at").alias(f"{practice}_exported_at"),
    )


def _pair_deliveries(cover_source: DataFrame, tillage_source: DataFrame) -> DataFrame:
    """Range-join deliveries on day bins, comparing only those on the same or adjacent days."""
    cover = _explode_adjacent_days(
        _select_practice_deliveries(cover_source, domain.COVER)
    )
    gap = col("tillage_exported_at") - col("cover_exported_at")
    return (
        cover.join(
            _select_practice_deliveries(tillage_source, domain.TILLAGE), ["huc8", "day"]
        )
        .filter(F.abs(gap) <= expr("INTERVAL 24 HOURS"))
        .withColumn("gap_seconds", gap.cast("bigint"))
    )


def _apply_batch(store: Store, batch: DataFrame) -> None:
    """Append pairs with at least one new delivery; all other pairs are already stored."""
    incoming = checkpoint_rows(batch.distinct())
    lookup_keys = _explode_adjacent_days(incoming.select("huc8", "day"))
    existing = checkpoint_rows(store.read(DELIVERIES, matching=lookup_keys))
    inserted = store.write(DELIVERIES, natural_join(incoming, existing, "anti"))
    store.write(
        PAIRS,
        union_by_name(
            [
                _pair_deliveries(inserted, union_by_name([existing, inserted])),
                _pair_deliveries(existing, inserted),
            ]
        ),
    )


def start(
    cover: DataFrame, tillage: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query over both streams that appends each pair when its second delivery arrives.

    Rows are deduplicated to deliveries within each micro-batch, with partial aggregation before
    the shuffle. Spark's streaming deduplication would cause skew by sending every row of a very
    large export to one task.
    """
    combined = union_practices(cover, tillage).filter(col("huc8").isNotNull())
    with_day = combined.withColumn("day", col("exported_at").cast("date"))
    return start_store_stream(
        with_day.select(*DELIVERIES.columns), output_path, _apply_batch, every
    )
