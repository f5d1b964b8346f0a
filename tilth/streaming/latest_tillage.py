"""Maintain tillage totals from the latest export for each watershed and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.aggregates import known_sum
from tilth.functions.labels import is_conservation
from tilth.operators.ordering import max_row_per_key
from tilth.operators.reshape import union_by_name
from tilth.sources.schemas import EXPORT_METADATA_COLUMNS
from tilth.sources.store import KeyedTable, Store
from tilth.streaming.runner import start_store_stream

LATEST_TILLAGE = KeyedTable(
    "latest_tillage",
    {
        "huc8": "string",
        "year": "int",
        "source_file": "string",
        "exported_at": "timestamp_ntz",
        "row_count": "bigint",
        "tillage_acres": "double",
        "conservation_acres": "double",
    },
    keys=("huc8", "year"),
    sorted_by="huc8",
)


def _apply_batch(store: Store, tillage: DataFrame) -> None:
    """Merge a micro-batch with the stored totals by export and upsert each key's latest export."""
    incoming = tillage.select(
        *LATEST_TILLAGE.keys,
        *EXPORT_METADATA_COLUMNS,
        lit(1).alias("row_count"),
        col("area_acres").alias("tillage_acres"),
        when(is_conservation(), col("area_acres")).alias("conservation_acres"),
        lit(True).alias("changed"),
    )
    existing = store.read(
        LATEST_TILLAGE, matching=incoming.select(*LATEST_TILLAGE.keys)
    )
    export_totals = (
        union_by_name([existing, incoming])
        .groupBy(*LATEST_TILLAGE.keys, *EXPORT_METADATA_COLUMNS)
        .agg(
            F.sum("row_count").alias("row_count"),
            known_sum("tillage_acres").alias("tillage_acres"),
            known_sum("conservation_acres").alias("conservation_acres"),
            bool_or("changed").alias("changed"),
        )
    )
    store.write(
        LATEST_TILLAGE,
        max_row_per_key(
            export_totals, LATEST_TILLAGE.keys, EXPORT_METADATA_COLUMNS
        ).filter("changed"),
    )


def start(
    tillage: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start the latest-tillage streaming query.

    A newer export replaces the totals, and a late-arriving older export is ignored. The stored
    table is the only state, so superseded exports use no storage. Additional rows from the
    current export are added to its totals, whichever micro-batch they arrive in.
    """
    valid_rows = tillage.dropna(subset=LATEST_TILLAGE.keys)
    projected = valid_rows.select(
        *LATEST_TILLAGE.keys, *EXPORT_METADATA_COLUMNS, "tillage_method", "area_acres"
    )
    return start_store_stream(projected, output_path, _apply_batch, every)
