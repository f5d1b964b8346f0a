"""Daily counts of tillage data quality failures that cause null or split report aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tilth.functions.codes import is_valid_code
from tilth.functions.numbers import parse_millions
from tilth.sources.store import KeyedTable, Store
from tilth.streaming.runner import start_store_stream
from tilth.workspace import checkpoint_rows

_FAULT_COUNT_COLUMNS = dict.fromkeys(
    ("bad_codes", "missing_areas", "bad_croplands"), "bigint"
)

FAULTS_BY_FILE = KeyedTable(
    "faults_by_file",
    {
        "export_day": "date",
        "source_file": "string",
        "row_count": "bigint",
        **_FAULT_COUNT_COLUMNS,
    },
    keys=("export_day", "source_file"),
    sorted_by="export_day",
)
FAULTS_BY_DAY = KeyedTable(
    "faults_by_day",
    {
        "export_day": "date",
        "row_count": "bigint",
        "files": "bigint",
        **_FAULT_COUNT_COLUMNS,
    },
    keys=("export_day",),
)


def _apply_batch(store: Store, changed_files: DataFrame) -> None:
    """Upsert the changed per-file counts and recompute totals for the affected days."""
    affected_days = store.write(FAULTS_BY_FILE, checkpoint_rows(changed_files)).select(
        "export_day"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("row_count", *_FAULT_COUNT_COLUMNS)
    ]
    counts_by_file = store.read(FAULTS_BY_FILE, matching=affected_days)
    store.write(
        FAULTS_BY_DAY,
        counts_by_file.groupBy("export_day").agg(count("*").alias("files"), *sum_exprs),
    )


def start(
    tillage: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts quality failures by export date, including all late data.

    Structured Streaming does not support exact distinct counts, so rows are aggregated by day and
    file. The per-file counts are also stored, so failures can be traced to their source file.
    """
    row_count = count("*")
    export_day = col("exported_at").cast("date").alias("export_day")
    counts_by_file = tillage.groupBy(export_day, "source_file").agg(
        row_count.alias("row_count"),
        (row_count - count_if(is_valid_code("huc8"))).alias("bad_codes"),
        (row_count - count("area_acres")).alias("missing_areas"),
        (row_count - count_if(parse_millions("lod_map_acres") > 0)).alias(
            "bad_croplands"
        ),
    )
    return start_store_stream(counts_by_file, output_path, _apply_batch, every)
