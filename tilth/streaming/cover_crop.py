"""Incrementally maintain the watershed cover-crop report."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tilth.plans.reports.watershed import cover_crop_report
from tilth.sources.store import KeyedTable
from tilth.streaming.runner import start_store_stream

REPORT = KeyedTable(
    "cover_crop_report",
    {
        "id_huc8": "string",
        "year": "int",
        "crop": "string",
        "cover_crop_acres": "double",
        "row_crop_acres": "double",
        "cover_crop_percent": "double",
    },
    keys=("id_huc8", "year", "crop"),
)


def start(
    cover_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Run the batch report as a streaming aggregation, upserting each micro-batch's changes."""
    report_df = cover_crop_report(cover_df)
    return start_store_stream(
        report_df,
        output_dir,
        lambda store, batch_df: store.write(REPORT, batch_df),
        every,
    )
