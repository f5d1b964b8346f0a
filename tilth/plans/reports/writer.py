"""Report definitions (name and sort order) and the writer that stores them."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilth import domain
from tilth.folders import Folder
from tilth.operators.ordering import sort_rows
from tilth.session import run_concurrently
from tilth.sources.sinks import publish, get_published_path, read_back
from tilth.workspace import cached, new_workspace_path

_log = logging.getLogger(__name__)

_STAMP_FILE = "_BUILT_FROM"


@dataclass(frozen=True)
class Report:
    """Output settings for a report, including the column summed for its control total.

    ``by_residue`` sorts classes by residue level instead of alphabetically. The CSV is written to
    the output folder (``kept``), the shared destination (``published``), or both. A ``statewide``
    report has only one row per year and class, so it is sorted in a single task.
    """

    name: str
    order: tuple[str, ...]
    acres_column: str
    by_residue: bool = False
    kept: bool = True
    published: bool = False
    statewide: bool = False

    def in_order(self, rows: DataFrame) -> DataFrame:
        """Sort rows into the report's output order."""
        levels = (
            {"tillage_method": domain.RESIDUE_CLASSES.values()}
            if self.by_residue
            else None
        )
        return sort_rows(rows, self.order, levels)

    def control_totals(self) -> list[Column]:
        """Return aggregate expressions for the row count and the sum of non-null acres."""
        return [
            count("*").alias("row_count"),
            F.sum(self.acres_column).alias("total_acres"),
        ]


COVER_CROP = Report(
    "watershed_cover_crop", ("id_huc8", "year", "crop"), "cover_crop_acres"
)
SOURCE_CLASSES = Report(
    "watershed_tillage_original",
    ("huc8", "crop", "tillage_method", "year"),
    "area_acres",
    kept=False,
    published=True,
)
TILLAGE = Report(
    "watershed_tillage",
    ("id_huc8", "year", "tillage_method", "crop"),
    "tillage_acres",
    by_residue=True,
)
HIGH_RESIDUE = Report(
    "high_residue_share", ("huc8", "year", "tillage_method"), "area_acres"
)
WATERSHED_WIDE = Report(
    "watershed_practices_wide",
    ("id_huc8", "year", "crop"),
    "acres_conservation_tillage",
)
COMPARISON = Report(
    "cost_share_comparison", ("id_huc8", "year"), "cover_crop_huc8_observed"
)
COVER_ROLLUP = Report(
    "state_cover_crop_rollup", ("year",), "cover_crop_acres", statewide=True
)
TILLAGE_ROLLUP = Report(
    "state_tillage_rollup", ("year", "tillage_method"), "tillage_acres", statewide=True
)
STATE_WIDE = Report(
    "state_practices_wide",
    ("year",),
    "acres_conservation_tillage",
    published=True,
    statewide=True,
)


class ReportWriter:
    """Writes reports to an output folder and a shared destination, overwriting existing outputs.

    Each report is written as ``NAME.parquet`` and then as a sorted ``NAME.csv``. Downstream jobs
    read the Parquet output, because CSV cannot distinguish the string "NA" from null.

    If ``stamp`` is set, it is saved in a marker file in each completed output, and outputs with a
    matching marker are skipped. If ``counting`` is true, each report's control totals are collected
    during the write and saved in ``counted``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        publish_dir: str | None = None,
        stamp: str | None = None,
        counting: bool = False,
    ):
        self._spark = spark
        self._out = Folder(spark, out_dir or new_workspace_path(spark))
        self._publish_dir = publish_dir or self._out.child("published")
        self._stamp = stamp
        self._counting = counting
        self.counted: dict[Report, dict] = {}

    def store_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows as Parquet only, and return a DataFrame that reads them back."""
        return read_back(rows, self._write(rows, self._out.path, name, "parquet"))

    def store(self, report: Report, rows: DataFrame) -> DataFrame:
        """Write a report's Parquet and CSV outputs, and return the stored rows."""
        stored = self._store_typed(report, rows)
        self._write_sorted(report, stored.coalesce(1) if report.statewide else stored)
        return stored

    def store_all(self, reports: Mapping[Report, DataFrame]) -> dict[Report, DataFrame]:
        """Write independent reports concurrently."""
        writes = (partial(self.store, report, rows) for report, rows in reports.items())
        return dict(zip(reports, run_concurrently(self._spark, *writes), strict=True))

    def store_ranged(self, report: Report, rows: DataFrame) -> DataFrame:
        """Like ``store``, for rows from a cache that is range-partitioned in the report's order.

        Each output is written directly from those partitions, avoiding a re-read and a shuffle.
        """
        stored = self._store_typed(report, rows)
        self._write_sorted(report, rows)
        return stored

    def store_from_cells(
        self,
        cells: DataFrame,
        builders: Mapping[Report, Callable[[DataFrame], DataFrame]],
    ) -> dict[Report, DataFrame]:
        """Build and write reports that share the same watershed aggregates.

        The cells are range-partitioned by ``huc8`` once and cached. The reports group and sort by
        watershed first, so each output is written from those partitions without another shuffle.
        Writes run sequentially, because concurrent writes would each compute the partitions.
        """
        order = col("huc8").asc_nulls_last()
        with cached(
            cells.repartitionByRange(order).sortWithinPartitions(order, "year")
        ) as partitioned:
            return {
                report: self.store_ranged(report, build(partitioned))
                for report, build in builders.items()
            }

    def _store_typed(self, report: Report, rows: DataFrame) -> DataFrame:
        path = get_published_path(self._out.path, report.name, "parquet")
        if not self._counting or self._is_current(Folder(self._spark, path)):
            return self.store_table(report.name, rows)
        observation = Observation()
        stored = self.store_table(
            report.name, rows.observe(observation, *report.control_totals())
        )
        self.counted[report] = observation.get
        return stored

    def _write_sorted(self, report: Report, rows: DataFrame) -> None:
        ordered = report.in_order(rows)
        if report.kept:
            self._write(ordered, self._out.path, report.name, "csv")
        if report.published:
            self._write(ordered, self._publish_dir, report.name, "csv")

    def _is_current(self, target: Folder) -> bool:
        return bool(self._stamp) and target.read_text(_STAMP_FILE) == self._stamp

    def _write(self, rows: DataFrame, folder: str, name: str, file_format: str) -> str:
        target = Folder(self._spark, get_published_path(folder, name, file_format))
        if self._is_current(target):
            _log.info("%s is up to date", target.path)
            return target.path
        publish(rows, folder, name, file_format)
        if self._stamp:
            target.create_text(_STAMP_FILE, self._stamp)
        _log.info("wrote %s", target.path)
        return target.path
