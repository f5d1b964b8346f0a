"""Input table schemas. Types are never inferred, so codes remain strings."""

from collections.abc import Mapping
from dataclasses import dataclass

from tilth import domain


@dataclass(frozen=True)
class Table:
    """A table's name in the data directory and its ordered column types.

    With ``by_position``, the CSV header is ignored and columns are named by position.
    """

    name: str
    columns: Mapping[str, str]
    by_position: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


# These two columns identify an export. Sorting by them puts the latest export last.
EXPORT_METADATA_COLUMNS = ("exported_at", "source_file")
# Hydrologic unit code columns, mapped to the number of digits in a valid code.
CODE_DIGITS = {
    "huc8": domain.WATERSHED_DIGITS,
    "huc12_code": domain.SUBWATERSHED_DIGITS,
}


def _build_watershed_columns(class_column: str) -> dict[str, str]:
    return {
        "huc8": "string",
        "huc8_name": "string",
        "crop": "string",
        class_column: "string",
        "year": "int",
        "area_acres": "double",
        "lod_map_acres": "string",
        "pct_of_row_crop_acres": "string",
        "source_file": "string",
        "exported_at": "timestamp_ntz",
    }


WATERSHED_COVER = Table(
    "watershed_cover_rows", _build_watershed_columns("winter_cover")
)
WATERSHED_TILLAGE = Table(
    "watershed_tillage_rows", _build_watershed_columns("tillage_method")
)
DISTRICT_COVER = Table(
    "district_cover_rows",
    {
        "year": "int",
        "winter_cover": "string",
        "crd_name": "string",
        "crop": "string",
        "area_acres": "string",
        "lod_map_acres": "string",
        "pct_of_crop_acres": "string",
    },
)
DISTRICT_TILLAGE = Table(
    "district_tillage_rows",
    {
        "year": "int",
        "tillage_method": "string",
        "crd_name": "string",
        "area_acres": "string",
        "lod_map_acres": "string",
        "pct_of_row_crop_acres": "string",
    },
)
STATE_COVER = Table(
    "state_cover_published",
    {"year": "int", "winter_cover": "string", "cover_crop_percent": "string"},
    by_position=True,
)
STATE_TILLAGE = Table(
    "state_tillage_published",
    {"year": "int", "tillage_method": "string", "tillage_percent": "string"},
    by_position=True,
)
COST_SHARE = Table(
    "cost_share_records",
    {
        "record_id": "bigint",
        "practice_name": "string",
        "huc12_code": "string",
        "applied_year": "int",
        "applied_amount_total": "double",
        "recorded_at": "timestamp_ntz",
    },
)
EXPORT_FILES = Table(
    "export_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "file_text": "string"},
)
# The two persisted watershed reports, which downstream jobs can use as input.
COVER_REPORT = Table(
    "watershed_cover_crop",
    {
        "id_huc8": "string",
        "year": "int",
        "crop": "string",
        "cover_crop_acres": "double",
    },
)
TILLAGE_REPORT = Table(
    "watershed_tillage",
    {
        "id_huc8": "string",
        "year": "int",
        "tillage_method": "string",
        "crop": "string",
        "tillage_acres": "double",
    },
)

INPUT_TABLES = (
    WATERSHED_COVER,
    WATERSHED_TILLAGE,
    DISTRICT_COVER,
    DISTRICT_TILLAGE,
    STATE_COVER,
    STATE_TILLAGE,
    COST_SHARE,
    EXPORT_FILES,
)
# Tables of concatenated exports, with only a few rows per aggregation group in a report.
STACKED_TABLES = (WATERSHED_COVER, WATERSHED_TILLAGE, DISTRICT_COVER, DISTRICT_TILLAGE)
