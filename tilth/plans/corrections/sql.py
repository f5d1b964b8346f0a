"""DuckDB SQL equivalents of the correction jobs."""

from tilth.plans.intake.sql import REPAIR_WATERSHED_CODES
from tilth.plans.reports.sql import wide_report
from tilth.plans.sql_terms import (
    BOTH_PRACTICES,
    CONSERVATION,
    CONVENTIONAL,
    REDUCED,
    REPORTED_PERCENT,
    number,
)

_CROPS = "['Corn', 'Bean', 'Small Grain', 'Other']"
_CLASSES = f"""['Cover Crop', {CONVENTIONAL}, {REDUCED}, {CONSERVATION},
    'Reduced Tillage (30-50% Residue)', 'No Till (>50% Residue)']"""


def _normalize_label(label: str, known_labels: str) -> str:
    match_key = "lower(regexp_replace({}, '[^A-Za-z0-9]', '', 'g'))".format
    return f"coalesce([usual FOR usual IN {known_labels} IF {match_key('usual')} = {match_key(label)}][1], {label})"


_CORRECTED_ROWS = f"""(
    SELECT given, practice, exported_at, source_file,
        coalesce(repaired_code, given.huc8) AS huc8,
        if(given.year BETWEEN 5 AND 18, given.year + 2000, given.year) AS year,
        {_normalize_label("given.crop", _CROPS)} AS crop,
        {_normalize_label("given.class_label", _CLASSES)} AS class_label,
        {number("lod_map_acres")} * if(lod_map_acres LIKE '%K', 1e3, 1e6) AS cropland,
        CASE WHEN given.area_acres >= 0 THEN given.area_acres
            WHEN cropland > 0 AND {REPORTED_PERCENT} >= 0 THEN cropland * {REPORTED_PERCENT} / 100
        END AS area_acres
    FROM {BOTH_PRACTICES} AS given
    LEFT JOIN ({REPAIR_WATERSHED_CODES})
        ON raw_code = given.huc8 AND source_table = 'watershed_' || practice || '_rows'
)"""

_RANKED_ROWS = f"""(
    SELECT *, class_label AS winter_cover, class_label AS tillage_method,
        huc8 IS NOT NULL AND year IS NOT NULL AND 1 < rank() OVER (
            PARTITION BY practice, huc8, year ORDER BY exported_at DESC, source_file DESC
        ) AS is_superseded
    FROM {_CORRECTED_ROWS}
)"""

CORRECTED_PRACTICES_WIDE = wide_report(
    f"(FROM {_RANKED_ROWS} WHERE practice = 'cover' AND NOT is_superseded)",
    f"(FROM {_RANKED_ROWS} WHERE practice = 'tillage' AND NOT is_superseded)",
)

_CORRECTION_CONDITIONS = {
    name: f"{name} IS DISTINCT FROM given.{name}"
    for name in ("huc8", "year", "crop", "class_label")
} | {
    "missing_area": "given.area_acres IS NULL",
    "negative_area": "given.area_acres < 0",
    "superseded_export": "is_superseded",
}

CORRECTION_COUNTS = f"WITH ranked AS MATERIALIZED {_RANKED_ROWS}" + " UNION ALL ".join(
    f"""
    SELECT practice, '{name}' AS correction, count(*) AS row_count,
        coalesce(sum(area_acres), 0) AS known_acres
    FROM ranked WHERE {condition} GROUP BY practice
    """ for name, condition in _CORRECTION_CONDITIONS.items()
)
