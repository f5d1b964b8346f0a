"""DuckDB reference queries for the expected result of each view."""

from tilth.plans.reports import sql as reports
from tilth.plans.sql_terms import (
    BOTH_PRACTICES,
    CONSERVATION,
    CONVENTIONAL,
    CROPLAND,
    DISTRICT_ACRES,
    EXPORT_ROWS,
    FUNDS_COVER_CROP,
    REDUCED,
    REPORT_CROP,
    REPORTED_PERCENT,
    RESIDUE_CLASS,
    csv_text,
    number,
    percent,
    rounded,
    same,
    strict_mean,
    strict_sum,
)


def _crosswalk(table: str, column: str, mapped_value: str) -> str:
    return f"SELECT {column}, count(*) AS row_count, {mapped_value} FROM {table} GROUP BY {column}"


def _first_two_words(label: str) -> str:
    return f"nullif(regexp_extract({label}, '^[^ ]* [^ ]*'), '')"


CHOSEN_EXPORTS = """
SELECT file_path, strlen(file_text) AS file_bytes FROM export_files
WHERE regexp_matches(file_path, 'CoverCrop_Full|Tillage_Full') AND NOT contains(file_path, '/')
    AND file_text <> ''
"""

DELIVERED_TILLAGE = f"""
SELECT * EXCLUDE (modified_at, winter_cover) FROM {EXPORT_ROWS}
WHERE contains(file_path, 'Tillage_Full')
"""

DISTRICT_ROWS_AS_CSV = f"""
SELECT year, {csv_text("tillage_method")} AS tillage_method, {csv_text("crd_name")} AS crd_name,
    {DISTRICT_ACRES} AS acres, {CROPLAND} AS cropland_acres, {REPORTED_PERCENT} AS reported_percent
FROM district_tillage_rows
"""

PUBLISHED_MODEL_INPUT = reports.HIGH_RESIDUE_SHARE

COVER_CROP_ROWS = "SELECT * FROM watershed_cover_rows WHERE winter_cover = 'Cover Crop'"

CORN_AND_BEAN_ROWS = (
    "SELECT * FROM watershed_tillage_rows WHERE crop IN ('Corn', 'Bean')"
)

COVER_CROP_COST_SHARE = f"SELECT * FROM cost_share_records WHERE {FUNDS_COVER_CROP}"

COMPARED_COST_SHARE = (
    "SELECT * FROM cost_share_records WHERE applied_year BETWEEN 2012 AND 2017"
)

COST_SHARE_KEYS = """
SELECT record_id, practice_name AS practice, left(huc12_code, 8) AS id_huc8, applied_year AS year,
    applied_amount_total AS amount
FROM cost_share_records
"""

RECORD_NUMBERS = """
SELECT CAST(record_id AS VARCHAR) AS record_id, count(*) AS row_count
FROM cost_share_records GROUP BY 1
"""

TILLAGE_PROVENANCE = (
    "SELECT huc8, year, exported_at, source_file FROM watershed_tillage_rows"
)

TILLAGE_AS_EXPORTED = (
    "SELECT * EXCLUDE (source_file, exported_at) FROM watershed_tillage_rows"
)

DISTRICTS_WITH_STATE = "SELECT *, 'IA' AS state FROM district_cover_rows"

ALL_DISTRICT_ROWS = """
SELECT * FROM district_cover_rows UNION ALL BY NAME SELECT * FROM district_tillage_rows
"""

ALL_WATERSHED_ROWS = f"SELECT * EXCLUDE (practice) FROM {BOTH_PRACTICES}"

DISTRICTS_IN_PLAIN_WORDS = """
SELECT * FROM district_tillage_rows
    AS renamed(year, class_label, district, area_millions, cropland_millions, "percent")
"""

CROP_GROUPS = _crosswalk(
    "watershed_tillage_rows", "crop", f"{REPORT_CROP} AS report_crop"
)

MERGED_LABELS = _crosswalk(
    "watershed_tillage_rows",
    "tillage_method",
    f"if(contains(tillage_method, '50%'), {CONSERVATION}, tillage_method) AS merged_label",
)

LABEL_CLASSES = _crosswalk(
    "watershed_tillage_rows", "tillage_method", f"{RESIDUE_CLASS} AS residue_class"
)

PRACTICE_KINDS = _crosswalk(
    "cost_share_records", "practice_name", f"{FUNDS_COVER_CROP} AS is_cover_crop"
)

SHORT_LABELS = _crosswalk(
    "watershed_tillage_rows",
    "tillage_method",
    f"{_first_two_words('tillage_method')} AS short_label",
)

COVER_HEADINGS = _crosswalk(
    "watershed_cover_rows",
    "winter_cover",
    f"'Acres ' || coalesce({_first_two_words('winter_cover')}, 'NA') AS heading",
)

WATERSHED_FILE_NAME_CROSSWALK = _crosswalk(
    "watershed_cover_rows", "huc8_name", "replace(huc8_name, ' ', '_') AS file_name"
)

SUBWATERSHED_CROSSWALK = _crosswalk(
    "cost_share_records", "huc12_code", "left(huc12_code, 8) AS id_huc8"
)

MEASURED_COVER_ROWS = f"""
SELECT huc8, year, {REPORT_CROP} AS crop, winter_cover, area_acres AS acres,
    {CROPLAND} AS cropland_acres, {REPORTED_PERCENT} AS reported_percent
FROM watershed_cover_rows
"""

RECOMPUTED_PERCENTS = f"""
SELECT *, {percent("acres", "cropland_acres")} AS recomputed_percent FROM ({MEASURED_COVER_ROWS})
"""

ROUNDED_PERCENTS = f"""
SELECT *, {rounded("recomputed_percent")} AS rounded_percent FROM ({RECOMPUTED_PERCENTS})
"""

DISTRICT_ROWS_IN_ACRES = f"""
SELECT crd_name, year, crop, winter_cover, {DISTRICT_ACRES} AS acres, {CROPLAND} AS cropland_acres,
    {number("pct_of_crop_acres")} AS reported_percent
FROM district_cover_rows
"""

IMPLIED_DISTRICT_ACRES = f"""
SELECT *, cropland_acres * reported_percent / 100 AS implied_acres FROM ({DISTRICT_ROWS_IN_ACRES})
"""

OBSERVED_COVER_ACRES = reports.OBSERVED_ACRES

FUNDED_COVER_AMOUNTS = reports.FUNDED_AMOUNTS

OBSERVED_FUNDED_OUTER_JOIN = f"""
SELECT coalesce(observed.id_huc8, funded.id_huc8) AS id_huc8,
    coalesce(observed.year, funded.year) AS year, observed_acres, amount
FROM ({OBSERVED_COVER_ACRES}) AS observed
FULL JOIN ({FUNDED_COVER_AMOUNTS}) AS funded ON {same("observed", "funded", "id_huc8", "year")}
"""

MEAN_CROPLAND_ACRES = f"""
SELECT huc8 AS id_huc8, year, {strict_mean(CROPLAND)} AS cropland_acres
FROM watershed_tillage_rows GROUP BY 1, 2
"""

OBSERVED_WITH_CROPLAND = f"""
SELECT observed.*, cropland_acres FROM ({OBSERVED_COVER_ACRES}) AS observed
LEFT JOIN ({MEAN_CROPLAND_ACRES}) AS croplands ON {same("observed", "croplands", "id_huc8", "year")}
"""

SOURCE_CLASS_CELLS = reports.TILLAGE_CELLS

HIGH_RESIDUE_CELLS = f"{SOURCE_CLASS_CELLS} HAVING contains(tillage_method, '50')"

RESIDUE_CLASS_CELLS = f"""
SELECT id_huc8 AS huc8, year, tillage_method, crop, tillage_acres AS acres,
    row_crop_acres AS cropland_acres, tillage_percent AS reported_percent
FROM ({reports.WATERSHED_TILLAGE})
"""

STATE_WINTER_COVER = f"""
SELECT year, winter_cover, {strict_sum("area")} AS acres,
    {strict_sum("cropland * reported / 100")} AS estimated_acres,
    {strict_sum("cropland")} AS cropland_acres
FROM (
    SELECT year, winter_cover, {strict_sum("acres")} AS area,
        {strict_mean("cropland_acres")} AS cropland, {strict_sum("reported_percent")} AS reported
    FROM ({DISTRICT_ROWS_IN_ACRES}) GROUP BY year, winter_cover, crd_name
) GROUP BY 1, 2
"""

TILLAGE_REPORT_ACRES = f"""
SELECT id_huc8, year, tillage_method, crop, tillage_acres FROM ({reports.WATERSHED_TILLAGE})
"""

PIVOTED_TILLAGE_ACRES = f"""
SELECT id_huc8, year, crop,
    max(if(tillage_method = {CONVENTIONAL}, tillage_acres, NULL)) AS acres_conventional_tillage,
    max(if(tillage_method = {REDUCED}, tillage_acres, NULL)) AS acres_reduced_tillage,
    max(if(tillage_method = {CONSERVATION}, tillage_acres, NULL)) AS acres_conservation_tillage,
    max(if(tillage_method IS NULL, tillage_acres, NULL)) AS acres_na
FROM ({TILLAGE_REPORT_ACRES}) GROUP BY 1, 2, 3
"""

COVER_REPORT_PREVIEW = reports.WATERSHED_COVER_CROP

TILLAGE_REPORT_PREVIEW = reports.WATERSHED_TILLAGE
