"""DuckDB reference queries that define the expected output of each report job."""

from tilth.plans.sql_terms import (
    CONSERVATION,
    CONVENTIONAL,
    CROPLAND,
    DELIVERED_COVER,
    DELIVERED_TILLAGE,
    DISTRICT_ACRES,
    FUNDS_COVER_CROP,
    REDUCED,
    REPORT_CROP,
    REPORTED_PERCENT,
    RESIDUE_CLASS,
    IS_VALID_HUC8,
    number,
    percent,
    rounded,
    same,
    strict_mean,
    strict_sum,
)


def _cover_crop_report(source: str) -> str:
    return f"""
SELECT huc8 AS id_huc8, year, {REPORT_CROP} AS crop,
    {strict_sum("area_acres")} AS cover_crop_acres,
    {strict_mean(CROPLAND)} AS row_crop_acres,
    {rounded(percent("cover_crop_acres", "row_crop_acres"))} AS cover_crop_percent
FROM {source} WHERE winter_cover = 'Cover Crop' GROUP BY 1, 2, 3
"""


def _tillage_cells(source: str) -> str:
    return f"""
SELECT huc8, year, tillage_method, {REPORT_CROP} AS crop,
    {strict_sum("area_acres")} AS acres,
    {strict_mean(CROPLAND)} AS cropland_acres,
    {strict_sum(REPORTED_PERCENT)} AS reported_percent
FROM {source} GROUP BY 1, 2, 3, 4
"""


def _tillage(source: str) -> str:
    return f"""
SELECT huc8 AS id_huc8, year, {RESIDUE_CLASS} AS tillage_method, crop,
    {strict_sum("acres")} AS tillage_acres,
    {strict_mean("cropland_acres")} AS row_crop_acres,
    {strict_sum("reported_percent")} AS tillage_percent,
    {rounded(percent("tillage_acres", "row_crop_acres"))} AS tillage_percent_estimated
FROM ({_tillage_cells(source)}) GROUP BY 1, 2, 3, 4
"""


def _state_rollup(
    source: str, class_column: str, percent_column: str, prefix: str
) -> str:
    return f"""
SELECT 'IA' AS state, year, {class_column},
    {strict_sum("area")} * 1e6 AS {prefix}_acres,
    {strict_sum("cropland * reported / 100")} * 1e6 AS {prefix}_acres_estimated,
    {strict_sum("cropland")} * 1e6 AS row_crop_acres,
    {rounded(percent(f"{prefix}_acres", "row_crop_acres"))} AS {prefix}_percent,
    {rounded(percent(f"{prefix}_acres_estimated", "row_crop_acres"))} AS {prefix}_percent_estimated
FROM (
    SELECT year, {class_column}, crd_name,
        {strict_sum(number("area_acres"))} AS area,
        {strict_mean(number("lod_map_acres"))} AS cropland,
        {strict_sum(number(percent_column))} AS reported
    FROM {source} GROUP BY 1, 2, 3
) GROUP BY year, {class_column}
"""


def _acres_of(label: str) -> str:
    return strict_sum("acres", f"label IS NOT DISTINCT FROM {label}")


def wide_report(cover: str, tillage: str) -> str:
    """Build the wide watershed report query from the given cover and tillage relations."""
    return f"""
SELECT huc8 AS id_huc8, year, {REPORT_CROP} AS crop,
    {_acres_of("'Cover Crop'")} AS acres_cover_crop,
    {_acres_of(CONSERVATION)} AS acres_conservation_tillage,
    {_acres_of(CONVENTIONAL)} AS acres_conventional_tillage,
    {_acres_of("NULL")} AS acres_na,
    {_acres_of(REDUCED)} AS acres_reduced_tillage
FROM (
    SELECT huc8, year, crop, winter_cover AS label, area_acres AS acres
    FROM {cover} WHERE winter_cover = 'Cover Crop'
    UNION ALL
    SELECT huc8, year, crop, {RESIDUE_CLASS}, area_acres FROM {tillage}
) GROUP BY 1, 2, 3
"""


COVER_CROP_FROM_FILES = _cover_crop_report(DELIVERED_COVER)
TILLAGE_FROM_FILES = _tillage(DELIVERED_TILLAGE)
WATERSHED_COVER_CROP = _cover_crop_report("watershed_cover_rows")
TILLAGE_CELLS = _tillage_cells("watershed_tillage_rows")
WATERSHED_TILLAGE = _tillage("watershed_tillage_rows")

WATERSHED_TILLAGE_ORIGINAL = f"""
SELECT huc8, crop, tillage_method, year, acres AS area_acres,
    reported_percent AS pct_of_row_crop_acres
FROM ({TILLAGE_CELLS})
"""

SORTED_TILLAGE_REPORT = f"""
SELECT row_number() OVER (
        ORDER BY id_huc8 NULLS LAST, year NULLS LAST,
            list_position([{CONVENTIONAL}, {REDUCED}, {CONSERVATION}], tillage_method) NULLS LAST,
            crop NULLS LAST
    ) AS row_no,
    id_huc8, year, tillage_method, crop, tillage_acres
FROM ({WATERSHED_TILLAGE})
"""

HIGH_RESIDUE_SHARE = f"""
SELECT huc8, tillage_method, year,
    {strict_sum("acres")} AS area_acres,
    {strict_mean("cropland_acres")} AS lod_map_acres,
    {strict_sum("reported_percent")} AS pct_of_row_crop_acres,
    {percent("area_acres", "lod_map_acres")} AS pct_of_row_crop_acres_estimated
FROM ({TILLAGE_CELLS})
WHERE crop IN ('Corn', 'Bean') AND contains(tillage_method, '50') GROUP BY 1, 2, 3
"""

WATERSHED_PRACTICES_WIDE = wide_report("watershed_cover_rows", "watershed_tillage_rows")

OBSERVED_ACRES = f"""
SELECT huc8 AS id_huc8, year, {strict_sum("area_acres")} AS observed_acres
FROM watershed_cover_rows WHERE winter_cover = 'Cover Crop' GROUP BY 1, 2
"""

FUNDED_AMOUNTS = f"""
SELECT left(huc12_code, 8) AS id_huc8, applied_year AS year,
    {strict_sum("applied_amount_total")} AS amount
FROM cost_share_records WHERE {FUNDS_COVER_CROP} GROUP BY 1, 2
"""

COST_SHARE_COMPARISON = f"""
SELECT observed.id_huc8, observed.year, observed_acres AS cover_crop_huc8_observed,
    amount AS cover_crop_huc8_cost_share
FROM ({OBSERVED_ACRES}) AS observed
LEFT JOIN ({FUNDED_AMOUNTS}) AS funded ON {same("observed", "funded", "id_huc8", "year")}
WHERE observed.year BETWEEN 2012 AND 2017
"""

COMBINED_REPORTS_FROM_FILES = f"""
SELECT wide.*, observed_acres AS cover_crop_huc8_observed, amount AS cover_crop_huc8_cost_share
FROM ({wide_report(DELIVERED_COVER, DELIVERED_TILLAGE)}) AS wide
LEFT JOIN (
    SELECT observed.*, amount
    FROM (
        SELECT huc8 AS id_huc8, year, {strict_sum("area_acres")} AS observed_acres
        FROM {DELIVERED_COVER}
        WHERE winter_cover = 'Cover Crop' AND year BETWEEN 2012 AND 2017 GROUP BY 1, 2
    ) AS observed
    LEFT JOIN ({FUNDED_AMOUNTS}) AS funded ON {same("observed", "funded", "id_huc8", "year")}
) AS compared ON {same("wide", "compared", "id_huc8", "year")}
"""

COST_SHARE_SCATTER = f"""
SELECT if(round(observed, 6) < 1, 0, 2 ** floor(log2(round(observed, 6)))) AS observed_from,
    if(round(funded, 6) < 1, 0, 2 ** floor(log2(round(funded, 6)))) AS funded_from,
    count(*) AS watershed_years, avg(observed) AS mean_observed, avg(funded) AS mean_funded
FROM ({COST_SHARE_COMPARISON}) AS points(id_huc8, year, observed, funded) GROUP BY 1, 2
"""

BASIN_ROLLUP = f"""
SELECT level, left(huc8, level) AS unit_code, year,
    count(*) FILTER (WHERE complete) AS watersheds,
    count(*) FILTER (WHERE NOT complete) AS incomplete_watersheds,
    sum(acres) FILTER (WHERE complete) AS cover_crop_acres,
    sum(cropland) FILTER (WHERE complete) AS row_crop_acres,
    {rounded(percent("cover_crop_acres", "row_crop_acres"))} AS cover_crop_percent
FROM (
    SELECT huc8, year, sum(area_acres) AS acres, avg({CROPLAND}) AS cropland,
        bool_and(area_acres + {CROPLAND} IS NOT NULL) AS complete, unnest([2, 4, 6]) AS level
    FROM watershed_cover_rows
    WHERE {IS_VALID_HUC8} AND year IS NOT NULL AND winter_cover = 'Cover Crop' GROUP BY 1, 2
) GROUP BY 1, 2, 3
"""

DISTRICT_PRACTICES_WIDE = f"""
SELECT crd_name, year,
    {_acres_of("'Cover Crop'")} AS acres_cover_crop,
    {_acres_of(CONVENTIONAL)} AS acres_conventional_tillage,
    {_acres_of(REDUCED)} AS acres_reduced_tillage,
    {_acres_of(CONSERVATION)} AS acres_conservation_tillage,
    {_acres_of("NULL")} AS acres_na
FROM (
    SELECT crd_name, year, winter_cover AS label, {DISTRICT_ACRES} AS acres
    FROM district_cover_rows WHERE winter_cover = 'Cover Crop'
    UNION ALL
    SELECT crd_name, year, {RESIDUE_CLASS}, {DISTRICT_ACRES} FROM district_tillage_rows
) GROUP BY 1, 2
"""

STATE_COVER_CROP_ROLLUP = _state_rollup(
    "district_cover_rows WHERE winter_cover = 'Cover Crop'",
    "winter_cover",
    "pct_of_crop_acres",
    "cover_crop",
)

STATE_TILLAGE_ROLLUP = _state_rollup(
    "district_tillage_rows", "tillage_method", "pct_of_row_crop_acres", "tillage"
)

STATE_COVER_CROP_SUMMARY = f"""
SELECT year, winter_cover, {number("cover_crop_percent")} AS cover_crop_percent,
    24140000 * {number("cover_crop_percent")} / 100 AS acres_cover_crop
FROM state_cover_published WHERE winter_cover = 'Cover Crop'
"""

STATE_TILLAGE_SUMMARY = f"""
SELECT year, {RESIDUE_CLASS} AS tillage_method,
    {strict_sum("24140000 * share / 100")} AS acres_tillage,
    {strict_sum("share")} AS tillage_percent
FROM (SELECT *, {number("tillage_percent")} AS share FROM state_tillage_published) GROUP BY 1, 2
"""

STATE_PRACTICES_WIDE = f"""
SELECT coalesce(cover.year, tillage.year) AS year, acres_cover_crop, tillage.* EXCLUDE (year)
FROM ({STATE_COVER_CROP_SUMMARY}) AS cover
FULL JOIN (
    SELECT year,
        {_acres_of(CONVENTIONAL)} AS acres_conventional_tillage,
        {_acres_of(REDUCED)} AS acres_reduced_tillage,
        {_acres_of(CONSERVATION)} AS acres_conservation_tillage
    FROM ({STATE_TILLAGE_SUMMARY}) AS summary(year, label, acres) GROUP BY year
) AS tillage ON {same("cover", "tillage", "year")}
"""

STATE_REPORTS_FROM_FILES = f"""
SELECT * FROM (
    SELECT 'state_cover_crop_rollup', * EXCLUDE (state) FROM ({STATE_COVER_CROP_ROLLUP})
    UNION ALL
    SELECT 'state_tillage_rollup', * EXCLUDE (state) FROM ({STATE_TILLAGE_ROLLUP})
    UNION ALL
    SELECT 'state_cover_crop_summary', year, winter_cover, acres_cover_crop, NULL, NULL,
        cover_crop_percent, NULL
    FROM ({STATE_COVER_CROP_SUMMARY})
    UNION ALL
    SELECT 'state_tillage_summary', year, tillage_method, acres_tillage, NULL, NULL,
        tillage_percent, NULL
    FROM ({STATE_TILLAGE_SUMMARY})
) AS figures(report, year, class_label, class_acres, class_acres_estimated, row_crop_acres,
    class_percent, class_percent_estimated)
"""

RECONCILE_STATE_PERCENT = f"""
WITH computed(kind, year, label, computed_percent) AS (
    SELECT 'cover', year, winter_cover, cover_crop_percent FROM ({STATE_COVER_CROP_ROLLUP})
    UNION ALL
    SELECT 'tillage', year, tillage_method, tillage_percent FROM ({STATE_TILLAGE_ROLLUP})
), published(kind, year, label, published_percent) AS (
    SELECT 'cover', year, winter_cover, cover_crop_percent FROM ({STATE_COVER_CROP_SUMMARY})
    UNION ALL
    SELECT 'tillage', year, tillage_method, {number("tillage_percent")} FROM state_tillage_published
)
SELECT coalesce(computed.year, published.year) AS year,
    coalesce(computed.label, published.label) AS class_label,
    computed_percent, published_percent,
    {rounded("computed_percent - published_percent")} AS difference,
    CASE WHEN difference IS NULL THEN 'missing' WHEN abs(difference) <= 0.5 THEN 'match'
        ELSE 'mismatch' END AS status
FROM computed FULL JOIN published ON {same("computed", "published", "kind", "year", "label")}
"""

RUN_ALL_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, sum({acres}) AS total_acres FROM ({query})"
    for name, acres, query in (
        ("watershed_cover_crop", "cover_crop_acres", WATERSHED_COVER_CROP),
        ("watershed_tillage_original", "area_acres", WATERSHED_TILLAGE_ORIGINAL),
        ("watershed_tillage", "tillage_acres", WATERSHED_TILLAGE),
        (
            "watershed_practices_wide",
            "acres_conservation_tillage",
            WATERSHED_PRACTICES_WIDE,
        ),
        ("state_cover_crop_rollup", "cover_crop_acres", STATE_COVER_CROP_ROLLUP),
        ("state_tillage_rollup", "tillage_acres", STATE_TILLAGE_ROLLUP),
        ("state_practices_wide", "acres_conservation_tillage", STATE_PRACTICES_WIDE),
    )
)
