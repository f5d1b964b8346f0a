"""DuckDB reference queries for the audits."""

from tilth.plans.sql_terms import (
    BOTH_PRACTICES,
    CROPLAND,
    FUNDS_COVER_CROP,
    REPORT_CROP,
    REPORTED_PERCENT,
    number,
    percent,
    rounded,
    same,
    strict_sum,
)

DUPLICATE_EXPORTS = f"""
WITH files AS (
    SELECT practice, source_file, min(exported_at) AS first_at, count(*) AS row_count,
        list_sort(list(CAST(json_array(huc8, huc8_name, crop, class_label, year, area_acres + 0,
            lod_map_acres, pct_of_row_crop_acres) AS VARCHAR))) AS content
    FROM {BOTH_PRACTICES} GROUP BY 1, 2
)
SELECT practice, source_file,
    first(source_file) OVER (PARTITION BY practice, content ORDER BY first_at, source_file)
        AS original_file,
    row_count
FROM files QUALIFY source_file <> original_file
"""

LATEST_EXPORT_COVER_CROP = f"""
SELECT huc8 AS id_huc8, year, {REPORT_CROP} AS crop,
    {strict_sum("area_acres", "age = 1")} AS cover_crop_acres,
    {strict_sum(CROPLAND, "age = 1")} / count(*) FILTER (WHERE age = 1) AS row_crop_acres,
    {rounded(percent("cover_crop_acres", "row_crop_acres"))} AS cover_crop_percent,
    coalesce(sum(area_acres) FILTER (WHERE age > 1), 0) AS superseded_acres
FROM (
    SELECT *, dense_rank() OVER (
        PARTITION BY huc8, year ORDER BY exported_at DESC, source_file DESC) AS age
    FROM watershed_cover_rows WHERE huc8 IS NOT NULL AND year IS NOT NULL
) WHERE winter_cover = 'Cover Crop' GROUP BY 1, 2, 3 HAVING min(age) = 1
"""

EXPORT_REVISIONS = f"""
WITH cells AS (
    SELECT huc8, year, exported_at, source_file, crop, tillage_method,
        {strict_sum("area_acres")} AS acres,
        dense_rank() OVER (PARTITION BY huc8, year ORDER BY exported_at, source_file) AS edition
    FROM watershed_tillage_rows WHERE huc8 IS NOT NULL AND year IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5, 6
), exports AS (
    SELECT *, lag(source_file) OVER (PARTITION BY huc8, year ORDER BY edition) AS previous_file
    FROM (SELECT DISTINCT huc8, year, edition, source_file, exported_at FROM cells)
), changes AS (
    SELECT coalesce(later.huc8, earlier.huc8) AS huc8, coalesce(later.year, earlier.year) AS year,
        coalesce(later.edition, earlier.edition) AS edition,
        coalesce(later.crop, earlier.crop) AS crop,
        coalesce(later.tillage_method, earlier.tillage_method) AS tillage_method,
        earlier.acres AS old_acres, later.acres AS new_acres,
        CASE WHEN earlier.edition IS NULL THEN 'added'
            WHEN later.edition IS NULL THEN 'removed'
            WHEN (old_acres IS NULL) <> (new_acres IS NULL)
                OR abs(old_acres - new_acres) > 1e-9 * greatest(abs(old_acres), abs(new_acres))
            THEN 'changed' END AS change_kind
    FROM cells AS later
    FULL JOIN (SELECT * REPLACE (edition + 1 AS edition) FROM cells) AS earlier
        ON {same("later", "earlier", "huc8", "year", "edition", "crop", "tillage_method")}
)
SELECT huc8, year, source_file, exported_at, crop, tillage_method, previous_file, change_kind,
    old_acres, new_acres
FROM changes JOIN exports USING (huc8, year, edition)
WHERE edition > 1 AND change_kind IS NOT NULL
"""

CROPLAND_DENOMINATOR_AUDIT = f"""
SELECT huc8, count(*) AS row_count, count(*) - count(acres) AS missing_rows,
    count(DISTINCT acres) AS distinct_values, min(acres) AS min_acres, max(acres) AS max_acres,
    avg(acres) AS mean_acres,
    first(acres ORDER BY frequency DESC, acres) FILTER (WHERE acres IS NOT NULL) AS usual_acres
FROM (
    SELECT huc8, {CROPLAND} AS acres, count(*) OVER (PARTITION BY huc8, acres) AS frequency
    FROM {BOTH_PRACTICES} WHERE huc8 IS NOT NULL
) GROUP BY huc8 HAVING distinct_values > 1 OR missing_rows > 0 OR min_acres <= 0
"""

REPORTED_PERCENT_AUDIT = f"""
SELECT practice, source_file, count(*) AS row_count, count(gap) AS checked_rows,
    count(*) FILTER (WHERE gap > 0.5) AS mismatched_rows, max(gap) AS largest_gap
FROM (
    SELECT practice, source_file, {CROPLAND} AS cropland,
        CASE WHEN cropland > 0 THEN abs({REPORTED_PERCENT} - area_acres / cropland * 100) END AS gap
    FROM {BOTH_PRACTICES}
) GROUP BY 1, 2
"""

COVER_TILLAGE_AREA_BALANCE = f"""
SELECT huc8, year,
    sum(area_acres) FILTER (WHERE practice = 'cover') AS cover_acres,
    sum(area_acres) FILTER (WHERE practice = 'tillage') AS tillage_acres,
    cover_acres / tillage_acres AS ratio,
    CASE WHEN tillage_acres IS NULL THEN 'cover_only' WHEN cover_acres IS NULL THEN 'tillage_only'
        WHEN ratio BETWEEN 0.9 AND 1.1 THEN 'balanced' ELSE 'unbalanced' END AS status
FROM {BOTH_PRACTICES}
WHERE huc8 IS NOT NULL AND year IS NOT NULL AND area_acres > 0 GROUP BY 1, 2
"""

DISTRICT_FAULT_AUDIT = f"""
SELECT practice, year, class_label, crd_name, count(*) AS row_count,
    count(*) FILTER (WHERE {number("area_acres")} IS NULL) AS missing_areas,
    count(*) FILTER (WHERE {CROPLAND} IS NULL) AS missing_croplands,
    count(*) FILTER (WHERE {REPORTED_PERCENT} IS NULL) AS missing_percents,
    count(*) FILTER (WHERE area_acres LIKE '%K' OR lod_map_acres LIKE '%K') AS rows_in_thousands
FROM (
    SELECT *, 'cover' AS practice, winter_cover AS class_label,
        pct_of_crop_acres AS pct_of_row_crop_acres
    FROM district_cover_rows WHERE winter_cover = 'Cover Crop'
    UNION ALL BY NAME
    SELECT *, 'tillage' AS practice, tillage_method AS class_label FROM district_tillage_rows
) GROUP BY 1, 2, 3, 4
HAVING missing_areas + missing_croplands + missing_percents + rows_in_thousands > 0
"""

LABEL_AUDIT = f"""
WITH labels(practice, column_name, label, area_acres) AS (
    SELECT practice, 'crop', crop, area_acres FROM {BOTH_PRACTICES}
    UNION ALL SELECT 'cover', 'winter_cover', winter_cover, area_acres FROM watershed_cover_rows
    UNION ALL
    SELECT 'tillage', 'tillage_method', tillage_method, area_acres FROM watershed_tillage_rows
)
SELECT practice, column_name, label, count(*) AS row_count,
    coalesce(sum(area_acres), 0) AS known_acres,
    first(label) OVER (
        PARTITION BY practice, column_name, lower(regexp_replace(label, '[^A-Za-z0-9]', '', 'g'))
        ORDER BY count(*) DESC, label) AS usual_label
FROM labels GROUP BY 1, 2, 3
"""

WATERSHED_DIRECTORY = f"""
SELECT huc8,
    first(name ORDER BY frequency DESC, name) FILTER (WHERE name IS NOT NULL) AS huc8_name,
    count(DISTINCT name) AS name_count,
    min(year) FILTER (WHERE year BETWEEN 2005 AND 2018) AS first_year,
    max(year) FILTER (WHERE year BETWEEN 2005 AND 2018) AS last_year,
    count(DISTINCT source_file) FILTER (WHERE practice = 'cover') AS cover_files,
    count(DISTINCT source_file) FILTER (WHERE practice = 'tillage') AS tillage_files,
    max(exported_at) AS last_exported_at
FROM (
    SELECT *, huc8_name AS name, count(*) OVER (PARTITION BY huc8, huc8_name) AS frequency
    FROM {BOTH_PRACTICES} WHERE huc8 IS NOT NULL
) GROUP BY huc8
"""

PANEL_GAPS = f"""
WITH present AS (
    SELECT DISTINCT practice, huc8, year FROM {BOTH_PRACTICES} WHERE huc8 IS NOT NULL
), missing AS (
    SELECT practice, huc8, CAST(unnest(range(2005, 2019)) AS INTEGER) AS year
    FROM (SELECT DISTINCT unnest(['cover', 'tillage']) AS practice, huc8 FROM present)
    EXCEPT SELECT * FROM present
)
SELECT practice, huc8, min(year) AS first_year, max(year) AS last_year,
    CAST(count(*) AS INTEGER) AS missing_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY practice, huc8 ORDER BY year) AS run
    FROM missing
) GROUP BY practice, huc8, run
"""

COST_SHARE_UNMATCHED = f"""
WITH observed AS (
    SELECT DISTINCT huc8 AS id_huc8, year FROM watershed_cover_rows
    WHERE winter_cover = 'Cover Crop'
), funded AS (
    SELECT left(huc12_code, 8) AS id_huc8, applied_year AS year, count(*) AS row_count,
        coalesce(sum(applied_amount_total), 0) AS known_amount
    FROM cost_share_records WHERE {FUNDS_COVER_CROP} GROUP BY 1, 2
)
SELECT * FROM (
    SELECT id_huc8, year,
        CASE WHEN year IS NULL OR year NOT BETWEEN 2012 AND 2017 THEN 'outside_years'
            WHEN NOT EXISTS (FROM observed WHERE {same("observed", "funded", "id_huc8")})
                THEN 'unknown_watershed'
            WHEN NOT EXISTS (FROM observed WHERE {same("observed", "funded", "id_huc8", "year")})
                THEN 'year_not_observed' END AS reason,
        row_count, known_amount
    FROM funded
) WHERE reason IS NOT NULL
"""
