"""DuckDB SQL equivalents of the ingestion jobs."""

from tilth.plans.sql_terms import (
    CROPLAND,
    DISTRICT_ACRES,
    EXPORT_LINES,
    EXPORT_RECORDS,
    EXPORT_ROWS,
    IS_PARSABLE_AREA,
    IS_PARSABLE_YEAR,
    REPORT_CROP,
    REPORTED_PERCENT,
    RESIDUE_CLASS,
    IS_VALID_HUC8,
    csv_text,
    number,
    strict_sum,
)

EXPORT_FILE_INVENTORY = f"""
WITH exports AS (
    SELECT file_path, contains(file_path, 'CoverCrop_Full') AS is_cover,
        [replace(name, ' ', '_') FOR name IN coalesce(lines[1], [])] AS names,
        ['Huc8', 'Huc8_Name', 'Crop', if(is_cover, 'Winter_Cover', 'Tillage_Method'), 'Year',
            'Area_Acres', 'LOD_Map_Acres', 'Pct_of_Row_Crop_Acres'] AS expected,
        greatest(len(lines) - 1, 0) AS record_count
    FROM {EXPORT_LINES}
), described AS (
    SELECT file_path, if(is_cover, 'cover', 'tillage') AS practice,
        coalesce(array_to_string(names, ','), '') AS header,
        coalesce(array_to_string([name FOR name IN expected IF name NOT IN names], ','), '')
            AS missing_columns,
        record_count
    FROM exports
)
SELECT file_path, practice, header, missing_columns, record_count
FROM export_files LEFT JOIN described USING (file_path)
"""

STACK_EXPORT_FILES = f"SELECT * EXCLUDE (modified_at) FROM {EXPORT_ROWS}"

QUARANTINE_EXPORT_RECORDS = f"""
SELECT file_path, record_no,
    CASE WHEN fields = header THEN 'repeated_header'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields'
        WHEN NOT {IS_PARSABLE_YEAR} THEN 'bad_year'
        WHEN NOT {IS_PARSABLE_AREA} THEN 'bad_area' END AS reason,
    CAST(len(fields) AS INTEGER) AS field_count
FROM {EXPORT_RECORDS} WHERE reason IS NOT NULL
"""

CLEAN_NUMERIC_COLUMNS = f"""
SELECT 'watershed_cover_rows' AS source_table, huc8 AS place, year, crop,
    winter_cover AS class_label, area_acres AS acres, {CROPLAND} AS cropland_acres,
    {REPORTED_PERCENT} AS reported_percent
FROM watershed_cover_rows
UNION ALL
SELECT 'watershed_tillage_rows', huc8, year, crop, tillage_method, area_acres, {CROPLAND},
    {REPORTED_PERCENT}
FROM watershed_tillage_rows
UNION ALL
SELECT 'district_cover_rows', crd_name, year, crop, winter_cover, {DISTRICT_ACRES}, {CROPLAND},
    {number("pct_of_crop_acres")}
FROM district_cover_rows
UNION ALL
SELECT 'district_tillage_rows', crd_name, year, NULL, tillage_method, {DISTRICT_ACRES}, {CROPLAND},
    {REPORTED_PERCENT}
FROM district_tillage_rows
"""

REPAIR_WATERSHED_CODES = r"""
WITH codes(source_table, width, raw_code) AS (
    SELECT 'watershed_cover_rows', 8, huc8 FROM watershed_cover_rows
    UNION ALL SELECT 'watershed_tillage_rows', 8, huc8 FROM watershed_tillage_rows
    UNION ALL SELECT 'cost_share_records', 12, huc12_code FROM cost_share_records
), judged AS (
    SELECT source_table, width, raw_code, count(*) AS row_count,
        CASE WHEN regexp_full_match(raw_code, '\d+(\.\d+)?([eE][-+]?\d+)?')
            THEN TRY_CAST(raw_code AS DECIMAL(38, 24)) END AS value,
        CASE WHEN regexp_full_match(raw_code, '\d+') AND length(raw_code) = width THEN 'ok'
            WHEN value = floor(value)
                AND length(CAST(floor(value) AS VARCHAR)) IN (width - 1, width) THEN 'repaired'
            ELSE 'invalid' END AS status
    FROM codes WHERE raw_code IS NOT NULL GROUP BY 1, 2, 3
)
SELECT source_table, raw_code,
    CASE WHEN status <> 'invalid' THEN lpad(CAST(floor(value) AS VARCHAR), width, '0') END
        AS repaired_code,
    status, row_count
FROM judged
"""

VALIDATE_TILLAGE_ROWS = f"""
SELECT source_file, huc8, year, crop, tillage_method, area_acres, lod_map_acres,
    pct_of_row_crop_acres,
    concat_ws(',',
        if({IS_VALID_HUC8}, NULL, 'code'),
        if(year BETWEEN 2005 AND 2018, NULL, 'year'),
        if(crop IN ('Corn', 'Bean', 'Small Grain', 'Other'), NULL, 'crop'),
        if({RESIDUE_CLASS} IS NOT NULL, NULL, 'class'),
        if(area_acres >= 0, NULL, 'area'),
        if(ends_with(lod_map_acres, 'M') AND {CROPLAND} > 0, NULL, 'cropland'),
        if({REPORTED_PERCENT} BETWEEN 0 AND 100, NULL, 'percent')) AS reasons
FROM watershed_tillage_rows WHERE reasons <> ''
"""

FILL_MISSING_AREAS = f"""
SELECT huc8, year, {REPORT_CROP} AS crop, tillage_method,
    count(*) - count(area_acres) AS missing_rows,
    coalesce(sum(area_acres), 0) AS known_acres,
    {strict_sum(f"{CROPLAND} * {REPORTED_PERCENT} / 100", "area_acres IS NULL")} AS estimated_acres,
    known_acres + estimated_acres AS filled_acres
FROM watershed_tillage_rows GROUP BY 1, 2, 3, 4 HAVING missing_rows > 0
"""

CSV_ROUND_TRIP = f"""
SELECT record_id, {csv_text("practice_name")} AS practice_name,
    {csv_text("huc12_code")} AS huc12_code, applied_year, applied_amount_total, recorded_at
FROM cost_share_records
"""

WIDEN_COVER_CLASSES = f"""
SELECT huc8, year, crop,
    'acres_' || CASE WHEN contains(winter_cover, ' ')
        THEN translate(regexp_extract(winter_cover, '^[^ ]* [^ ]*'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
        ELSE 'na' END AS column_name,
    count(DISTINCT [winter_cover]) AS label_count,
    CASE WHEN label_count = 1 THEN {strict_sum("area_acres")} END AS acres
FROM watershed_cover_rows GROUP BY 1, 2, 3, 4
"""
