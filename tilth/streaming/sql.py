"""DuckDB reference queries for each streaming job's output once all input is processed."""

from tilth.plans.reports.sql import OBSERVED_ACRES, WATERSHED_COVER_CROP
from tilth.plans.sql_terms import (
    CONSERVATION,
    CROPLAND,
    CURRENT_RECORDS,
    EXPORT_ROWS,
    FUNDS_COVER_CROP,
    RESIDUE_CLASS,
    IS_VALID_HUC8,
    strict_sum,
)

STREAM_EXPORT_INGEST = f"""
SELECT file_path, huc8, year, count(*) AS record_count, coalesce(sum(area_acres), 0) AS known_acres
FROM {EXPORT_ROWS} GROUP BY 1, 2, 3
"""

STREAM_COVER_CROP = WATERSHED_COVER_CROP

STREAM_LATEST_TILLAGE = f"""
SELECT huc8, year, source_file, exported_at, count(*) AS row_count,
    coalesce(sum(area_acres), 0) AS tillage_acres,
    coalesce(sum(area_acres) FILTER (WHERE {RESIDUE_CLASS} = {CONSERVATION}), 0)
        AS conservation_acres
FROM watershed_tillage_rows WHERE huc8 IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2, 3, 4
QUALIFY 1 = rank() OVER (PARTITION BY huc8, year ORDER BY exported_at DESC, source_file DESC)
"""

STREAM_COST_SHARE_COMPARISON = f"""
SELECT * FROM (
    SELECT left(huc12_code, 8) AS id_huc8, applied_year AS year, count(*) AS records,
        {strict_sum("applied_amount_total")} AS cost_share_amount
    FROM {CURRENT_RECORDS}
    WHERE {FUNDS_COVER_CROP} AND huc12_code IS NOT NULL AND applied_year BETWEEN 2012 AND 2017
    GROUP BY 1, 2
) LEFT JOIN ({OBSERVED_ACRES}) USING (id_huc8, year)
"""

STREAM_EXPORT_QUALITY = f"""
SELECT CAST(exported_at AS DATE) AS export_day, count(*) AS row_count,
    count(DISTINCT source_file) AS files,
    count(*) FILTER (WHERE huc8 IS NULL OR NOT {IS_VALID_HUC8}) AS bad_codes,
    count(*) FILTER (WHERE area_acres IS NULL) AS missing_areas,
    count(*) FILTER (WHERE coalesce({CROPLAND}, 0) <= 0) AS bad_croplands
FROM watershed_tillage_rows GROUP BY 1
"""

STREAM_EXPORT_PAIRS = """
SELECT huc8, cover.source_file AS cover_file, cover.exported_at AS cover_exported_at,
    tillage.source_file AS tillage_file, tillage.exported_at AS tillage_exported_at,
    date_sub('second', cover.exported_at, tillage.exported_at) AS gap_seconds
FROM (SELECT DISTINCT huc8, source_file, exported_at FROM watershed_cover_rows) AS cover
JOIN (SELECT DISTINCT huc8, source_file, exported_at FROM watershed_tillage_rows) AS tillage
    USING (huc8)
WHERE tillage.exported_at
    BETWEEN cover.exported_at - INTERVAL 24 HOURS AND cover.exported_at + INTERVAL 24 HOURS
"""
