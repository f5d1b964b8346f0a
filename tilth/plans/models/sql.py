"""DuckDB SQL queries for the closed-form models and for the inputs to the other models."""

from tilth.plans.sql_terms import (
    CONSERVATION,
    CONVENTIONAL,
    COVER_SHARES,
    FUNDS_COVER_CROP,
    REDUCED,
    RESIDUE_CLASS,
    IS_VALID_ROW,
)

COVER_CROP_TRENDS = f"""
SELECT huc8, CAST(count(*) AS INTEGER) AS years_observed,
    regr_slope(share_percent, year) AS slope_points,
    avg(share_percent) + slope_points * (2018 - avg(year)) AS fitted_2018,
    CASE WHEN count(DISTINCT round(share_percent, 9)) > 1 THEN corr(share_percent, year) ** 2 END
        AS r_squared
FROM {COVER_SHARES} GROUP BY huc8 HAVING count(*) >= 3
"""

FUNDED_AND_OBSERVED = f"""
SELECT huc8 AS id_huc8, year, year - applied_year AS lag_years, observed_acres, funded_amount
FROM (
    SELECT huc8, year, sum(area_acres) AS observed_acres FROM watershed_cover_rows
    WHERE winter_cover = 'Cover Crop' AND area_acres > 0 GROUP BY 1, 2
) JOIN (
    SELECT left(huc12_code, 8) AS huc8, applied_year, sum(applied_amount_total) AS funded_amount
    FROM cost_share_records WHERE {FUNDS_COVER_CROP} AND applied_amount_total > 0 GROUP BY 1, 2
) USING (huc8)
WHERE year BETWEEN 2012 AND 2017 AND lag_years BETWEEN 0 AND 3
"""

COST_SHARE_REGRESSION = f"""
SELECT lag_years, count(funded_amount) AS pairs,
    CASE WHEN count(DISTINCT funded_amount) > 1 THEN regr_slope(observed_acres, funded_amount) END
        AS slope,
    avg(observed_acres) - slope * avg(funded_amount) AS intercept,
    CASE WHEN count(DISTINCT funded_amount) > 1 AND count(DISTINCT observed_acres) > 1
        THEN corr(observed_acres, funded_amount) END AS correlation
FROM (SELECT unnest([0, 1, 2, 3]) AS lag_years)
LEFT JOIN ({FUNDED_AND_OBSERVED}) USING (lag_years) GROUP BY lag_years
"""

TILLAGE_PROFILES = f"""
SELECT huc8,
    sum(if(label = {CONVENTIONAL}, acres, 0)) / sum(acres) * 100 AS conventional_percent,
    sum(if(label = {REDUCED}, acres, 0)) / sum(acres) * 100 AS reduced_percent,
    sum(if(label = {CONSERVATION}, acres, 0)) / sum(acres) * 100 AS conservation_percent
FROM (
    SELECT huc8, area_acres AS acres, {RESIDUE_CLASS} AS label FROM watershed_tillage_rows
    WHERE {IS_VALID_ROW} AND label IS NOT NULL
) GROUP BY huc8
"""
