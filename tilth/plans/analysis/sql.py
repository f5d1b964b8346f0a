"""DuckDB reference queries for the analyses that have exact results."""

from tilth.plans.sql_terms import (
    BOTH_PRACTICES,
    CONSERVATION,
    CONVENTIONAL,
    COVER_SHARES,
    CURRENT_RECORDS,
    FUNDS_COVER_CROP,
    REDUCED,
    REPORT_CROP,
    RESIDUE_CLASS,
    IS_VALID_ROW,
    number,
    strict_mean,
    strict_sum,
)

_CLASSIFIED_ROWS = f"""(
    SELECT huc8, year, area_acres,
        list_position([{CONVENTIONAL}, {REDUCED}, {CONSERVATION}], {RESIDUE_CLASS}) AS level
    FROM watershed_tillage_rows WHERE {IS_VALID_ROW} AND level IS NOT NULL
)"""

COVER_CROP_YEARLY_CHANGE = f"""
SELECT this.huc8, this.year, any_value(this.share_percent) AS share_percent,
    max(this.share_percent - recent.share_percent) FILTER (WHERE recent.year = this.year - 1)
        AS change_points,
    avg(recent.share_percent) AS three_year_mean, CAST(count(*) AS INTEGER) AS years_in_mean
FROM {COVER_SHARES} AS this
JOIN {COVER_SHARES} AS recent
    ON recent.huc8 = this.huc8 AND recent.year BETWEEN this.year - 2 AND this.year
GROUP BY 1, 2
"""

TOP_ADOPTING_WATERSHEDS = f"""
SELECT left(huc8, 2) AS region_code, year,
    CAST(row_number() OVER (region ORDER BY round(share_percent, 9) DESC, huc8) AS INTEGER)
        AS rank_no,
    huc8, share_percent, sum(covered) OVER region / sum(mapped) OVER region * 100 AS region_percent
FROM {COVER_SHARES} WINDOW region AS (PARTITION BY left(huc8, 2), year) QUALIFY rank_no <= 10
"""

COVER_SHARE_OUTLIERS = f"""
SELECT huc8, year, share_percent, median_percent, spread,
    (share_percent - median_percent) / spread AS score
FROM {COVER_SHARES} JOIN (
    SELECT huc8, median(share_percent) AS median_percent, mad(share_percent) AS spread
    FROM {COVER_SHARES} GROUP BY huc8 HAVING count(*) >= 5 AND spread >= 0.000001
) USING (huc8)
WHERE abs(score) > 5
"""

PRACTICE_ADOPTION_BY_CROP = f"""
SELECT year, crop,
    sum(if(adopted, area_acres, 0)) FILTER (WHERE is_cover)
        / sum(area_acres) FILTER (WHERE is_cover) * 100 AS cover_crop_percent,
    sum(if(adopted, area_acres, 0)) FILTER (WHERE NOT is_cover)
        / sum(area_acres) FILTER (WHERE NOT is_cover) * 100 AS conservation_percent
FROM (
    SELECT year, {REPORT_CROP} AS crop, area_acres, true AS is_cover,
        winter_cover = 'Cover Crop' AS adopted
    FROM watershed_cover_rows
    UNION ALL
    SELECT year, {REPORT_CROP}, area_acres, false, {RESIDUE_CLASS} = {CONSERVATION}
    FROM watershed_tillage_rows
)
WHERE year BETWEEN 2005 AND 2018 AND crop IS NOT NULL AND area_acres > 0
GROUP BY CUBE (year, crop) HAVING count(*) > 0
"""

DOMINANT_TILLAGE_TRANSITIONS = f"""
WITH leaders AS (
    SELECT huc8, year, ['conventional', 'reduced', 'conservation'][level] AS leader
    FROM {_CLASSIFIED_ROWS} GROUP BY huc8, year, level
    QUALIFY 1 = rank() OVER (PARTITION BY huc8, year ORDER BY round(sum(area_acres), 6) DESC, level)
)
SELECT later.year, earlier.leader AS from_class, later.leader AS to_class, count(*) AS watersheds,
    count(*) / sum(count(*)) OVER (PARTITION BY later.year, earlier.leader) * 100 AS percent_of_from
FROM leaders AS later
JOIN leaders AS earlier ON earlier.huc8 = later.huc8 AND earlier.year = later.year - 1
GROUP BY 1, 2, 3
"""

CONSERVATION_STREAKS = f"""
WITH years AS (
    SELECT huc8, year,
        round(sum(if(level = 3, area_acres, 0)), 6) > round(sum(if(level < 3, area_acres, 0)), 6)
            AS qualifies
    FROM {_CLASSIFIED_ROWS} GROUP BY 1, 2
), longest AS (
    SELECT huc8, count(*) AS length, min(year) AS first_year, max(year) AS last_year
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY huc8 ORDER BY year) AS run
        FROM years WHERE qualifies
    ) GROUP BY huc8, run
    QUALIFY 1 = rank() OVER (PARTITION BY huc8 ORDER BY length DESC, last_year DESC)
)
SELECT huc8, CAST(count(*) AS INTEGER) AS years_observed,
    CAST(count(*) FILTER (WHERE qualifies) AS INTEGER) AS years_qualified,
    CAST(coalesce(length, 0) AS INTEGER) AS streak_years, first_year, last_year
FROM years LEFT JOIN longest USING (huc8) GROUP BY huc8, length, first_year, last_year
"""

HIGH_RESIDUE_MODEL_GRID = f"""
WITH observed AS (
    SELECT huc8, year, year AS seen,
        sum(if(contains(tillage_method, '50'), area_acres, 0)) / sum(area_acres) * 100 AS share
    FROM watershed_tillage_rows WHERE {IS_VALID_ROW} AND crop IN ('Corn', 'Bean') GROUP BY 1, 2
), grid AS (
    SELECT huc8, year, share,
        max(seen) OVER up_to AS year_before, arg_max(share, seen) OVER up_to AS share_before,
        min(seen) OVER from_on AS year_after, arg_min(share, seen) OVER from_on AS share_after
    FROM (SELECT DISTINCT huc8, CAST(unnest(range(2005, 2019)) AS INTEGER) AS year FROM observed)
    LEFT JOIN observed USING (huc8, year)
    WINDOW up_to AS (PARTITION BY huc8 ORDER BY year),
        from_on AS (PARTITION BY huc8 ORDER BY year DESC)
)
SELECT huc8, year,
    CASE WHEN year_before < year_after
        THEN (share_before * (year_after - year) + share_after * (year - year_before))
            / (year_after - year_before)
        ELSE coalesce(share_before, share_after) END AS share_percent,
    CASE WHEN share IS NOT NULL THEN 'observed' WHEN year_before < year_after THEN 'interpolated'
        ELSE 'extended' END AS origin
FROM grid
"""

COST_SHARE_BY_PRACTICE = f"""
SELECT *, sum(amount) OVER (PARTITION BY id_huc8, practice_name ORDER BY year) AS amount_to_date
FROM (
    SELECT left(huc12_code, 8) AS id_huc8, practice_name, applied_year AS year,
        count(*) AS records, count(DISTINCT huc12_code) AS subwatersheds,
        coalesce(sum(applied_amount_total), 0) AS amount
    FROM {CURRENT_RECORDS}
    WHERE regexp_full_match(huc12_code, '[0-9]{{12}}') AND applied_year IS NOT NULL
    GROUP BY 1, 2, 3
)
"""

COST_SHARE_BEFORE_AFTER = f"""
WITH shares AS (
    SELECT * FROM {COVER_SHARES} LEFT JOIN (
        SELECT left(huc12_code, 8) AS huc8, min(applied_year) AS start
        FROM cost_share_records WHERE {FUNDS_COVER_CROP} GROUP BY 1
    ) USING (huc8)
)
SELECT year - start AS years_since, count(*) AS watersheds, avg(share_percent) AS mean_share,
    avg(share_percent - unfunded_mean) AS mean_lead
FROM shares LEFT JOIN (
    SELECT year, avg(share_percent) AS unfunded_mean FROM shares WHERE start IS NULL GROUP BY year
) USING (year)
WHERE start IS NOT NULL GROUP BY 1
"""

_PRACTICE_CLASS = f"""CASE
    WHEN practice = 'cover' THEN if(class_label = 'Cover Crop', 'cover_crop', NULL)
    WHEN class_label = {CONVENTIONAL} THEN 'conventional'
    WHEN class_label = {REDUCED} THEN 'reduced'
    WHEN class_label = {CONSERVATION} OR contains(class_label, '50%') THEN 'conservation' END"""

WATERSHED_STATE_BENCHMARK = f"""
WITH classes(practice, practice_class) AS (
    VALUES ('cover', 'cover_crop'), ('tillage', 'conventional'), ('tillage', 'reduced'),
        ('tillage', 'conservation')
), published(practice, year, class_label, share) AS (
    SELECT 'cover', * FROM state_cover_published
    UNION ALL
    SELECT 'tillage', * FROM state_tillage_published
), state AS (
    SELECT year, {_PRACTICE_CLASS} AS practice_class, {strict_sum("mean")} AS state_percent
    FROM (
        SELECT practice, year, class_label, {strict_mean(number("share"))} AS mean
        FROM published GROUP BY 1, 2, 3
    ) GROUP BY 1, 2
), watersheds AS (
    SELECT huc8, year, practice_class,
        sum(if({_PRACTICE_CLASS} = practice_class, area_acres, 0)) / sum(area_acres) * 100
            AS watershed_percent
    FROM {BOTH_PRACTICES} JOIN classes USING (practice) WHERE {IS_VALID_ROW} GROUP BY 1, 2, 3
)
SELECT *, watershed_percent - state_percent AS lead_points
FROM watersheds LEFT JOIN state USING (year, practice_class)
"""
