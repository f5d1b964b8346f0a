"""DuckDB reference queries for the expected store contents after each upkeep job."""

from tilth.plans.reports.sql import (
    WATERSHED_PRACTICES_WIDE,
    WATERSHED_TILLAGE,
    wide_report,
)
from tilth.plans.sql_terms import CURRENT_RECORDS, DELIVERED_COVER, DELIVERED_TILLAGE


def _merge_delivered_rows(base_table: str, delivered: str, label_column: str) -> str:
    return f"""(
WITH newest AS (
    SELECT huc8, year, crop, {label_column}, area_acres FROM {delivered}
    WHERE huc8 IS NOT NULL AND year IS NOT NULL
    QUALIFY 1 = rank() OVER (PARTITION BY huc8, year ORDER BY modified_at DESC, file_path DESC)
)
SELECT * FROM newest
UNION ALL
SELECT huc8, year, crop, {label_column}, area_acres FROM {base_table} ANTI JOIN newest USING (huc8, year)
)"""


def _unpivot_report(report: str, value_column: str) -> str:
    return f"FROM (UNPIVOT ({report}) ON COLUMNS('^acres_') INTO NAME column_name VALUE {value_column})"


_MERGED_REPORT = wide_report(
    _merge_delivered_rows("watershed_cover_rows", DELIVERED_COVER, "winter_cover"),
    _merge_delivered_rows(
        "watershed_tillage_rows", DELIVERED_TILLAGE, "tillage_method"
    ),
)

MERGE_NEW_EXPORTS = f"""
WITH delivered AS (
    SELECT huc8, year, file_path AS delivered_file, area_acres FROM {DELIVERED_TILLAGE}
    WHERE huc8 IS NOT NULL AND year IS NOT NULL
    QUALIFY 1 = rank() OVER (PARTITION BY huc8, year ORDER BY modified_at DESC, file_path DESC)
)
SELECT huc8, year, delivered_file, count(*) AS row_count,
    coalesce(sum(area_acres), 0) AS known_acres
FROM (
    SELECT * FROM delivered
    UNION ALL
    SELECT huc8, year, NULL, area_acres
    FROM watershed_tillage_rows ANTI JOIN delivered USING (huc8, year)
) GROUP BY 1, 2, 3
"""

PUBLISH_DELIVERY_CHANGES = f"""
SELECT id_huc8, year, crop, column_name,
    CASE WHEN old_acres IS NULL THEN 'filled' WHEN new_acres IS NULL THEN 'blanked'
        ELSE 'revised' END AS change_kind,
    old_acres, new_acres
FROM (
    SELECT id_huc8, year, crop, column_name, max(was) AS old_acres, max(now) AS new_acres
    FROM (
        {_unpivot_report(WATERSHED_PRACTICES_WIDE, "was")}
        UNION ALL BY NAME
        {_unpivot_report(_MERGED_REPORT, "now")}
    ) GROUP BY ALL
) WHERE coalesce(abs(new_acres - old_acres) > 1e-6, true)
"""

COST_SHARE_UPSERT = f"SELECT * FROM {CURRENT_RECORDS}"

INCREMENTAL_TILLAGE_REFRESH = WATERSHED_TILLAGE
