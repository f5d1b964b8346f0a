"""DuckDB SQL fragments shared by the jobs' reference queries.

Labels and patterns are deliberately hardcoded instead of imported, so that an error in the
library's constants shows up as a result mismatch.
"""

CONVENTIONAL = "'Conventional Tillage (<15% Residue)'"
REDUCED = "'Reduced Tillage (15-30% Residue)'"
CONSERVATION = "'Conservation Tillage (>30% Residue)'"

REPORT_CROP = "CASE WHEN crop = 'Small Grain' THEN 'Other' ELSE crop END"
RESIDUE_CLASS = f"""CASE WHEN contains(tillage_method, '50%') THEN {CONSERVATION}
    WHEN tillage_method IN ({CONVENTIONAL}, {REDUCED}, {CONSERVATION}) THEN tillage_method END"""
IS_VALID_HUC8 = "regexp_full_match(huc8, '[0-9]{8}')"
IS_VALID_ROW = f"{IS_VALID_HUC8} AND year BETWEEN 2005 AND 2018 AND area_acres > 0"
FUNDS_COVER_CROP = "contains(practice_name, 'Cover Crop')"

_NUMBER = r"-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"


def number(expr: str) -> str:
    """Return SQL that parses the first number in a string."""
    return f"TRY_CAST(replace(regexp_extract({expr}, '{_NUMBER}'), ',', '') AS DOUBLE)"


def strict_sum(expr: str, condition: str = "true") -> str:
    """Return SQL for a sum that is null if any value in the matching rows is null."""
    row_filter = f"FILTER (WHERE {condition})"
    return f"CASE WHEN bool_and(({expr}) IS NOT NULL) {row_filter} THEN sum({expr}) {row_filter} END"


def strict_mean(expr: str) -> str:
    """Return SQL for a mean that is null if any value is null."""
    return f"CASE WHEN bool_and(({expr}) IS NOT NULL) THEN avg({expr}) END"


def percent(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, or null if the total is zero."""
    return f"({part}) / nullif({total}, 0) * 100"


def rounded(expr: str) -> str:
    """Return SQL that rounds to two decimal places using half-even rounding."""
    return f"round_even(({expr}) * 100, 0) / 100"


def csv_text(expr: str) -> str:
    """Return SQL that mimics the CSV reader: trim the string and map empty or "NA" to null."""
    return f"nullif(nullif(trim({expr}, ' ' || chr(9)), ''), 'NA')"


def same(left: str, right: str, *keys: str) -> str:
    """Return a null-safe equality condition on the given join keys."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


CROPLAND = f"{number('lod_map_acres')} * 1e6"
REPORTED_PERCENT = number("pct_of_row_crop_acres")
DISTRICT_ACRES = f"{number('area_acres')} * 1e6"

BOTH_PRACTICES = """(
    SELECT 'cover' AS practice, * RENAME (winter_cover AS class_label) FROM watershed_cover_rows
    UNION ALL BY NAME
    SELECT 'tillage' AS practice, * RENAME (tillage_method AS class_label)
    FROM watershed_tillage_rows
)"""

CURRENT_RECORDS = """(
    SELECT * FROM cost_share_records
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_id
        ORDER BY recorded_at DESC, applied_amount_total DESC NULLS LAST,
            applied_year DESC NULLS LAST, huc12_code DESC NULLS LAST, practice_name DESC NULLS LAST)
)"""

COVER_SHARES = f"""(
    SELECT huc8, year, sum(area_acres) AS mapped,
        sum(CASE WHEN winter_cover = 'Cover Crop' THEN area_acres ELSE 0 END) AS covered,
        covered / mapped * 100 AS share_percent
    FROM watershed_cover_rows WHERE {IS_VALID_ROW} GROUP BY huc8, year
)"""

# One row per delivered export, with each record parsed into a list of fields (header first).
EXPORT_LINES = r"""(
    SELECT file_path, modified_at, [
        [
            trim(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
                ELSE field END, ' ' || chr(9))
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        IF trim(line, ' ') <> ''
    ] AS lines
    FROM export_files
    WHERE regexp_matches(file_path, 'CoverCrop_Full|Tillage_Full') AND NOT contains(file_path, '/')
)"""

EXPORT_RECORDS = f"""(
    SELECT file_path, modified_at, lines[1] AS header,
        [replace(name, ' ', '_') FOR name IN lines[1]] AS names,
        unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
    FROM {EXPORT_LINES}
)"""


def export_field(header: str) -> str:
    """Return SQL that looks up an export record's field by header name."""
    return csv_text(f"fields[list_position(names, '{header}')]")


IS_PARSABLE_YEAR = f"regexp_full_match({export_field('Year')}, '[0-9]{{1,4}}')"
IS_PARSABLE_AREA = (
    f"regexp_full_match({export_field('Area_Acres')}, "
    r"'[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
)

EXPORT_ROWS = f"""(
    SELECT file_path, modified_at,
        {export_field("Huc8")} AS huc8,
        {export_field("Huc8_Name")} AS huc8_name,
        {export_field("Crop")} AS crop,
        {export_field("Winter_Cover")} AS winter_cover,
        {export_field("Tillage_Method")} AS tillage_method,
        CAST(CASE WHEN {IS_PARSABLE_YEAR} THEN {export_field("Year")} END AS INTEGER) AS year,
        CAST(CASE WHEN {IS_PARSABLE_AREA} THEN {export_field("Area_Acres")} END AS DOUBLE)
            AS area_acres,
        {export_field("LOD_Map_Acres")} AS lod_map_acres,
        {export_field("Pct_of_Row_Crop_Acres")} AS pct_of_row_crop_acres
    FROM {EXPORT_RECORDS}
)"""
DELIVERED_COVER = (
    f"(SELECT * FROM {EXPORT_ROWS} WHERE contains(file_path, 'CoverCrop_Full'))"
)
DELIVERED_TILLAGE = (
    f"(SELECT * FROM {EXPORT_ROWS} WHERE contains(file_path, 'Tillage_Full'))"
)
