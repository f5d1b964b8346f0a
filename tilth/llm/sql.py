"""DuckDB reference queries that tests use to verify the corpus jobs expressible in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WHITE_SPACE = r"\x20\x09-\x0D"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BENCHMARK_ITEMS = """
    SELECT row_number() OVER () AS row_no, coalesce(item_id::VARCHAR, '') AS item, text
    FROM benchmark
"""
_DOCUMENTS = """
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
"""


def _lower(text: str) -> str:
    return f"translate({text}, '{_UPPER}', '{_LOWER}')"


def _unnest_words(query: str, pattern: str) -> str:
    """Build a subquery with one row per ``word``, its ``word_no`` and the text's ``n_words``."""
    return f"""(
        SELECT * EXCLUDE (text, words), len(words) AS n_words, unnest(words) AS word,
            generate_subscripts(words, 1) AS word_no
        FROM (SELECT *, regexp_extract_all({_lower("text")}, '{pattern}') AS words FROM ({query}))
    )"""


def _ngram_expression(ngram_size: str, partition_by: str = "row_no") -> str:
    return f"""string_agg(word, ' ') OVER (
        PARTITION BY {partition_by} ORDER BY word_no ROWS BETWEEN CURRENT ROW AND {ngram_size} - 1 FOLLOWING
    )"""


EXACT_DUPLICATES = f"""
WITH texts AS (
    SELECT *, regexp_replace(text, '[{_WHITE_SPACE}]', '', 'g') AS content FROM ({_DOCUMENTS})
)
SELECT doc_id,
    first_value(doc_id) OVER by_merit AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_merit = 1 AS kept,
    sha256(content) AS text_sha256
FROM texts
WINDOW by_merit AS (PARTITION BY content ORDER BY length(text) DESC, doc_id NULLS LAST)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS MATERIALIZED ({_DOCUMENTS}), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, {_ngram_expression("5")} AS shingle
    FROM {_unnest_words("FROM texts", f"[^{_WHITE_SPACE}]+")}
    QUALIFY word_no <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS MATERIALIZED (
    SELECT source, target FROM (
        SELECT a.row_no AS source, b.row_no AS target, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.row_no = source JOIN sizes b ON b.row_no = target
    WHERE 100 * common >= 85 * (a.size + b.size - common)
), reached(row_no, other_id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT target, other_id FROM reached JOIN links ON source = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts LEFT JOIN sizes USING (row_no)
JOIN (SELECT row_no, min(other_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
"""

_LINE_KEY = _lower(
    f"regexp_replace(line, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')"
)

COMMON_LINES = f"""
WITH texts AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY doc_id, text) AS document,
        string_split(text, chr(10)) AS parts
    FROM ({_DOCUMENTS})
), lines AS MATERIALIZED (
    SELECT *, {_LINE_KEY} AS key
    FROM (
        SELECT row_no, doc_id, document, unnest(parts) AS line,
            generate_subscripts(parts, 1) AS line_no
        FROM texts
    )
), common AS (
    SELECT key, true AS is_dropped FROM lines WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT document) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_dropped) AS n_dropped,
    sha256(coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (is_dropped IS NULL), ''
    )) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY row_no, doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED ({_DOCUMENTS}), words AS MATERIALIZED {_unnest_words("FROM texts", _WORD_PATTERN)},
passages AS MATERIALIZED (
    SELECT DISTINCT item, least(n_words, 10) AS width, {_ngram_expression("10")} AS passage
    FROM {_unnest_words(_BENCHMARK_ITEMS, _WORD_PATTERN)}
    QUALIFY word_no <= greatest(n_words - 9, 1)
), candidates AS (
    SELECT row_no, word_no, {_ngram_expression("width", "row_no, width")} AS passage
    FROM words, (SELECT DISTINCT width FROM passages)
), found AS (
    SELECT row_no, count(DISTINCT hit_no) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT row_no, item, unnest(range(word_no, word_no + width)) AS hit_no
        FROM candidates JOIN passages USING (passage)
    )
    GROUP BY row_no
)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts
LEFT JOIN (SELECT DISTINCT row_no, n_words FROM words) USING (row_no)
LEFT JOIN found USING (row_no)
"""
