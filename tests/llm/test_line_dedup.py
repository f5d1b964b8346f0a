"""Tests for line deduplication and its keep bitmaps. All texts are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tests.comparing import assert_rows
from tests.llm.building import documents
from tests.test_plans import get_executed_plan
from tilth.llm import jobs, line_dedup


def test_bitmap_encodes_keep_drop_transitions(spark):
    texts = ["Menu\n menu\na\nb\nMENU\n\nc", "menu\n", "d"]
    bitmaps = line_dedup.build_keep_bitmaps(
        documents(spark, texts), min_documents=2, keep_first=False
    )
    assert_rows(
        bitmaps.select("document.doc_id", "flips"), [(0, [0, 2, 4, 5]), (1, [0, 1])]
    )


def test_document_frequency_counts_repeated_lines_and_duplicate_rows_once(spark):
    rows = [(1, "a\na\na"), (1, "a\na\na"), (2, "b"), (2, "b\nc")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    deduped_df = line_dedup.drop_common_lines(docs, min_documents=2, keep_first=False)
    assert_rows(deduped_df, [*rows[:2], (2, "c")])


@pytest.mark.parametrize("keep_first", [True, False])
def test_matches_sequential_reference_on_skewed_lines(spark, keep_first):
    rng = random.Random(0)
    texts = [
        [rng.choice(["hot", "", "x", f"line {rng.randrange(150)}"]) for _ in range(8)]
        for _ in range(300)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(texts):
        for line in lines:
            doc_ids_by_line[line].add(doc_id)
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        kept_lines = []
        for line in lines:
            if (
                len(line) < 2
                or len(doc_ids_by_line[line]) < 4
                or (keep_first and line not in seen)
            ):
                kept_lines.append(line)
            seen.add(line)
        expected.append((doc_id, 8 - len(kept_lines), "\n".join(kept_lines)))
    docs = documents(spark, map("\n".join, texts))
    bitmaps = line_dedup.build_keep_bitmaps(
        docs, min_documents=4, min_length=2, keep_first=keep_first
    )
    result_df = line_dedup.apply_bitmaps(docs, bitmaps)
    assert_rows(result_df.select("row.doc_id", "n_dropped", "kept_text"), expected)


def test_drops_emptied_documents_and_preserves_unmodified_rows(spark):
    rows = [
        (1, "ad", 2, "p"),
        (2, "é\nad", 4, "q"),
        (3, "ad\n ", 4, "r"),
        (4, None, None, "s"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, n_chars bigint, kept string"
    )
    deduped_df = line_dedup.drop_common_lines(docs, min_documents=3)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(deduped_df, [rows[0], (2, "é", 1, "q"), rows[3]])


def test_plan_range_partitions_hashes_once_without_python_udfs(spark, sample_dir):
    plan = get_executed_plan(jobs.common_lines(spark, sample_dir))
    assert not re.search("Python|Arrow|Pandas", plan)
    first_exchange_below_windows = plan[plan.index("Window") :].split("Exchange ")[1]
    assert first_exchange_below_windows.startswith("rangepartitioning(hash_high")
