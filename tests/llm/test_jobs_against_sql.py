"""Tests that corpus jobs with exact results match their reference SQL."""

import pytest

from tests.comparing import assert_matches_sql
from tilth.llm import jobs, sql

SQL_BY_JOB = {
    jobs.exact_duplicates: sql.EXACT_DUPLICATES,
    jobs.near_duplicates: sql.NEAR_DUPLICATES,
    jobs.common_lines: sql.COMMON_LINES,
    jobs.benchmark_overlap: sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), SQL_BY_JOB[job], corpus_dir)
