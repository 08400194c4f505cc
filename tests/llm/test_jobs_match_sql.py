"""Tests that corpus jobs expressible in SQL match their reference queries on the sample tables."""

import pytest

from tablewarden.jobs import sql_for
from tablewarden.llm import jobs
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_dedup,
        jobs.url_verdicts,
        jobs.warc_round_trip,
        jobs.benchmark_contamination,
        jobs.minhash_near_dedup,
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), sql_for(job), small_dir)
