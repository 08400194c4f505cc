"""Test that jobs with a reference SQL query match it on regular, adversarial and empty datasets.

The adversarial dataset runs with the large-input plans, in a time zone where some of its timestamps fall in a DST gap.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewarden.jobs import JOBS, sql_for
from tests.comparing import assert_matches_sql
from tests.conftest import LARGE_INPUT_CONF

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]
GAZETTEER_JOBS = [name for name in JOBS_WITH_SQL if name != "validate_order_tables"]
EMPTY_INPUT_JOBS = [
    "analyze_tables",
    "audit_response_fields",
    "backup_and_restore",
    "candidate_keys",
    "cascade_delete_plan",
    "check_not_null",
    "continent_rollup",
    "count_entities",
    "daily_country_totals",
    "delete_all_rows",
    "delete_city_by_id",
    "export_city_arrays",
    "find_city_by_id",
    "histogram_bounds",
    "load_dumps",
    "stream_change_counts",
    "verify_dump",
    "write_dump",
]
JOBS_BY_DATASET = {
    "small_dir": JOBS_WITH_SQL,
    "hostile_dir": GAZETTEER_JOBS,
    "empty_dir": EMPTY_INPUT_JOBS,
}


def check(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), sql_for(JOBS[name]), data_dir)


@pytest.fixture(scope="module")
def running_checks(request, spark):
    """Run the selected cases concurrently and yield their futures, since one small job leaves most cores idle."""
    sessions = dict.fromkeys(JOBS_BY_DATASET, spark) | {
        "hostile_dir": spark.newSession()
    }
    for setting, value in {
        **LARGE_INPUT_CONF,
        "spark.sql.session.timeZone": "America/New_York",
    }.items():
        sessions["hostile_dir"].conf.set(setting, value)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (dataset, name): pool.submit(
                check, sessions[dataset], request.getfixturevalue(dataset), name
            )
            for dataset, name in (
                (case["tables"], case["name"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [(dataset, name) for dataset, names in JOBS_BY_DATASET.items() for name in names],
)
def test_job_matches_reference_sql(running_checks, tables, name):
    running_checks[tables, name].result()
