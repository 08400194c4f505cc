"""Check jobs against hand-computed results on synthetic rows to catch logic errors shared by a job and its SQL."""

from datetime import date, datetime

import pytest

from tablewarden.jobs import JOBS
from tests.comparing import sort_rows, collect_sorted
from tests.made_up import change, city, country, language, write_tables

FIRST_DAY = date(2024, 3, 1)
SECOND_DAY = date(2024, 3, 2)


def timestamp_at(minute):
    return datetime(2024, 3, 1, 0, minute)


def staged(*loads):
    rows = [
        {**row, "load_id": load_id}
        for load_id, load in enumerate(loads, start=1)
        for row in load
    ]
    return [{**row, "row_id": row_id} for row_id, row in enumerate(rows, start=1)]


def response(response_id, body):
    return {"response_id": response_id, "fetched_at": timestamp_at(0), "body": body}


ALAND = '{"code": "AAA", "code2": "AA", "name": "Aland", "continent": "Asia", "population": 1000}'

TABLES = {
    "city": [
        city(1, population=10),
        city(2, population=20),
        city(3, "BBB", population=30),
        city(4, "ZZZ"),
    ],
    "country": [
        country("AAA", 1, population=1000),
        country("BBB", population=200, region="West"),
    ],
    "country_language": [
        language("AAA"),
        language("BBB", is_official=False, percentage=12.5),
        language("BBB", "Beish", percentage=float("nan")),
        language("ZZZ", "Zedish"),
    ],
    "staged_city": staged(
        [
            city(1, population=5),
            city(1, population=10),
            city(3, name="Birch", population=30),
            city(9, population=1001),
            city(None, "BBB", population=None),
        ],
        [city(3, "BBB", population=0)],
    ),
    "staged_country": staged(
        [country("AAA", 9), country("BBB", 3)], [country("BBB", 9), country("AAA")]
    ),
    "staged_language": staged(
        [language("AAA"), language("AAA", is_official=False, percentage=0.5)]
    ),
    # Each change's timestamp is midnight on FIRST_DAY plus change_id minutes.
    "city_changes": [
        change(1, city(2, "BBB", population=25)),
        change(2, city(1), op="delete"),
        change(3, city(2, "BBB", population=25)),
        change(4, city(5, "ZZZ")),
        *[change(1440, city(3), op="delete")] * 2,
    ],
    "country_changes": [
        change(1, country("BBB"), op="delete"),
        change(2, country("ZZZ"), op="delete"),
    ],
    "city_lookups": [
        {"request_id": 1, "asked_at": timestamp_at(minute), "id": id_}
        for minute, id_ in [(0, 2), (1, 2), (9, 5)]
    ],
    "api_responses": [
        response(
            1,
            f'[{ALAND}, {{"code": "AAA", "name": null, "population": "7"}}, {{"flag": 1}}]',
        ),
        response(2, f"[{ALAND}"),
    ],
}

EXPECTED = {
    "diff_loads": [(1, 1, 1, 1, 1, 1, 1, 0, 1), (2, 0, 0, 0, 1, 0, 0, 1, 0)],
    "load_drift": [(1, 4, 10, 0.25), (2, 1, 0, 1.0)],
    "population_outliers": [
        (4, 1, "AAA", 1001, 10, "high"),
        (6, 2, "BBB", 0, 30, "low"),
    ],
    "audit_country_facts": [
        (1, 1, "AAA", 4, 1046, True, 1, 50.5, "home"),
        (2, 1, "BBB", 1, 0, False, 0, 0.0, "abroad"),
        (3, 2, "BBB", 1, 0, False, 0, 0.0, "missing"),
        (4, 2, "AAA", 0, 0, False, 0, 0.0, "none"),
    ],
    "daily_country_totals": [
        (FIRST_DAY, "AAA", 1, 10),
        (FIRST_DAY, "BBB", 2, 55),
        (SECOND_DAY, "AAA", 1, 10),
        (SECOND_DAY, "BBB", 1, 25),
    ],
    "city_change_outcomes": [
        (1, 2, "updated", 20),
        (2, 1, "blocked", 10),
        (3, 2, "unchanged", 25),
        (4, 5, "unknown_country", None),
        (1440, 3, "deleted", 30),
    ],
    "city_history": [
        (1, 1, "Alder", "AAA", "Vale", 10, None, None, None),
        (2, 1, "Alder", "AAA", "Vale", 20, None, timestamp_at(1), None),
        (2, 2, "Alder", "BBB", "Vale", 25, timestamp_at(1), None, 1),
        (3, 1, "Alder", "BBB", "Vale", 30, None, datetime(2024, 3, 2), None),
        (4, 1, "Alder", "ZZZ", "Vale", 100, None, None, None),
    ],
    "lookups_as_of": [
        (1, timestamp_at(0), 2, True, "Alder", "AAA", "Vale", 20),
        (1, timestamp_at(1), 2, True, "Alder", "BBB", "Vale", 25),
        (1, timestamp_at(9), 5, False, None, None, None, None),
    ],
    "check_delete_blockers": [
        ("city", "1", "country", 1),
        ("country", "BBB", "city", 1),
        ("country", "BBB", "country_language", 2),
    ],
    "continent_rollup": [
        ("region", "Asia", "East", 1, 1000, 2, 30, 1),
        ("region", "Asia", "West", 1, 200, 1, 30, 2),
        ("continent", "Asia", "", 2, 1200, 3, 60, 2),
        ("all", "", "", 2, 1200, 3, 60, 2),
    ],
    "language_speakers": [("Alish", 2, 1, 525.0, 1000), ("Beish", 1, 1, 0.0, 200)],
    "reconcile_responses": [
        (1, True, 3, 1, 1, 1, 1, 1),
        (2, False, None, None, None, None, None, None),
    ],
    "audit_response_fields": [
        ("code", True, 1, 0, 0, 2),
        ("code2", True, 2, 0, 0, 1),
        ("name", True, 1, 1, 0, 1),
        ("continent", True, 2, 0, 0, 1),
        ("population", True, 1, 0, 1, 1),
        ("flag", False, 2, 0, 0, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tmp_path, name):
    assert collect_sorted(
        JOBS[name](spark, write_tables(TABLES, tmp_path))
    ) == sort_rows(EXPECTED[name])
