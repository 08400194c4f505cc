"""Test published job output and rerun behavior on synthetic data."""

import json
import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tablewarden
from tablewarden import Check, Field, ForeignKey, Store, TableSpec
from tablewarden.gazetteer import API_COUNTRY, CITY, COUNTRY, GAZETTEER, DataFolder
from tablewarden.jobs import JOBS
from tablewarden.operators import constraints
from tablewarden.operators.keyed import ReferencedKeyError, UnknownKeyError
from tablewarden.plans.changes.applying import publish_changes
from tablewarden.sources.json_files import read_json_files
from tests.comparing import collect_sorted
from tests.made_up import change, city, country, write_tables

STAFF = TableSpec(
    "staff",
    (
        Field("firm", "int"),
        Field("no", "int"),
        Field("boss", "int"),
        Field("age", "int", required=True),
    ),
    key=("firm", "no"),
    checks=(Check("adult", "age", "age >= 18"),),
    foreign_keys=(ForeignKey("boss_fk", ("firm", "boss"), "staff"),),
)


def read_tables(store):
    return {name: store.read(name) for name in GAZETTEER.names}


def test_packaged_rules_load_from_zip_archive(tmp_path):
    package_dir = Path(tablewarden.__file__).parent
    archive = shutil.make_archive(
        str(tmp_path / "library"), "zip", package_dir.parent, package_dir.name
    )
    script = "import tablewarden.plans.staging.own_tables as m; print('.zip' in m.__file__, *m.order_rules().names)"
    environment = os.environ | {"PYTHONPATH": archive}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, text=True
    )
    assert stdout.split() == ["True", "customer", "orders", "lineitem"]


def test_rerun_revalidates_corrected_load_and_skips_published_load(
    spark, tmp_path, output
):
    def publish(*cities):
        staged_tables = {
            "staged_city": [
                {**row, "row_id": load_id, "load_id": load_id}
                for load_id, row in enumerate(cities)
            ],
            "staged_country": [
                {**country("AAA"), "row_id": load_id, "load_id": load_id}
                for load_id in range(len(cities))
            ],
        }
        report_df = JOBS["publish_staged_loads"](
            spark, write_tables(staged_tables, tmp_path), output
        )
        return collect_sorted(
            report_df.groupBy("load_id", "published").sum("violations")
        )

    assert publish(city(1), city(2, "ZZZ")) == [(0, True, 0), (1, False, 1)]
    assert publish(city(1, "ZZZ"), city(2)) == [(0, True, 0), (1, True, 0)]
    assert collect_sorted(
        Store.open(spark, output).read("city").select("id", "country_code")
    ) == [(1, "AAA"), (2, "AAA")]


@pytest.mark.parametrize(
    ("name", "scope"),
    [("prune_loads_to_valid", "load_id"), ("extract_closed_subsets", "extract")],
)
def test_pruned_loads_and_extracts_satisfy_all_constraints(
    spark, small_dir, output, name, scope
):
    JOBS[name](spark, small_dir, output)
    counts_df = constraints.count_violations(
        read_tables(Store.open(spark, output)), GAZETTEER, [scope]
    ).drop(scope)
    assert set(collect_sorted(counts_df)) == {(0,) * 10}


def test_applying_change_log_is_idempotent(spark, hostile_dir, store):
    data = DataFolder(spark, hostile_dir)
    first_snapshot = publish_changes(data.published(), data.read("city_changes"), store)
    second_snapshot = publish_changes(
        read_tables(first_snapshot), data.read("city_changes"), first_snapshot
    )
    assert collect_sorted(second_snapshot.read("city")) == collect_sorted(
        first_snapshot.read("city")
    )

    quarantine_df = second_snapshot.read("quarantine")
    assert constraints.find_key_violations(quarantine_df, ["change_id"]).isEmpty()
    reasons = {row.refusal for row in quarantine_df.collect()}
    assert reasons == {
        "unknown_op",
        "no_key",
        "null_value",
        "unknown_country",
        "blocked",
    }


def test_rejected_batch_is_fully_quarantined(spark, tmp_path, output):
    changes = [
        change(1, city(1), batch_id=1),
        change(2, city(2, "ZZZ"), batch_id=1),
        change(3, city(3), batch_id=2),
    ]
    data_dir = write_tables(
        {"country": [country("AAA")], "city_changes": changes}, tmp_path
    )
    JOBS["commit_change_batches"](spark, data_dir, output)
    store = Store.open(spark, output)
    assert collect_sorted(store.read("city").select("id")) == [(3,)]
    assert collect_sorted(store.read("quarantine").select("id", "refusal")) == [
        (1, "batch_refused"),
        (2, "unknown_country"),
    ]


@pytest.mark.parametrize(
    ("code", "population", "published"),
    [("AAA", 5, True), ("AAA", 2**31, False), ("NEW", 5, False)],
)
def test_saved_countries_are_published_only_if_all_are_valid(
    spark, tmp_path, output, code, population, published
):
    upsert = change(1, country(code, population=population, code2="B"))
    data_dir = write_tables(
        {"country": [country("AAA", 7)], "country_changes": [upsert]}, tmp_path
    )
    assert (
        JOBS["save_countries"](spark, data_dir, output)
        .where(F.col("code") == code)
        .first()
        .code2
        == "B"
    )
    store = Store.open(spark, output)
    assert "country_candidate" in store
    assert ("country" in store) == published
    if published:
        [row] = store.read("country").collect()
        assert row.asDict() == country("AAA", 7, population=5, code2="B ")
        assert store.read("country").dtypes == [
            (field.name, field.type) for field in COUNTRY.fields
        ]


@pytest.mark.parametrize(
    ("city_id", "error"), [(9, UnknownKeyError), (1, ReferencedKeyError)]
)
def test_rejected_delete_publishes_nothing(spark, tmp_path, output, city_id, error):
    data_dir = write_tables(
        {"city": [city(1), city(2)], "country": [country("AAA", capital=1)]}, tmp_path
    )
    with pytest.raises(error):
        JOBS["delete_city_by_id"](spark, data_dir, output, city_id)
    assert Store.open(spark, output).version == 0


def test_truncated_table_accepts_appends(spark, tmp_path, output):
    JOBS["delete_all_rows"](spark, write_tables({"city": [city(1)]}, tmp_path), output)
    truncated = Store.open(spark, output)
    original = Store.open(spark, output, version=1)
    assert (truncated.read("city").columns, truncated.read("city").count()) == (
        CITY.columns,
        0,
    )
    assert (
        truncated.publish(append={"city": original.read("city")}).read("city").count()
        == 1
    )


def test_new_export_replaces_previous_export(spark, small_dir, tmp_path, output):
    JOBS["export_countries_json"](spark, small_dir, output)
    country_row = country("AAA", code2="NA", name='É "x"\n', population=0)
    JOBS["export_countries_json"](
        spark, write_tables({"country": [country_row]}, tmp_path), output
    )
    [folder] = Store.open(spark, output).paths("countries")
    records = [
        json.loads(line)
        for path in Path(folder).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert records == [
        {
            "code": "AAA",
            "code2": "NA",
            "name": 'É "x"\n',
            "continent": "Asia",
            "population": 0,
        }
    ]


def test_city_pages_are_stored_as_top_level_json_arrays(spark, tmp_path, output):
    cities = [city(3), city(1, name="two\nlines"), city(2), city(4, "BBB")]
    pages_df = JOBS["export_city_arrays"](
        spark, write_tables({"city": cities}, tmp_path), output, page_size=2
    )
    [folder] = Store.open(spark, output).paths("city_pages")
    lines = sorted(
        line
        for path in Path(folder).glob("*.txt")
        for line in path.read_text().splitlines()
    )
    assert list(map(json.loads, lines)) == [cities[1:3], cities[:1], cities[3:]]
    page_keys = [("AAA", 1), ("AAA", 2), ("BBB", 1)]
    assert collect_sorted(pages_df.select("country_code", "page_no", "body")) == [
        (*key, line) for key, line in zip(page_keys, lines)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_city_pagination_spans_slices_with_null_codes_and_duplicates(spark, tmp_path):
    ids = {"": [50], "AAA": [*range(10), 9, *range(10, 20)], None: list(range(30, 44))}
    cities = [
        city(city_id, code, name=None)
        for code, city_ids in ids.items()
        for city_id in city_ids
    ]
    pages = JOBS["export_city_arrays"](
        spark, write_tables({"city": cities}, tmp_path), page_size=4
    ).collect()
    actual = {
        (page.country_code, page.page_no): [
            entry["id"] for entry in json.loads(page.body)
        ]
        for page in pages
    }
    expected = {
        (code, offset // 4 + 1): ids[code][offset : offset + 4]
        for code in ids
        for offset in range(0, len(ids[code]), 4)
    }
    assert (len(pages), actual) == (len(expected), expected)


@pytest.mark.parametrize(
    ("arrays", "layout"), [(False, "{}\n\n{}\n<html>\n"), (True, "[\n {},\n {}\n]")]
)
def test_json_files_are_read_as_lines_or_as_arrays(spark, tmp_path, arrays, layout):
    (tmp_path / "countries.json").write_text(
        layout.format('{"code": "AAA", "population": "7"}', '{"population": 7}')
    )
    parsed_df = read_json_files(spark, str(tmp_path), API_COUNTRY, arrays)
    assert collect_sorted(parsed_df.select("code", "population")) == [
        ("AAA", None),
        (None, 7),
    ]


def test_malformed_responses_are_quarantined_once(spark, hostile_dir, output):
    JOBS["read_api_responses"](spark, hostile_dir, output)
    malformed_df = (
        JOBS["reconcile_responses"](spark, hostile_dir)
        .where("NOT readable")
        .select("response_id")
    )
    assert collect_sorted(
        Store.open(spark, output).read("quarantine").select("response_id")
    ) == collect_sorted(malformed_df)
