"""Test that physical plans include the optimizations needed for large inputs."""

import re

import pytest

from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.jobs import JOBS
from tablewarden.operators import change_log
from tablewarden.operators.dump_blocks import extract_data_lines, outline_dumps
from tablewarden.plans.api import exports
from tablewarden.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_listing_prunes_non_entity_columns(spark, small_dir, plan_of):
    plan = plan_of(JOBS["list_countries"](spark, small_dir))
    assert (
        "ReadSchema: struct<code:string,name:string,continent:string,population:int,code2:string>"
        in plan
    )
    assert "Exchange" not in plan


def test_key_lookup_uses_predicate_pushdown(spark, small_dir, plan_of):
    assert "EqualTo(id,42)" in plan_of(JOBS["find_city_by_id"](spark, small_dir, 42))


def test_top_values_apply_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(JOBS["most_common_values"](spark, small_dir)),
    )


def test_small_dump_outline_is_not_broadcast(spark, small_dir, plan_of):
    lines_df = DataFolder(spark, small_dir).read("dump_lines")
    assert "Broadcast" not in plan_of(
        extract_data_lines(lines_df, materialize(outline_dumps(lines_df)))
    )


def test_city_pagination_scans_slices_only_to_count_rows_and_build_pages(
    spark, small_dir, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        exports, "materialize", lambda df: plans.append(plan_of(df)) or materialize(df)
    )
    exports.export_city_arrays(spark, small_dir)
    assert [len(re.findall(r"\(\d+\) Scan parquet", plan)) for plan in plans] == [2]


def test_small_change_log_does_not_shuffle_target_table(spark, small_dir, plan_of):
    data = DataFolder(spark, small_dir)
    updated_df = change_log.apply_changes(
        data.read("city"), data.read("city_changes"), CITY
    )
    assert "hashpartitioning" not in plan_of(updated_df)


@pytest.mark.parametrize(
    ("name", "costly_step"),
    [
        ("render_country_cards", "from_json("),
        ("reconcile_responses", "from_json("),
    ],
)
def test_parsing_is_not_duplicated_in_filters(
    spark, small_dir, plan_of, name, costly_step
):
    assert plan_of(JOBS[name](spark, small_dir)).count(costly_step) == 1


@pytest.mark.parametrize(
    "name", ["lookups_as_of", "daily_country_totals", "repair_damaged_text"]
)
def test_uses_equi_joins_and_no_python_udfs(spark, small_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(JOBS[name](spark, small_dir))
    )
