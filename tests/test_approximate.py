"""Test that approximate statistics stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.operators import sketches
from tablewarden.operators.key_filter import KeyBloomFilter
from tablewarden.plans.statistics import approximate
from tablewarden.sources.store import Store
from tests.comparing import collect_sorted


@pytest.fixture(params=["medium_dir", "hostile_dir", "empty_dir"])
def data(request, spark, as_if_large):
    return DataFolder(spark, request.getfixturevalue(request.param))


def city_groups(data):
    groups = defaultdict(list)
    for row in data.read("city").collect():
        groups["country", row.country_code].append(row)
        groups["all", ""].append(row)
    return groups


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.05 * exact)


def test_distinct_counts(data):
    groups = {("all", ""): [], **city_groups(data)}
    actual = approximate.approx_distinct_counts(data.spark, data.path).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 4 * len(groups)
    for level, code, column, n_rows, n_distinct in actual:
        rows = groups[level, code]
        assert n_distinct <= n_rows == len(rows)
        assert is_within_tolerance(n_distinct, len({row[column] for row in rows}))


def test_histogram_bounds(data):
    bounds = defaultdict(list)
    for row in (
        approximate.approx_histogram_bounds(data.spark, data.path)
        .orderBy("bound_no")
        .collect()
    ):
        bounds[row.level, row.country_code].append(row.bound)
    groups = city_groups(data)
    assert bounds.keys() == groups.keys()
    for group, actual in bounds.items():
        values = sorted(row.population for row in groups[group])
        assert (len(actual), actual[0], actual[-1]) == (21, values[0], values[-1])
        assert actual == sorted(actual) and set(actual) <= set(values)
        for bound_no, bound in enumerate(actual):
            target_rank = bound_no * len(values) / 20
            tolerance = 0.001 * len(values) + 1
            assert bisect_left(values, bound) <= target_rank + tolerance
            assert bisect_right(values, bound) >= target_rank - tolerance


def test_common_values(data):
    cities = data.read("city").collect()
    exact_counts = Counter(
        (column, str(row[column])) for row in cities for column in CITY.value_columns
    )
    actual = approximate.approx_common_values(data.spark, data.path).collect()
    assert {row[:2] for row in actual} >= {
        key for key, count in exact_counts.items() if count >= 0.002 * len(cities)
    }
    for column, value, estimate, table_rows in actual:
        assert table_rows == len(cities)
        assert exact_counts[column, value] >= 0.001 * table_rows
        assert abs(estimate - exact_counts[column, value]) <= 0.0005 * table_rows


def test_finds_heavy_hitter_at_threshold_among_rare_values(spark):
    df = spark.range(400_000, numPartitions=7).selectExpr(
        "IF(id % 500 = 0, -1, IF(id % 1100 = 1, -2, id)) AS v"
    )
    [heavy_hitter] = sketches.find_heavy_hitters(df, ["v"], share=0.002).collect()
    assert heavy_hitter.value == "-1"
    assert abs(heavy_hitter.n_rows_estimate - 800) <= 200


def test_sample(data):
    cities = data.read("city").collect()
    sample = approximate.sample_cities(data.spark, data.path).collect()
    assert len({row.id for row in sample}) == len(sample) == min(3000, len(cities))
    assert {row[:5] for row in sample} <= set(cities)
    assert sum(row.weight for row in sample) == pytest.approx(len(cities))
    for column in ("id", "population", "country_code"):
        sampled = sorted(row[column] for row in sample)
        source = sorted(row[column] for row in cities)
        for value in source:
            assert (
                abs(
                    bisect_right(sampled, value) / len(sampled)
                    - bisect_right(source, value) / len(source)
                )
                < 0.05
            )


def test_sample_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted(sketches.uniform_sample(df, ["id"], 50, seed))

    df = spark.range(5000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.orderBy(F.desc("id")).repartition(3), 1)
        != collect_sample(df, 2)
    )


def test_id_filter(data, output):
    ids = {row.id for row in data.read("city").collect()}
    lookup_ids = {row.id for row in data.read("city_lookups").collect()} - {None}
    maybe_present = dict(
        approximate.approx_id_filter(data.spark, data.path, output).collect()
    )
    assert maybe_present.keys() == lookup_ids
    assert all(maybe_present[known_id] for known_id in lookup_ids & ids)
    assert (
        sum(maybe_present[unknown_id] for unknown_id in lookup_ids - ids)
        <= 0.02 * len(lookup_ids - ids) + 3
    )
    assert (
        0 < Store.open(data.spark, output).notes["filter_bytes"] <= 3 * len(ids) + 8192
    )


def test_bloom_filter_accepts_narrower_key_type_with_few_false_positives(spark, store):
    bloom_filter = KeyBloomFilter.load(
        KeyBloomFilter.build(spark.range(50_000), ["id"]).save(store)
    )
    matched_df = bloom_filter.screen(
        spark.range(100_000).selectExpr("CAST(id AS INT)")
    ).where("maybe_present")
    assert matched_df.where("id < 50000").count() == 50_000
    assert matched_df.where("id >= 50000").count() < 150


def test_changed_cities(data):
    changes_by_day = defaultdict(set)
    for row in data.read("city_changes").collect():
        if row.id is not None and row.op in ("save", "delete"):
            changes_by_day[row.made_at.date()].add(row)
    actual = approximate.approx_changed_cities(data.spark, data.path).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(changes)) for day, changes in changes_by_day.items()
    )
    for day, _, *estimates in actual:
        for estimate, window_days in zip(estimates, (1, 7, 10_000)):
            in_window = [
                changes
                for other, changes in changes_by_day.items()
                if 0 <= (day - other).days < window_days
            ]
            assert is_within_tolerance(
                estimate, len({row.id for changes in in_window for row in changes})
            )
