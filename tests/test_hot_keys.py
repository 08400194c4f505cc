"""Test that salted joins and ordered scans match native Spark results while distributing hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewarden.operators import ordering
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import OrderedGroups
from tablewarden.session import session_settings
from tests.comparing import collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are 7, a quarter are null, and `value` has long runs of nulls."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CAST(CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id % 101 END AS INT) AS key",
        "IF(id % 7 < 2 AND id NOT BETWEEN 500 AND 5500, id, NULL) AS value",
    )


def largest_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / df.count()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_rows = [
        (7, "hot"),
        (7, "again"),
        (8, "cold"),
        (None, "null"),
        (2**40, "wide"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, label string")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted(salted_df) == collect_sorted(unsalted_df)


def test_salted_join_reduces_partition_skew(spark, skewed):
    lookup_df = spark.range(101).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert (
        largest_partition_fraction(
            lookup_join(skewed, lookup_df, ["key"], "left", spread_by=["id"])
        )
        < 0.4
    )


@pytest.mark.parametrize("few_groups", [False, True])
@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_scans_match_window_functions(skewed, by, few_groups):
    value = F.col("value")
    scanned = OrderedGroups.of(skewed, by, ["id"], few_groups).scan(
        before=ordering.sum_before(value),
        total=ordering.group_sum(value),
        last=ordering.last_before(value),
        following=ordering.next_value(value),
    )
    window = Window.partitionBy(*by).orderBy("id")
    expected_df = skewed.select(
        "*",
        F.coalesce(F.sum(value).over(ordering.preceding_rows_frame(window)), F.lit(0)),
        F.sum(value).over(ordering.unbounded_frame(window)),
        F.last(value, ignorenulls=True).over(ordering.preceding_rows_frame(window)),
        F.lead(value).over(window),
    )
    assert collect_sorted(scanned.rows) == collect_sorted(expected_df)
    assert largest_partition_fraction(scanned.rows) < 0.3


@pytest.mark.parametrize("group_limit_threshold", ["1000", "-1"])
def test_top_rows_per_group(spark, skewed, group_limit_threshold):
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold}
    ):
        top_df = ordering.top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
        assert collect_sorted(top_df.where("key = 7").select("place", "id")) == [
            (1, N_ROWS - 2),
            (2, N_ROWS - 4),
        ]


def test_latest_per_key_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("b", None, "only")],
        "key string, at int, v string",
    )
    latest_df = ordering.latest_per_key(df, ["key"], ["at"], n=F.count("*"))
    assert collect_sorted(latest_df) == [("a", 2, None, 2), ("b", None, "only", 1)]
