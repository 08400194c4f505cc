"""Test candidate key discovery on synthetic data: results against a Python reference, shuffle size and task size."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewarden.operators import portions
from tablewarden.operators.key_discovery import profile_uniqueness
from tests.comparing import sort_rows, collect_sorted


def test_shuffles_rows_once_per_column_not_per_subset(spark, capsys):
    columns = ["a", "b", "c", "d"]
    report_df = profile_uniqueness(
        spark.range(2000).select(*(F.col("id").alias(name) for name in columns)),
        columns,
    )
    assert [row.n_distinct for row in report_df.collect()] == [2000] * 15
    report_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)\)", capsys.readouterr().out
    )
    assert 2000 <= sum(map(float, shuffle_row_counts)) < 5 * 2000


@pytest.mark.usefixtures("as_if_large")
def test_counts_are_exact_with_skew_nulls_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 100)
    rows = [(("hot", None, str(i))[i % 3], i % 50 or None, i % 2) for i in range(400)]
    rows += rows[:30]
    expected = []
    for indices in (
        subset for size in (1, 2, 3) for subset in combinations(range(3), size)
    ):
        group_sizes = Counter(tuple(row[i] for i in indices) for row in rows).values()
        n_duplicates = sum(size for size in group_sizes if size > 1)
        expected.append(
            (
                ",".join("abc"[i] for i in indices),
                len(group_sizes),
                n_duplicates,
                max(group_sizes),
                not n_duplicates,
            )
        )
    assert collect_sorted(
        profile_uniqueness(spark.createDataFrame(rows, "a string, b int, c int"), "abc")
    ) == sort_rows(expected)


def test_split_bounds_partition_size_and_isolates_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 400)
    df = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    )
    non_skewed_df, skewed_df = portions.split_skewed_keys(df, "key", F.lit(2))
    partition_sizes = [
        size
        for _, size in non_skewed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        max(partition_sizes) < 300 and sum(partition_sizes) + skewed_df.count() == 8000
    )
    assert skewed_df.where("key IS NULL").count() == 4000
