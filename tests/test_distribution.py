"""Test exact equal-frequency bucket bounds against plain Python, using synthetic data."""

from bisect import bisect_right

from tablewarden.operators import ordering
from tablewarden.operators.distribution import equal_frequency_bounds
from tests.comparing import sort_rows, collect_sorted


def test_bounds_are_exact_while_only_nearby_values_are_materialized(spark, monkeypatch):
    materialized = []
    materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    df = spark.range(60_000).selectExpr(
        "xxhash64(id) AS wide",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id - 30000 END AS skewed",
        "concat(array('', 'Z', 'é', '😀', '￮')[id % 5], id % 50000) AS text",
    )
    expected = []
    for column, column_values in zip(df.columns, zip(*df.collect())):
        values = sorted(value for value in column_values if value is not None)
        bounds = [
            values[max(1, -(-index * len(values) // 100)) - 1] for index in range(101)
        ]
        expected += [
            (column, index, str(bound), bisect_right(values, bound))
            for index, bound in enumerate(bounds)
        ]
    assert collect_sorted(equal_frequency_bounds(df, df.columns, 100)) == sort_rows(
        expected
    )
    assert materialized[0].dropna(how="all", subset=df.columns).count() < 6_000
