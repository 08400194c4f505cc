"""Exact quantiles and distances between distributions, for groups of any size."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewarden.operators.frames import explode_records, make_struct
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import (
    OrderedGroups,
    unbounded_frame,
    preceding_rows_frame,
    group_sum,
    sum_before,
)
from tablewarden.workspace import materialize

# Each column is split into at most 2 ** _SPLIT_POINT_LEVELS value ranges. For strings, a prefix suffices as a split point.
_SPLIT_POINT_LEVELS = 13
_SPLIT_POINT_MAX_CHARS = 128


def cumulative_counts(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count each group's rows at (`n_rows`) and below (`n_below`) each distinct `order` value, and in total (`n_total`)."""
    counts = df.groupBy(*by, *order).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("n_rows")
    )
    n_rows = F.col("n_rows")
    return (
        OrderedGroups.of(counts, by, order)
        .scan(n_below=sum_before(n_rows), n_total=group_sum(n_rows))
        .rows
    )


def is_median() -> Column:
    """Return whether a row of `cumulative_counts` holds the lower median, at position ceiling(n / 2)."""
    return F.expr("2 * n_below < n_total AND 2 * (n_below + n_rows) >= n_total")


def compute_medians(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the lower `median` of the non-null values in each group."""
    counts = cumulative_counts(df.where(F.isnotnull(column)), [column], by)
    return counts.where(is_median()).select(*by, F.col(column).alias("median"))


def equal_frequency_bounds(
    df: DataFrame, columns: Sequence[str], n_buckets: int
) -> DataFrame:
    """Compute the bounds 0 to `n_buckets` that split each column's non-null values into equal-frequency buckets.

    Bound b is the value at position max(1, ceiling(b * n / n_buckets)), as a string. All columns share the same scans.
    The first counts the rows in each value range, and the second counts individual values only in ranges that contain
    a bound. These counts are split into slices, and only the slices that contain a bound are sorted.
    """
    first_bound = F.expr(f"IF(n_below = 0, 0, n_below * {n_buckets:d} DIV n_total + 1)")
    last_bound = F.expr(f"(n_below + n_rows) * {n_buckets:d} DIV n_total")

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_rows").over(preceding_rows_frame(window)), F.lit(0))

    def find_ranges_with_bounds(counts: DataFrame, range_column: str) -> DataFrame:
        column_window = Window.partitionBy("column_name").orderBy(range_column)
        sizes = counts.groupBy("column_name", range_column).agg(
            F.sum("n_rows").alias("n_rows")
        )
        totals = {
            "n_below": count_preceding_rows(column_window),
            "n_total": F.sum("n_rows").over(unbounded_frame(column_window)),
        }
        # The broadcast is small: at most one range per column and bound.
        return F.broadcast(
            sizes.withColumns(totals).where(first_bound <= last_bound).drop("n_rows")
        )

    cells = _bucket_cells_by_range(df, columns).withColumn("n_rows", F.lit(1))
    marked = cells.join(
        find_ranges_with_bounds(cells, "_stretch"), ["column_name", "_stretch"], "left"
    )
    values = [
        F.when(F.isnotnull("n_total"), F.col(column)).alias(column)
        for column in columns
    ]
    counts = marked.groupBy("column_name", "_stretch", *values).agg(
        F.count("*").alias("n_rows")
    )

    slice_keys = ["column_name", "_slice"]
    order = ["_stretch", *columns]
    sliced = OrderedGroups.of(counts, ["column_name"], order).sliced
    bound_slices = sliced.join(find_ranges_with_bounds(sliced, "_slice"), slice_keys)
    slice_window = Window.partitionBy(slice_keys).orderBy(*order)
    cumulative = bound_slices.withColumn(
        "n_below", F.col("n_below") + count_preceding_rows(slice_window)
    )
    return cumulative.where(first_bound <= last_bound).select(
        "column_name",
        F.explode(F.sequence(first_bound.cast("int"), last_bound.cast("int"))).alias(
            "bound_no"
        ),
        F.coalesce(*(F.col(column).cast("string") for column in columns)).alias(
            "bound"
        ),
        (F.col("n_below") + F.col("n_rows")).alias("n_at_or_below"),
    )


def _bucket_cells_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null cell: `column_name`, the value in its own column, and its range index as `_stretch`.

    The index is found by binary search over the split points. For any split points, it is monotonic in the value.
    """
    split_points = _sample_split_points(df, columns)
    index_columns = {name: f"_stretch_{index}" for index, name in enumerate(columns)}

    def binary_search_step(name: str, step: int) -> Column:
        array_type = ArrayType(df.schema[name].dataType)
        midpoints = F.from_json(
            F.lit(json.dumps(split_points[name][step - 1 :: 2 * step])), array_type
        )
        return 2 * F.col(index_columns[name]) + F.when(
            F.get(midpoints, index_columns[name]) <= F.col(name), 1
        ).otherwise(0)

    bucketed = df.select(*columns).withColumns(
        dict.fromkeys(index_columns.values(), F.lit(0))
    )
    for level in reversed(range(_SPLIT_POINT_LEVELS)):
        bucketed = bucketed.withColumns(
            {
                index_columns[name]: binary_search_step(name, 2**level)
                for name in columns
            }
        )

    def cell_struct(name: str) -> Column:
        values = {
            column: F.when(F.lit(column == name), F.col(column)) for column in columns
        }
        return make_struct(
            column_name=name, _stretch=F.col(index_columns[name]), **values
        )

    return bucketed.select(explode_records(map(cell_struct, columns))).dropna(
        how="all", subset=list(columns)
    )


def _sample_split_points(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return sorted split points per column from a bounded sample, as JSON values. They only affect performance."""
    sample = df.sample(
        min(1.0, 0.9 * 2**_SPLIT_POINT_LEVELS / max(1, df.count())), seed=0
    )
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    sample = sample.withColumns(
        {name: F.left(name, F.lit(_SPLIT_POINT_MAX_CHARS)) for name in string_columns}
    )
    json_arrays = sample.agg(
        *(F.to_json(F.sort_array(F.collect_set(name))) for name in columns)
    ).first()
    return dict(zip(columns, map(json.loads, json_arrays)))


def compute_drift(
    samples: DataFrame, baseline: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Compute `n_values`, `median` and the Kolmogorov-Smirnov `distance` to `baseline` for each group of `samples`.

    Between consecutive values of a group, its empirical CDF is constant while the baseline's can only increase. The
    largest gap is therefore at or just below one of those values, so the baseline CDF is needed only at those points.
    """
    samples = samples.where(F.isnotnull(column))
    baseline = baseline.where(F.isnotnull(column))
    points = baseline.select(column, F.lit(1).alias("weight")).union(
        samples.select(column, F.lit(0))
    )
    cdf_below = F.try_divide("n_below", "n_total")
    cdf_at = F.try_divide(F.col("n_below") + F.col("n_rows"), "n_total")
    baseline_cdf = cumulative_counts(points, [column], weight=F.col("weight")).select(
        column, cdf_below.alias("_below"), cdf_at.alias("_up_to")
    )
    joined = lookup_join(
        cumulative_counts(samples, [column], by),
        materialize(baseline_cdf),
        [column],
        spread_by=by,
    )
    return joined.groupBy(*by).agg(
        F.sum("n_rows").alias("n_values"),
        F.max(F.when(is_median(), F.col(column))).alias("median"),
        F.max(
            F.greatest(
                F.abs(cdf_below - F.col("_below")), F.abs(cdf_at - F.col("_up_to"))
            )
        ).alias("distance"),
    )
