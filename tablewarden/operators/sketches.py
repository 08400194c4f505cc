"""Approximate statistics computed in a single scan. Only fixed-size sketches are shuffled, never the raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewarden.functions.logic import sum_or_zero
from tablewarden.operators.frames import Frames, make_struct, union_all
from tablewarden.operators.ordering import (
    OrderedGroups,
    SlicedWindowFunction,
    preceding_rows_frame,
)
from tablewarden.operators.profile import FLOAT_BYTES, cells_as_text
from tablewarden.sources.store import MergedView, sums
from tablewarden.workspace import materialize

# 2^14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14

# Partial aggregates are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64

# Per-column statistics, merged from the `summarize_columns` output for each part of a table.
# Only `n_distinct` is approximate.
COLUMN_STATISTICS = MergedView(
    "column_summaries",
    key=["table_name", "column_name"],
    aggregates={
        **sums("n_rows", "n_values", "n_bytes"),
        "sketch": "hll_union_agg(sketch, true)",
    },
    columns=[
        "table_name",
        "column_name",
        "n_rows",
        "try_divide(n_rows - n_values, n_rows) AS null_frac",
        "least(hll_sketch_estimate(sketch), n_values) AS n_distinct",
        "try_divide(n_bytes, n_values) AS avg_width",
    ],
)


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )


def summarize_columns(frames: Frames) -> DataFrame:
    """Return one fixed-size summary row per table and column, which `COLUMN_STATISTICS` can merge incrementally."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        def summarize_column(column: str, dtype: str) -> Column:
            width = (
                F.lit(FLOAT_BYTES[dtype])
                if dtype in FLOAT_BYTES
                else F.octet_length(F.col(column).cast("string"))
            )
            counts = {
                "n_values": F.count(column),
                "n_bytes": sum_or_zero(F.when(F.isnotnull(column), width)),
            }
            return make_struct(
                column_name=column,
                n_rows=F.count("_is_row"),
                **counts,
                sketch=distinct_sketch(column),
            )

        # Append an all-null row so that an empty table still produces summaries.
        padded_df = union_all(
            [
                df.withColumn("_is_row", F.lit(True)),
                df.sparkSession.range(0, 1, 1, 1).select(),
            ]
        )
        summaries = F.array(
            *(summarize_column(column, dtype) for column, dtype in df.dtypes)
        ).alias("summaries")
        partial_df = padded_df.groupBy(_merge_group_id()).agg(summaries)
        return partial_df.select(F.lit(name).alias("table_name"), F.inline("summaries"))

    return COLUMN_STATISTICS.merge(
        union_all(summarize_table(name, df) for name, df in frames.items())
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return `n_rows` and the estimated `n_distinct` of each column, per group and overall (flagged `is_total`)."""
    aggregates = {
        column: (distinct_sketch(column), F.hll_union_agg(column, True))
        for column in columns
    }
    merged_df = _aggregate_with_total(df, by, aggregates)
    estimate_cols = [
        F.least(F.hll_sketch_estimate(column), "n_rows").alias(column)
        for column in columns
    ]
    estimates_df = merged_df.unpivot(
        ["is_total", by, "n_rows"], estimate_cols, "column_name", "n_distinct"
    )
    return estimates_df.select("is_total", by, "column_name", "n_rows", "n_distinct")


def approx_quantile_bounds(
    df: DataFrame, column: str, by: str, n_buckets: int, rank_error: float
) -> DataFrame:
    """Return equal-frequency bucket bounds for the non-null integers, per group and overall (flagged `is_total`).

    The outer bounds are the exact minimum and maximum. Each inner bound is a value from the group, and the probability
    that its normalized rank error exceeds `rank_error` is less than one in a million.
    """
    # A KLL sketch of size k has a rank error within 2.296 / k^0.9723 at 99% confidence.
    # Twice that is five standard deviations.
    k = max(8, math.ceil((2 * 2.296 / rank_error) ** (1 / 0.9723)))
    aggregates = {
        "least": (F.min(column), F.min("least")),
        "greatest": (F.max(column), F.max("greatest")),
        "sketch": (
            F.kll_sketch_agg_bigint(column, k),
            F.kll_merge_agg_bigint("sketch", k),
        ),
    }
    merged_df = _aggregate_with_total(
        df.where(F.isnotnull(column)), by, aggregates
    ).where("n_rows > 0")
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    inner_bounds = (
        [F.kll_sketch_get_quantile_bigint("sketch", F.lit(probabilities))]
        if probabilities
        else []
    )
    bounds = F.concat(F.array("least"), *inner_bounds, F.array("greatest")).cast(
        ArrayType(df.schema[column].dataType)
    )
    return merged_df.select(
        "is_total", by, "n_rows", F.posexplode(bounds).alias("bound_no", "bound")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each column's values that occur in at least `share` of the rows, with `n_rows_estimate` and `table_rows`.

    There are no false negatives, no value below `share / 2` is reported, and estimates are off by at most `share / 4`
    of the rows.
    """
    # A frequent-items sketch that tracks k values has a count error of less than 3.5 / k of the rows.
    max_items = math.ceil(3.5 / (share / 4))
    cutoff = share * 3 / 4
    partial_df = (
        cells_as_text(df, columns)
        .groupBy("column_name", _merge_group_id())
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(value, {max_items})").alias("sketch"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("table_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    estimates_df = merged_df.select(
        "column_name",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")).alias(
            "value", "n_rows_estimate"
        ),
        "table_rows",
    )
    return estimates_df.where(
        F.isnotnull("value")
        & (F.col("n_rows_estimate") >= cutoff * F.col("table_rows"))
    )


def approx_distinct_over_time(
    daily_df: DataFrame, day_col: str, sketch_col: str, window_days: int
) -> DataFrame:
    """Estimate daily (`in_day`), trailing-window (`in_window`) and cumulative (`in_total`) distinct counts.

    `daily_df` must have one `distinct_sketch` per day.
    """

    def merge_sketches(left: Column, right: Column) -> Column:
        return F.coalesce(F.hll_union(left, right, True), left, right)

    def merge_preceding(values: Column, window: WindowSpec) -> Column:
        return F.when(
            F.row_number().over(window) > 1,
            F.hll_union_agg(values).over(preceding_rows_frame(window)),
        )

    preceding_union = SlicedWindowFunction(
        F.col(sketch_col),
        merge_preceding,
        lambda values, _: F.hll_union_agg(values),
        merge_sketches,
    )
    cumulative_df = (
        OrderedGroups.of(daily_df, [], [day_col]).scan(_earlier=preceding_union).rows
    )
    covered_days = F.explode(F.sequence(day_col, F.date_add(day_col, window_days - 1)))
    rolling_df = (
        daily_df.select(covered_days.alias(day_col), sketch_col)
        .groupBy(day_col)
        .agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias("in_window"))
    )
    estimates = {
        "in_day": F.hll_sketch_estimate(sketch_col),
        "in_total": F.hll_sketch_estimate(
            merge_sketches(F.col(sketch_col), F.col("_earlier"))
        ),
    }
    return (
        cumulative_df.withColumns(estimates)
        .drop(sketch_col, "_earlier")
        .join(rolling_df, day_col)
    )


def uniform_sample(
    df: DataFrame, key: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample exactly `size` rows, or all if there are fewer. `weight` is the number of input rows each one represents.

    The sample is the rows with the smallest seeded key hashes, so it doesn't depend on the physical data layout.
    A hash threshold first filters the input to slightly more than `size` rows, which keeps the sort cheap.
    """
    if size < 1:
        raise ValueError("the sample size must be positive")
    n_rows = df.count()
    n_sampled = min(size, n_rows)
    key_hash = F.xxhash64(F.lit(seed).cast("bigint"), *key)
    n_expected = size + 6 * math.sqrt(size) + 10
    while (
        candidates_df := materialize(
            df.where((key_hash / 2.0**64 + 0.5) * n_rows <= n_expected)
        )
    ).count() < n_sampled:
        n_expected *= 2
    return (
        candidates_df.orderBy(key_hash, *key)
        .limit(size)
        .withColumn("weight", F.lit(n_rows / max(n_sampled, 1)))
    )


def _aggregate_with_total(
    df: DataFrame, by: str, aggregates: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute `n_rows` and `aggregates` per group and overall. Each aggregate is a (partial, merge) expression pair.

    After the first shuffle, each group, and then the total, has at most `MERGE_GROUPS` partial results to merge.
    """
    aggregates = {"n_rows": (F.count("*"), sum_or_zero("n_rows")), **aggregates}
    partial_aggs, merge_aggs = (
        [pair[phase].alias(name) for name, pair in aggregates.items()]
        for phase in (0, 1)
    )
    partial_df = materialize(df.groupBy(by, _merge_group_id()).agg(*partial_aggs))
    per_group_df = partial_df.groupBy(by).agg(*merge_aggs)
    total_df = partial_df.groupBy("_merge_group").agg(*merge_aggs).agg(*merge_aggs)
    return union_all(
        [
            per_group_df.withColumn("is_total", F.lit(False)),
            total_df.withColumn("is_total", F.lit(True)),
        ]
    )


def _merge_group_id() -> Column:
    """Assign each partition to a merge group. Every row counts once in the total, regardless of its group."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
