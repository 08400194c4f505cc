"""Order-dependent operations that scale to groups of any size.

A window sends each whole group to one task, which fails when one key holds a third of the rows. Here the rows are
first range-partitioned into evenly sized slices. Windows run within each slice, and the few groups that span a slice
boundary are corrected using one summary row per slice.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewarden.workspace import materialize


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `over` applies it to the rows of a slice, and again to the summaries of a group's slices. `summarize` aggregates
    the values of a slice, given their sort key. `combine` merges a row's slice-local result with the cross-slice
    result from the summaries, which is null for a group contained in one slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_before(value: Column) -> SlicedWindowFunction:
    """Sum `value` over the group's preceding rows. The first row gets 0."""
    return SlicedWindowFunction(
        value,
        over=lambda values, window: F.sum(values).over(preceding_rows_frame(window)),
        summarize=lambda values, _: F.sum(values),
        combine=lambda local, cross_slice: F.coalesce(local, F.lit(0))
        + F.coalesce(cross_slice, F.lit(0)),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` over all rows of the group."""
    return SlicedWindowFunction(
        value,
        over=lambda values, window: F.sum(values).over(unbounded_frame(window)),
        summarize=lambda values, _: F.sum(values),
        combine=lambda local, cross_slice: F.coalesce(cross_slice, local),
    )


def last_before(value: Column) -> SlicedWindowFunction:
    """Get the last non-null value among the group's preceding rows."""
    return SlicedWindowFunction(
        value,
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            preceding_rows_frame(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Get the value from the group's next row. The last row gets null."""
    return SlicedWindowFunction(
        F.struct(value.alias("value")),
        over=lambda values, window: F.lead(values).over(window),
        summarize=F.min_by,
        combine=lambda local, cross_slice: F.coalesce(local, cross_slice)["value"],
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned into slices on `by`, then `order`. `order` must be unique within each group."""

    sliced: DataFrame
    n_slices: int
    by: Sequence[str]
    order: Sequence[str]
    few_groups: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        few_groups: bool = False,
    ) -> OrderedGroups:
        """Range-partition `df` into slices. An empty `by` treats all rows as one group.

        Spark picks the boundaries from a random sample, so the result is materialized to keep them fixed across passes.

        Set `few_groups` when there are far fewer groups than rows. `scan` then summarizes every group, skipping the
        pass that finds the groups at slice boundaries. It does not affect the result.
        """
        sliced_df = df.repartitionByRange(*by, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        if not by:
            sliced_df = sliced_df.withColumn("_all", F.lit(True))
            by = ["_all"]
        materialized_df = materialize(sliced_df)
        return cls(
            materialized_df,
            max(1, len(materialized_df.inputFiles())),
            by,
            order,
            few_groups,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_all")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows for a subsequent scan, preserving the existing slices."""
        return dataclasses.replace(
            self, sliced=materialize(self.sliced.where(condition))
        )

    def scan(self, **window_fns: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function, named after its keyword."""
        # Wrap the group keys in a struct to make the join null-safe.
        df = self.sliced.withColumn("_group", F.struct(*self.by))
        slice_window = Window.partitionBy("_slice", *self.by).orderBy(*self.order)
        local_df = df.repartitionById(self.n_slices, "_slice").withColumns(
            {name: fn.over(fn.value, slice_window) for name, fn in window_fns.items()}
        )
        # Only a slice's first and last groups can span a boundary, so this broadcasts at most two rows per slice.
        joined_df = local_df.join(
            F.broadcast(self._from_other_slices(df, window_fns)),
            ["_slice", "_group"],
            "left",
        )
        combined = [
            fn.combine(F.col(name), F.col(f"_outside_{name}")).alias(name)
            for name, fn in window_fns.items()
        ]
        return dataclasses.replace(
            self, sliced=joined_df.select(*self.sliced.columns, *combined)
        )

    def _from_other_slices(
        self, df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        def summarize_slices(input_df: DataFrame) -> DataFrame:
            return input_df.groupBy("_group", "_slice").agg(
                *(
                    fn.summarize(fn.value, F.struct(*self.order)).alias(name)
                    for name, fn in window_fns.items()
                )
            )

        group_window = Window.partitionBy("_group").orderBy("_slice")
        if self.few_groups:
            spans_slices = F.count("*").over(unbounded_frame(group_window)) > 1
            summaries_df = (
                summarize_slices(df)
                .withColumn("_straddles", spans_slices)
                .where("_straddles")
            )
        else:
            first_groups_df = (
                df.groupBy("_slice")
                .agg(F.min("_group").alias("_group"))
                .select("_group")
            )
            summaries_df = summarize_slices(
                df.join(F.broadcast(first_groups_df), "_group", "left_semi")
            )
        cross_slice = [
            fn.over(F.col(name), group_window).alias(f"_outside_{name}")
            for name, fn in window_fns.items()
        ]
        return summaries_df.select("_slice", "_group", *cross_slice)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, plus any `aggregates` over all rows of the key, named by keyword.

    With map-side aggregation, a skewed key costs only one shuffled row per task.
    """
    other_cols = [
        column for column in df.columns if column not in (*key, *order, *aggregates)
    ]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*order, *other_cols)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    added_cols = [name for name in aggregates if name not in df.columns]
    return latest_df.select("*", "_latest.*").select(*df.columns, *added_cols)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with their 1-based row number in `place`.

    Below its window group limit threshold, Spark keeps only `n` rows per group in each task before the shuffle. For
    larger `n`, a first pass over salted groups has the same effect.
    """

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates_df.withColumn("place", row_number).where(F.col("place") <= n)

    conf = df.sparkSession.conf
    if n >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = keep_top_n(df, *by, salt)
    return keep_top_n(df, *by)
