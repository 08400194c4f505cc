"""Profile data to discover candidate primary and foreign keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import sum_or_zero
from tablewarden.operators.frames import (
    Frames,
    create_labels_df,
    explode_records,
    make_struct,
    union_all,
)
from tablewarden.operators.portions import split_skewed_keys
from tablewarden.spec import INTEGER_TYPES
from tablewarden.workspace import materialize


def profile_uniqueness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute uniqueness statistics for each non-empty subset of `columns`. Null counts as a value.

    One shuffle on a column serves all subsets containing it, so a row is shuffled once per column, not once per subset.
    Columns are processed in descending order of cardinality, and each shuffle omits those already processed.
    """
    subsets = _subsets(columns)[1:]
    cardinality = dict(
        zip(
            columns,
            df.agg(
                *(F.approx_count_distinct(F.xxhash64(column)) for column in columns)
            ).first(),
        )
    )
    ranked_cols = sorted(columns, key=cardinality.get, reverse=True)
    groups_df = union_all(
        _group_sizes(df.select(ranked_cols[i:]), columns)
        for i in range(len(ranked_cols))
    )
    subsets_df = create_labels_df(
        df.sparkSession, "column_names", [",".join(subset) for subset in subsets]
    )
    size = F.col("size")
    return (
        union_all([groups_df, subsets_df])
        .groupBy("column_names")
        .agg(
            F.count(size).alias("n_distinct"),
            sum_or_zero(F.when(size > 1, size)).alias("n_rows_sharing"),
            F.coalesce(F.max(size), F.lit(0)).alias("largest_group"),
        )
        .withColumn("is_key", F.col("n_rows_sharing") == 0)
    )


def _subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def _group_sizes(df: DataFrame, column_order: Sequence[str]) -> DataFrame:
    """Return the `size` of every group for each column subset that contains the first column.

    `column_names` lists the subset's columns in `column_order`.
    """
    first_col, *other_cols = df.columns
    subsets = [(first_col, *subset) for subset in _subsets(other_cols)]
    labels = [",".join(sorted(subset, key=column_order.index)) for subset in subsets]
    subset_records = explode_records(
        make_struct(
            _subset=subset_id,
            **{
                column: F.when(F.lit(column in subset), F.col(column))
                for column in other_cols
            },
        )
        for subset_id, subset in enumerate(subsets)
    )
    groups_df = union_all(
        split_df.select(first_col, subset_records)
        .groupBy("_subset", *df.columns)
        .agg(F.count("*").alias("_size"))
        for split_df in split_skewed_keys(df, first_col, F.lit(len(subsets)))
    )
    return groups_df.select(
        F.get(F.lit(labels), "_subset").alias("column_names"),
        F.col("_size").alias("size"),
    )


def profile_inclusion_dependencies(frames: Frames) -> DataFrame:
    """Count the distinct values of each string or integer column that occur in each other column of the same kind.

    To avoid pairwise joins, one shuffle collects the set of columns containing each value, and the pairs are derived
    from the few distinct sets. Pairs with no value in common are omitted.
    """
    cell_dfs, qualified_names = [], []
    for table, df in frames.items():
        records = []
        for column, dtype in df.dtypes:
            if dtype == "string" or dtype in INTEGER_TYPES:
                records.append(
                    make_struct(
                        column=len(qualified_names),
                        is_text=dtype == "string",
                        value=F.col(column).cast("string"),
                    )
                )
                qualified_names.append(f"{table}.{column}")
        if records:
            cell_dfs.append(
                df.select(explode_records(records)).where(F.isnotnull("value"))
            )

    occurrences_df = (
        union_all(cell_dfs)
        .groupBy("is_text", "value", "column")
        .agg((F.count("*") > 1).alias("repeats"))
    )
    # A value has at most one row per column here, so the number of columns bounds the size of these lists.
    containing_cols = F.sort_array(F.collect_list(F.struct("column", "repeats"))).alias(
        "holders"
    )
    column_sets_df = (
        occurrences_df.groupBy("is_text", "value")
        .agg(containing_cols)
        .groupBy("holders")
        .count()
    )
    overlaps_df = materialize(
        column_sets_df.withColumn("child", F.explode("holders"))
        .withColumn("parent", F.explode("holders.column"))
        .groupBy(F.col("child.column").alias("child"), "parent")
        .agg(
            F.sum("count").alias("n_contained"),
            F.bool_or("child.repeats").alias("repeats"),
        )
    )

    self_pairs_df = overlaps_df.where("child = parent")
    children_df = self_pairs_df.select(
        "child", F.col("n_contained").alias("n_child_values")
    )
    parents_df = self_pairs_df.select(
        "parent", (~F.col("repeats")).alias("parent_unique")
    )
    pairs_df = (
        overlaps_df.where("child <> parent")
        .join(children_df, "child")
        .join(parents_df, "parent")
    )
    return pairs_df.select(
        F.get(F.lit(qualified_names), "child").alias("child_column"),
        F.get(F.lit(qualified_names), "parent").alias("parent_column"),
        "n_child_values",
        "n_contained",
        "parent_unique",
        F.expr("parent_unique AND n_contained = n_child_values").alias("is_candidate"),
    )
