"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import format_key_columns
from tablewarden.spec import DatabaseSpec

Frames = Mapping[str, DataFrame]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_all_tables(frames: Frames, database: DatabaseSpec) -> DataFrame:
    """Union all tables into one report with `table_name`, the key from `format_key_columns` and all value columns."""
    value_columns = {column for table in database for column in table.value_columns}
    return union_all(
        frames[table.name]
        .select(
            F.lit(table.name).alias("table_name"),
            *format_key_columns(table, filler=""),
            "*",
        )
        .drop(*set(table.key) - value_columns)
        for table in database
    )


def make_struct(**values: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator for `select` that explodes each input row into one row per record."""
    return F.inline(F.array(*records))


def create_labels_df(
    spark: SparkSession, output_column: str, values: Sequence[str]
) -> DataFrame:
    """Create one row per value. Union the result with a grouped report's input to keep empty groups in the report."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(output_column)
    )


def with_pushdown_barrier(
    df: DataFrame, output_column: str, expression: Column
) -> DataFrame:
    """Add a column behind a predicate pushdown barrier, so it can be filtered on without being recomputed.

    Spark pushes a filter below the projections that it depends on by inlining their expressions, which would
    re-evaluate a whole chain of parsing steps many times. It cannot push a filter below the generator of its column.
    """
    return df.withColumn(output_column, F.explode(F.array(expression)))
