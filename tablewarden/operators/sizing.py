"""Performance heuristics based on the optimizer's size estimates. None of them affects query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Minimum on-disk input size for a task's parsing time to outweigh its startup overhead.
_MIN_BYTES_PER_TASK = 128 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size from the input files, scaled to the columns in use. Joins use their worst-case output size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def within_broadcast_threshold(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition a small input so that expensive per-row work doesn't run in one task. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = estimate_size_bytes(df) // _MIN_BYTES_PER_TASK
    return (
        df.repartition(min(max_tasks, parallelism), *by)
        if 1 < max_tasks < 8 * parallelism
        else df
    )
