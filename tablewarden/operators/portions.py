"""Partition data ahead of an explode, so that the fan-out happens after the shuffle and in tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import KEY_BUCKETS

# A task can group or sort this many narrow rows in a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def split_skewed_keys(
    df: DataFrame, key: str, weight: Column
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with skewed keys, given that each expands into `weight` rows.

    The first DataFrame is repartitioned by `key`, with a partition count based on its total weight, so aggregations
    and windows that include `key` need no further shuffle. The second holds the keys too large for one task, which the
    caller should shuffle on a finer-grained key. All rows with the same key, including null, are in the same DataFrame.
    """
    bucket = F.pmod(F.xxhash64(key), KEY_BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).agg(F.sum(weight)).collect())
    skew_threshold = max(ROWS_PER_TASK, 4 * sum(bucket_sizes.values()) // KEY_BUCKETS)
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    n_tasks = math.ceil(
        sum(size for size in bucket_sizes.values() if size <= skew_threshold)
        / ROWS_PER_TASK
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.where(~is_skewed).repartition(max(n_tasks, parallelism), key), df.where(
        is_skewed
    )
