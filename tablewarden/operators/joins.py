"""A many-to-few join that stays balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.sizing import within_broadcast_threshold
from tablewarden.workspace import materialize

# Number of hash buckets used to count keys. Bounds the size of the broadcast table of skewed buckets.
KEY_BUCKETS = 32768

# Each salt of a skewed key covers about a quarter of a partition, so a few can safely hash to the same partition.
SALTS_PER_PARTITION = 4

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Compute `df.join(lookup_df, on, how)`, where `lookup_df` has few rows per key and `df` may be skewed.

    `spread_by` lists the columns hashed into the salt, which should distinguish rows with the same join key. Leave it
    empty if `df` also has few rows per key. Exact duplicates get the same salt, so deduplicate them first.

    If one side is within Spark's broadcast threshold, the other is not shuffled. Otherwise skewed keys are salted.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    on = list(on)
    if within_broadcast_threshold(lookup_df):
        return df.join(lookup_df, on, how)
    if within_broadcast_threshold(df):
        # Spark cannot broadcast the left side of a left join, but its keys can pre-filter the right side.
        return df.join(
            (
                lookup_df
                if how == "inner"
                else lookup_df.join(df.select(*on), on, "left_semi")
            ),
            on,
            how,
        )
    return (
        _salted_join(df, lookup_df, on, how, spread_by)
        if spread_by
        else df.join(lookup_df, on, how)
    )


def mark_matches(
    df: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    flag_col: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a non-null boolean column `flag_col` indicating whether the row's join key occurs in `keys_df`."""
    flags_df = keys_df.select(*on).dropna().distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, flags_df, on, "left", spread_by=spread_by).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Detect skew in one pass over the join keys, salt the skewed keys, and replicate their lookup rows per salt.

    The salt is deterministic, so a retried task sends every row to the same partition.
    """
    bucket = F.pmod(
        F.xxhash64(*(F.col(key).try_cast(df.schema[key].dataType) for key in on)),
        KEY_BUCKETS,
    )
    skewed_df = _skewed_buckets(df.select(bucket.alias("_bucket")))

    def add_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("_bucket", bucket).join(
            F.broadcast(skewed_df), "_bucket", "left"
        )

    n_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = add_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), n_salts)
    )
    replicated_df = add_salt_count(lookup_df).select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop(
        "_bucket", "_pieces", "_salt"
    )


def _skewed_buckets(buckets_df: DataFrame) -> DataFrame:
    """Return the skewed buckets and the number of salts each one needs."""
    counts_df = materialize(buckets_df.groupBy("_bucket").count())
    total_rows = counts_df.agg(F.sum("count")).first()[0] or 1
    n_partitions = int(buckets_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        1, total_rows // min(n_partitions * SALTS_PER_PARTITION, KEY_BUCKETS // 4)
    )
    return counts_df.select(
        "_bucket", F.ceil(F.col("count") / rows_per_salt).alias("_pieces")
    ).where("_pieces > 1")
