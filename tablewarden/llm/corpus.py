"""Helpers for selecting a corpus's `doc_id` and `text` columns and matching results back to the full rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bloom import sparse_join, unique_column_name
from tablewarden.operators.sizing import estimate_size_bytes

# Identifies a row even if its id is null or shared with another text. Only exact duplicates have the same key.
ROW_KEY = ("doc", "stamp")

# Minimum size of a Spark file split.
_MIN_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `select_texts(docs)` with the `ROW_KEY` columns added."""
    return select_texts(docs).withColumns(dict(zip(ROW_KEY, _row_key())))


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join `docs` with the materialized `keys_to_drop` on `ROW_KEY`. Most retained rows avoid the shuffle."""
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    keyed = docs.withColumns(dict(zip(key_cols, _row_key())))
    return sparse_join(
        keyed, keys_to_drop.select(*ROW_KEY).toDF(*key_cols), key_cols, "left_anti"
    ).drop(*key_cols)


def repartition_if_small(texts: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small to give every core a file split. Use before CPU-heavy processing."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(texts)
    n_partitions = min(cores, 16 * size // _MIN_SPLIT_BYTES)
    return (
        texts.repartition(n_partitions, "doc_id")
        if n_partitions > 1 and size < cores * _MIN_SPLIT_BYTES
        else texts
    )


def _row_key() -> tuple[Column, Column]:
    doc_id = F.col("doc_id").cast("bigint")
    return F.coalesce(doc_id, F.lit(0)), F.xxhash64(doc_id, text_or_empty())
