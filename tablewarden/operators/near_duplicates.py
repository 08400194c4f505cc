"""Cluster strings within an edit distance of one, without pairwise comparisons.

Two strings are within one edit if and only if both match a pattern `left?right`, where `?` matches zero or one
character. All strings matching a pattern are within one edit of each other, so each only needs an edge to the first.

A string of n characters matches 2n + 1 patterns. To avoid generating them all, a pattern is split into about sqrt(n)
chunks, and a chunk is expanded only if its context (prefix and suffix) also occurs in another string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.operators.components import connected_components
from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.portions import split_skewed_keys
from tablewarden.workspace import materialize


def cluster_by_edit_distance(
    df: DataFrame, key: str, text: Column, within: Sequence[str]
) -> DataFrame:
    """Cluster rows that match on the blocking columns `within` and whose texts are connected by chains of single edits.

    Returns `key`, `cluster_id` (the cluster's smallest key) and `cluster_size` for clusters of two or more rows.
    Rows with a null in `text` or in any `within` column are excluded.
    """
    texts_df = df.select(key, *within, text.alias("_text")).dropna()
    splits = split_skewed_keys(
        texts_df.withColumn("_group", F.xxhash64(*within, F.lit(0))), "_group", F.lit(1)
    )
    aggs = [F.min(key).alias("node"), F.count("*").alias("_n_rows")]
    nodes_df = materialize(
        union_all(
            split_df.groupBy("_group", *within, "_text").agg(*aggs)
            for split_df in splits
        )
    )
    roots_df = connected_components(_links(nodes_df, within))
    labelled_df = nodes_df.join(roots_df, "node", "left").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    sizes_df = materialize(
        labelled_df.groupBy("cluster_id")
        .agg(F.sum("_n_rows").alias("cluster_size"))
        .where("cluster_size > 1")
    )
    clustered_df = lookup_join(
        labelled_df, sizes_df, ["cluster_id"], spread_by=["node"]
    )
    cluster_lookup_df = materialize(
        clustered_df.select(*within, "_text", "cluster_id", "cluster_size")
    )
    members_df = lookup_join(
        texts_df, cluster_lookup_df, [*within, "_text"], spread_by=[key]
    )
    return members_df.select(key, "cluster_id", "cluster_size")


def _links(nodes_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Build edges between strings within one edit, partitioning chunks by group, or by context for skewed groups."""
    regular_df, skewed_df = split_skewed_keys(
        nodes_df, "_group", 2 * F.ceil(F.sqrt(F.length("_text") + 1))
    )
    rare_df, frequent_df = split_skewed_keys(
        _split_into_chunks(skewed_df, within), "context", F.lit(1)
    )
    return union_all(
        map(
            _build_chunk_edges,
            [
                _filter_shared_contexts(_split_into_chunks(regular_df, within)),
                _filter_shared_contexts(rare_df),
                frequent_df,
            ],
        )
    )


def _filter_shared_contexts(chunks: DataFrame) -> DataFrame:
    """Keep the chunks whose context occurs more than once, since only those can produce an edge."""
    context_count = F.count("*").over(Window.partitionBy("context", "_group"))
    return chunks.withColumn("n_alike", context_count).where("n_alike > 1")


def _build_chunk_edges(chunks: DataFrame) -> DataFrame:
    chunk_text = F.col("inner")
    wildcard_len = F.col("taken")
    offset = F.col("at")
    patterns_df = chunks.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(chunk_text) - wildcard_len))
    ).withColumns(
        {
            "left": F.left(chunk_text, offset),
            "right": F.substr(chunk_text, offset + wildcard_len + 1),
        }
    )
    # Strings matching a pattern differ in one character, so the alphabet size bounds each window partition.
    pattern_window = Window.partitionBy(
        "context", "_group", "context_check", "left", "right"
    )
    return patterns_df.select("node", F.min("node").over(pattern_window).alias("first"))


def _split_into_chunks(nodes_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Return one row per chunk, with its `inner` text and two independent hashes of its context.

    The `taken` column is the number of characters matched by the wildcard, 0 or 1.
    """
    text = F.col("_text")
    wildcard_len = F.col("taken")
    start = F.col("start")
    pattern_length = F.col("pattern_length")
    step = F.col("step")
    offsets_df = (
        nodes_df.withColumn("taken", F.explode(F.lit([0, 1])))
        .withColumn("pattern_length", F.length(text) + 1 - wildcard_len)
        .where(pattern_length > 0)
        .withColumn("step", F.ceil(F.sqrt(pattern_length)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), pattern_length - 1, step)))
    )
    width = step - 1 + wildcard_len
    context_cols = [
        *map(F.col, within),
        pattern_length,
        F.left(text, start),
        F.substr(text, start + width + 1),
    ]
    return offsets_df.select(
        "_group",
        "node",
        "taken",
        F.substr(text, start + 1, width).alias("inner"),
        F.xxhash64(*context_cols).alias("context"),
        F.xxhash64(*reversed(context_cols)).alias("context_check"),
    )
