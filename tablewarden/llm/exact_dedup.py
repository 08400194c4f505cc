"""Exact deduplication with two-pass Bloom filtering, using only DataFrame functions.

The first pass builds a filter of the hashes seen more than once. The second probes it: rows that miss are unique and
skip the shuffle, so only candidate duplicates are shuffled and compared by SHA-256.

Texts are compared without normalization, except that null equals empty. The row with the largest id in each duplicate
group is kept; null ids rank lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bloom import BloomFilter
from tablewarden.llm.corpus import text_or_empty, select_texts
from tablewarden.operators.joins import lookup_join
from tablewarden.workspace import materialize


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Flag exact duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` per input row.

    Identical rows each count towards the group size and get the same result. Texts are read once and are not
    truncated. Other columns are ignored, and empty input produces an empty result.
    """
    digests = materialize(
        select_texts(docs).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest")
        )
    )
    digest_hash = F.xxhash64("digest")
    unique, candidates = BloomFilter.of_repeats(digests, digest_hash).split(
        digests, digest_hash
    )
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    with_groups = lookup_join(
        candidates, materialize(groups), ["digest"], spread_by=["doc_id"]
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )
    return singletons.unionByName(with_groups).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns. Ties on id are broken by a hash of the row.

    Duplicates are aggregated map-side first, so even a huge group shuffles only one row per task. Arbitrary column
    names are supported, and empty input produces an empty result.
    """
    text_hash = F.xxhash64(text_or_empty())
    unique, candidates = BloomFilter.of_repeats(docs, text_hash).split(docs, text_hash)
    rank = F.struct("doc_id", F.xxhash64(F.struct("*").cast("string")))
    ranked = candidates.select(F.sha2(text_or_empty(), 256), F.struct("*"), rank).toDF(
        "digest", "row", "rank"
    )
    return unique.union(
        ranked.groupBy("digest")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
