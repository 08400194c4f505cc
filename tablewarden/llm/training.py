"""Training data preparation for the classifiers: label cleaning and bounded sampling of labelled texts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.corpus import select_texts
from tablewarden.workspace import materialize

_SAMPLING_HASH_RANGE = 1 << 40


def clean_labels(labels: DataFrame) -> DataFrame:
    """Materialize one `label` per `doc_id`. Drops null ids and labels other than 0 and 1; conflicts resolve to 1."""
    typed = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("label").try_cast("int").alias("label"),
    )
    valid = typed.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return materialize(valid.groupBy("doc_id").agg(F.max("label").alias("label")))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for a uniform sample of at most `max_rows` rows from `clean_labels`.

    Sampling depends only on the ids. Texts are not truncated; if an id has several texts, the maximum is kept.
    """
    id_hash = F.pmod(F.xxhash64("doc_id"), _SAMPLING_HASH_RANGE)
    # Pre-filter in each task with an oversampling margin, so that the final sort and limit handle few rows.
    fraction = (max_rows + 10 * math.sqrt(max_rows) + 10) / max(1, labels.count())
    sampled = (
        labels.where(id_hash < fraction * _SAMPLING_HASH_RANGE)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    texts = select_texts(docs).join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        F.make_valid_utf8(F.max("text")).alias("text")
    )
