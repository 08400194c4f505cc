"""Convert raw documents to token ids for training: filter by quality, deduplicate, decontaminate and tokenize.

Each stage takes a session, the output of the previous stage, and the directory containing the other tables. All
stages except the last return complete rows of `documents`, including any extra columns.

Null text is treated as empty. The second stage keeps one row among those that are identical or share an id and text.
Rows with a null id are excluded from model training and near-duplicate detection, but go through every other step.
Empty tables are valid: if there are no labels or benchmark items, the stage that reads them keeps all documents.

All stages share executors, so those with Python tasks use small batches to leave memory for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import jobs
from tablewarden.llm.bottom_k import SimilarityConfig
from tablewarden.llm.decontamination import drop_contaminated
from tablewarden.llm.exact_dedup import drop_exact_duplicates
from tablewarden.llm.near_dedup import drop_near_duplicates
from tablewarden.llm.piece_sampling import sample_pieces
from tablewarden.llm.quality import QualityModel
from tablewarden.llm.tasks import use_small_batches
from tablewarden.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop all documents that it rejects."""
    use_small_batches(spark)
    return QualityModel.fit(docs, jobs.read_labels(spark, sf_dir, "quality")).keep(
        docs, jobs.QUALITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, width=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return sampled SentencePiece segmentations for each document, verified by round-trip decoding."""
    use_small_batches(spark)
    return sample_pieces(docs, jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared scratch space."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
