"""Predefined jobs that apply each operator to a whole table.

Each takes a SparkSession and a directory of tables stored as `<name>.parquet`: `documents` (doc_id, text, ...),
`labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html). Tokenizer files are
loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm import warc
from tablewarden.llm.bottom_k import SimilarityConfig
from tablewarden.llm.decontamination import find_contamination
from tablewarden.llm.exact_dedup import find_exact_duplicates
from tablewarden.llm.near_dedup import find_near_duplicates
from tablewarden.llm.piece_sampling import sample_pieces
from tablewarden.llm.quality import QualityModel
from tablewarden.llm.suffix_dedup import remove_repeated_substrings
from tablewarden.llm.token_files import read_token_files, write_token_files
from tablewarden.llm.toxicity import ToxicityModel
from tablewarden.llm.url_filter import UrlRule, apply_url_rules
from tablewarden.operators.joins import lookup_join
from tablewarden.workspace import materialize, scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

SITE_RULES = (
    UrlRule.for_site("allow", "com"),
    UrlRule.for_site("block", "example.com", "/en/"),
    UrlRule.for_site("allow", "www.example.com", "/en/"),
    UrlRule.for_site("block", "net", "/es/"),
    UrlRule.for_site("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of `labels` as (`doc_id`, `label`) rows for classifier training."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and the id to keep (the largest in the group)."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize the removed and retained text for each document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One third are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    return _build_predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the longest match in `SITE_RULES`. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC archives in `output`, then read back and summarize each page's record.

    Revisit records have no payload, so their payload size and digest come from the response they refer to.
    """
    streams_dir = scratch_folder(spark, "streams")
    output = output or scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), streams_dir, min_revisit_bytes=100
    )
    if (
        failure := warc.normalise_archives(spark, streams_dir, output)
        .where("error IS NOT NULL")
        .first()
    ):
        raise warc.CorruptArchiveError(f"{failure.archive}: {failure.error}")
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        warc.read_records(warc.read_index(spark, output))
        .withColumns(payload_cols)
        .drop("payload", "url")
    )

    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    originals = responses.select(
        "record_id", *payload_cols, F.col("page_id").alias("refers_to")
    ).distinct()
    resolved = lookup_join(
        revisits, originals, ["record_id"], "left", spread_by=["page_id"]
    )
    summaries = resolved.unionByName(
        responses.drop("refers_to"), allowMissingColumns=True
    )
    return summaries.select("page_id", *payload_cols, "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One fifth are held out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityModel.fit(
        docs, read_labels(spark, data_dir, "quality").where(~held_out)
    )
    return _build_predictions(model.score(docs), held_out, QUALITY_THRESHOLD)


def sentencepiece_samples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document and verify each by decoding it."""
    return sample_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to `output`, terminated by id 1, then read back per-document summaries."""
    output = output or scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output,
        tokenizer_path,
        end_id=1,
        by_word=True,
    )
    return read_token_files(spark, output, with_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, returning one row per document-item pair."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85, keeping the smallest id per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85, width=5),
    )


JOBS = (
    exact_dedup,
    suffix_array_dedup,
    toxicity_scores,
    url_verdicts,
    warc_round_trip,
    quality_scores,
    sentencepiece_samples,
    token_file_round_trip,
    benchmark_contamination,
    minhash_near_dedup,
)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_predictions(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
