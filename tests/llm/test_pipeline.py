"""Tests that each pipeline stage removes exactly the expected rows from a synthetic corpus."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tablewarden.llm.piece_sampling import decode_pieces
from tablewarden.workspace import materialize
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import (
    ITEMS_SCHEMA,
    replace_random_words,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    random_words,
)

QUALITY_SCHEMA = "doc_id bigint, quality int"


def write_tables(spark, data_dir, documents, labels, items):
    with_clashing_columns(table(spark, documents)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, QUALITY_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, items, ITEMS_SCHEMA).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path, piece_model):
    rng = random.Random(1)
    benchmark_item = random_text(rng, 20)
    texts = {doc_id: random_text(rng, 150) for doc_id in range(200)}
    texts |= {doc_id: "### ".join(random_words(rng, 50)) for doc_id in range(200, 300)}
    texts |= {
        300: texts[1],
        301: replace_random_words(rng, texts[3], 2),
        302: f"{random_text(rng, 90)} {benchmark_item}",
        303: texts[299],
    }
    labels = [(doc_id, int(doc_id < 200)) for doc_id in range(0, 300, 2)]
    data_dir = write_tables(
        spark, tmp_path, texts.items(), labels, [(1, benchmark_item)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{*range(200, 300), 303}, {1}, {301}, {302}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, texts = filtered_df, {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert collect_sorted(docs_df.select("doc_id", "text")) == sort_rows(
            texts.items()
        )
    decoded_df = decode_pieces(encode(spark, docs_df, data_dir), piece_model)
    assert collect_sorted(decoded_df.select("doc_id", "text").distinct()) == sort_rows(
        texts.items()
    )


@pytest.mark.parametrize("documents", [edge_case_documents(), []], ids=["odd", "empty"])
def test_encodes_each_distinct_text_when_labels_and_benchmark_are_empty(
    spark, tmp_path, piece_model, documents
):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents, [], [])
    )
    decoded_df = decode_pieces(encoded_df.where("rank = 1"), piece_model)
    assert collect_sorted(decoded_df.select("text")) == sort_rows(
        {(text or "",) for _, text in documents}
    )


@pytest.mark.parametrize(("given", "limit"), [(None, 3_000_000), ("100k", 200_000)])
def test_defaults_to_small_arrow_batches_unless_size_is_configured(
    spark, piece_model, given, limit
):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    spark.conf.unset(conf_key)
    try:
        if given:
            spark.conf.set(conf_key, given)
        corpus_pipeline.encode(spark, docs_df, "")
        assert (
            max(
                row.size
                for row in docs_df.mapInArrow(get_batch_sizes, "size bigint").collect()
            )
            < limit
        )
    finally:
        spark.conf.unset(conf_key)
