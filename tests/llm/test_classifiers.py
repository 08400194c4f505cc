"""Tests for the quality and toxicity classifiers: held-out recall and edge cases. The insults are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tablewarden.llm import jobs
from tablewarden.llm.quality import QualityModel
from tablewarden.llm.toxicity import ToxicityModel
from tablewarden.llm.training import clean_labels, sample_labelled_docs
from tests.comparing import sort_rows, collect_sorted
from tests.conftest import sample_folder
from tests.llm.made_up import (
    LABELS_SCHEMA,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    with_clashing_values,
    random_words,
)

INSULTS = ["gronk", "snarfle", "blurgh"]
EDGE_CASE_LABELS = [
    (None, 1),
    (1, 0),
    (2, None),
    (3, 7),
    (4, 0),
    (4, 0),
    (5, 0),
    (6, 0),
    (6, 1),
    (99, 1),
]
JOBS = [
    (jobs.quality_scores, "quality", 5, 0, 0.3),
    (jobs.toxicity_scores, "toxic", 3, 1, 0.7),
]


def make_toxic_text(rng, n_words):
    return " ".join(rng.sample(random_words(rng, n_words) + INSULTS * 2, n_words + 6))


@pytest.fixture(scope="module")
def examples():
    """Return training documents and labels, where label 1 marks documents containing insults."""
    rng = random.Random(1)
    labels = [(100 + i, int(i % 3 == 0)) for i in range(600)]
    documents = [
        (doc_id, make_toxic_text(rng, 20) if label else random_text(rng, 26))
        for doc_id, label in labels
    ]
    return documents + edge_case_documents(), labels + EDGE_CASE_LABELS


@pytest.fixture(scope="module", params=[QualityModel, ToxicityModel])
def model(request, spark, examples):
    documents, labels = examples
    return request.param.fit(
        *map(
            with_clashing_columns,
            (table(spark, documents), table(spark, labels, LABELS_SCHEMA)),
        )
    )


@pytest.mark.parametrize(("job", "column", "n_folds", "fold", "threshold"), JOBS)
def test_assigns_fold_score_and_prediction_to_every_document(
    spark, small_dir, job, column, n_folds, fold, threshold
):
    scored_rows = job(spark, small_dir).collect()
    assert (
        len({row.doc_id for row in scored_rows})
        == len(scored_rows)
        == jobs.read_table(spark, small_dir, "documents").count()
    )
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)


def assert_high_recall_per_label(predictions, labels_df):
    true_labels = dict(labels_df.collect())
    for label in (0, 1):
        hits = [
            predicted == label
            for doc_id, predicted in predictions
            if true_labels.get(doc_id) == label
        ]
        assert sum(hits) >= 0.9 * len(hits) > 0


def test_quality_model_has_high_held_out_recall(spark, medium_dir):
    predictions = (
        jobs.quality_scores(spark, medium_dir)
        .where("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    assert_high_recall_per_label(
        predictions, jobs.read_labels(spark, medium_dir, "quality")
    )


def test_toxicity_model_has_high_held_out_recall(spark):
    """Use 3-fold cross-validation on the largest sample because toxic documents are rare and labels are noisy."""
    data_dir, predictions = sample_folder("sf0.1"), []
    docs_df = jobs.read_table(spark, data_dir, "documents")
    labels_df = jobs.read_labels(spark, data_dir, "toxic")
    for fold in range(3):
        is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == fold
        scored_df = ToxicityModel.fit(docs_df, labels_df.where(~is_held_out)).score(
            docs_df.where(is_held_out)
        )
        predictions += scored_df.select(
            "doc_id", F.col("score") >= jobs.TOXICITY_THRESHOLD
        ).collect()
    assert_high_recall_per_label(predictions, labels_df)


@pytest.mark.parametrize(
    ("job", "column", "n_folds", "fold"), [case[:4] for case in JOBS]
)
def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, small_dir, tmp_path, job, column, n_folds, fold
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
    flipped_label = F.when(is_held_out, 1 - F.col(column)).otherwise(F.col(column))
    jobs.read_table(spark, small_dir, "labels").withColumn(
        column, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = jobs.read_table(spark, small_dir, "documents").select("doc_id", "text")
    texts_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    original, altered = (
        dict(job(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (small_dir, tmp_path)
    )
    assert altered == pytest.approx(original, abs=1e-6)


def test_edge_case_scores_depend_only_on_text(spark, model, odd_corpus):
    documents = edge_case_documents()
    baseline_scores = dict(
        model.score(table(spark, enumerate(text for _, text in documents)).coalesce(1))
        .drop("gain")
        .collect()
    )
    assert (
        all(0 <= score <= 1 for score in baseline_scores.values())
        and baseline_scores[0] == baseline_scores[1]
    )
    expected = sort_rows(
        (doc_id, round(baseline_scores[i], 5))
        for i, (doc_id, _) in enumerate(documents)
    )
    assert (
        sort_rows(
            (row.doc_id, round(row.score, 5))
            for row in model.score(odd_corpus).collect()
        )
        == expected
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    prefix = random_text(rng, 30_000)
    suffixes = [random_text(rng, 30_000), " ".join(INSULTS * 10_000)]
    scored_df = model.score(
        table(spark, enumerate(f"{prefix} {suffix}" for suffix in suffixes))
    )
    assert collect_sorted(scored_df.select("doc_id", F.col("score") > 0.5)) == [
        (0, False),
        (1, True),
    ]


def test_flags_inflected_toxic_words_but_not_suffix_matches(spark, examples):
    documents, labels = examples
    model = ToxicityModel.fit(
        table(spark, documents), table(spark, labels, LABELS_SCHEMA)
    )
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, 10)} {variants * 3}"
        for variants in ("Gronks, snarfling blurghy! ", "agronk unsnarfle ablurgh ")
    ]
    scored_df = model.score(table(spark, enumerate(texts)))
    assert collect_sorted(scored_df.select("doc_id", F.col("score") >= 0.7)) == [
        (0, True),
        (1, False),
    ]


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
def test_handles_empty_tables(spark, empty_corpus, kind):
    untrained_model = kind.fit(empty_corpus, table(spark, [], LABELS_SCHEMA))
    assert untrained_model.score(empty_corpus).isEmpty()
    assert collect_sorted(
        untrained_model.score(table(spark, [(1, "some text"), (2, None)])).select(
            "score"
        )
    ) == [(0.5,), (0.5,)]


def test_quality_filter_preserves_schema_and_values(spark, odd_corpus):
    accept_all_model = QualityModel.fit(
        odd_corpus,
        table(
            spark, [(doc_id, 1) for doc_id, _ in edge_case_documents()], LABELS_SCHEMA
        ),
    )
    filtered_df = accept_all_model.keep(odd_corpus, threshold=0.3)
    assert filtered_df.dtypes == odd_corpus.dtypes
    assert collect_sorted(filtered_df) == sort_rows(
        with_clashing_values(edge_case_documents())
    )


def test_clean_labels_drops_invalid_labels_and_resolves_conflicts_to_positive(spark):
    assert collect_sorted(
        clean_labels(table(spark, EDGE_CASE_LABELS, LABELS_SCHEMA))
    ) == [(1, 0), (4, 0), (5, 0), (6, 1), (99, 1)]


def test_training_sample_is_bounded_and_independent_of_row_order(spark, examples):
    def collect_sample(documents, labels):
        return collect_sorted(
            sample_labelled_docs(
                table(spark, documents),
                clean_labels(table(spark, labels, LABELS_SCHEMA)),
                50,
            )
        )

    documents, labels = examples
    sampled_rows = collect_sample(documents, labels)
    assert 49 <= len(sampled_rows) <= 50 and sampled_rows == collect_sample(
        documents[::-1], labels[::-1]
    )
