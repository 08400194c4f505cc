"""Tests for segmentation sampling, checked against exhaustive enumeration and the SentencePiece decoder."""

import itertools
import math
import random
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece

from tablewarden.llm import jobs
from tablewarden.llm.piece_lattice import Vocabulary
from tablewarden.llm.piece_sampling import _sample, decode_pieces, sample_pieces
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import edge_case_documents, random_text, table


@pytest.fixture(scope="module")
def processor(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def all_segmentations(piece_model, processor):
    """Return a function computing each segmentation's probability for a text of in-vocabulary characters."""
    log_probs = Vocabulary(piece_model).log_probs

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := processor.piece_to_id(suffix[:length])
            ) != processor.unk_id():
                yield from (
                    (piece_id, *remaining_ids)
                    for remaining_ids in iter_segmentations(suffix[length:])
                )

    def compute_probabilities(text, alpha):
        paths = iter_segmentations(f" {text}".replace(" ", "▁"))
        weights = {ids: math.exp(alpha * log_probs[list(ids)].sum()) for ids in paths}
        return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}

    return compute_probabilities


def test_returns_each_segmentation_once_when_n_samples_exceeds_total(
    spark, piece_model, all_segmentations
):
    expected = all_segmentations("then an", 0.5)
    samples = sample_pieces(
        table(spark, [(1, "then an")]), piece_model, n_samples=len(expected) + 5
    ).collect()
    assert sorted(row.rank for row in samples) == list(range(1, len(expected) + 1))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        expected
    )
    assert {row.log_inclusion for row in samples} == {0}


def test_sampling_without_replacement_matches_expected_distribution(
    spark, piece_model, all_segmentations
):
    n_rows = 6000
    probabilities = all_segmentations("the an", 0.15)
    docs_df = table(spark, [(doc_id, "the an") for doc_id in range(n_rows)])
    samples = sample_pieces(docs_df, piece_model, n_samples=3, alpha=0.15).collect()
    assert len({(row.doc_id, tuple(row.ids)) for row in samples}) == 3 * n_rows

    expected_counts = Counter()
    for permutation in itertools.permutations(probabilities, 3):
        p1, p2, p3 = map(probabilities.get, permutation)
        for rank, ids in enumerate(permutation, start=1):
            expected_counts[rank, ids] += (
                n_rows * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
            )
    observed_counts = Counter((row.rank, tuple(row.ids)) for row in samples)
    assert all(
        abs(observed_counts[key] - count) <= 4 * math.sqrt(count) + 2
        for key, count in expected_counts.items()
    )

    estimates = Counter()
    for row in samples:
        estimates[tuple(row.ids)] += math.exp(row.log_prob - row.log_inclusion) / n_rows
    assert {ids: estimates[ids] for ids in probabilities} == pytest.approx(
        probabilities, abs=0.012
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(odd_corpus, piece_model):
    samples_df = sample_pieces(odd_corpus, piece_model)
    expected = [
        (doc_id, rank, text or "", True)
        for doc_id, text in edge_case_documents()
        for rank in {1, 1 + bool(text)}
    ]
    decoded_df = decode_pieces(samples_df, piece_model)
    assert collect_sorted(
        decoded_df.select("doc_id", "rank", "text", "round_trip")
    ) == sort_rows(expected)
    assert collect_sorted(
        sample_pieces(odd_corpus.coalesce(1), piece_model)
    ) == collect_sorted(samples_df)


def test_samples_vary_by_seed_and_doc_id(spark, piece_model):
    docs_df = table(
        spark,
        [
            (doc_id, "a made-up sentence, long enough to be cut in many ways " * 9)
            for doc_id in (1, 2)
        ],
    )
    distinct_samples = {
        tuple(row.ids)
        for seed in (0, 1)
        for row in sample_pieces(docs_df, piece_model, 1, seed=seed).collect()
    }
    assert len(distinct_samples) == 4


def test_sentencepiece_decodes_job_samples(spark, small_dir, processor):
    texts = dict(
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    samples_by_doc = defaultdict(set)
    for row in jobs.sentencepiece_samples(spark, small_dir).collect():
        assert processor.decode(row.ids) == texts[row.doc_id] and row.round_trip
        assert row.log_prob <= 0 and row.log_inclusion <= 0
        samples_by_doc[row.doc_id].add(tuple(row.ids))
    assert {
        doc_id: len(samples) for doc_id, samples in samples_by_doc.items()
    } == dict.fromkeys(texts, 2)


def test_decoding_handles_special_null_and_invalid_ids(spark, piece_model, processor):
    id_lists = [
        processor.encode(" two  blanks 😀\n", add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 10**6],
    ]
    id_lists.append([processor.piece_to_id("<0xFF>")])
    decoded_df = decode_pieces(
        table(spark, enumerate(id_lists), "id int, ids array<int>"), piece_model
    )
    assert collect_sorted(decoded_df.select("id", "text")) == list(
        enumerate([" two  blanks 😀\n", "", "", "", "�"])
    )


def test_handles_empty_corpus(empty_corpus, piece_model):
    assert sample_pieces(empty_corpus, piece_model).isEmpty()


def test_peak_task_memory_is_bounded_for_large_batch(piece_model):
    rng = random.Random(1)
    texts = [random_text(rng, 500).encode() for _ in range(900)]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "key": range(len(texts)), "text": texts}
    )
    vocabulary = SimpleNamespace(value=Vocabulary(piece_model))
    tracemalloc.start()
    try:
        n_samples = sum(map(len, _sample(vocabulary, 2, 0.5, [batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_samples == 2 * len(texts) and peak_bytes < 48 << 20
