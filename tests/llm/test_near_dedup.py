"""Tests for near-duplicate detection, checked against brute-force pairwise comparison of synthetic texts."""

import itertools
import random
from fractions import Fraction

import pytest

from tablewarden.llm.bottom_k import SimilarityConfig
from tablewarden.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import (
    replace_random_words,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    with_clashing_values,
    random_words,
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def brute_force_clusters(documents, threshold):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in documents]
    component_by_id = {doc_id: doc_id for doc_id, _ in shingled_docs}
    eligible_docs = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingled_docs
        if doc_shingles and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        eligible_docs, 2
    ):
        if len(left_set & right_set) >= Fraction(str(threshold)) * (
            len(left_set) + len(right_set) - len(left_set & right_set)
        ):
            min_root, max_root = sorted(
                [component_by_id[left_id], component_by_id[right_id]]
            )
            component_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_by_id.items()
            }
    return [
        (
            doc_id,
            len(doc_shingles),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, doc_shingles in shingled_docs
    ]


def assert_clusters_match_brute_force(spark, texts, threshold, block_seats=256):
    documents = list(enumerate(random.Random(0).sample(texts, len(texts))))
    clusters_df = find_near_duplicates(
        table(spark, documents), SimilarityConfig(threshold), block_seats
    )
    expected = brute_force_clusters(documents, threshold)
    assert collect_sorted(clusters_df) == sort_rows(expected)
    return len({component for _, _, component, _ in expected})


def test_handles_edge_case_rows(spark):
    documents = edge_case_documents()
    documents += [
        (50 + i, f"{text} more") for i, (_, text) in enumerate(documents) if text
    ]
    docs_df = with_clashing_columns(table(spark, documents))
    expected = brute_force_clusters(documents, 0.8)
    assert collect_sorted(find_near_duplicates(docs_df)) == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    retained_rows = [
        row for row, (*_, is_retained) in zip(documents, expected) if is_retained
    ]
    assert collect_sorted(deduped_df) == sort_rows(with_clashing_values(retained_rows))


def test_threshold_is_exact_and_only_ascii_case_and_whitespace_are_ignored(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    near_duplicates = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 1000),
        make_text("b", 850),
        "One two",
        "one\tTWO\n",
    ]
    non_duplicates = [
        make_text("c", 20),
        make_text("c", 16),
        make_text("d", 1000),
        make_text("d", 849),
        "Été",
        "été",
        "one\xa0two",
    ]
    assert assert_clusters_match_brute_force(
        spark, near_duplicates + non_duplicates, 0.85
    ) == 3 + len(non_duplicates)


@pytest.mark.usefixtures("as_if_large")
def test_handles_large_clusters_chains_and_shared_passages_with_small_blocks(spark):
    rng = random.Random(1)
    original = random_text(rng, 200)
    template = random_text(rng, 120)
    passage = random_text(rng, 100)
    chain_words = random_words(rng, 400)
    texts = [
        *[original] * 40,
        *(replace_random_words(rng, original, 3) for _ in range(60)),
        *(
            replace_random_words(rng, template, rng.choice([1, 2, 2, 3]))
            for _ in range(80)
        ),
        *(f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
    ]
    assert (
        10 < assert_clusters_match_brute_force(spark, texts, 0.85, block_seats=6) < 160
    )


def test_handles_empty_corpus(empty_corpus):
    assert drop_near_duplicates(empty_corpus).isEmpty()


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="needs sketches"):
        SimilarityConfig(threshold=0.1)
