"""Tests for benchmark decontamination, checked against brute-force containment on synthetic items and documents."""

import random
import re

import pytest

from tablewarden.llm import decontamination
from tablewarden.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import (
    ITEMS_SCHEMA,
    replace_random_words,
    edge_case_documents,
    random_text,
    table,
    with_clashing_columns,
    with_clashing_values,
)


def shingles(text, width):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return {
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    }


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_across_item_sizes(spark):
    rng = random.Random(1)
    items = [
        (size, random_text(rng, size))
        for size in (5, 6, 8, 9, 12, 14, 20, 21, 36, 37, 54, 68, 69, 150, 600)
    ]
    passages = [
        replace_random_words(rng, text, rng.randint(0, 1 + size // 18))
        for size, text in items * 12
    ]
    passages += [items[8][1]] * 90
    documents = [
        (doc_id, f"{random_text(rng, 60)} {text} {random_text(rng, 60)}")
        for doc_id, text in enumerate(passages)
    ]

    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, 5)) for doc_id, text in documents
        )
        for item_id, item_shingles in (
            (item_id, shingles(text, 5)) for item_id, text in items
        )
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]
    assert 150 < len(expected) < len(documents)
    assert collect_sorted(
        find_contamination(table(spark, documents), table(spark, items, ITEMS_SCHEMA))
    ) == sort_rows(expected)


def test_ignores_case_and_punctuation_and_requires_full_match_for_short_items(spark):
    items = [
        (1, "Which river runs through Alder Vale?"),
        (2, "seven red kites"),
        (3, "a b c d e f g h i"),
    ]
    documents = [
        (1, "Quiz:\nWHICH river -- runs\tthrough 'Alder' vale..."),
        (2, "We saw Seven Red Kites."),
        (3, "seven kites, red"),
        (4, "a b c d e f g h"),
        (5, "a b c d e f g"),
    ]
    matches_df = find_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted(matches_df) == [
        (1, 1, 2, 2, 1.0),
        (2, 2, 1, 1, 1.0),
        (4, 3, 4, 5, 0.8),
    ]


def test_phrase_shared_by_all_items_does_not_inflate_candidate_join(spark, monkeypatch):
    rng = random.Random(2)
    phrase = "which one of the following four statements about this topic is true"
    items = [
        (item_id, f"{phrase} w{item_id} {random_text(rng, 20)}")
        for item_id in range(100)
    ]
    documents = [
        (0, items[7][1]),
        *((doc_id, f"{phrase} {random_text(rng, 20)}") for doc_id in range(1, 100)),
    ]
    join_results = []
    original_join = decontamination.sparse_join
    monkeypatch.setattr(
        decontamination,
        "sparse_join",
        lambda *args, **kwargs: join_results.append(original_join(*args, **kwargs))
        or join_results[0],
    )
    matches_df = find_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted(matches_df.select("doc_id", "item_id")) == [(0, 7)]
    assert join_results[0].count() < 20


def test_handles_edge_case_documents_and_items(spark, odd_corpus):
    documents = edge_case_documents()
    (_, null_id_text), (_, repeated_text), (_, shared_text), (long_id, long_text) = (
        documents[i] for i in (6, 7, 9, -1)
    )
    suffix = " ".join(long_text.split()[-15:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, null_id_text),
        (4, repeated_text),
        (4, repeated_text),
        (4, shared_text),
        (5, suffix),
    ]
    items = with_clashing_columns(table(spark, items, ITEMS_SCHEMA))

    pairs_df = find_contamination(odd_corpus, items).select("doc_id", "item_id")
    assert collect_sorted(pairs_df) == sort_rows(
        [(None, None), (4, 4), (5, 4), (long_id, 5)]
    )
    clean_df = drop_contaminated(odd_corpus, items)
    assert clean_df.dtypes == odd_corpus.dtypes
    expected = [
        row
        for row in documents
        if row[1] not in (null_id_text, repeated_text, shared_text, long_text)
    ]
    assert collect_sorted(clean_df) == sort_rows(with_clashing_values(expected))


def test_handles_empty_tables(spark, empty_corpus):
    assert find_contamination(
        empty_corpus, table(spark, [(1, "some item")], ITEMS_SCHEMA)
    ).isEmpty()
    assert collect_sorted(
        drop_contaminated(
            table(spark, [(1, "some text")]), table(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, "some text")]
