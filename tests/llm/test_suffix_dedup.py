"""Tests for substring deduplication, checked against brute-force sliding-window counts on synthetic texts."""

import hashlib
import itertools
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm import jobs
from tablewarden.llm.suffix_dedup import remove_repeated_substrings
from tablewarden.llm.suffix_sort import multikey_quicksort, pad_strings
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import edge_case_documents, random_text, table


def brute_force_dedup(documents, length):
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        spans = []
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and start <= spans[-1][1] else start,
                        start + length,
                    )
                )
        gaps = itertools.pairwise([(0, 0), *spans, (len(text), len(text))])
        yield doc_id, len(text), spans, b"".join(
            text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
        )


def assert_dedup_matches_brute_force(docs_df, documents, length, **bucket_options):
    result_rows = remove_repeated_substrings(
        docs_df, length, **bucket_options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(documents, length))


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab", max_size=20).map(str.encode) | st.binary(max_size=20), max_size=60
    )
)
def test_multikey_quicksort_matches_builtin_sort(strings):
    keys = pad_strings(strings, 20)
    order = multikey_quicksort(keys)
    assert sorted(order) == list(range(len(strings)))
    assert keys[order].tolist() == sorted(keys.tolist())


def test_handles_edge_case_rows(odd_corpus):
    assert_dedup_matches_brute_force(odd_corpus, edge_case_documents(), 200)


@pytest.mark.usefixtures("as_if_large")
def test_handles_repeats_at_length_threshold_and_in_periodic_text(spark):
    rng = random.Random(1)
    at_threshold, below_threshold, split_text = (
        rng.randbytes(100).hex()[:size] for size in (200, 199, 200)
    )
    frequent_text = random_text(rng, 90)
    long_text = random_text(rng, 25_000)
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        split_text[:100],
        split_text[100:],
        split_text,
        "z" * 200,
        "y" * 201,
        "ab" * 400 + "!" + "éa" * 300,
        *(f"{letter}{'漢' * 67}" for letter in "éĩ"),
        *(
            random_text(rng, 9)
            + frequent_text[rng.randrange(99) : -1 - rng.randrange(99)]
            + random_text(rng, 9)
            for _ in range(150)
        ),
        long_text,
        long_text[60_000:70_000],
    ]
    documents = list(enumerate(texts))
    assert_dedup_matches_brute_force(
        table(spark, documents), documents, 200, bucket_bytes=20_000
    )


@pytest.mark.parametrize(
    ("length", "sizes"), [(16, {}), (21, {"bucket_bytes": 10_000, "max_buckets": 12})]
)
def test_random_two_symbol_text_matches_brute_force_across_bucket_and_pass_counts(
    spark, length, sizes
):
    rng = random.Random(length)
    documents = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(400))))
        for doc_id in range(150)
    ]
    assert_dedup_matches_brute_force(
        table(spark, documents), documents, length, **sizes
    )


def test_job_summary_matches_brute_force_on_sample_documents(spark, small_dir):
    documents = (
        jobs.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted(jobs.suffix_array_dedup(spark, small_dir)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_dedup(documents, 200)
    )


def test_handles_empty_corpus(empty_corpus):
    assert remove_repeated_substrings(empty_corpus).isEmpty()


def test_rejects_length_too_short_for_anchor(empty_corpus):
    with pytest.raises(ValueError, match="length"):
        remove_repeated_substrings(empty_corpus, length=8)
