"""Tests for exact deduplication and its Bloom filters, checked against in-memory grouping of synthetic texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablewarden.llm.bloom import MAX_BYTES_CONF_KEY, BloomFilter
from tablewarden.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import sort_rows, collect_sorted
from tests.llm.made_up import (
    edge_case_documents,
    table,
    with_clashing_columns,
    with_clashing_values,
)

HOT_GROUP = [(100 + i, "hot" if i % 3 == 0 else f"text {i % 450}") for i in range(600)]
LOOKALIKES = [(20, "Hot"), (21, "hot "), (22, "é"), (23, "é")]
DOCUMENTS = [*edge_case_documents(), *HOT_GROUP, *LOOKALIKES]


def group_by_text(documents):
    """Group rows by text, ordered by ID (nulls first) so the retained row comes last."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        groups[text or ""].append((doc_id, text))
    return groups


def expected_dedup_report(documents):
    return sort_rows(
        (
            doc_id,
            rows[-1][0],
            len(rows),
            doc_id == rows[-1][0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, rows in group_by_text(documents).items()
        for doc_id, _ in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_assigns_every_row_to_its_duplicate_group(spark):
    assert collect_sorted(
        find_exact_duplicates(with_clashing_columns(table(spark, DOCUMENTS)))
    ) == expected_dedup_report(DOCUMENTS)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_clashing_columns(table(spark, DOCUMENTS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df) == sort_rows(
        with_clashing_values(rows[-1] for rows in group_by_text(DOCUMENTS).values())
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in ("north", "south", None)]
    schema = "doc_id bigint, text string, source string"
    forward_result, reversed_result = (
        collect_sorted(drop_exact_duplicates(table(spark, data, schema)))
        for data in (rows, rows[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_undersized_bloom_filter_does_not_change_results(spark):
    session = spark.newSession()
    session.conf.set(MAX_BYTES_CONF_KEY, "8")
    assert collect_sorted(
        find_exact_duplicates(table(session, HOT_GROUP))
    ) == expected_dedup_report(HOT_GROUP)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr("IF(id < 10000, id DIV 2, id) AS key")
    unique_df, candidates_df = BloomFilter.of_repeats(df, F.xxhash64("key")).split(
        df, F.xxhash64("key")
    )
    assert unique_df.where("key < 10000").isEmpty()
    assert 10_000 <= candidates_df.count() < 10_000 + 0.01 * 50_000
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_corpus(empty_corpus):
    assert (
        find_exact_duplicates(empty_corpus).isEmpty()
        and drop_exact_duplicates(empty_corpus).isEmpty()
    )
