"""Fixtures: the public tokenizer files under TOKENIZER_DIR, and a corpus of edge cases."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewarden.llm import jobs
from tests.llm.made_up import edge_case_documents, table, with_clashing_columns


@pytest.fixture(scope="session")
def piece_model() -> str:
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(table(spark, edge_case_documents()))


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession) -> DataFrame:
    return table(spark, [])
