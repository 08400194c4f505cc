"""Fixtures: a shared Spark session, the sample tables under TEST_DATA_DIR, and synthetic tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tablewarden.session import build_session, session_settings
from tablewarden.sources.store import Store
from tests import made_up

# These settings force small inputs through the large-input code paths: nothing is broadcast unless its size is bounded
# by construction, hot keys are salted, and ordered groups are split into several slices.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def store(spark: SparkSession, output: str) -> Store:
    return Store.open(spark, output)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        made_up.make_tables(seed=1), tmp_path_factory.mktemp("hostile")
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables({}, tmp_path_factory.mktemp("empty"))
