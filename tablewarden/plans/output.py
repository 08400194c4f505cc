"""Output store for the tables that jobs publish."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewarden.sources.store import Store
from tablewarden.workspace import scratch_folder

QUARANTINE = "quarantine"


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store in the `output` folder, defaulting to a temporary store that lasts until the application ends."""
    return Store.open(spark, output or scratch_folder(spark, "output"))
