"""Upsert entities by key. Jobs publish the merged rows to `output` and never modify source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import API_COUNTRY, CITY, COUNTRY, DataFolder
from tablewarden.operators import change_log, keyed
from tablewarden.operators.constraints import storage_rejection_reason
from tablewarden.operators.ordering import latest_per_key
from tablewarden.plans.output import open_output_store

CANDIDATE = "country_candidate"


def latest_staged_cities(staged: DataFrame) -> DataFrame:
    """Return the latest staged row for each non-null id, across all loads."""
    keyed_rows = staged.where(F.isnotnull("id")).select("row_id", *CITY.columns)
    return latest_per_key(keyed_rows, ["id"], ["row_id"]).drop("row_id")


def save_countries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each country's latest saved entity into the full table, preserving columns that the entity lacks.

    The result is stored as `country_candidate` and promoted to `country` only if every row `is_valid`. New countries
    always fail validation because the entity lacks some required columns. `code2` is padded only in `country`.
    """
    data = DataFolder(spark, data_dir)
    saves = data.read("country_changes").where(
        change_log.is_save() & F.isnotnull("code")
    )
    entities = latest_per_key(
        keyed.project_to_entity(saves, API_COUNTRY, keep=change_log.CHANGE_ORDER),
        ["code"],
        change_log.CHANGE_ORDER,
    )
    merged = keyed.upsert(
        data.read("country"), entities.select(API_COUNTRY.columns), COUNTRY.key
    )
    validated = merged.replace("unchanged", "updated", ["action"]).withColumn(
        "is_valid", storage_rejection_reason(COUNTRY, COUNTRY.value_columns).isNull()
    )
    store = open_output_store(spark, output).publish({CANDIDATE: validated})
    candidate = store.read(CANDIDATE)
    if candidate.where(~F.col("is_valid")).isEmpty():
        padded = keyed.pad_to_widths(candidate, COUNTRY, COUNTRY.value_columns)
        store.publish({COUNTRY.name: keyed.project_to_entity(padded, COUNTRY)})
    return candidate


def upsert_staged_cities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged cities into the city table by id, labeling each row as inserted, updated, unchanged or kept."""
    data = DataFolder(spark, data_dir)
    merged = keyed.upsert(
        data.read("city"), latest_staged_cities(data.read("staged_city")), CITY.key
    )
    return open_output_store(spark, output).publish({CITY.name: merged}).read(CITY.name)
