"""List, count and look up entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import (
    API_COUNTRY,
    CITY,
    CONSOLE_COUNTRY,
    COUNT_UNITS,
    DataFolder,
)
from tablewarden.operators import keyed
from tablewarden.operators.frames import union_all
from tablewarden.spec import TableSpec


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every country as the five-field entity that the API serves."""
    return keyed.project_to_entity(
        DataFolder(spark, data_dir).read("country"), API_COUNTRY
    )


def project_country_entities(
    spark: SparkSession, data_dir: str, entity: TableSpec = CONSOLE_COUNTRY
) -> DataFrame:
    """Project staged countries to `entity`, by default the console's four-field schema with a 64-bit population."""
    return keyed.project_to_entity(
        DataFolder(spark, data_dir).read("staged_country"), entity
    )


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each published table and format each count as a label such as `240 pays`."""
    data = DataFolder(spark, data_dir)
    return union_all(
        keyed.count_rows(data.read(name), unit).select(
            F.lit(name).alias("table_name"), "n", "label"
        )
        for name, unit in COUNT_UNITS.items()
    )


def find_city_by_id(
    spark: SparkSession, data_dir: str, city_id: int | None = None
) -> DataFrame:
    """Look up a city by id, by default the capital with the lowest id. Returns no rows for an unknown id."""
    data = DataFolder(spark, data_dir)
    if city_id is None:
        city_id = data.read("country").agg(F.min("capital")).first()[0]
    return keyed.find_by_id(data.read("city"), CITY, city_id)


def cities_exist_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each requested city id exists, along with its number of distinct requests."""
    data = DataFolder(spark, data_dir)
    lookups = data.read("city_lookups").where(F.isnotnull("id"))
    request_counts = lookups.groupBy("id").agg(
        F.count_distinct("request_id").alias("n_requests")
    )
    return keyed.exists_by_id(data.read("city"), CITY, request_counts).select(
        "id", "found", "n_requests"
    )


def find_cities_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested cities, deduplicated per request. Null and unknown ids are skipped."""
    data = DataFolder(spark, data_dir)
    return keyed.find_all_by_id(
        data.read("city"), CITY, data.read("city_lookups"), per=["request_id"]
    )
