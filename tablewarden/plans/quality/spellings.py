"""Detect near-duplicate cities and repair names with corrupted accented characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import DataFolder
from tablewarden.operators.near_duplicates import cluster_by_edit_distance
from tablewarden.operators.text_repair import repair_text


def duplicate_city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities that are likely duplicates with different ids.

    Two cities in the same district are linked if their trimmed, lowercased names have an edit distance of at most 1.
    """
    city = DataFolder(spark, data_dir).read("city")
    return cluster_by_edit_distance(
        city, "id", F.lower(F.trim("name")), within=["country_code", "district"]
    )


def repair_damaged_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair names and districts containing U+FFFD when exactly one intact spelling in the same country matches."""
    return repair_text(
        DataFolder(spark, data_dir).read("city"),
        "id",
        ["name", "district"],
        within=["country_code"],
    )
