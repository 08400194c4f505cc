"""Exact statistics over all rows of the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conform import finite_or_null
from tablewarden.functions.hashing import portable_hash
from tablewarden.functions.logic import sum_or_zero
from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.operators import key_discovery, profile
from tablewarden.operators.distribution import equal_frequency_bounds
from tablewarden.operators.frames import create_labels_df, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.plans.output import open_output_store


def analyze_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each column's null fraction, distinct count, top frequency and width, and store them as `statistics`."""
    statistics = profile.table_statistics(DataFolder(spark, data_dir).published())
    return (
        open_output_store(spark, output)
        .publish({"statistics": statistics})
        .read("statistics")
    )


def most_common_values(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """List the `count` most frequent values of each city column, with their counts and relative frequencies."""
    return profile.most_common(
        DataFolder(spark, data_dir).read("city"), CITY.value_columns, count
    )


def histogram_bounds(
    spark: SparkSession, data_dir: str, buckets: int = 100
) -> DataFrame:
    """Compute exact equal-frequency histogram bounds for city ids, populations and names."""
    return equal_frequency_bounds(
        DataFolder(spark, data_dir).read("city"), ["id", "population", "name"], buckets
    )


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each combination of non-id city columns to find candidate keys."""
    return key_discovery.profile_uniqueness(
        DataFolder(spark, data_dir).read("city"), CITY.value_columns
    )


def foreign_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile inclusion dependencies between column pairs to find foreign key candidates."""
    return key_discovery.profile_inclusion_dependencies(
        DataFolder(spark, data_dir).published()
    )


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of each country's cities, to compare copies without a row-level diff."""
    row_hash = portable_hash(map(F.col, CITY.columns))
    by_country = DataFolder(spark, data_dir).read("city").groupBy("country_code")
    return by_country.agg(
        F.count("*").alias("n_rows"), F.bit_xor(row_hash).alias("fingerprint")
    )


def continent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up population and counts of countries, cities and distinct languages by region, continent and overall."""
    tables = DataFolder(spark, data_dir).published()
    country = tables["country"].withColumnRenamed("code", "country_code")
    city_totals = (
        tables["city"]
        .groupBy("country_code")
        .agg(
            F.count("*").alias("n_cities"), F.sum("population").alias("city_population")
        )
    )
    facts = union_all(
        [
            country.select("country_code", F.lit(1).alias("n_countries"), "population"),
            city_totals,
            tables["country_language"].select("country_code", "language"),
        ]
    )
    region_lookup = country.select("country_code", "continent", "region")
    additive_measures = ["n_countries", "population", "n_cities", "city_population"]
    level = (
        F.when(F.grouping("continent") == 1, "all")
        .when(F.grouping("region") == 1, "continent")
        .otherwise("region")
    )
    rolled_up = (
        lookup_join(facts, region_lookup, ["country_code"], spread_by=["language"])
        .rollup("continent", "region")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in additive_measures),
            F.count_distinct("language").alias("n_languages"),
        )
    )
    # rollup() emits no grand total for empty input, so add a placeholder row to guarantee one.
    levels = union_all([rolled_up, create_labels_df(spark, "level", ["all"])]).fillna(
        "", ["continent", "region"]
    )
    return levels.groupBy("level", "continent", "region").agg(
        *(sum_or_zero(name).alias(name) for name in (*additive_measures, "n_languages"))
    )


def language_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's speaker and country counts, and the population of countries where it is official.

    Rows with an unknown country are ignored. A non-finite percentage adds no speakers, but its country still counts.
    """
    tables = DataFolder(spark, data_dir).published()
    populations = tables["country"].select(
        F.col("code").alias("country_code"), "population"
    )
    languages = lookup_join(
        tables["country_language"],
        populations,
        ["country_code"],
        spread_by=["language"],
    )
    return languages.groupBy("language").agg(
        F.count("*").alias("n_countries"),
        F.count_if("is_official").alias("n_official"),
        sum_or_zero(
            F.col("population")
            * finite_or_null(F.col("percentage").cast("double"))
            / 100
        ).alias("speakers"),
        sum_or_zero(F.when(F.col("is_official"), F.col("population"))).alias(
            "official_population"
        ),
    )
