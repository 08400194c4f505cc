"""Profile and audit staged loads before publishing, since a load can pass validation and still contain bad data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conform import finite_or_null
from tablewarden.functions.logic import any_of, first_matching_label, sum_or_zero
from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.operators import distribution
from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import lookup_join, mark_matches
from tablewarden.operators.ordering import latest_per_key
from tablewarden.operators.profile import column_statistics
from tablewarden.workspace import materialize


def profile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every city column per load so that loads can be compared."""
    staged = DataFolder(spark, data_dir).read("staged_city")
    return column_statistics(staged, CITY.columns, by=["load_id"]).drop("top_count")


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each load's population distribution drifts from the published one, to detect unit errors.

    `distance` is the exact Kolmogorov-Smirnov distance, from 0 for equal distributions to 1 for disjoint ones.
    """
    data = DataFolder(spark, data_dir)
    drift = distribution.compute_drift(
        data.read("staged_city"), data.read("city"), "population", by=["load_id"]
    )
    return drift.withColumnRenamed("median", "median_population")


def population_outliers(
    spark: SparkSession, data_dir: str, factor: int = 100
) -> DataFrame:
    """List the staged populations that are more than `factor` times above or below their country's published median."""
    data = DataFolder(spark, data_dir)
    medians = materialize(
        distribution.compute_medians(
            data.read("city"), "population", by=["country_code"]
        )
    )
    with_medians = lookup_join(
        data.read("staged_city"), medians, ["country_code"], spread_by=["row_id"]
    )
    population = F.col("population").cast("bigint")
    median = F.col("median").cast("bigint")
    direction = first_matching_label(
        [("high", population > median * factor), ("low", population * factor < median)]
    )
    return with_medians.select(
        "row_id",
        "load_id",
        "country_code",
        "population",
        F.col("median").alias("median_population"),
        direction.alias("direction"),
    ).where(F.isnotnull("direction"))


def audit_country_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged country with the cities and languages in its load, and report its capital's status."""
    staged = DataFolder(spark, data_dir).staged()
    cities = staged["city"].withColumnsRenamed(
        {"country_code": "code", "id": "capital"}
    )
    languages = staged["country_language"].withColumnRenamed("country_code", "code")
    child_rows = union_all(
        [
            cities.select(
                "load_id", "code", F.lit(True).alias("is_city"), "population"
            ),
            languages.select("load_id", "code", "is_official", "percentage"),
        ]
    )
    totals = child_rows.groupBy("load_id", "code").agg(
        F.count("is_city").alias("n_cities"),
        F.sum("population").alias("city_population"),
        F.count_if("is_official").alias("n_official"),
        F.sum(finite_or_null(F.col("percentage"))).alias("percentage_total"),
    )
    countries = lookup_join(
        staged["country"], totals, ["load_id", "code"], "left", spread_by=["row_id"]
    )

    capital_keys = staged["country"].select("load_id", "capital").distinct()
    capitals = materialize(
        lookup_join(
            cities,
            capital_keys,
            capital_keys.columns,
            "left_semi",
            spread_by=["row_id"],
        ).select(*capital_keys.columns, "code")
    )
    countries = mark_matches(
        countries,
        capitals,
        ["load_id", "capital", "code"],
        "at_home",
        spread_by=["row_id"],
    )
    countries = mark_matches(
        countries, capitals, ["load_id", "capital"], "in_load", spread_by=["row_id"]
    )
    status = first_matching_label(
        [
            ("none", F.isnull("capital")),
            ("home", F.col("at_home")),
            ("abroad", F.col("in_load")),
        ]
    )
    return countries.fillna(0, totals.columns[2:]).select(
        "row_id",
        "load_id",
        "code",
        "n_cities",
        "city_population",
        (F.col("city_population") > F.col("population")).alias("cities_exceed_country"),
        "n_official",
        "percentage_total",
        F.coalesce(status, F.lit("missing")).alias("capital_status"),
    )


def diff_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each load against the published cities, counting new, changed, unchanged and missing rows.

    A published city is missing (`n_left_out`) if the load covers its country but does not contain its id.
    """
    data = DataFolder(spark, data_dir)
    city = data.read("city")
    latest_staged = latest_per_key(
        data.read("staged_city"), ["load_id", "id"], ["row_id"], n_rows=F.count("*")
    )
    published = city.select("id", F.struct(*CITY.value_columns).alias("published"))
    has_key = F.isnotnull("id")
    is_published = F.isnotnull("published")

    def has_changed(*columns: str) -> Column:
        return is_published & any_of(
            ~F.col(column).eqNullSafe(F.col("published")[column]) for column in columns
        )

    counters = {
        "n_no_key": F.when(has_key, 0).otherwise(F.col("n_rows")),
        "n_new": has_key & ~is_published,
        "n_same": is_published & ~has_changed(*CITY.value_columns),
        "n_changed": has_changed(*CITY.value_columns),
        "n_renamed": has_changed("name"),
        "n_moved": has_changed("country_code", "district"),
        "n_recounted": has_changed("population"),
    }
    diff_counts = materialize(
        lookup_join(latest_staged, published, ["id"], "left", spread_by=["load_id"])
        .groupBy(
            "load_id",
            F.when(has_key, F.col("country_code")).alias("delivered_code"),
            F.col("published.country_code").alias("published_code"),
        )
        .agg(
            *(
                F.sum(counter.cast("bigint")).alias(name)
                for name, counter in counters.items()
            )
        )
    )
    by_load = union_all(
        [diff_counts, _count_missing_cities(diff_counts, city)]
    ).groupBy("load_id")
    return by_load.agg(
        *(sum_or_zero(name).alias(name) for name in (*counters, "n_left_out"))
    )


def _count_missing_cities(diff_counts: DataFrame, city: DataFrame) -> DataFrame:
    """Count the published cities missing from each load, for each country that the load covers.

    Subtracting counts avoids joining each load to all cities in its countries.
    """
    covered = diff_counts.select(
        "load_id",
        F.col("delivered_code").alias("country_code"),
        F.lit(True).alias("covered"),
    )
    matched_counts = diff_counts.select(
        "load_id",
        F.col("published_code").alias("country_code"),
        F.expr("n_same + n_changed").alias("n_held"),
    )
    countries = (
        union_all([covered, matched_counts])
        .groupBy("load_id", "country_code")
        .agg(
            F.bool_or("covered").alias("covered"), sum_or_zero("n_held").alias("n_held")
        )
        .where("covered")
    )
    city_counts = lookup_join(
        countries,
        city.groupBy("country_code").count(),
        ["country_code"],
        spread_by=["load_id"],
    )
    return city_counts.select(
        "load_id", (F.col("count") - F.col("n_held")).alias("n_left_out")
    )
