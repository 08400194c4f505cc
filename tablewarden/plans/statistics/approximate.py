"""Approximate statistics with known error bounds, for when exact computation is too expensive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.operators import change_log, key_filter, sketches
from tablewarden.operators.key_filter import KeyBloomFilter
from tablewarden.plans.output import open_output_store

logger = logging.getLogger(__name__)

DAILY_SUMMARIES = "daily_changed_cities"


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each city column, per country and overall, with a standard error below 1%."""
    columns = [column for column in CITY.columns if column != "country_code"]
    return _label_aggregation_level(
        sketches.approx_distinct(
            DataFolder(spark, data_dir).read("city"), columns, by="country_code"
        )
    )


def approx_histogram_bounds(
    spark: SparkSession, data_dir: str, buckets: int = 20, rank_error: float = 0.001
) -> DataFrame:
    """Estimate equal-frequency population bounds, per country and overall, each within `rank_error` of its rank."""
    city = DataFolder(spark, data_dir).read("city")
    bounds = sketches.approx_quantile_bounds(
        city, "population", "country_code", buckets, rank_error
    )
    return _label_aggregation_level(bounds).select(
        "level", "country_code", "bound_no", "n_rows", "bound"
    )


def approx_common_values(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find each city column's heavy hitters (all values in at least `share` of rows) without counting every value."""
    return sketches.find_heavy_hitters(
        DataFolder(spark, data_dir).read("city"), CITY.value_columns, share
    )


def sample_cities(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of exactly `size` cities, deterministic for a given seed and input."""
    return sketches.uniform_sample(
        DataFolder(spark, data_dir).read("city"), CITY.key, size, seed
    )


def approx_id_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a Bloom filter (two bytes per city id) and test lookups against it alone, with no false negatives."""
    data = DataFolder(spark, data_dir)
    store = KeyBloomFilter.build(data.read("city"), CITY.key).save(
        open_output_store(spark, output)
    )
    store = store.publish(
        notes={"filter_bytes": sum(store.sizes(key_filter.FILTER_TABLE))}
    )
    logger.info(
        "the id filter in %s takes %d bytes", store.folder, store.notes["filter_bytes"]
    )
    return KeyBloomFilter.load(store).screen(data.read("city_lookups"))


def approx_changed_cities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct counts of changed cities, to detect stale statistics.

    One fixed-size sketch is stored per day, and all estimates are derived from the stored sketches.
    """
    changes = (
        DataFolder(spark, data_dir)
        .read("city_changes")
        .where(change_log.malformed_reason(CITY).isNull())
    )
    daily_sketches = (
        changes.select(F.to_date("made_at").alias("change_date"), "change_id", "id")
        .distinct()
        .groupBy("change_date")
        .agg(
            F.count("*").alias("n_changes"),
            sketches.distinct_sketch("id").alias("cities"),
        )
    )
    stored_sketches = (
        open_output_store(spark, output)
        .publish({DAILY_SUMMARIES: daily_sketches})
        .read(DAILY_SUMMARIES)
    )
    return sketches.approx_distinct_over_time(
        stored_sketches, "change_date", "cities", window_days=7
    ).select(
        "change_date",
        "n_changes",
        F.col("in_day").alias("cities_day"),
        F.col("in_window").alias("cities_week"),
        F.col("in_total").alias("cities_total"),
    )


def _label_aggregation_level(estimates: DataFrame) -> DataFrame:
    level = F.when(F.col("is_total"), "all").otherwise("country").alias("level")
    return estimates.select(level, "*").drop("is_total").fillna("", ["country_code"])
