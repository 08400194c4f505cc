"""Streaming jobs for change logs of saves and deletes, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import API_COUNTRY, CITY, COUNTRY, GAZETTEER, DataFolder
from tablewarden.operators import change_log
from tablewarden.operators.change_log import CHANGE_ORDER, is_delete, is_save
from tablewarden.operators.constraints import storage_rejection_reason
from tablewarden.operators.frames import Frames, explode_records, make_struct, union_all
from tablewarden.operators.ordering import latest_per_key
from tablewarden.sources.store import MergedView, Store, latest_by, sums
from tablewarden.streaming.runner import (
    LiveTable,
    StreamJob,
    backfill,
    deduplicate_stream,
)
from tablewarden.workspace import materialize

ACCEPTED = "accepted"
LATE_AFTER_SECONDS = 600

_FACT_COUNTS = ("n_saves", "n_deletes", "n_other", "n_cities")

_CURRENT_CITIES = MergedView(
    "city_updates",
    CITY.key,
    latest_by(CHANGE_ORDER, [*CITY.value_columns, "is_deleted"]),
    condition="NOT is_deleted",
    columns=[*CITY.columns, "change_id AS last_change_id"],
)
_HOURLY_COUNTS = MergedView(
    "hourly_count_updates", ["hour_start"], sums(*_FACT_COUNTS, "n_late")
)


class CurrentCities(StreamJob):
    """Applies upserts and deletes to the `city` table.

    A deleted id stays in the update log as a tombstone, so that an older, late-arriving save cannot restore it.
    Tombstones are hidden from readers of the table, but included in `result`.
    """

    source = "city_changes"
    consults = ("city", "country")
    tables = (LiveTable("city", _CURRENT_CITIES),)

    def __init__(self, published: Frames) -> None:
        self.published = published

    def initial_rows(self) -> dict[str, DataFrame]:
        default_metadata = {
            "is_deleted": F.lit(False),
            "made_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
        }
        return {
            "city": self.published["city"]
            .select(CITY.columns)
            .withColumns(default_metadata)
        }

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        valid_df = change_log.filter_accepted(
            change_log.validate_changes(batch_df, CITY, self.published, GAZETTEER)
        )
        value_exprs = [
            F.when(is_save(), F.col(column)).alias(column)
            for column in CITY.value_columns
        ]
        updates_df = valid_df.select(
            "id", *value_exprs, is_delete().alias("is_deleted"), *CHANGE_ORDER
        )
        return {"city": latest_per_key(updates_df, CITY.key, CHANGE_ORDER)}

    def result(self, store: Store) -> DataFrame:
        return (
            _CURRENT_CITIES.state(store)
            .drop("made_at")
            .withColumnRenamed("change_id", "last_change_id")
        )


class CountryChangeScreen(StreamJob):
    """Deduplicates country changes and routes them to `accepted` or `quarantine` using row-level checks only."""

    source = "country_changes"
    tables = (LiveTable(ACCEPTED), LiveTable("quarantine"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        rejection_reason = F.when(
            is_save(), storage_rejection_reason(COUNTRY, API_COUNTRY.columns)
        )
        verdict = F.coalesce(
            change_log.malformed_reason(COUNTRY), rejection_reason, F.lit(ACCEPTED)
        )
        return deduplicate_stream(stream_df).withColumn("verdict", verdict)

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        validated_df = materialize(batch_df)
        is_accepted = F.col("verdict") == ACCEPTED
        return {
            ACCEPTED: validated_df.where(is_accepted),
            "quarantine": validated_df.where(~is_accepted),
        }

    def result(self, store: Store) -> DataFrame:
        return union_all(store.read(table.name) for table in self.tables).select(
            "change_id", "op", "code", "verdict"
        )


class HourlyChangeCounts(StreamJob):
    """Maintains exact change counts per event-time hour.

    Each change is exploded into two facts: one for the change itself and one for its (city, hour) pair. The facts are
    deduplicated across batches, which makes every count additive, including the distinct city count.
    """

    source = "city_changes"
    tables = (LiveTable("hourly_counts", _HOURLY_COUNTS),)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Use timestamp_ntz arithmetic; date_trunc would convert through the session time zone.
        hour_start = F.to_date("made_at").cast("timestamp_ntz") + F.make_dt_interval(
            hours=F.hour("made_at")
        )
        is_late = F.expr(
            f"received_at > made_at + INTERVAL {LATE_AFTER_SECONDS} SECONDS"
        )
        metric_name = (
            F.when(is_save(), "n_saves")
            .when(is_delete(), "n_deletes")
            .otherwise("n_other")
        )
        change_fact = make_struct(
            counts_in=metric_name, subject=F.col("change_id"), is_late=is_late
        )
        city_fact = make_struct(
            counts_in="n_cities", subject=F.col("id"), is_late=False
        )
        facts_df = stream_df.select(
            hour_start.alias("hour_start"), explode_records([change_fact, city_fact])
        )
        return deduplicate_stream(facts_df.where(F.isnotnull("subject")))

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        counts_df = batch_df.groupBy("hour_start").agg(
            *(
                F.count_if(F.col("counts_in") == name).alias(name)
                for name in _FACT_COUNTS
            ),
            F.count_if("is_late").alias("n_late"),
        )
        return {"hourly_counts": counts_df}


def stream_city_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream the city change log into a stored city table, applying the latest valid change for each id."""
    data = DataFolder(spark, data_dir)
    return backfill(
        CurrentCities(data.published()),
        data,
        output,
        arrivals,
        arrive_together=["change_id"],
    )


def stream_change_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream the country change log into accepted and quarantine tables, and return each change's verdict."""
    return backfill(
        CountryChangeScreen(),
        DataFolder(spark, data_dir),
        output,
        arrivals,
        arrive_together=["change_id"],
    )


def stream_change_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream the city change log into hourly counts of saves, deletes, distinct cities and late arrivals."""
    return backfill(
        HourlyChangeCounts(),
        DataFolder(spark, data_dir),
        output,
        arrivals,
        arrive_together=["change_id"],
    )
