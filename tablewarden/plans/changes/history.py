"""Version history and point-in-time queries derived from the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.gazetteer import API_COUNTRY, CITY, COUNTRY, DataFolder
from tablewarden.operators import change_log
from tablewarden.operators.constraints import storage_rejection_reason
from tablewarden.operators.frames import explode_records, make_struct, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.keyed import project_to_entity
from tablewarden.plans.changes.applying import validate_city_changes
from tablewarden.plans.output import open_output_store


def city_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and return each change's outcome or rejection reason, with the city's previous population."""
    data = DataFolder(spark, data_dir)
    outcomes = change_log.classify_changes(
        data.read("city"), validate_city_changes(data), CITY
    )
    return outcomes.select(
        "change_id",
        "id",
        "outcome",
        F.col("before.population").alias("population_before"),
    )


def city_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every version of each city with its validity interval (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    history = change_log.build_version_history(
        data.read("city"), change_log.filter_accepted(validate_city_changes(data)), CITY
    )
    return (
        open_output_store(spark, output)
        .publish({"city_history": history})
        .read("city_history")
    )


def country_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the version history of each existing country entity, using the saves that meet storage constraints.

    Deletes are ignored because their validity depends on the other tables; `replay_transactions` handles them.
    """
    data = DataFolder(spark, data_dir)
    countries = project_to_entity(data.read("country"), API_COUNTRY)
    is_valid_save = (
        change_log.is_save()
        & storage_rejection_reason(COUNTRY, API_COUNTRY.columns).isNull()
    )
    valid_saves = data.read("country_changes").where(is_valid_save).distinct()
    saves = lookup_join(
        valid_saves,
        countries.select("code"),
        ["code"],
        "left_semi",
        spread_by=["change_id"],
    )
    history = change_log.build_version_history(countries, saves, API_COUNTRY)
    return (
        open_output_store(spark, output)
        .publish({"country_history": history})
        .read("country_history")
    )


def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city record for each lookup as of its `asked_at` timestamp."""
    data = DataFolder(spark, data_dir)
    changes = change_log.filter_accepted(validate_city_changes(data))
    return change_log.lookup_as_of(
        data.read("city"), changes, CITY, data.read("city_lookups"), time="asked_at"
    )


def daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's end-of-day city count and city population for every day with a valid change.

    To avoid building daily snapshots, changes are aggregated into daily deltas per country and added to the published
    totals as a running sum.
    """
    data = DataFolder(spark, data_dir)
    city = data.read("city")
    changes = change_log.filter_accepted(validate_city_changes(data))

    baseline = city.select("country_code", "population", F.lit(1).alias("sign"))
    deltas = change_log.compute_daily_transitions(city, changes, CITY).select(
        "day",
        explode_records(
            make_struct(
                country_code=F.col(f"{state}.country_code"),
                population=F.col(f"{state}.population"),
                sign=sign,
            )
            for state, sign in (("before", -1), ("after", 1))
        ),
    )
    # The number of calendar days bounds both this array and the rows per country in the window below.
    days = (
        changes.select(F.to_date("made_at").alias("day"))
        .distinct()
        .agg(F.collect_list("day"))
        .scalar()
    )
    country_days = data.read("country").select(
        F.col("code").alias("country_code"), days.alias("days")
    )
    date_spine = country_days.select(
        "country_code", F.explode("days").alias("day"), F.lit(True).alias("reported")
    )

    daily_deltas = (
        union_all([baseline, deltas, date_spine])
        .groupBy("country_code", "day")
        .agg(
            F.bool_or("reported").alias("reported"),
            F.sum("sign").alias("n_cities"),
            F.sum(F.col("sign") * F.col("population").cast("bigint")).alias(
                "city_population"
            ),
        )
    )
    window = Window.partitionBy("country_code").orderBy(F.asc_nulls_first("day"))
    running_totals = {
        name: F.coalesce(F.sum(name).over(window), F.lit(0))
        for name in ("n_cities", "city_population")
    }
    return (
        daily_deltas.withColumns(running_totals)
        .where("reported")
        .select(
            F.col("day").alias("as_of_date"),
            F.col("country_code").alias("code"),
            *running_totals,
        )
    )
