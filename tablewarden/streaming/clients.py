"""Streaming jobs for API client data: received responses and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import FLAG_URL, build_card_columns
from tablewarden.gazetteer import API_COUNTRY, DataFolder
from tablewarden.operators.frames import Frames
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.json_records import explode_records
from tablewarden.sources.store import MergedView, Store, latest_by
from tablewarden.streaming.runner import (
    LiveTable,
    StreamJob,
    backfill,
    deduplicate_stream,
)
from tablewarden.workspace import materialize

_RECENCY_ORDER = ("fetched_at", "response_id", "item_no")
_TEXT_COLUMNS = ("flag_url", "title", "subtitle", "population_label")
_CARDS = MergedView(
    "card_updates",
    ["code"],
    latest_by(_RECENCY_ORDER, _TEXT_COLUMNS),
    columns=["code", "response_id", "fetched_at", *_TEXT_COLUMNS],
)


class LatestCards(StreamJob):
    """Maintains one card per country code, rendered from the latest API record for that code."""

    source = "api_responses"
    tables = (LiveTable("cards", _CARDS),)

    def __init__(self, flag_url: str = FLAG_URL) -> None:
        self.flag_url = flag_url

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        countries_df = explode_records(stream_df, "body", API_COUNTRY).where(
            F.isnotnull("code")
        )
        return countries_df.select(
            "code",
            "response_id",
            "fetched_at",
            "item_no",
            *build_card_columns(self.flag_url),
        )

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        return {"cards": _CARDS.merge(batch_df)}


class LookupAnswers(StreamJob):
    """Appends one answer per (request_id, id), enriched from the published city and country tables."""

    source = "city_lookups"
    consults = ("city", "country")
    tables = (LiveTable("answers"),)

    def __init__(self, published: Frames) -> None:
        self.cities = published["city"].select(
            "id",
            F.lit(True).alias("found"),
            F.col("name").alias("city_name"),
            "population",
            "country_code",
        )
        self.countries = published["country"].select(
            F.col("code").alias("country_code"),
            F.col("name").alias("country_name"),
            "continent",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.where(F.isnotnull("id")).select("request_id", "id")
        )

    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        enriched_df = lookup_join(
            materialize(batch_df), self.cities, ["id"], "left", spread_by=["request_id"]
        )
        enriched_df = lookup_join(
            enriched_df,
            self.countries,
            ["country_code"],
            "left",
            spread_by=["request_id", "id"],
        )
        columns = [
            "request_id",
            "id",
            "found",
            "city_name",
            "population",
            "country_name",
            "continent",
        ]
        return {"answers": enriched_df.fillna(False, ["found"]).select(columns)}


def stream_latest_cards(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream API responses into a table with the latest card for each country."""
    return backfill(
        LatestCards(),
        DataFolder(spark, data_dir),
        output,
        arrivals,
        arrive_together=["response_id"],
    )


def stream_lookup_answers(
    spark: SparkSession, data_dir: str, output: str | None = None, arrivals: int = 3
) -> DataFrame:
    """Stream lookup requests into a table of answers enriched with city and country details."""
    data = DataFolder(spark, data_dir)
    return backfill(
        LookupAnswers(data.published()),
        data,
        output,
        arrivals,
        arrive_together=["request_id", "asked_at"],
    )
