"""Parse, render and audit the responses received by API clients.

Duplicate log entries are dropped. Fields that are missing, null or of the wrong JSON type are parsed as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import FLAG_URL, build_card_columns
from tablewarden.functions.logic import all_of
from tablewarden.gazetteer import API_COUNTRY, DataFolder
from tablewarden.operators import json_records
from tablewarden.operators.frames import with_pushdown_barrier
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.sizing import repartition_if_small
from tablewarden.plans.output import QUARANTINE, open_output_store


def read_api_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse responses into typed country records, and write malformed responses to `quarantine`."""
    responses = _read_distinct_responses(DataFolder(spark, data_dir))
    records, malformed = json_records.explode_records_with_rejects(
        responses, "body", API_COUNTRY
    )
    open_output_store(spark, output).publish({QUARANTINE: malformed})
    return records.select("response_id", "item_no", "fetched_at", *API_COUNTRY.columns)


def render_country_cards(
    spark: SparkSession, data_dir: str, flag_url: str = FLAG_URL
) -> DataFrame:
    """Format each country record in the responses as the display fields of its web page card."""
    records = json_records.explode_records(
        _read_distinct_responses(DataFolder(spark, data_dir)), "body", API_COUNTRY
    )
    return records.select("response_id", "item_no", *build_card_columns(flag_url))


def audit_response_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, nulls and type mismatches per field, and report fields that are not in the schema."""
    return json_records.audit_json_fields(
        _read_distinct_responses(DataFolder(spark, data_dir)), "body", API_COUNTRY
    )


def reconcile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each response with the country table, counting unknown, stale, duplicate and missing records.

    Counts are null for malformed responses.
    """
    data = DataFolder(spark, data_dir)
    country = data.read("country")
    parsed = with_pushdown_barrier(
        _read_distinct_responses(data),
        "records",
        json_records.parse_records("body", API_COUNTRY),
    )
    exploded = parsed.select(
        "response_id",
        F.isnotnull("records").alias("readable"),
        F.posexplode_outer("records").alias("item", "record"),
    ).select("response_id", "readable", "item", "record.*")

    reference = country.select(
        "code", F.struct(*API_COUNTRY.value_columns).alias("truth")
    )
    joined = lookup_join(
        exploded, reference, ["code"], "left", spread_by=["response_id", "item"]
    )
    is_known = F.isnotnull("truth")
    is_equal = all_of(
        F.col(column) == F.col("truth")[column] for column in API_COUNTRY.value_columns
    )
    counts_by_code = joined.groupBy("response_id", "readable", "code").agg(
        F.count("item").alias("n_listed"),
        F.count_if(is_known).alias("n_known"),
        F.count_if(is_equal).alias("n_equal"),
    )
    count_exprs = {
        "n_records": F.sum("n_listed"),
        "n_unknown": F.sum("n_listed") - F.sum("n_known"),
        "n_equal": F.sum("n_equal"),
        "n_stale": F.sum("n_known") - F.sum("n_equal"),
        "n_repeated": F.sum(
            F.when(F.isnull("code"), 0).otherwise(F.col("n_listed") - 1)
        ),
        "n_covered": F.count_if(F.col("n_known") > 0),
    }
    totals = counts_by_code.groupBy("response_id", "readable").agg(
        *(
            F.when(F.col("readable"), expr).alias(name)
            for name, expr in count_exprs.items()
        )
    )
    return totals.withColumn(
        "n_missing", country.agg(F.count("*")).scalar() - F.col("n_covered")
    ).drop("n_covered")


def _read_distinct_responses(data: DataFolder) -> DataFrame:
    return repartition_if_small(data.read("api_responses").distinct(), ["response_id"])
