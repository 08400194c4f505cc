"""Impute missing values in staged rows.

Each job holds out a fifth of its labeled rows, saves its model to `output`, predicts with the saved model, and
publishes the `predictions` and `quality` tables. `quality` contains evaluation metrics for the holdout set.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import DataFolder
from tablewarden.models.additive import AdditiveModel
from tablewarden.models.decision_list import DecisionList
from tablewarden.models.linear import FeatureSpec, LinearModel
from tablewarden.operators.joins import lookup_join, mark_matches
from tablewarden.plans.output import open_output_store
from tablewarden.sources.store import Store

logger = logging.getLogger(__name__)

PREDICTIONS, QUALITY = "predictions", "quality"
HOLDOUT_MODULUS = 5
MAX_LIFE_EXPECTANCY = 120.0
TYPICAL_LIFE_EXPECTANCY = 70.0


def impute_city_population(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing staged city populations with a model trained on the published table.

    Log population is modeled as the sum of effects for the country, the name's leading word (such as `Port` or
    `Little`) and the district.
    """
    data = DataFolder(spark, data_dir)
    features = {
        "country": F.col("country_code"),
        "leading_word": F.regexp_extract("name", r"\A *(\S+) +\S", 1),
        "district": F.concat("country_code", F.lit("/"), "district"),
    }
    has_valid_label = F.col("population") >= 0
    log_population = F.log1p("population")
    training = data.read("city").where(has_valid_label & ~_is_holdout("id"))
    store = AdditiveModel.fit(training, features, log_population).save(
        open_output_store(spark, output)
    )

    model = AdditiveModel.load(store, features)
    predicted = F.expm1(_clamp(F.col("estimate"), 0.0, F.log1p(F.lit(2**31 - 1))))
    predictions = model.predict(data.read("staged_city"), "row_id", "estimate").select(
        "row_id",
        "population",
        (has_valid_label & _is_holdout("id")).eqNullSafe(True).alias("held_out"),
        predicted.alias("predicted"),
        F.coalesce("population", F.round(predicted).cast("bigint")).alias("proposed"),
    )
    return _publish(
        store,
        predictions,
        mean_log_error=F.avg(F.abs(F.log1p("predicted") - log_population)),
        mean_log_error_of_constant=F.avg(F.abs(model.baseline - log_population)),
    )


def suggest_country_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier to suggest a country for each staged city whose country code is missing or unknown.

    A known district almost always determines the country. Name suffixes are the fallback, as they tend to be shared
    within a country.
    """
    data = DataFolder(spark, data_dir)
    codes = data.read("country").select(F.col("code").alias("country_code"))
    name = F.trim("name")
    district_stem = F.substring_index(F.trim("district"), " ", 1)
    features = {
        "district": district_stem,
        "district_ending": F.right(district_stem, F.lit(4)),
        "name_ending": F.right(name, F.lit(4)),
        "both_endings": F.concat(
            F.right(name, F.lit(3)), F.right(district_stem, F.lit(3))
        ),
    }
    examples = data.read("city").where(~_is_holdout("id"))
    training = lookup_join(
        examples, codes, ["country_code"], "left_semi", spread_by=["id"]
    )
    store = DecisionList.fit(training, features, "country_code", codes).save(
        open_output_store(spark, output)
    )

    staged = data.read("staged_city")
    suggestions = DecisionList.load(store, features).predict(staged, "row_id")
    marked = mark_matches(
        staged, codes, ["country_code"], "has_code", spread_by=["row_id"]
    )
    predictions = marked.join(suggestions, "row_id", "left").select(
        "row_id",
        "country_code",
        (~F.col("has_code")).alias("needs_code"),
        (F.col("has_code") & _is_holdout("id")).eqNullSafe(True).alias("held_out"),
        F.col("label").alias("suggested_code"),
        "confidence",
    )
    is_correct = F.col("suggested_code") == F.col("country_code")
    return _publish(store, predictions, accuracy=F.avg(is_correct.cast("int")))


def impute_life_expectancy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each staged country's life expectancy with a linear model of GNP per capita, size and location."""
    staged = DataFolder(spark, data_dir).read("staged_country")
    features = FeatureSpec(
        numbers={
            "wealth": F.coalesce(F.log("gnp"), F.log("gnp_old")) - F.log("population"),
            "people": F.log("population"),
            "area": F.log("surface_area"),
        },
        categories=["continent", "region"],
    )
    life_expectancy = F.col("life_expectancy")
    has_valid_label = life_expectancy.between(0, MAX_LIFE_EXPECTANCY)
    training = staged.where(has_valid_label & ~_is_holdout("load_id"))
    store = LinearModel.fit(
        training, features, "life_expectancy", TYPICAL_LIFE_EXPECTANCY
    ).save(open_output_store(spark, output))

    predictions = (
        LinearModel.load(store, features)
        .predict(staged, "estimate")
        .select(
            "row_id",
            life_expectancy,
            (has_valid_label & _is_holdout("load_id"))
            .eqNullSafe(True)
            .alias("held_out"),
            _clamp(F.col("estimate"), 0.0, MAX_LIFE_EXPECTANCY).alias("predicted"),
        )
    )
    return _publish(
        store,
        predictions,
        mean_error_years=F.avg(F.abs(F.col("predicted") - life_expectancy)),
    )


def _is_holdout(column: str) -> Column:
    return F.col(column) % HOLDOUT_MODULUS == 0


def _clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _publish(store: Store, predictions: DataFrame, **metrics: Column) -> DataFrame:
    store = store.publish({PREDICTIONS: predictions})
    holdout = store.read(PREDICTIONS).where("held_out")
    quality = holdout.agg(
        F.count("*").alias("n_held_out"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    store = store.publish({QUALITY: quality})
    logger.info(
        "held-out quality of the model in %s: %s",
        store.folder,
        store.read(QUALITY).first().asDict(),
    )
    return store.read(PREDICTIONS)
