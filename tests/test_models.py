"""Test that models beat a constant baseline on held-out rows and make valid predictions on adversarial input."""

import math
from collections import defaultdict
from statistics import mean, median

import pytest

from tablewarden.gazetteer import DataFolder
from tablewarden.plans.quality import imputation
from tablewarden.sources.store import Store
from tests.made_up import city, country, write_tables


def read_quality_metrics(spark, output):
    return Store.open(spark, output).read(imputation.QUALITY).first()


def assert_one_prediction_per_input(
    staged_df, predictions, feature_cols, prediction_col
):
    by_features = defaultdict(set)
    by_row_id = {row.row_id: row[prediction_col] for row in predictions}
    rows = staged_df.collect()
    assert len(predictions) == len(rows)
    for row in rows:
        by_features[repr([row[column] for column in feature_cols])].add(
            by_row_id[row.row_id]
        )
    assert all(
        len(distinct_predictions) == 1 for distinct_predictions in by_features.values()
    )


def test_population_error_on_held_out_rows(spark, medium_dir, output):
    held_out = (
        imputation.impute_city_population(spark, medium_dir, output)
        .where("held_out")
        .collect()
    )
    cities = DataFolder(spark, medium_dir).read("city").collect()
    baseline = median(row.population for row in cities if row.id % 5)

    def mean_log_error(predict):
        return mean(
            abs(math.log1p(predict(row)) - math.log1p(row.population))
            for row in held_out
        )

    assert len(held_out) >= 500
    assert mean_log_error(lambda row: row.predicted) < 0.75 * mean_log_error(
        lambda _: baseline
    )
    assert read_quality_metrics(spark, output).mean_log_error == pytest.approx(
        mean_log_error(lambda row: row.predicted)
    )


def test_country_accuracy_on_held_out_rows(spark, medium_dir, output):
    held_out = (
        imputation.suggest_country_codes(spark, medium_dir, output)
        .where("held_out")
        .collect()
    )
    accuracy = mean(row.suggested_code == row.country_code for row in held_out)
    assert len(held_out) >= 500
    assert accuracy > 0.9
    assert read_quality_metrics(spark, output).accuracy == pytest.approx(accuracy)


def test_life_expectancy_error_on_held_out_rows(spark, medium_dir, output):
    rows = (
        imputation.impute_life_expectancy(spark, medium_dir, output)
        .where("life_expectancy > 0")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    baseline = mean(row.life_expectancy for row in rows if not row.held_out)
    mae = mean(abs(row.predicted - row.life_expectancy) for row in held_out)
    assert mae < 0.6 * mean(abs(baseline - row.life_expectancy) for row in held_out)
    assert read_quality_metrics(spark, output).mean_error_years == pytest.approx(mae)


def test_population_predictions_on_adversarial_rows(spark, hostile_dir):
    predictions = imputation.impute_city_population(spark, hostile_dir).collect()
    staged_df = DataFolder(spark, hostile_dir).read("staged_city")
    assert_one_prediction_per_input(
        staged_df, predictions, ["name", "country_code", "district"], "predicted"
    )
    for row in predictions:
        assert 0 <= row.predicted < math.inf and row.held_out is not None
        assert row.proposed == (
            round(row.predicted) if row.population is None else row.population
        )


def test_country_predictions_on_adversarial_rows(spark, hostile_dir):
    predictions = imputation.suggest_country_codes(spark, hostile_dir).collect()
    data = DataFolder(spark, hostile_dir)
    codes = {row.code for row in data.read("country").collect()}
    assert_one_prediction_per_input(
        data.read("staged_city"), predictions, ["name", "district"], "suggested_code"
    )
    for row in predictions:
        assert (
            row.suggested_code in codes
            and 0 <= row.confidence <= 1
            and row.held_out is not None
        )
        assert row.needs_code == (row.country_code not in codes)


def test_life_expectancy_predictions_on_adversarial_rows(spark, hostile_dir):
    predictions = imputation.impute_life_expectancy(spark, hostile_dir).collect()
    feature_cols = [
        "continent",
        "region",
        "surface_area",
        "population",
        "gnp",
        "gnp_old",
    ]
    assert_one_prediction_per_input(
        DataFolder(spark, hostile_dir).read("staged_country"),
        predictions,
        feature_cols,
        "predicted",
    )
    assert all(
        0 <= row.predicted <= 120 and row.held_out is not None for row in predictions
    )


def test_held_out_rows_are_excluded_from_training(spark, tmp_path):
    """Every example in these synthetic tables is held out, so each model must fall back to its default."""
    staging_ids = {"row_id": 1, "load_id": 5}
    tables = {
        "country": [country("AAA"), country("BBB")],
        "city": [city(5, "AAA", population=9000)],
        "staged_city": [city(5, "AAA", **staging_ids)],
        "staged_country": [country("AAA", life_expectancy=20.0, **staging_ids)],
    }
    data_dir = write_tables(tables, tmp_path)
    assert imputation.impute_city_population(spark, data_dir).first().predicted == 0
    assert imputation.suggest_country_codes(spark, data_dir).first()[-2:] == ("BBB", 0)
    predicted_years = (
        imputation.impute_life_expectancy(spark, data_dir).first().predicted
    )
    assert predicted_years == pytest.approx(imputation.TYPICAL_LIFE_EXPECTANCY)
