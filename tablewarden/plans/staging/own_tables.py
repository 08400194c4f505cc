"""Validate and publish custom (non-gazetteer) tables using rules from a JSON file."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.constraints import unpivot_violations
from tablewarden.operators.gate import publish_if_valid
from tablewarden.plans.output import open_output_store
from tablewarden.spec import DatabaseSpec


def order_rules() -> DatabaseSpec:
    """Load the bundled database spec for customers, orders and line items."""
    return DatabaseSpec.from_json(
        resources.files(__package__)
        .joinpath("order_rules.json")
        .read_text(encoding="utf-8")
    )


def validate_order_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: str | None = None,
) -> DataFrame:
    """Count the violations of every rule, and publish the tables together if there are none.

    Tables are declared in the `rules` file (default: `order_rules`) and read from `<data_dir>/<name>.parquet`. The
    report includes an extra `<table>_types` row for each table with values that violate their declared type or width.
    """
    database = DatabaseSpec.from_file(rules) if rules else order_rules()
    frames = {
        name: spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in database.names
    }
    before = open_output_store(spark, output)
    after, counts = publish_if_valid(before, frames, database)
    report = unpivot_violations(counts, counts.columns).withColumn(
        "published", F.lit(after.version > before.version)
    )
    return report.where(
        ~F.col("rule_name").isin([table.type_rule for table in database])
        | (F.col("violations") > 0)
    )
