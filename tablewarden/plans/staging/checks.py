"""Violation reports for each constraint type, with the details needed to fix the failing staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import concat_with_commas, format_key_columns
from tablewarden.gazetteer import CONTINENT_CHECK, GAZETTEER, DataFolder
from tablewarden.operators import constraints
from tablewarden.operators.frames import create_labels_df, union_all
from tablewarden.spec import Check


def validate_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of every rule in the published tables, since file storage does not enforce constraints."""
    counts = constraints.count_violations(
        DataFolder(spark, data_dir).published(), GAZETTEER
    )
    return constraints.unpivot_violations(counts, counts.columns)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and affected loads for every required column of the staged tables."""
    staged = DataFolder(spark, data_dir).staged()
    nulls = union_all(
        cells.withColumn("table_name", F.lit(table.name))
        for table in GAZETTEER
        for cells in (
            constraints.find_null_cells(
                staged[table.name], table.required_columns, keep=["row_id", "load_id"]
            ),
            create_labels_df(spark, "column_name", table.required_columns),
        )
    )
    return nulls.groupBy("table_name", "column_name").agg(
        F.count("row_id").alias("violations"),
        F.count_distinct("load_id").alias("n_loads"),
        F.min("row_id").alias("first_row_id"),
    )


def check_continent(
    spark: SparkSession, data_dir: str, condition: str = CONTINENT_CHECK.condition
) -> DataFrame:
    """List the staged countries for which the SQL `condition` is false, by default those with an unknown continent."""
    check = Check(CONTINENT_CHECK.name, CONTINENT_CHECK.column, condition)
    violations = (
        DataFolder(spark, data_dir)
        .read("staged_country")
        .where(constraints.violates_check(check))
    )
    return violations.select("row_id", "load_id", "code", "continent")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are null or duplicated within a load."""
    staged = DataFolder(spark, data_dir).staged()
    first_row_id = F.min("row_id").alias("first_row_id")
    return union_all(
        constraints.find_key_violations(
            staged[table.name], table.key, ["load_id"], first_row_id
        ).select(
            F.lit(table.name).alias("table_name"),
            "first_row_id",
            "load_id",
            *format_key_columns(table),
            "n_rows",
            "problem",
        )
        for table in GAZETTEER
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged rows whose foreign key has no parent row in the same load."""
    staged = DataFolder(spark, data_dir).staged()
    return union_all(
        constraints.find_orphans(
            staged[table.name], fk, staged, GAZETTEER, ["load_id"], spread_by=["row_id"]
        ).select(
            F.lit(fk.name).alias("rule_name"),
            "row_id",
            "load_id",
            concat_with_commas(fk.columns).alias("missing_key"),
        )
        for table in GAZETTEER
        for fk in table.foreign_keys
    )
