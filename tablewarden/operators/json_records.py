"""Parse typed records from a column of JSON arrays.

A body is valid if it is a single well-formed JSON array containing only objects. Invalid bodies are rejected in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions import json_arrays
from tablewarden.functions.logic import any_of, sum_or_zero
from tablewarden.operators.frames import (
    create_labels_df,
    union_all,
    with_pushdown_barrier,
)
from tablewarden.spec import TableSpec
from tablewarden.workspace import materialize


def parse_records(body_col: str, entity: TableSpec) -> Column:
    """Parse a JSON body into an array of structs with the entity's fields, or null if the body is invalid."""
    return F.transform(
        json_arrays.parse_objects(F.col(body_col), entity.fields),
        lambda parsed: F.struct(
            *(json_arrays.get_member(parsed, field) for field in entity.fields)
        ),
    )


def explode_records(df: DataFrame, body_col: str, entity: TableSpec) -> DataFrame:
    """Return one row per JSON object, with the other columns of `df`, a 1-based `item_no` and the entity's fields."""
    return _explode_parsed_records(
        df, parse_records(body_col, entity), df.drop(body_col).columns
    )


def explode_records_with_rejects(
    df: DataFrame, body_col: str, entity: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `explode_records` and the rows with invalid bodies, parsing each body only once."""
    parsed_df = with_pushdown_barrier(df, "_records", parse_records(body_col, entity))
    is_invalid = F.isnull("_records")
    materialized_df = materialize(
        parsed_df.withColumn(body_col, F.when(is_invalid, F.col(body_col)))
    )
    records_df = _explode_parsed_records(
        materialized_df, F.col("_records"), df.drop(body_col).columns
    )
    return records_df, materialized_df.where(is_invalid).drop("_records")


def audit_json_fields(df: DataFrame, body_col: str, entity: TableSpec) -> DataFrame:
    """For each declared or observed member, count the objects in which it is absent, null, mistyped or valid."""
    name, token = F.col("name"), F.col("token")
    objects_df = df.select(
        F.explode(json_arrays.parse_objects(F.col(body_col))).alias("object")
    )
    members_df = objects_df.select(
        F.posexplode_outer(json_arrays.get_members(F.col("object")))
    ).select("pos", "col.*")
    is_mistyped = any_of(
        (name == field.name) & json_arrays.cast_token(token, field).isNull()
        for field in entity.fields
    )
    observed_df = materialize(
        members_df.groupBy("name").agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_first"),
            F.count("*").alias("n_present"),
            F.count_if(token.isNull()).alias("n_null"),
            F.count_if(token.isNotNull() & is_mistyped).alias("n_wrong_type"),
        )
    )
    # Every object, even an empty one, is counted exactly once in `n_first`.
    n_objects = observed_df.agg(sum_or_zero("n_first")).scalar()
    n_present = sum_or_zero("n_present")
    n_null = sum_or_zero("n_null")
    n_wrong_type = sum_or_zero("n_wrong_type")
    counts_df = (
        union_all(
            [
                observed_df.where(name.isNotNull()),
                create_labels_df(df.sparkSession, "name", entity.columns),
            ]
        )
        .groupBy("name")
        .agg(
            n_present.alias("n_present"),
            n_null.alias("n_null"),
            n_wrong_type.alias("n_wrong_type"),
        )
    )
    return counts_df.select(
        name.alias("member_name"),
        name.isin(entity.columns).alias("declared"),
        (n_objects - F.col("n_present")).alias("n_absent"),
        "n_null",
        "n_wrong_type",
        F.expr("n_present - n_null - n_wrong_type").alias("n_ok"),
    )


def _explode_parsed_records(
    df: DataFrame, records: Column, passthrough_cols: Sequence[str]
) -> DataFrame:
    exploded_df = df.select(
        *passthrough_cols, F.posexplode(records).alias("_index", "_record")
    )
    return exploded_df.select(
        *passthrough_cols, (F.col("_index") + 1).alias("item_no"), "_record.*"
    )
