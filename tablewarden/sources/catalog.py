"""External Parquet tables in the Spark catalog.

An overwrite writes to a new directory and then updates the table location, so readers never see a partially written
table and no files are deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.keyed import project_to_entity
from tablewarden.sources.files import HadoopFolder
from tablewarden.spec import Field, TableSpec


def update_schema(
    spark: SparkSession, table_name: str, entity: TableSpec, base_path: str
) -> list[str]:
    """Evolve the table's schema to include the entity's columns, and return the added column names.

    A missing table is created empty under `base_path`. Adding columns is a metadata-only change, so they read as null
    in existing rows. Existing columns are never dropped and their types never change.
    """
    if not spark.catalog.tableExists(table_name):
        location = _new_location(base_path)
        HadoopFolder(spark, location).make()
        spark.sql(
            f"CREATE TABLE {_sql_identifier(table_name)} ({_columns_ddl(entity.fields)}) USING parquet LOCATION {_sql_string_literal(location)}"
        )
        return entity.columns
    existing_columns = {column.lower() for column in spark.table(table_name).columns}
    missing_fields = [
        field for field in entity.fields if field.name.lower() not in existing_columns
    ]
    if missing_fields:
        spark.sql(
            f"ALTER TABLE {_sql_identifier(table_name)} ADD COLUMNS ({_columns_ddl(missing_fields)})"
        )
    return [field.name for field in missing_fields]


def replace_rows(
    table_name: str, df: DataFrame, entity: TableSpec, base_path: str
) -> DataFrame:
    """Overwrite the table with `df`, creating it if needed, and return the updated table."""
    spark = df.sparkSession
    update_schema(spark, table_name, entity, base_path)
    location = _new_location(base_path)
    _align_to_table_schema(table_name, df, entity).write.parquet(location)
    spark.sql(
        f"ALTER TABLE {_sql_identifier(table_name)} SET LOCATION {_sql_string_literal(location)}"
    )
    return spark.table(table_name)


def append_rows(table_name: str, df: DataFrame, entity: TableSpec) -> DataFrame:
    """Append `df` and return the updated table. Columns outside the entity's schema are filled with nulls."""
    _align_to_table_schema(table_name, df, entity).write.insertInto(table_name)
    return df.sparkSession.table(table_name)


def _align_to_table_schema(
    table_name: str, df: DataFrame, entity: TableSpec
) -> DataFrame:
    entity_columns = {column.lower() for column in entity.columns}
    return project_to_entity(df, entity).select(
        *(
            (F.col(field.name) if field.name.lower() in entity_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in df.sparkSession.table(table_name).schema
        )
    )


def _new_location(base_path: str) -> str:
    return f"{base_path}/{uuid.uuid4().hex}"


def _columns_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(
        f"`{field.name}` {field.type}"
        + (f" COMMENT {_sql_string_literal(field.comment)}" if field.comment else "")
        for field in fields
    )


def _sql_identifier(name: str) -> str:
    return f"IDENTIFIER({_sql_string_literal(name)})"


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
