"""Write the published tables to the Spark catalog so that they can be queried by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.operators.frames import explode_records, make_struct, union_all
from tablewarden.plans.output import open_output_store
from tablewarden.sources import catalog
from tablewarden.spec import TableSpec
from tablewarden.workspace import materialize


def create_typed_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    prefix: str = "gazetteer_",
) -> DataFrame:
    """Create and populate the `<prefix><table>` tables with their declared types and comments, and describe them."""
    data = DataFolder(spark, data_dir)
    folder = open_output_store(spark, output).folder
    tables = {
        table.name: catalog.replace_rows(
            prefix + table.name, data.read(table.name), table, f"{folder}/{table.name}"
        )
        for table in GAZETTEER
    }
    return union_all(
        describe_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def add_new_rows(
    table_name: str, df: DataFrame, entity: TableSpec, folder: str
) -> DataFrame:
    """Evolve the table's schema to accommodate `entity`, then append the rows whose keys are not already present."""
    spark = df.sparkSession
    catalog.update_schema(spark, table_name, entity, folder)
    new_rows = df.join(spark.table(table_name), list(entity.key), "left_anti")
    return catalog.append_rows(table_name, materialize(new_rows), entity)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, ordinal position, data type, comment and non-null count."""
    counts = df.agg(*(F.count(column).alias(column) for column in df.columns))
    return counts.select(
        explode_records(
            make_struct(
                column_name=field.name,
                column_no=position,
                data_type=field.dataType.simpleString(),
                column_comment=F.lit(field.metadata.get("comment")).cast("string"),
                n_values=F.col(field.name),
            )
            for position, field in enumerate(df.schema, start=1)
        )
    )
