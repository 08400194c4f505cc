"""Read and write JSON files. Exports use UTF-8 JSON Lines so that tasks can write and read them in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.json_records import parse_records
from tablewarden.sources.store import Store
from tablewarden.spec import TableSpec

KEEP_NULLS = {"ignoreNullFields": "false"}


def export_json(store: Store, name: str, df: DataFrame) -> Store:
    """Publish `df` as JSON files, replacing any previous export. Null fields are included in the output."""
    return store.publish({name: df}, file_format="json", options=KEEP_NULLS)


def read_export(store: Store, name: str, text_column: str) -> DataFrame:
    """Read an export with the schema it was written with, keeping each raw JSON line in `text_column`."""
    lines_df = store.spark.read.text(store.paths(name))
    # Wrap `from_json` in a generator so that each line is parsed once rather than once per column.
    parsed_fields = F.inline(F.array(F.from_json("value", store.schema(name))))
    return lines_df.select(parsed_fields, F.col("value").alias(text_column))


def read_json_files(
    spark: SparkSession, path: str, entity: TableSpec, array_per_file: bool = False
) -> DataFrame:
    """Read entities from external JSON Lines files or, with `array_per_file`, JSON arrays such as API responses.

    Fields are optional, as in `json_records`. Malformed lines or files produce no rows.
    """
    text_df = spark.read.text(path, wholetext=array_per_file)
    arrays_df = (
        text_df
        if array_per_file
        else text_df.withColumn("value", F.concat(F.lit("["), "value", F.lit("]")))
    )
    return arrays_df.select(F.inline(parse_records("value", entity)))
