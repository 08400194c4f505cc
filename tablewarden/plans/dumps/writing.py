"""Write and verify dumps of the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.logic import sum_or_zero
from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.operators.dump_blocks import extract_data_lines, outline_dumps
from tablewarden.operators.dump_rows import parse_lines, table_rows
from tablewarden.operators.frames import Frames, union_all
from tablewarden.plans.output import open_output_store
from tablewarden.sources.dump_files import read_dump_files, write_dump_files
from tablewarden.sources.store import Store
from tablewarden.spec import TableSpec
from tablewarden.workspace import materialize


def write_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three tables as dump files that round-trip losslessly, and return the written city data lines."""
    lines = _round_trip_dump(
        DataFolder(spark, data_dir).published(), open_output_store(spark, output)
    )
    return extract_data_lines(
        lines, outline_dumps(lines).where(F.col("table_name") == "city")
    ).select(
        F.substring_index("text", "\t", 1).cast("bigint").alias("id"),
        F.col("text").alias("line"),
    )


def verify_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dump and parse it back to verify that every row can be restored.

    Per table, `n_lost` counts the rows that do not round-trip unchanged. Of these, `n_faulty` would be rejected (e.g. a
    NaN or a code that is too long); the rest are restored with different values (e.g. a code that is too short).
    """
    tables = DataFolder(spark, data_dir).published()
    lines = _round_trip_dump(tables, open_output_store(spark, output))
    parsed = materialize(
        parse_lines(lines, outline_dumps(lines), GAZETTEER).drop("raw"),
        partition_by=["table_name"],
    )

    def reconcile_table(table: TableSpec) -> DataFrame:
        restored = table_rows(parsed, table, ["fault"]).withColumn(
            "is_restored", F.isnull("fault")
        )
        counts_by_row = (
            union_all(
                [tables[table.name].withColumn("is_source", F.lit(True)), restored]
            )
            .groupBy(table.columns)
            .agg(
                F.count("is_source").alias("n_rows"),
                F.count("fault").alias("n_faulty"),
                F.greatest(
                    F.count("is_source") - F.count_if("is_restored"), F.lit(0)
                ).alias("n_lost"),
            )
        )
        totals = [
            sum_or_zero(name).alias(name) for name in ("n_rows", "n_faulty", "n_lost")
        ]
        return counts_by_row.agg(F.lit(table.name).alias("table_name"), *totals)

    return union_all(map(reconcile_table, GAZETTEER))


def _round_trip_dump(tables: Frames, store: Store) -> DataFrame:
    return read_dump_files(
        store.spark, write_dump_files(store, tables, GAZETTEER).folder
    )
