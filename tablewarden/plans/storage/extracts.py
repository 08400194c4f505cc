"""Extract referentially complete subsets of the published database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import format_key_columns
from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.operators.chains import compute_referential_closure
from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.keyed import project_to_entity
from tablewarden.plans.output import open_output_store


def extract_closed_subsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one extract per continent, including any rows from outside it that its foreign keys reference.

    References are followed transitively: a capital located abroad adds its own country, that country's capital, and
    so on. The three tables are published with all their columns plus `extract`, which holds the continent name.
    `depth` is 0 for a continent's own rows.
    """
    tables = DataFolder(spark, data_dir).published()
    labelled = {"country": tables["country"].withColumn("extract", F.col("continent"))}
    extract_lookup = labelled["country"].select(
        F.col("code").alias("country_code"), "extract"
    )
    for table, _ in GAZETTEER.referrers("country"):
        labelled[table.name] = lookup_join(
            tables[table.name],
            extract_lookup,
            ["country_code"],
            "left",
            spread_by=table.key,
        )

    extracts = compute_referential_closure(labelled, GAZETTEER, "extract")
    store = open_output_store(spark, output).publish(
        {
            table.name: project_to_entity(
                extracts[table.name], table, keep=["extract", "depth"]
            )
            for table in GAZETTEER
        }
    )
    return union_all(
        store.read(table.name).select(
            F.col("extract").alias("continent"),
            F.lit(table.name).alias("table_name"),
            *format_key_columns(table, filler=""),
            "depth",
        )
        for table in GAZETTEER
    )
