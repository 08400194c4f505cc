"""Delete entities while preserving referential integrity. Jobs write to `output` and never modify source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.display import format_key_columns
from tablewarden.gazetteer import CITY, GAZETTEER, DataFolder
from tablewarden.operators import keyed
from tablewarden.operators.chains import add_depth_from_marked
from tablewarden.operators.change_log import is_delete
from tablewarden.operators.constraints import count_references_to
from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import mark_matches
from tablewarden.plans.output import open_output_store
from tablewarden.workspace import materialize


def get_requested_deletes(data: DataFolder) -> dict[str, DataFrame]:
    """Return the keys of the delete requests in each change log, by table name."""
    return {
        name: data.read(f"{name}_changes")
        .where(is_delete())
        .select(*GAZETTEER[name].key)
        for name in ("city", "country")
    }


def delete_city_by_id(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city_id: int | None = None,
) -> DataFrame:
    """Delete one city and publish the resulting table. Defaults to the non-capital city with the highest id.

    Raises an error without publishing if the id is unknown or belongs to a capital.
    """
    tables = DataFolder(spark, data_dir).published()
    if city_id is None:
        unreferenced = tables["city"].join(
            count_references_to(CITY, tables, GAZETTEER), "id", "left_anti"
        )
        city_id = unreferenced.agg(F.max("id")).first()[0]
    remaining = (
        tables["city"]
        if city_id is None
        else keyed.delete_by_id(CITY, tables, GAZETTEER, city_id)
    )
    return open_output_store(spark, output).publish({"city": remaining}).read("city")


def delete_cities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change log's deletes and publish the city table. Capitals are kept and flagged `delete_refused`."""
    data = DataFolder(spark, data_dir)
    remaining = keyed.delete_rows(
        CITY, data.published(), GAZETTEER, get_requested_deletes(data)["city"]
    )
    return open_output_store(spark, output).publish({"city": remaining}).read("city")


def delete_all_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Truncate stored copies of the published tables and `staged_city`, skipping those referenced by other tables.

    A truncated table keeps its schema, and its rows remain readable in the store's previous version.
    """
    data = DataFolder(spark, data_dir)
    before = open_output_store(spark, output).publish(
        {**data.published(), "staged_city": data.read("staged_city")}
    )
    copies = {name: before.read(name) for name in (*GAZETTEER.names, "staged_city")}
    blocking_counts = {
        table.name: keyed.count_blocking_rows(table, copies, GAZETTEER)
        for table in GAZETTEER
    }
    after = before.publish(
        {
            name: df.where(F.lit(False))
            for name, df in copies.items()
            if not blocking_counts.get(name)
        }
    )
    return union_all(
        df.agg(F.count("*").alias("n_before")).select(
            F.lit(name).alias("table_name"),
            "n_before",
            F.lit(blocking_counts.get(name, 0)).cast("bigint").alias("n_blocking"),
            after.read(name).agg(F.count("*")).scalar().alias("n_after"),
            F.lit(",".join(after.read(name).columns)).alias("column_names"),
        )
        for name, df in copies.items()
    )


def check_delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested deletes blocked by foreign keys, with referencing row counts per key and child table."""
    data = DataFolder(spark, data_dir)
    tables = data.published()
    return union_all(
        keyed.find_blocking_references(GAZETTEER[name], tables, GAZETTEER, ids).select(
            F.lit(name).alias("parent_table"),
            F.col(ids.columns[0]).cast("string").alias("parent_key"),
            "child_table",
            "n_rows",
        )
        for name, ids in get_requested_deletes(data).items()
    )


def cascade_delete_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every row that cascading the requested deletes would remove, without deleting anything.

    `depth` is the number of foreign key hops to the nearest row requested for deletion. Deleting a capital cascades
    to its country and then to that country's cities, which may be capitals of other countries.
    """
    data = DataFolder(spark, data_dir)
    tables = data.published()
    marked = {
        name: df.withColumn("requested", F.lit(False)) for name, df in tables.items()
    }
    for name, ids in get_requested_deletes(data).items():
        delete_keys = materialize(ids.distinct())
        marked[name] = mark_matches(
            tables[name], delete_keys, ids.columns, "requested", spread_by=()
        )
    return union_all(
        df.where(F.isnotnull("depth")).select(
            F.lit(name).alias("table_name"),
            *format_key_columns(GAZETTEER[name], filler=""),
            "depth",
        )
        for name, df in add_depth_from_marked(marked, GAZETTEER, "requested").items()
    )
