"""Publish staged data, either all-or-nothing per load or with invalid rows quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.operators import constraints
from tablewarden.operators.chains import add_depth_from_missing
from tablewarden.operators.frames import Frames, union_all
from tablewarden.operators.gate import LEDGER, Judged, fingerprints, pending
from tablewarden.operators.keyed import project_to_entity
from tablewarden.plans.output import QUARANTINE, open_output_store
from tablewarden.sources.store import Store
from tablewarden.spec import DatabaseSpec, TableSpec
from tablewarden.workspace import materialize

LOAD_KEY = ["load_id"]


def publish_loads(
    staged: Frames, store: Store, database: DatabaseSpec = GAZETTEER
) -> Store:
    """Append new loads that pass validation to the store's tables, and record all new loads' violations in its ledger.

    Each DataFrame in `staged` has `load_id` and `row_id` plus its table's columns, which are cast to their declared
    types before validation. A rejected load is revalidated when its rows change.
    """
    typed = {
        table.name: project_to_entity(
            staged[table.name], table, keep=[*LOAD_KEY, "row_id"]
        )
        for table in database
    }
    if not (
        pending_loads := pending(typed, store, delivery="load_id", row_id="row_id")
    ):
        return store
    counts = constraints.count_violations(pending_loads, database, LOAD_KEY).join(
        fingerprints(pending_loads, "load_id"), LOAD_KEY
    )
    results = materialize(
        counts.withColumn(
            "admitted", ~constraints.violates_any(constraints.all_rules(database))
        )
    )
    return (
        Judged(typed, results, delivery="load_id", row_id="row_id")
        .stage(store, database)
        .commit()
    )


def publish_valid_rows(
    staged: Frames, store: Store, database: DatabaseSpec = GAZETTEER
) -> Store:
    """Publish the largest valid subset of each load, and write the rejected rows to `quarantine/<table>`.

    Removes invalid rows, deduplicates by key keeping the earliest row, then removes orphans transitively. An orphan's
    `removed_in_round` equals its distance from a missing parent, so the removal rounds need not be simulated.
    """
    flagged = {
        table.name: _flag_invalid_and_duplicate_rows(staged[table.name], table)
        for table in database
    }
    passed = {name: df.where(F.isnull("verdict")) for name, df in flagged.items()}
    tables = {}
    for name, df in add_depth_from_missing(passed, database, LOAD_KEY).items():
        invalid_or_duplicate = (
            flagged[name].where(F.isnotnull("verdict")).withColumn("depth", F.lit(0))
        )
        orphans = df.where(F.isnotnull("depth")).withColumn("verdict", F.lit("orphan"))
        rejected = invalid_or_duplicate.unionByName(orphans).withColumnRenamed(
            "depth", "removed_in_round"
        )
        tables[name] = project_to_entity(
            df.where(F.isnull("depth")), database[name], keep=["row_id", "load_id"]
        )
        tables[f"{QUARANTINE}/{name}"] = rejected
    return store.publish(tables)


def publish_staged_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count violations per load and rule, and publish the loads that have none."""
    store = publish_loads(
        DataFolder(spark, data_dir).staged(), open_output_store(spark, output)
    )
    published_load_ids = union_all(
        store.read(name).select("load_id") for name in GAZETTEER.names
    ).distinct()
    loads = store.read(LEDGER).join(
        published_load_ids.withColumn("published", F.lit(True)), "load_id", "left"
    )
    return constraints.unpivot_violations(
        loads.fillna(False, "published"), constraints.all_rules(GAZETTEER), LOAD_KEY
    )


def prune_loads_to_valid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid, duplicate and orphaned rows, publish the rest, and return each staged row's outcome."""
    store = publish_valid_rows(
        DataFolder(spark, data_dir).staged(), open_output_store(spark, output)
    )
    valid_status_columns = {
        "verdict": F.lit("kept"),
        "removed_in_round": F.lit(None).cast("int"),
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            "row_id",
            "load_id",
            "verdict",
            "removed_in_round",
        )
        for name in GAZETTEER.names
        for df in (
            store.read(name).withColumns(valid_status_columns),
            store.read(f"{QUARANTINE}/{name}"),
        )
    )


def _flag_invalid_and_duplicate_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add a `verdict` column set to `bad_row` for invalid rows, `duplicate` for duplicates, and null otherwise."""
    is_invalid = constraints.first_violated_rule(table).isNotNull()
    marked = constraints.mark_duplicates(
        df.where(~is_invalid), table.key, LOAD_KEY, "row_id", "_original"
    )
    valid_rows = marked.withColumn(
        "verdict", F.when(F.isnotnull("_original"), "duplicate")
    ).drop("_original")
    return valid_rows.unionByName(
        df.where(is_invalid).withColumn("verdict", F.lit("bad_row"))
    )
