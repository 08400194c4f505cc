"""Apply the city change log, either per change or in atomic batches.

A save (upsert) is valid if the row is complete and its country exists. A delete is valid if the city is not a capital.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import CITY, GAZETTEER, DataFolder
from tablewarden.operators import change_log
from tablewarden.operators.frames import Frames
from tablewarden.operators.joins import mark_matches
from tablewarden.plans.output import QUARANTINE, open_output_store
from tablewarden.sources.store import Store
from tablewarden.spec import DatabaseSpec, TableSpec


def validate_city_changes(data: DataFolder) -> DataFrame:
    return change_log.validate_changes(
        data.read("city_changes"), CITY, data.published(), GAZETTEER
    )


def publish_changes(
    tables: Frames,
    changes: DataFrame,
    store: Store,
    table: TableSpec = CITY,
    database: DatabaseSpec = GAZETTEER,
) -> Store:
    """Publish `tables` with the valid changes applied to `table`, and write rejected changes to `quarantine`."""
    return _publish(
        tables,
        change_log.validate_changes(changes, table, tables, database),
        store,
        table,
    )


def reject_invalid_batches(validated: DataFrame) -> DataFrame:
    """Set `refusal` to `batch_refused` on the otherwise valid changes of any batch that contains an invalid change."""
    rejected = validated.where(F.isnotnull("refusal"))
    flagged = mark_matches(
        validated, rejected, ["batch_id"], "_spoiled", spread_by=["change_id"]
    )
    rejection_reason = F.coalesce("refusal", F.when(F.col("_spoiled"), "batch_refused"))
    return flagged.withColumn("refusal", rejection_reason).select(*validated.columns)


def apply_city_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply valid upserts and deletes to the city table (last write wins per id) and publish the result."""
    data = DataFolder(spark, data_dir)
    return publish_changes(
        data.published(), data.read("city_changes"), open_output_store(spark, output)
    ).read("city")


def commit_change_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each batch atomically, rejecting it if any change is invalid, and return a summary per batch.

    `n_rows_written` counts the rows of the resulting table that were last written by the batch.
    """
    data = DataFolder(spark, data_dir)
    validated = validate_city_changes(data)
    store = _publish(
        data.published(),
        reject_invalid_batches(validated),
        open_output_store(spark, output),
        CITY,
    )
    last_change_ids = (
        store.read("city").where(F.isnotnull("last_change_id")).select("last_change_id")
    )
    invalid_change_id = F.when(F.isnotnull("refusal"), F.col("change_id"))
    return (
        validated.join(
            last_change_ids, F.col("change_id") == F.col("last_change_id"), "left"
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_changes"),
            F.count(invalid_change_id).alias("n_invalid"),
            F.min(invalid_change_id).alias("first_invalid_change_id"),
            (F.count(invalid_change_id) == 0).alias("committed"),
            F.count("last_change_id").alias("n_rows_written"),
        )
    )


def _publish(
    tables: Frames, validated: DataFrame, store: Store, table: TableSpec
) -> Store:
    """Publish the updated table and quarantine the rejected changes.

    Unchanged tables missing from the store are also written, so the next log can be applied using only the store.
    """
    missing_tables = {name: df for name, df in tables.items() if name not in store}
    updated = change_log.apply_changes(
        tables[table.name], change_log.filter_accepted(validated), table
    )
    return store.publish(
        {
            **missing_tables,
            table.name: updated,
            QUARANTINE: change_log.filter_rejected(validated),
        }
    )
