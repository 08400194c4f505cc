"""Back up tables to a single self-contained dump and restore them from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.operators.dump_rows import COMMITTED
from tablewarden.operators.frames import Frames, union_all_tables, union_all
from tablewarden.operators.gate import LEDGER
from tablewarden.plans.dumps.loading import publish_dumps
from tablewarden.plans.output import open_output_store
from tablewarden.sources.dump_files import read_dump_files, write_dump_files
from tablewarden.sources.store import Store
from tablewarden.spec import DatabaseSpec


def back_up(tables: Frames, backup: Store, database: DatabaseSpec = GAZETTEER) -> Store:
    """Publish all rows, without validation, as the latest dump in the `backup` store."""
    return write_dump_files(backup, tables, database)


def restore(backup_dir: str, store: Store, database: DatabaseSpec = GAZETTEER) -> Store:
    """Load a backup atomically, rejecting it if it is incomplete or violates a constraint. See the ledger for status."""
    return publish_dumps(read_dump_files(store.spark, backup_dir), store, database)


def backup_and_restore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backup: str | None = None,
) -> DataFrame:
    """Back up the three tables to `backup`, restore them to a new store at `output`, and return the restored rows.

    If the backup is rejected, return a single row with the reason in `status`.
    """
    target_store = open_output_store(spark, output)
    if target_store.version:
        raise FileExistsError(f"{target_store.folder} holds tables already")
    backup_store = back_up(
        DataFolder(spark, data_dir).published(), open_output_store(spark, backup)
    )
    restored = restore(backup_store.folder, target_store)

    status = F.lit(COMMITTED).alias("status")
    tables = {
        table.name: restored.read(table.name).select(status, *table.columns)
        for table in GAZETTEER
    }
    empty_key_cols = [
        F.lit("").alias(name) for name in ("table_name", "key_1", "key_2")
    ]
    rejected = (
        restored.read(LEDGER)
        .where(F.col("status") != COMMITTED)
        .select(*empty_key_cols, "status")
    )
    return union_all([union_all_tables(tables, GAZETTEER), rejected])
