"""Scratch space for intermediate tables, under the shared folder named by `spark.checkpoint.dir`.

An intermediate result that several steps read, or that ends an iteration, is written there as Parquet.
Unlike a cache it survives the loss of executors, and it gives the optimizer a true size to plan with.
"""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewarden.session import is_local_mode
from tablewarden.sources.files import HadoopFolder

_RUN_FOLDER = f"tablewarden-{uuid.uuid4().hex}"
_created_run_folders: set[tuple[str, str]] = set()
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. Its contents are kept until the application exits."""
    return (
        f"{_step_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute `rows` once, write them to scratch space, and return a DataFrame backed by the written files.

    Filters on the `partition_by` columns then benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        HadoopFolder(df.sparkSession, _materialized_paths.pop(df)).remove()


def materialize_and_release(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the next iteration's state, then release the previous state it was computed from."""
    next_df = materialize(rows)
    release(previous_df)
    return next_df


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, so that long-running streams don't fill the disk."""
    folder = HadoopFolder(spark, scratch_folder(spark, "step"))
    with folder.made_for_block():
        token = _step_folder.set(folder.path)
        try:
            yield
        finally:
            _step_folder.reset(token)


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, so that Python tasks can import it without installing it.

    Does nothing if the package runs from a zip, since it has then been distributed already.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = HadoopFolder(spark, _run_folder(spark))
        archive_name = f"{package_dir.name}-{uuid.uuid4().hex[:12]}.zip"
        folder.add_bytes(archive_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{archive_name}")
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def _run_folder(spark: SparkSession) -> str:
    path = f"{_shared_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
    folder_key = (spark.sparkContext.applicationId, path)
    if folder_key not in _created_run_folders:
        HadoopFolder(spark, path).make_until_exit()
        _created_run_folders.add(folder_key)
    return path


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"
