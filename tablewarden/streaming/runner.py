"""Run a stream from an inbox folder into a store with exactly-once semantics.

Spark's checkpoint tracks the files in each micro-batch, and Spark replays any batch that may not have finished. The
store's manifest records the last committed batch id atomically with that batch's rows, so a replayed batch is detected
and skipped.

No watermark is used, so late data is never dropped.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewarden.gazetteer import SCHEMAS, DataFolder
from tablewarden.operators.frames import union_all
from tablewarden.session import is_local_mode, session_settings
from tablewarden.sources.files import HadoopFolder
from tablewarden.sources.store import MergedView, Store
from tablewarden.workspace import scratch_folder, short_lived_scratch

LAST_BATCH = "last_batch"


class ChangedSourceError(RuntimeError):
    """A backfill cannot resume because its output was built from different input files or `arrivals`."""


@dataclass(frozen=True)
class LiveTable:
    """An append-only output table, so that write cost scales with batch size rather than table size.

    If later batches update earlier rows, the table is a merge-on-read `view`, and batches append to its update log.
    """

    name: str
    view: MergedView | None = None
    max_parts: int = 64

    @property
    def stored_name(self) -> str:
        return self.view.updates if self.view else self.name

    def compact(self, store: Store) -> Store:
        """Compact the most recent parts into one when the part count exceeds `max_parts`.

        Leading parts larger than all later parts combined are skipped, to avoid rewriting a large table for a few small
        batches.
        """
        if len(store.paths(self.stored_name)) <= self.max_parts:
            return store
        sizes = store.sizes(self.stored_name)
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        df = store.read(self.stored_name, parts=slice(start_index, None))
        return store.rewrite(
            self.stored_name, start_index, self.view.merge(df) if self.view else df
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. The batch timestamp, which Spark persists in its checkpoint, then distinguishes new rows from duplicates.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    seen_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return seen_df.where("_is_new").drop("_is_new")


class StreamJob(ABC):
    """Base class for jobs that stream the `source` table into `tables`. `consults` lists any static input tables.

    If `needs_whole_deliveries` is set, files that arrive together must be processed in the same batch.
    """

    source: str
    tables: Sequence[LiveTable]
    consults: Sequence[str] = ()
    needs_whole_deliveries = False

    def initial_rows(self) -> dict[str, DataFrame]:
        """Return the rows that seed a new store, keyed by table name."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame. Stateful operations that span batches belong here."""
        return stream_df

    @abstractmethod
    def updates(self, batch_df: DataFrame, store: Store) -> dict[str, DataFrame]:
        """Return the rows to append for a prepared batch, by table name. A merged table takes one row per key."""

    def result(self, store: Store) -> DataFrame:
        """Return the current state, as seen by readers."""
        return store.read(self.tables[0].name)

    def start(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        every: str | None = None,
        batch_bytes: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under `inbox`, resuming from the checkpoint in `output`.

        If `every` is a trigger interval such as `1 minute`, the query runs until stopped; otherwise it stops after
        processing the available data. `batch_bytes` splits a backlog into batches of roughly that size, so it is
        rejected if `needs_whole_deliveries` is set.
        """
        if batch_bytes and self.needs_whole_deliveries:
            raise ValueError(
                f"batches of {self.source} cannot be limited in size, as that could cut a delivery apart"
            )
        store = Store.open(spark, output)
        if store.version == 0:
            self._append(store, self.initial_rows(), -1)
        elif store.notes.get(LAST_BATCH) != -1 and not HadoopFolder(spark, output).has(
            "_checkpoint"
        ):
            raise RuntimeError(
                f"{output} holds tables but no checkpoint, so the stream cannot tell what is new"
            )
        reader = spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        # By default Spark ignores files that are a week older than the newest one it has seen.
        stream_df = reader.option("maxFileAge", "36500d").parquet(inbox)
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(batch_df, batch_id, output)
            )
            .outputMode("update")
            .option("checkpointLocation", f"{output}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(_num_state_partitions(spark))}
        ):
            return writer.start()

    def commit_batch(self, batch_df: DataFrame, batch_id: int, output: str) -> None:
        store = Store.open(batch_df.sparkSession, output)
        if batch_id <= store.notes[LAST_BATCH]:
            # The batch is already committed, but it must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(batch_df.sparkSession):
            store = self._append(store, self.updates(batch_df, store), batch_id)
        for table in self.tables:
            store = table.compact(store)

    def _append(
        self, store: Store, updates: dict[str, DataFrame], batch_id: int
    ) -> Store:
        updated_tables = [table for table in self.tables if table.name in updates]
        return store.publish(
            append={table.stored_name: updates[table.name] for table in updated_tables},
            views={table.name: table.view for table in updated_tables if table.view},
            notes={LAST_BATCH: batch_id},
        )


def backfill(
    job: StreamJob,
    data: DataFolder,
    output: str | None,
    arrivals: int,
    arrive_together: Sequence[str],
) -> DataFrame:
    """Build a streaming job's tables by replaying a stored table through it, and return the job's result.

    Rows are hash-partitioned on the `arrive_together` columns into `arrivals` deliveries, so they arrive in arbitrary
    order. The stream stops after each delivery and restarts from its checkpoint for the next. An interrupted backfill
    resumes where it left off. Raises `ChangedSourceError` if the input files or `arrivals` have changed.
    """
    spark = data.spark
    source_df = data.read(job.source)
    folder = HadoopFolder(spark, output or scratch_folder(spark, "output"))
    inbox = HadoopFolder(spark, f"{folder.path}/inbox")
    inbox.make()
    origin_json = json.dumps(
        {
            "job": type(job).__name__,
            "files": _files_fingerprint(job, data),
            "arrivals": arrivals,
        }
    )
    if not folder.has("backlog"):
        staging_dir = f"backlog-{uuid.uuid4().hex[:8]}"
        partitioned_df = source_df.withColumn(
            "arrival", F.pmod(F.xxhash64(*arrive_together), arrivals)
        )
        partitioned_df.write.partitionBy("arrival").parquet(
            f"{folder.path}/{staging_dir}"
        )
        if not folder.has(f"{staging_dir}/arrival=0"):
            source_df.where(F.lit(False)).write.parquet(
                f"{folder.path}/{staging_dir}/arrival=0"
            )
        folder.add_text(f"{staging_dir}/origin.json", origin_json)
        folder.move(staging_dir, "backlog")
    if (
        not folder.has("backlog/origin.json")
        or folder.read_text("backlog/origin.json") != origin_json
    ):
        raise ChangedSourceError(
            f"{folder.path} was built from other input or arrivals; rebuild in a new folder"
        )
    for arrival in range(arrivals):
        if folder.has(f"backlog/arrival={arrival}"):
            folder.move(f"backlog/arrival={arrival}", f"inbox/arrival-{arrival}")
        job.start(spark, inbox.path, folder.path).awaitTermination()
    return job.result(Store.open(spark, folder.path))


def _files_fingerprint(job: StreamJob, data: DataFolder) -> int | None:
    """Return a hash that changes when any input file is added, removed or rewritten. Reads only file metadata."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")
    hashes_df = union_all(
        data.read(name).select(file_hash) for name in (job.source, *job.consults)
    )
    return hashes_df.distinct().agg(F.bit_xor("file")).first()[0]


def _num_state_partitions(spark: SparkSession) -> int:
    """Cap the partition count at the core count in local mode, as each partition writes state files every batch."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else num_partitions
    )
