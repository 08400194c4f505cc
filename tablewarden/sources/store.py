"""A versioned table store with atomic multi-table commits.

Spark writes each table to a new subdirectory. A small manifest, written last, lists the subdirectories that make up
the next version:

    <folder>/city/v1-3f2a9c1e/part-*.parquet
    <folder>/_versions/1.json

Readers only follow manifests, so they never see partial output from an interrupted run. Nothing is overwritten or
deleted, and earlier versions stay readable. The store assumes a single writer: if a writer's version number already
exists, its commit fails and nothing is published.

An incrementally updated table is a `MergedView` over an update log (merge-on-read), which avoids full rewrites.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.sources.files import HadoopFolder


class ConcurrentPublishError(RuntimeError):
    """Raised when another writer has published a version since this writer opened the store."""


@dataclass(frozen=True)
class StoredTable:
    """A table's entry in a manifest. `parts` are subdirectories of the store, oldest first."""

    file_format: str
    schema: dict[str, Any]
    parts: list[str]


@dataclass(frozen=True)
class MergedView:
    """A merge-on-read view with one row per `key` over the stored table `updates`, whose parts each have unique keys.

    `aggregates` maps each non-key column to a SQL aggregate, which must be commutative and associative. Reads filter
    the merged rows by `condition` and select `columns`, both given as SQL expressions.
    """

    updates: str
    key: Sequence[str]
    aggregates: Mapping[str, str]
    condition: str = "true"
    columns: Sequence[str] = ("*",)

    def merge(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy(*self.key).agg(
            *(F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        )
        return merged_df.select(df.columns)

    def state(self, store: Store) -> DataFrame:
        """Return the merged rows before filtering and projection. First-part rows with no updates skip aggregation."""
        if len(store.paths(self.updates)) == 1:
            return store.read(self.updates)
        base_df = store.read(self.updates, parts=slice(1))
        updates_df = store.read(self.updates, parts=slice(1, None))
        key_columns = list(self.key)
        updated_keys_df = updates_df.select(key_columns).distinct()
        merged_df = self.merge(
            base_df.join(updated_keys_df, key_columns, "left_semi").unionByName(
                updates_df
            )
        )
        return (
            base_df.join(updated_keys_df, key_columns, "left_anti")
            .unionByName(merged_df)
            .select(base_df.columns)
        )


def latest_by(order_by: Sequence[str], columns: Sequence[str]) -> dict[str, str]:
    """Build `MergedView` aggregates that take `order_by` and `columns` from the latest row, ranked by `order_by`."""
    names = [*order_by, *columns]
    struct_fields = ", ".join(f"`{name}`" for name in names)
    return {name: f"max(struct({struct_fields})).`{name}`" for name in names}


def sums(*columns: str) -> dict[str, str]:
    """Build `MergedView` aggregates that sum each column."""
    return {name: f"sum(`{name}`)" for name in columns}


@dataclass(frozen=True)
class Store:
    """An immutable snapshot of a store at one version. Publishing returns the next version."""

    spark: SparkSession
    folder: str
    version: int
    tables: Mapping[str, StoredTable]
    views: Mapping[str, MergedView]
    notes: Mapping[str, Any]

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> Store:
        """Open the given version, or the latest by default. A new store is at version 0 and has no tables."""
        manifest_folder = _manifest_folder(spark, folder)
        version = _latest_version(manifest_folder) if version is None else version
        if version == 0:
            return cls(spark, folder, 0, {}, {}, {})
        manifest = json.loads(manifest_folder.read_text(f"{version}.json"))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        views = {
            name: MergedView(**entry)
            for name, entry in manifest.get("views", {}).items()
        }
        return cls(spark, folder, version, tables, views, manifest["notes"])

    def __contains__(self, table: str) -> bool:
        return table in self.tables or table in self.views

    def paths(self, table: str) -> list[str]:
        """Return the table's data directories, for readers that don't use this library."""
        if table not in self.tables:
            raise KeyError(
                f"version {self.version} of {self.folder} has no stored table {table}"
            )
        return [f"{self.folder}/{part}" for part in self.tables[table].parts]

    def read(self, table: str, parts: slice = slice(None)) -> DataFrame:
        """Read a view, or a table with its stored schema. `parts` slices the table's parts in append order."""
        if view := self.views.get(table):
            return view.state(self).where(view.condition).selectExpr(*view.columns)
        return self.spark.read.load(
            self.paths(table)[parts], self.tables[table].file_format, self.schema(table)
        )

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table].schema)

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's parts."""
        return [HadoopFolder(self.spark, path).size() for path in self.paths(table)]

    def rewrite(self, table: str, first_part: int, df: DataFrame) -> Store:
        """Publish a version in which `df` replaces the table's parts from index `first_part` onward."""
        truncated_table = dataclasses.replace(
            self.tables[table], parts=self.tables[table].parts[:first_part]
        )
        return dataclasses.replace(
            self, tables={**self.tables, table: truncated_table}
        ).publish(append={table: df})

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        **kwargs: Any,
    ) -> Store:
        """Write tables and commit them atomically. Accepts the same arguments as `stage`."""
        return self.stage(replace, append, **kwargs).commit()

    def stage(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        *,
        views: Mapping[str, MergedView] | None = None,
        notes: Mapping[str, Any] | None = None,
        file_format: str | Mapping[str, str] = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> StagedVersion:
        """Write the data files for the next version without committing it.

        Unspecified tables, views and `notes` (small JSON metadata values in the manifest) carry over. `file_format` is
        either one format for all written tables or a per-table mapping that defaults to Parquet.
        """
        replace = replace or {}
        append = append or {}
        views = {**self.views, **(views or {})}
        if conflicts := replace.keys() & append.keys():
            raise ValueError(f"cannot both replace and append to {sorted(conflicts)}")
        if conflicts := views.keys() & {*self.tables, *replace, *append}:
            raise ValueError(
                f"{sorted(conflicts)} cannot be both a table and a view of {self.folder}"
            )
        part_name = f"v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        tables, writers = dict(self.tables), {}
        for name, df in {**replace, **append}.items():
            output_format = (
                file_format
                if isinstance(file_format, str)
                else file_format.get(name, "parquet")
            )
            existing_parts = (
                self._parts_to_extend(name, df, output_format) if name in append else []
            )
            tables[name] = StoredTable(
                output_format,
                df.schema.jsonValue(),
                [*existing_parts, f"{name}/{part_name}"],
            )
            writers[f"{self.folder}/{name}/{part_name}"] = df.write.format(
                output_format
            ).options(**(options or {}))
        _write_concurrently(self.spark, writers)
        return StagedVersion(
            Store(
                self.spark,
                self.folder,
                self.version + 1,
                tables,
                views,
                {**self.notes, **(notes or {})},
            )
        )

    def _parts_to_extend(self, name: str, df: DataFrame, file_format: str) -> list[str]:
        if name not in self:
            return []
        stored_table = self.tables[name]
        expected = (stored_table.file_format, self.schema(name).simpleString())
        actual = (file_format, df.schema.simpleString())
        if actual != expected:
            raise ValueError(
                f"cannot append {actual} to table {name}, which is {expected}"
            )
        return stored_table.parts


@dataclass(frozen=True)
class StagedVersion:
    """An uncommitted version whose data files are written but not yet visible to readers."""

    content: Store

    def commit(self) -> Store:
        store = self.content
        tables = {
            name: dataclasses.asdict(table) for name, table in store.tables.items()
        }
        views = {name: dataclasses.asdict(view) for name, view in store.views.items()}
        manifest = json.dumps(
            {"notes": store.notes, "tables": tables, "views": views}, indent=1
        )
        try:
            _manifest_folder(store.spark, store.folder).add_text(
                f"{store.version}.json", manifest
            )
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"version {store.version} of {store.folder} already exists"
            ) from error
        return store


def _manifest_folder(spark: SparkSession, folder: str) -> HadoopFolder:
    return HadoopFolder(spark, f"{folder}/_versions")


def _latest_version(manifest_folder: HadoopFolder) -> int:
    """Binary search the contiguous version numbers for the latest, to avoid listing a stream's many manifests."""
    low, high = 0, 1
    while manifest_folder.has(f"{high}.json"):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if manifest_folder.has(f"{mid}.json") else (low, mid)
    return low


def _write_concurrently(
    spark: SparkSession, writers: Mapping[str, DataFrameWriter]
) -> None:
    """Submit all writes concurrently so that small tables can use the task slots a large one leaves idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(writer.save), path)
            for path, writer in writers.items()
        ]
    for future in futures:
        future.result()
