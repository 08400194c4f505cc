"""Read and write dump files.

A dump written in parallel consists of several part files. Each starts with a marker comment containing the dump id,
and the last part's marker also records the total size of all parts. This lets a reader group the parts regardless of
their location and check that the dump is complete. Concatenated in file name order, the parts form one SQL script.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.functions import copy_text
from tablewarden.operators.frames import Frames, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.ordering import unbounded_frame, preceding_rows_frame
from tablewarden.sources.files import HadoopFolder
from tablewarden.sources.statements import Statements, plain_name
from tablewarden.sources.store import Store
from tablewarden.spec import DatabaseSpec, TableSpec
from tablewarden.workspace import materialize

logger = logging.getLogger(__name__)

DUMP = "dump"

_PART_MARKER = "-- part of dump {dump_id:d}"
_LAST_PART_MARKER = _PART_MARKER + ", the last of {n_bytes:019d} bytes"
_PART_MARKER_PATTERN = (
    r"\A-- part of dump (-?[0-9]+)(?:, the last of ([0-9]+) bytes)?\z"
)


def read_dump_files(
    spark: SparkSession, paths: str | list[str], dump_id: int | None = None
) -> DataFrame:
    """Recursively read the files under `paths` as `(dump_id, line_no, raw)` rows. Large files are split across tasks.

    A file without a part marker is a single dump whose id comes from `dump_id_from_path`. If `dump_id` is given, all
    files are treated as parts of that dump, ordered by name length and then name. A path to a store that contains a
    dump resolves to its latest dump.

    An empty file, or a dump with missing or truncated parts, is read as one empty line so that a load reports it as
    incomplete. Hidden files, which are often in-progress uploads, are skipped and logged.
    """
    paths = [paths] if isinstance(paths, str) else paths
    folders = [folder for path in paths for folder in _dump_folders(spark, path)]
    text_df = spark.read.text(folders, lineSep="\n", recursiveFileLookup=True)
    # The generated ids are consecutive within a split but non-deterministic, so materialize them before reuse.
    lines_df = materialize(
        text_df.select(
            _normalize_path(F.col("_metadata.file_path")).alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").cast("binary").alias("raw"),
        )
    )
    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(text_df.inputFiles(), pa.string())})
    )
    splits_df = materialize(
        _compute_split_offsets(
            lines_df,
            files_df.withColumn("file", _normalize_path(F.col("file"))),
            dump_id,
        )
    )

    offsets_df = splits_df.where("is_whole").select(
        "file", "split", "dump_id", "offset"
    )
    joined_df = lookup_join(
        lines_df, offsets_df, ["file", "split"], spread_by=["position"]
    )
    complete_df = joined_df.select(
        "dump_id", (F.col("position") + F.col("offset")).alias("line_no"), "raw"
    )
    return complete_df.union(
        splits_df.where("NOT is_whole")
        .select("dump_id", F.lit(1), F.lit(b""))
        .distinct()
    )


def dump_id_from_path(path: Column) -> Column:
    """Derive a deterministic dump id: the number in a file name such as `17.sql`, or else a hash of the name."""
    file_name = F.substring_index(path, "/", -1)
    return F.coalesce(
        F.regexp_extract(file_name, r"\A([0-9]+)(\.[A-Za-z].*)?\z", 1).try_cast(
            "bigint"
        ),
        F.xxhash64(file_name),
    )


def write_dump_files(
    store: Store, frames: Frames, database: DatabaseSpec, dump_id: int | None = None
) -> Store:
    """Publish the tables as a self-contained dump of UTF-8 part files, without validating or shuffling rows.

    The first part begins a transaction and creates the tables. Each task then writes its rows to its own part as a
    complete COPY block. The last part adds keys and comments, commits, and runs ANALYZE. `dump_id` defaults to the
    Unix time in microseconds, so later dumps have higher ids.
    """
    dump_id = time.time_ns() // 1000 if dump_id is None else dump_id
    part_marker = _PART_MARKER.format(dump_id=dump_id)
    blocks_df = union_all(
        _format_copy_blocks(frames[table.name], table, part_marker)
        for table in database
    )
    staged = store.stage(
        {DUMP: blocks_df},
        file_format="text",
        options={"lineSep": "\n", "maxRecordsPerFile": "0"},
    )

    folder = HadoopFolder(store.spark, *staged.content.paths(DUMP))
    header, footer = _dump_header_and_footer(database)
    folder.add_text("head.sql", f"{part_marker}\n{header}")

    def build_last_part(total_bytes: int) -> bytes:
        return f"{_LAST_PART_MARKER.format(dump_id=dump_id, n_bytes=total_bytes)}\n{footer}".encode()

    folder.add_bytes(
        "tail.sql", build_last_part(folder.visible_size() + len(build_last_part(0)))
    )
    return staged.commit()


def _dump_folders(spark: SparkSession, path: str) -> list[str]:
    store = Store.open(spark, path)
    if DUMP in store:
        return store.paths(DUMP)
    for hidden_path in HadoopFolder(spark, path).hidden_entries():
        if not hidden_path.endswith("/_SUCCESS"):
            logger.warning(
                "not read, since its name marks it as hidden: %s", hidden_path
            )
    return [path]


def _normalize_path(path: Column) -> Column:
    """Normalize `:///` to `:/`, since Spark reports local paths in both forms."""
    return F.replace(path, F.lit(":///"), F.lit(":/"))


def _compute_split_offsets(
    lines_df: DataFrame, files_df: DataFrame, dump_id: int | None
) -> DataFrame:
    """Return each file split's `dump_id`, position-to-line-number `offset` and dump completeness flag `is_whole`."""
    line = F.col("raw").cast("string")

    def extract_marker_field(group: int) -> Column:
        number = F.when(
            line.startswith("-- "),
            F.regexp_extract(line, _PART_MARKER_PATTERN, group).try_cast("bigint"),
        )
        return F.when(F.col("split") == 0, F.min_by(number, "position"))

    split_stats_df = lines_df.groupBy("file", "split", "file_bytes").agg(
        F.min("position").alias("first"),
        F.count("*").alias("n_lines"),
        extract_marker_field(1).alias("part_of"),
        extract_marker_field(2).alias("dump_bytes"),
    )
    marker_columns = {
        name: F.max(name).over(Window.partitionBy("file"))
        for name in ("part_of", "dump_bytes")
    }
    splits_df = files_df.join(split_stats_df, "file", "full").withColumns(
        marker_columns
    )
    splits_df = splits_df.withColumn(
        "dump_id",
        F.coalesce(F.lit(dump_id), "part_of", dump_id_from_path(F.col("file"))),
    )

    dump_window = Window.partitionBy("dump_id").orderBy(
        F.isnotnull("dump_bytes"), F.length("file"), "file", "split"
    )
    unbounded_window = unbounded_frame(dump_window)
    offset = (
        F.coalesce(F.sum("n_lines").over(preceding_rows_frame(dump_window)), F.lit(0))
        + 1
        - F.col("first")
    )
    if dump_id is None:
        first_file = F.first("file").over(unbounded_window)
        last_file = F.last("file").over(unbounded_window)
        duplicate_id_error = F.raise_error(
            F.concat_ws(
                " ", F.lit("two files have the same dump id:"), first_file, last_file
            )
        )
        offset = F.when(
            F.isnotnull("part_of") | (first_file == last_file), offset
        ).otherwise(duplicate_id_error)
    actual_bytes = F.sum(F.when(F.col("split") == 0, F.col("file_bytes"))).over(
        unbounded_window
    )
    expected_bytes = F.when(
        F.count("part_of").over(unbounded_window) > 0,
        F.max("dump_bytes").over(unbounded_window),
    ).otherwise(actual_bytes)
    is_complete = (actual_bytes == expected_bytes).eqNullSafe(True)
    return splits_df.select(
        "file",
        "split",
        "dump_id",
        offset.alias("offset"),
        is_complete.alias("is_whole"),
    )


def _dump_header_and_footer(database: DatabaseSpec) -> tuple[str, str]:
    sql = Statements()
    header = ["BEGIN", "SET client_encoding = 'UTF8'", *map(sql.create_table, database)]
    footer = [
        *map(sql.add_primary_key, database),
        *(
            sql.add_foreign_key(table, key)
            for table in database
            for key in table.foreign_keys
        ),
        *(comment for table in database for comment in sql.comments(table)),
        "COMMIT",
        *(f"ANALYZE {plain_name(name)}" for name in database.names),
    ]
    return _format_script(header), _format_script(footer)


def _format_script(statements: Sequence[str]) -> str:
    return "".join(f"{statement};\n" for statement in statements)


def _format_copy_blocks(df: DataFrame, table: TableSpec, part_marker: str) -> DataFrame:
    header = copy_text.format_header(table.name, table.columns)
    terminator = copy_text.BLOCK_TERMINATOR

    # No built-in function can append a row to a partition. The data passes through as unmodified Arrow batches.
    def wrap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(
            batches, pa.record_batch({"value": pa.array([], pa.string())})
        )
        yield pa.record_batch([[part_marker, header]], schema=first_batch.schema)
        yield first_batch
        yield from batches
        yield pa.record_batch([[terminator]], schema=first_batch.schema)

    lines_df = df.select(
        copy_text.format_line([F.col(column) for column in table.columns]).alias(
            "value"
        )
    )
    return lines_df.mapInArrow(wrap_partition, "value string")
