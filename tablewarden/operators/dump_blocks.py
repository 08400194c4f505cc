r"""Parse the block structure of dumps given as unordered `(dump_id, line_no, raw)` rows.

A block starts at a `COPY` header and ends at `\.`, the next header or the end of the dump. The few structural lines
are extracted to build an outline of the blocks. All other lines are never sorted: they are assigned to blocks by a
range join on line number, which distributes even a single large dump across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tablewarden.functions import copy_text
from tablewarden.functions.encoding import LATIN1, UTF8, count_occurrences, decode
from tablewarden.functions.hashing import row_hash
from tablewarden.functions.logic import sum_or_zero
from tablewarden.operators.joins import mark_matches
from tablewarden.operators.ordering import unbounded_frame, preceding_rows_frame
from tablewarden.workspace import materialize

# Dumps are outlined in segments of this many lines, so a dump may have any number of blocks of any length.
SEGMENT_LINES = 65536

# Bin size, in lines, for the range join of lines to blocks. It limits how many blocks each line is compared with.
CELL_LINES = 512


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add the dump's `encoding` and the line's decoded `text`, which is null if its bytes are invalid."""
    latin1_declarations = lines.where(_raw_text() == copy_text.LATIN1_DECLARATION)
    marked = mark_matches(
        lines, latin1_declarations, ["dump_id"], "latin1", spread_by=["line_no"]
    )
    return _with_text(marked.select(*lines.columns, _encoding(F.col("latin1"))))


def scan_dumps(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Scan the lines once and materialize the few rows needed to outline and fingerprint their dumps."""
    return materialize(_structural_lines(lines, segment_lines))


def outline_dumps(
    lines: DataFrame,
    segment_lines: int = SEGMENT_LINES,
    scanned: DataFrame | None = None,
) -> DataFrame:
    """Return one row per block and overlapping segment, plus rows without a block so that every dump is represented.

    A block has `header_line_no`, `table_name`, the array `header_columns`, and a `closing_line_no` unless it is
    unterminated. Its lines in the segment range from `first_line_no` to `last_line_no`. All rows have their dump's
    `encoding` and last `commit_line_no`.

    To avoid rereading the lines, pass `scanned`, the result of `scan_dumps` for the same lines and segment size.
    """
    segment_keys = ["dump_id", "segment"]
    structure = (
        _structural_lines(lines, segment_lines)
        if scanned is None
        else scanned.repartition(*segment_keys)
    )
    # Spark infers this filter on only one side of the join. Applying it to both lets them share a scan and a shuffle.
    segments = structure.where("dump_id IS NOT NULL AND segment IS NOT NULL").groupBy(
        segment_keys
    )
    segment_markers = segments.agg(
        F.sort_array(F.collect_list(_block_marker())).alias("markers")
    )
    dump_columns = ["dump_id", "encoding", "commit_line_no"]
    intervals = (
        segment_markers.join(_segment_context(segments), ["dump_id", "segment"])
        .withColumn("marker", F.array_prepend("markers", F.col("marker_before")))
        .withColumn("next", F.array_append("markers", F.col("marker_after")))
        .select(
            *dump_columns,
            "segment",
            "final_line_no",
            F.inline(F.arrays_zip("marker", "next")),
        )
    )
    header = F.when(F.col("marker.line") != copy_text.BLOCK_TERMINATOR, F.col("marker"))
    return intervals.select(
        *dump_columns,
        header["line_no"].alias("header_line_no"),
        copy_text.parse_header_table(header["line"]).alias("table_name"),
        copy_text.parse_header_columns(header["line"]).alias("header_columns"),
        F.when(
            F.col("next.line") == copy_text.BLOCK_TERMINATOR, F.col("next.line_no")
        ).alias("closing_line_no"),
        F.greatest("marker.line_no", F.col("segment") * segment_lines).alias(
            "first_line_no"
        ),
        F.least(F.col("next.line_no") - 1, "final_line_no").alias("last_line_no"),
    )


def check_completeness(outline: DataFrame) -> DataFrame:
    """Flag each dump as `complete` if every block is terminated and a commit follows the last one."""
    commit_line_no = F.col("commit_line_no")
    is_committed = commit_line_no.isNotNull() & (
        F.isnull("header_line_no") | (F.col("closing_line_no") < commit_line_no)
    )
    return outline.groupBy("dump_id").agg(
        F.bool_and(is_committed.eqNullSafe(True)).alias("complete")
    )


def extract_data_lines(lines: DataFrame, outline: DataFrame) -> DataFrame:
    """Return the data lines of the outline's blocks, each with its block metadata and decoded `text`."""
    return _with_text(_assign_lines_to_blocks(lines, outline).where(_is_data_line()))


def list_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block with its position, its size and the number of lines with the wrong field count."""
    n_fields = count_occurrences(F.col("raw"), "\t") + 1
    return (
        _assign_lines_to_blocks(
            lines,
            outline_dumps(lines).withColumn("n_columns", F.size("header_columns")),
        )
        .groupBy(
            "dump_id", "header_line_no", "table_name", "n_columns", "closing_line_no"
        )
        .agg(
            F.count_if(_is_data_line()).alias("n_lines"),
            sum_or_zero(F.when(_is_data_line(), F.octet_length("raw"))).alias(
                "n_bytes"
            ),
            F.count_if(_is_data_line() & (n_fields != F.col("n_columns"))).alias(
                "n_misshapen"
            ),
        )
    )


def _structural_lines(lines: DataFrame, segment_lines: int) -> DataFrame:
    """Return the candidate structural lines, plus each segment's last non-structural line with a null `line`.

    A row's `hash` is the XOR of the `row_hash` of all the lines aggregated into it.
    """
    line, line_no = _raw_text(), F.col("line_no")
    is_structural = line.startswith("COPY ") | line.isin(
        copy_text.BLOCK_TERMINATOR, copy_text.COMMIT, copy_text.LATIN1_DECLARATION
    )
    segment = F.expr(f"line_no DIV {segment_lines:d}").alias("segment")
    groups = lines.groupBy(
        "dump_id",
        segment,
        F.when(is_structural, line).alias("line"),
        F.when(is_structural, line_no),
    )
    aggregated = groups.agg(
        F.max(line_no).alias("line_no"),
        F.bit_xor(row_hash(lines.columns)).alias("hash"),
    )
    return aggregated.select("dump_id", "segment", "line_no", "line", "hash")


def _block_marker() -> Column:
    """Return a `(line_no, line)` struct for a block header or terminator, or null for other structural lines."""
    line = F.col("line")
    return F.when(
        (line == copy_text.BLOCK_TERMINATOR) | copy_text.is_header(line),
        F.struct("line_no", line),
    )


def _segment_context(segments: GroupedData) -> DataFrame:
    """Compute each segment's surrounding block markers and dump-level metadata from one summary row per segment."""
    line, line_no = F.col("line"), F.col("line_no")
    summaries = segments.agg(
        F.min(_block_marker()).alias("first_marker"),
        F.max(_block_marker()).alias("last_marker"),
        F.bool_or(line == copy_text.LATIN1_DECLARATION).alias("latin1"),
        F.max(F.when(line == copy_text.COMMIT, line_no)).alias("commit_line_no"),
        F.max(line_no).alias("final_line_no"),
    )
    dump_window = Window.partitionBy("dump_id")
    asc_window = dump_window.orderBy("segment")
    desc_window = dump_window.orderBy(F.desc("segment"))
    return summaries.select(
        "dump_id",
        "segment",
        "final_line_no",
        F.max("last_marker")
        .over(preceding_rows_frame(asc_window))
        .alias("marker_before"),
        F.min("first_marker")
        .over(preceding_rows_frame(desc_window))
        .alias("marker_after"),
        F.max("commit_line_no")
        .over(unbounded_frame(asc_window))
        .alias("commit_line_no"),
        _encoding(F.bool_or("latin1").over(unbounded_frame(asc_window))),
    )


def _assign_lines_to_blocks(lines: DataFrame, outline: DataFrame) -> DataFrame:
    """Attach block metadata to each block's header and data lines using a binned range join."""

    def bin_index(line_no_column: str) -> Column:
        return F.expr(f"{line_no_column} DIV {CELL_LINES}")

    covered_bins = F.explode(
        F.sequence(bin_index("first_line_no"), bin_index("last_line_no"))
    )
    block_bins = outline.where(F.isnotnull("header_line_no")).withColumn(
        "_cell", covered_bins
    )
    # The bins grow with the line count, but Spark would estimate their size from the outline and might broadcast them.
    candidates = lines.withColumn("_cell", bin_index("line_no")).join(
        block_bins.hint("shuffle_hash"), ["dump_id", "_cell"]
    )
    return candidates.where("line_no BETWEEN first_line_no AND last_line_no").drop(
        "_cell", "first_line_no", "last_line_no"
    )


def _is_data_line() -> Column:
    return F.col("line_no") > F.col("header_line_no")


def _raw_text() -> Column:
    """Cast the line's raw bytes to a string. Structural lines are ASCII, so they are identical in both encodings."""
    return F.col("raw").cast("string")


def _encoding(declares_latin1: Column) -> Column:
    return F.when(declares_latin1, LATIN1).otherwise(UTF8).alias("encoding")


def _with_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", decode(F.col("raw"), F.col("encoding")))
