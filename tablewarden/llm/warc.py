"""Write web archives (WARC 1.1), make them seekable, and read them through an offset index.

An archive gzipped as a single stream is not splittable: one task must read it from the start. `normalise_archives`
decompresses each archive once and rewrites every record as a separate gzip member, with a sidecar offset index. Tasks
can then read arbitrary records in parallel. All steps are streaming and hold one record at a time.

Output folders must be new or empty, and on storage that PyArrow can access from the executors.
"""

from __future__ import annotations

import gzip
import itertools
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.bloom import sparse_join
from tablewarden.llm.tasks import (
    Batches,
    map_batches,
    open_seekable,
    slice_batches,
    get_task_file_path,
    values_of,
    writing,
)
from tablewarden.sources.files import HadoopFolder
from tablewarden.workspace import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# Maps each index column to its WARC header field. WARC-Page-ID is an extension specific to this library.
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
}

# The standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 4 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or violates the WARC format."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row, as one gzip stream per task. Return each `archive` path.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least `min_revisit_bytes` are deduplicated: rows
    with the smallest id become response records, and the rest become revisit records that refer to them. Null ids sort
    last. A null URL is written as `about:blank`, and spaces and control characters in URLs are percent-encoded.
    Long pages are not truncated, other columns are ignored, and empty input produces no archive.
    """
    HadoopFolder(pages.sparkSession, folder).make_empty()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        payload.alias("payload"),
    )
    records = records.withColumns(
        {"url": F.make_valid_utf8("url"), "digest": F.sha2("payload", 256)}
    )
    by_digest = records.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n_pages")
    ).where("n_pages > 1")
    records = sparse_join(
        records,
        materialize(duplicates.drop("n_pages")),
        ["digest"],
        "left",
        spread_by=["page_id"],
    )
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return materialize(
        map_batches(
            records,
            partial(_write_stream, folder, date),
            "archive string, n_records bigint",
        )
    )


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 6
) -> DataFrame:
    """Rewrite each `*.warc.gz` in the `source` folder with one gzip member per record, and write its index.

    Record bytes are preserved, and multi-member archives are also accepted. Returns each new `archive` with its
    `n_records` and `error`. For a corrupt archive, records before the corruption are kept and `error` describes it.
    An empty file is also reported as an error, and is not written.
    """
    HadoopFolder(spark, folder).make_empty()
    files = spark.read.format("binaryFile").load(
        source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}"
    )
    schema = "archive string, n_records bigint, error string"
    report = materialize(
        map_batches(
            files.select("path"), partial(_normalise_batches, folder, level), schema
        )
    )
    # Spark lists empty files in inputFiles() but returns no rows for them.
    paths = pa.array(
        [f"{folder}/{unquote(posixpath.basename(uri))}" for uri in files.inputFiles()],
        pa.string(),
    )
    empty_files = spark.createDataFrame(pa.table({"archive": paths})).join(
        report, "archive", "left_anti"
    )
    return report.union(
        empty_files.select("archive", F.lit(0), F.lit("the file is empty"))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in a normalised folder: `archive`, `offset`, `length` and the `INDEXED_FIELDS`."""
    schema = ", ".join(
        [
            "archive string, offset bigint, length bigint",
            *(f"{name} string" for name in INDEXED_FIELDS),
        ]
    )
    index = spark.read.json(
        folder, schema, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    archive = F.concat(F.lit(f"{folder}/"), "archive")
    return index.withColumns(
        {"archive": archive, "page_id": F.col("page_id").try_cast("bigint")}
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from `read_index`. Filter the index first to read only a subset.

    Returns the `INDEXED_FIELDS`, parsed from the record headers, and `payload`: the content after any HTTP header.
    """
    schema = ", ".join(
        [*(f"{name} string" for name in INDEXED_FIELDS), "payload binary"]
    )
    records = map_batches(
        index.select("archive", "offset", "length"), _fetch_records, schema
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def _write_stream(folder: str, date: str, batches: Batches) -> Batches:
    pages = (
        page
        for batch in slice_batches(batches, "payload", _CHUNK_BYTES)
        for page in batch.to_pylist()
    )
    if (first := next(pages, None)) is None:
        return
    path = get_task_file_path(folder, ARCHIVE_SUFFIX)
    with writing(path) as file:
        compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_FORMAT)
        for n_records, page in enumerate(itertools.chain([first], pages), start=1):
            file.write(compressor.compress(_build_record(date=date, **page)))
        file.write(compressor.flush())
    yield pa.record_batch({"archive": [path], "n_records": [n_records]})


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first_id: int | None,
    date: str,
) -> bytes:
    is_revisit = first_id not in (None, page_id)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            "about:blank"
            if url is None
            else re.sub("[\0- \x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, digest) if is_revisit else None,
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _normalise_batches(folder: str, level: int, batches: Batches) -> Batches:
    for source in (path for batch in batches for path in values_of(batch["path"])):
        name = posixpath.basename(source)
        offset = 0
        n_records = 0
        error = None
        path = f"{folder}/{name}"
        # The index is renamed into place last, so readers never see it before its archive.
        with open_seekable(source) as file, writing(
            path + INDEX_SUFFIX
        ) as index, writing(path) as archive:
            try:
                for fields, member in _members(
                    gzip.GzipFile(fileobj=file, mode="rb"), level
                ):
                    entry = {
                        "archive": name,
                        "offset": offset,
                        "length": len(member),
                        **_select_indexed_fields(fields),
                    }
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset, n_records = offset + len(member), n_records + 1
            except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        yield pa.record_batch(
            {
                "archive": [path],
                "n_records": [n_records],
                "error": pa.array([error], pa.string()),
            }
        )


def _members(stream: BinaryIO, level: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and its bytes as a gzip member. Only Content-Length delimits a record."""
    while header := _read_next_header(stream):
        fields = _parse_header_fields(header)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
        parts = [compressor.compress(header)]
        remaining = int(fields["content-length"])
        while remaining:
            if not (chunk := stream.read(min(remaining, _CHUNK_BYTES))):
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def _read_next_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    lines = iter(partial(stream.readline, _MAX_HEADER_BYTES), b"")
    header = bytearray(next((line for line in lines if line.strip()), b""))
    if header and not header.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record begins with {bytes(header[:20])!r}")
    while header and not header.endswith(_BLANK_LINE):
        if not (line := next(lines, b"")) or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header has no end")
        header += line
    return bytes(header)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lower-case field name, unfolding lines that start with whitespace."""
    lines = re.sub("\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _select_indexed_fields(fields: dict[str, str]) -> dict[str, str | None]:
    return {column: fields.get(name) for column, name in INDEXED_FIELDS.items()}


def _fetch_records(batches: Batches) -> Batches:
    schema = pa.schema(
        {**dict.fromkeys(INDEXED_FIELDS, pa.string()), "payload": pa.binary()}
    )
    entries = (
        entry for batch in batches for entry in zip(*map(values_of, batch.columns))
    )
    records, n_bytes = [], 0
    for path, archive_entries in itertools.groupby(entries, itemgetter(0)):
        with open_seekable(path) as archive:
            for _, offset, length in archive_entries:
                archive.seek(offset)
                record = zlib.decompress(archive.read(length), _GZIP_FORMAT)
                header, _, block = record.removesuffix(_BLANK_LINE).partition(
                    _BLANK_LINE
                )
                fields = _parse_header_fields(header)
                is_http = fields.get("content-type", "").startswith("application/http")
                records.append(
                    {
                        **_select_indexed_fields(fields),
                        "payload": (
                            block.partition(_BLANK_LINE)[2] if is_http else block
                        ),
                    }
                )
                n_bytes += len(record)
                if n_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)
