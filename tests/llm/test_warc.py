"""Tests for WARC round trips and lossless conversion to seekable archives, using synthetic pages and corrupted files."""

import gzip
import random
import zlib
from pathlib import Path

import pytest

from tablewarden.jobs import sql_for
from tablewarden.llm import jobs, warc
from tests.comparing import assert_matches_sql, collect_sorted
from tests.llm.made_up import PAGES_SCHEMA, random_text, table, with_clashing_columns

FAKE_RECORD_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
)


def make_warc_record(record_id, content):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-target-uri:\r\n urn:{record_id}\r\nContent-Length: {len(content)}"
    return header.encode() + b"\r\n\r\n" + content + b"\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, is_empty):
    long_text = random_text(random.Random(1), 700_000)
    payloads = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        FAKE_RECORD_HEADER,
        "\0\r",
        long_text,
        long_text,
    ]
    urls = [None, "", "http://a.test/\r\nWARC-Type: revisit", "http://é.test/a b"]
    pages = [
        (page_id, urls[page_id % 4], html)
        for page_id, html in enumerate([*payloads, *["hot" * 50] * 90])
    ]
    pages += [
        pages[4],
        pages[5],
        (4, None, "other"),
        (None, None, "é" * 50),
        (None, None, "alone" * 30),
    ]
    pages_df = with_clashing_columns(
        table(spark, [] if is_empty else pages, PAGES_SCHEMA)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_sql(
        jobs.warc_round_trip(spark, str(tmp_path)),
        sql_for(jobs.warc_round_trip),
        str(tmp_path),
    )


def test_normalise_writes_one_gzip_member_per_record_at_indexed_offsets(
    spark, tmp_path, output
):
    contents = [
        b"",
        b"\xff\x1f\x8b",
        FAKE_RECORD_HEADER.encode(),
        random.Random(1).randbytes(5 << 20),
    ]
    records = [
        make_warc_record(record_id, content)
        for record_id, content in enumerate(contents)
    ]
    (tmp_path / "a crawl.warc.gz").write_bytes(gzip.compress(b"".join(records), 1))

    [report] = warc.normalise_archives(spark, str(tmp_path), output).collect()
    assert (report.n_records, report.error) == (4, None)
    data = Path(report.archive).read_bytes()
    assert list(iter_gzip_members(data)) == records
    index_df = warc.read_index(spark, output)
    byte_ranges = sorted(index_df.select("offset", "length").collect())
    assert [
        gzip.decompress(data[offset : offset + length])
        for offset, length in byte_ranges
    ] == records
    assert collect_sorted(
        warc.read_records(index_df.where("url = 'urn:2'")).select("payload")
    ) == [(contents[2],)]


def test_writes_each_archive_as_single_gzip_member(spark, output):
    pages_df = table(
        spark,
        [(page_id, "http://a.test/", f"<p>{page_id}") for page_id in range(5)],
        PAGES_SCHEMA,
    ).coalesce(1)
    [archive] = warc.write_archives(pages_df, output).collect()
    [stream] = iter_gzip_members(Path(archive.archive).read_bytes())
    assert stream.count(b"WARC/1.1\r\n") == archive.n_records == 5


def test_reports_corrupt_archives_and_recovers_complete_records(
    spark, tmp_path, output
):
    valid_record = make_warc_record(1, b"fine")
    large_record = make_warc_record(2, random.Random(1).randbytes(400_000))
    archives = {
        "cut": gzip.compress(valid_record + large_record)[:-1000],
        "empty": b"",
        "no-gzip": valid_record,
        "no-length": gzip.compress(valid_record + b"WARC/1.0\r\n\r\n"),
        "no-record": gzip.compress(valid_record + b"<html>"),
        "short": gzip.compress(valid_record + large_record[:-10]),
        "two-members": gzip.compress(valid_record) * 2,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    report = warc.normalise_archives(spark, str(tmp_path), output).collect()
    assert {
        Path(row.archive).name.removesuffix(".warc.gz"): (
            row.n_records,
            bool(row.error),
        )
        for row in report
    } == {
        "cut": (1, True),
        "empty": (0, True),
        "no-gzip": (0, True),
        "no-length": (1, True),
        "no-record": (1, True),
        "short": (1, True),
        "two-members": (2, False),
    }
    assert (
        collect_sorted(
            warc.read_records(warc.read_index(spark, output)).select("payload")
        )
        == [(b"fine",)] * 6
    )


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
