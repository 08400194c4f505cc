"""Test dump files, load restarts and round trips. The dumps are synthetic, and some are deliberately corrupted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewarden.gazetteer import SCHEMAS, DataFolder
from tablewarden.operators.dump_blocks import (
    check_completeness,
    extract_data_lines,
    outline_dumps,
)
from tablewarden.plans.dumps import loading
from tablewarden.session import session_settings
from tablewarden.sources.dump_files import read_dump_files
from tablewarden.sources.store import Store
from tests.comparing import sort_rows, collect_sorted
from tests.made_up import city, country, dump_lines, dump_text, write_tables


def make_lines_df(spark, *dumps):
    rows = [
        (dump_id, *line)
        for dump_id, dump in enumerate(dumps)
        for line in enumerate(dump.encode().split(b"\n"), 1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["dump_lines"])


def make_dump_with_city(city_id, code="AAA", **values):
    return dump_text(country=[country("AAA")], city=[city(city_id, code, **values)])


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows Spark reads from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.coalesce(1).mapInArrow(count_rows, df.schema), n_read


def edge_case_lines(spark):
    """Build synthetic dumps: valid, with duplicated lines, with null bytes and line numbers, empty, and with no id."""
    valid_rows = dump_lines(
        {
            1: make_dump_with_city(1),
            2: make_dump_with_city(2),
            3: make_dump_with_city(3),
        }
    )
    duplicates = [line for line in valid_rows if line["dump_id"] == 2]
    edge_cases = [
        (3, 0, None),
        (3, None, b"unnumbered"),
        (3, 2**40, b"far"),
        (4, 1, b""),
        (None, 1, b"COMMIT;"),
    ]
    schema = SCHEMAS["dump_lines"]
    return (
        spark.createDataFrame(valid_rows + duplicates, schema)
        .union(spark.createDataFrame(edge_cases, schema))
        .coalesce(1)
    )


def test_line_numbers_and_bytes_are_preserved_across_file_splits(spark, tmp_path):
    lines = [b"" if index % 9 == 0 else b"%d \xe9\r" % index for index in range(3000)]
    (tmp_path / "17.sql").write_bytes(b"\n".join(lines) + b"\n")
    (tmp_path / "18").write_bytes(b"no line feed at the end")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted(read_dump_files(spark, str(tmp_path)))
    expected = [(17, line_no, line) for line_no, line in enumerate(lines, start=1)]
    assert actual == sort_rows([*expected, (18, 1, b"no line feed at the end")])


def test_rejects_files_with_duplicate_dump_id(spark, tmp_path):
    for name in ("1.sql", "01.sql"):
        (tmp_path / name).write_text("COMMIT;\n")
    with pytest.raises(Exception, match="same dump id"):
        read_dump_files(spark, str(tmp_path))


@pytest.mark.parametrize("segment_lines", [1, 7])
def test_blocks_are_found_across_segments(spark, hostile_dir, segment_lines):
    lines = DataFolder(spark, hostile_dir).read("dump_lines")
    baseline = outline_dumps(lines)
    segmented = outline_dumps(lines, segment_lines)
    assert collect_sorted(extract_data_lines(lines, segmented)) == collect_sorted(
        extract_data_lines(lines, baseline)
    )
    assert collect_sorted(check_completeness(segmented)) == collect_sorted(
        check_completeness(baseline)
    )


def test_large_line_number_gaps_add_no_overhead(spark):
    lines = make_lines_df(spark, "COPY t (a) FROM stdin;\nx\ny").withColumn(
        "line_no", F.col("line_no") * 2**60 - 1
    )
    assert collect_sorted(
        extract_data_lines(lines, outline_dumps(lines)).select("table_name", "text")
    ) == [("t", "x"), ("t", "y")]


def test_complete_dump_requires_commit_after_closed_blocks(spark):
    header = "COPY t (a) FROM stdin;"
    expected = {
        "COMMIT;": True,
        f"{header}\n\\.\nCOMMIT;\n\\.": True,
        f"{header}\n\\.": False,
        f"{header}\nCOMMIT;\n\\.": False,
        f"COMMIT;\n{header}\n\\.": False,
        f"{header}\n{header}\n\\.\nCOMMIT;": False,
    }
    assert collect_sorted(
        check_completeness(outline_dumps(make_lines_df(spark, *expected)))
    ) == list(enumerate(expected.values()))


def test_resumed_load_scans_input_twice_and_completed_load_once(spark, store):
    lines = make_lines_df(
        spark,
        make_dump_with_city(1),
        make_dump_with_city(2),
        make_dump_with_city(3, "ZZZ"),
    )
    partial_store = loading.publish_dumps(lines.where("dump_id = 0").coalesce(1), store)
    instrumented_df, n_read = with_read_counter(lines)
    resumed_store = loading.publish_dumps(instrumented_df, partial_store)
    assert collect_sorted(resumed_store.read("city").select("dump_id", "id")) == [
        (0, 1),
        (1, 2),
    ]
    assert n_read.value == 2 * lines.count()
    assert (
        loading.publish_dumps(instrumented_df, resumed_store).version
        == resumed_store.version
    )
    assert n_read.value == 3 * lines.count()


def test_every_dump_file_gets_a_status_or_a_warning(spark, tmp_path, caplog):
    files = {
        "1.sql": make_dump_with_city(1),
        "2.sql": "",
        "_4.sql": make_dump_with_city(4),
        "a folder/5.sql": make_dump_with_city(5),
        "_SUCCESS": "",
    }
    for name, text in {
        **files,
        "a folder/deeper/.6.sql": make_dump_with_city(6),
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    statuses = loading.load_dumps(spark, "", dumps=str(tmp_path))
    assert collect_sorted(statuses) == [
        (1, "committed", 1, 1, 0),
        (2, "incomplete", 0, 0, 0),
        (5, "committed", 1, 1, 0),
    ]
    assert [
        Path(message).name for message in caplog.messages if "hidden" in message
    ] == ["_4.sql", ".6.sql"]


def test_simulated_restart_leaves_orphan_files_and_is_idempotent(
    spark, tmp_path, output
):
    data_dir = write_tables(
        {"dump_lines": dump_lines({7: make_dump_with_city(1)})}, tmp_path
    )
    for _ in range(2):
        assert collect_sorted(loading.load_dumps_restart(spark, data_dir, output)) == [
            (7, 1, "Alder", "AAA", "Vale", 100)
        ]
    assert (
        len(list(Path(output, "city").iterdir()))
        == len(Store.open(spark, output).paths("city")) + 1
    )
