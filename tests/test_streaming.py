"""Test exactly-once stream processing with duplicate deliveries and crashes just before or after a commit."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewarden.cli import main
from tablewarden.gazetteer import DataFolder
from tablewarden.jobs import JOBS, sql_for
from tablewarden.sources.store import StagedVersion, Store
from tablewarden.streaming.changes import CurrentCities
from tablewarden.streaming.clients import LatestCards
from tablewarden.streaming.deliveries import DumpedCities
from tablewarden.streaming.runner import (
    LAST_BATCH,
    ChangedSourceError,
    LiveTable,
    backfill,
)
from tests.comparing import assert_matches_sql, collect_sorted
from tests.made_up import change, city, country, write_tables


@pytest.fixture
def data(spark, hostile_dir):
    return DataFolder(spark, hostile_dir)


@pytest.mark.parametrize(
    ("name", "after_commit"),
    [("stream_change_counts", False), ("stream_key_conflicts", True)],
)
def test_stream_recovers_from_crash_before_or_after_commit(
    data, output, monkeypatch, name, after_commit
):
    original_commit = StagedVersion.commit

    def fail_on_second_batch(staged_version):
        if staged_version.content.notes[LAST_BATCH] != 1:
            return original_commit(staged_version)
        if after_commit:
            original_commit(staged_version)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(StagedVersion, "commit", fail_on_second_batch)
        JOBS[name](data.spark, data.path, output)
    assert Store.open(data.spark, output).notes[LAST_BATCH] == int(after_commit)

    assert_matches_sql(
        JOBS[name](data.spark, data.path, output), sql_for(JOBS[name]), data.path
    )


def test_compaction_preserves_result_and_limits_part_count(data, output):
    job = CurrentCities(data.published())
    job.tables = [dataclasses.replace(table, max_parts=2) for table in job.tables]
    result_df = backfill(job, data, output, arrivals=3, arrive_together=["change_id"])
    assert_matches_sql(result_df, sql_for(JOBS["stream_city_changes"]), data.path)
    assert len(Store.open(data.spark, output).paths("city_updates")) <= 2


def test_compaction_skips_large_part(spark, store):
    store = store.publish({"log": spark.range(100_000)})
    for i in range(3):
        store = store.publish(append={"log": spark.range(i, i + 1, numPartitions=1)})
    compacted = LiveTable("log", max_parts=3).compact(store)
    assert compacted.paths("log")[:-1] == store.paths("log")[:1]
    assert compacted.read("log").count() == 100_003


def test_running_stream_ingests_new_files(data, tmp_path, output):
    job = LatestCards()
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    query = job.start(data.spark, str(source_dir), output, every="100 milliseconds")
    try:
        new_file = tmp_path / "responses.parquet"
        new_file.write_bytes(Path(data.path, "api_responses.parquet").read_bytes())
        new_file.rename(source_dir / new_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(Store.open(data.spark, output)),
        sql_for(JOBS["stream_latest_cards"]),
        data.path,
    )


def test_resume_fails_without_checkpoint(spark, store, tmp_path):
    store.publish(notes={LAST_BATCH: 4})
    with pytest.raises(RuntimeError, match="no checkpoint"):
        LatestCards().start(spark, str(tmp_path), store.folder)


def test_batch_limit_that_could_split_dump_is_rejected_before_writing(
    spark, tmp_path, output
):
    with pytest.raises(ValueError, match="cut a delivery apart"):
        DumpedCities().start(spark, str(tmp_path), output, batch_bytes=1)
    assert not Path(output).exists()


def test_readers_see_deduplicated_current_cities_and_changed_source_is_rejected(
    spark, tmp_path, output, capsys
):
    changes = [
        change(1, city(1, name="Second")),
        change(2, city(1, name="Third")),
        change(3, city(2), op="delete"),
    ]
    tables = {
        "country": [country("AAA")],
        "city": [city(1), city(2), city(3)],
        "city_changes": changes,
    }
    data_dir = write_tables(tables, tmp_path)
    JOBS["stream_city_changes"](spark, data_dir, output, arrivals=2)
    expected = [
        (1, "Third", "AAA", "Vale", 100, 2),
        (3, "Alder", "AAA", "Vale", 100, None),
    ]
    assert collect_sorted(Store.open(spark, output).read("city")) == expected
    assert main(["count", output, "--table", "city"]) == 0
    assert capsys.readouterr().out == "2 villes\n"

    with pytest.raises(ChangedSourceError):
        JOBS["stream_city_changes"](spark, data_dir, output, arrivals=1)
    write_tables({**tables, "city_changes": changes[:1]}, tmp_path)
    with pytest.raises(ChangedSourceError):
        JOBS["stream_city_changes"](spark, data_dir, output, arrivals=2)
    assert collect_sorted(Store.open(spark, output).read("city")) == expected
