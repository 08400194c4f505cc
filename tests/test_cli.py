"""End-to-end tests for the command-line interface."""

import pytest

from tablewarden.cli import build_parser, main
from tablewarden.gazetteer import GAZETTEER, DataFolder
from tablewarden.jobs import JOBS
from tablewarden.sources.store import Store
from tests.comparing import collect_sorted


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_dump_round_trips_and_can_be_counted_and_exported(
    spark, small_dir, tmp_path, capsys
):
    dump_dir, store_dir, export_dir = (
        str(tmp_path / name) for name in ("dumped", "loaded", "exported")
    )
    assert main(["write_dump", small_dir, "--output", dump_dir]) == 0
    assert main(["backup", small_dir, dump_dir]) == 0
    assert main(["load", dump_dir, store_dir]) == 0
    for table in GAZETTEER:
        source = DataFolder(spark, small_dir).read(table.name)
        assert collect_sorted(
            Store.open(spark, store_dir).read(table.name).drop("dump_id")
        ) == collect_sorted(source)

    assert main(["export", store_dir, export_dir]) == 0
    n_exported = Store.open(spark, export_dir).read("countries").count()
    for source in (store_dir, f"{small_dir}/country.parquet"):
        capsys.readouterr()
        assert main(["count", source]) == 0
        assert capsys.readouterr().out == f"{n_exported} pays\n"


def test_job_parameters_are_exposed_as_options(spark, small_dir, output):
    assert (
        main(
            ["sample_cities", small_dir, "--size", "7", "--seed", "3", "--save", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 7


def test_rejected_operation_is_reported_without_traceback(spark, small_dir, capsys):
    assert main(["delete_city_by_id", small_dir, "--city-id=-1"]) == 1
    assert "refused: city has no row" in capsys.readouterr().err


def test_change_log_produces_same_cities_in_batch_and_streaming(
    spark, small_dir, tmp_path
):
    input_dir, batch_dir, stream_dir, save_dir = (
        str(tmp_path / name) for name in ("inbox", "applied", "followed", "saved")
    )
    DataFolder(spark, small_dir).read("city_changes").write.parquet(input_dir)
    assert main(["apply", small_dir, input_dir, batch_dir]) == 0
    assert (
        main(
            [
                "follow",
                "city-changes",
                input_dir,
                stream_dir,
                "--tables",
                small_dir,
                "--save",
                save_dir,
            ]
        )
        == 0
    )
    streamed_df = (
        spark.read.parquet(save_dir).where("NOT is_deleted").drop("is_deleted")
    )
    assert collect_sorted(streamed_df) == collect_sorted(
        Store.open(spark, batch_dir).read("city")
    )


def test_stream_on_published_tables_requires_tables_option(spark, output):
    with pytest.raises(SystemExit, match="needs --tables"):
        main(["follow", "lookup-answers", output, output])
