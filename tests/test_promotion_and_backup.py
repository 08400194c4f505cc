"""Test dump promotion to serving tables and self-contained backups, using synthetic data and some truncated files."""

import itertools
from decimal import Decimal
from pathlib import Path

import pytest

from tablewarden import Repository, Store
from tablewarden.cli import main
from tablewarden.gazetteer import API_COUNTRY, CITY, GAZETTEER, SCHEMAS, DataFolder
from tablewarden.jobs import sql_for
from tablewarden.plans.dumps import backup, loading
from tablewarden.sources.dump_files import DUMP
from tests.comparing import assert_matches_sql, collect_sorted
from tests.made_up import (
    TEXTS,
    city,
    country,
    dump_lines,
    dump_text,
    language,
    write_tables,
)

DUMPS = {
    1: dump_text(
        country=[country("AAA", 1, head_of_state="Ada")], city=[city(1), city(2)]
    ),
    2: dump_text(country=[country("AAA", name="Newland")], city=[city(2, name="New")]),
    3: dump_text(country=[country("AAA", name="Refused")], city=[city(3, "ZZZ")]),
}
TABLES = {
    "city": [city(city_id, "A", name=text) for city_id, text in enumerate(TEXTS)],
    "country": [
        country(
            "A",
            1,
            gnp=Decimal("-0.50"),
            surface_area=45.9,
            life_expectancy=1e-40,
            head_of_state="",
        )
    ],
    "country_language": [language("A    ", "Alish "), language("A", "Alish")],
}


def make_lines_df(spark, *dump_ids):
    lines = dump_lines({dump_id: DUMPS[dump_id] for dump_id in dump_ids})
    return spark.createDataFrame(lines, SCHEMAS["dump_lines"]).coalesce(1)


def assert_serves_latest_rows(store):
    assert collect_sorted(store.read("city").select("id", "name", "dump_id")) == [
        (1, "Alder", 1),
        (2, "New", 2),
    ]
    assert [row.asDict() for row in store.read("country").collect()] == [
        country("AAA", name="Newland", dump_id=2)
    ]


def test_load_is_deduplicated_on_read_and_writable_only_after_promotion(
    spark, store, tmp_path, capsys
):
    load_store = loading.publish_dumps(
        make_lines_df(spark, *DUMPS), Store.open(spark, str(tmp_path / "loaded"))
    )
    for _ in range(2):
        assert main(["promote", load_store.folder, store.folder]) == 0
        assert_serves_latest_rows(Store.open(spark, store.folder))
    for folder in (load_store.folder, store.folder):
        country_df = Repository(spark, folder, GAZETTEER, API_COUNTRY).find_by_id("AAA")
        assert collect_sorted(country_df) == [("AAA", "AA", "Newland", "Asia", 9)]
        capsys.readouterr()
        main(["count", folder, "--table", "city"])
        assert capsys.readouterr().out == "2 villes\n"

    new_cities_df = spark.createDataFrame([city(3)], CITY.ddl)
    with pytest.raises(ValueError, match="promote"):
        Repository(spark, load_store.folder, GAZETTEER, CITY).save_all(new_cities_df)
    saved_df = (
        Repository(spark, store.folder, GAZETTEER, CITY)
        .save_all(new_cities_df)
        .read("city")
    )
    assert collect_sorted(saved_df.select("id", "dump_id")) == [
        (1, 1),
        (2, 2),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("more", "status"),
    [
        ({}, "committed"),
        ({"country": [country("BBB", continent="asia")]}, "bad_row"),
        ({"country": [country("A ")]}, "duplicate_key"),
        ({"city": [city(99, "ZZZ")]}, "orphan"),
    ],
)
def test_backup_round_trips_or_reports_failure_reason(spark, tmp_path, more, status):
    data_dir = write_tables(
        {name: rows + more.get(name, []) for name, rows in TABLES.items()}, tmp_path
    )
    restored_df = backup.backup_and_restore(spark, data_dir)
    assert collect_sorted(restored_df.groupBy("status").count()) == [
        (status, 1 if more else len(TEXTS) + 3)
    ]
    assert_matches_sql(restored_df, sql_for(backup.backup_and_restore), data_dir)


def test_backup_forms_single_script_and_restores_only_when_complete(
    spark, store, tmp_path
):
    tables = DataFolder(spark, write_tables(TABLES, tmp_path)).published()
    [folder] = backup.back_up(
        {**tables, "city": tables["city"].repartition(2)}, store
    ).paths(DUMP)
    parts = {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("[!._]*"))
    }

    script = b"".join(parts.values()).decode()
    expected_fragments = [
        "BEGIN;",
        "SET client_encoding = 'UTF8';",
        'CREATE TABLE city ("id" bigint NOT NULL, "name" text NOT NULL, "country_code" character(3) NOT NULL',
        "CONSTRAINT country_continent_check CHECK (\"continent\" IN ('Africa'",
        "COPY country_language",
        'ADD CONSTRAINT country_language_pkey PRIMARY KEY ("country_code", "language");',
        'ADD CONSTRAINT country_capital_fkey FOREIGN KEY ("capital") REFERENCES city;',
        'COMMENT ON COLUMN country."gnp"',
        "\nCOMMIT;\nANALYZE city;",
    ]
    assert sorted(expected_fragments, key=script.index) == expected_fragments

    # Give each variant a unique dump ID with the same number of digits, so a single load can validate them all.
    dump_id = parts["head.sql"].split(b"\n")[0].split()[-1]
    truncated_variants = [
        {**parts, name: content[:-1]} for name, content in parts.items()
    ]
    missing_part_variants = [
        {name: content for name, content in parts.items() if name != omitted}
        for omitted in parts
    ]
    for i, variant in enumerate([parts, *truncated_variants, *missing_part_variants]):
        (variant_dir := tmp_path / "copies" / str(i)).mkdir(parents=True)
        for name, content in variant.items():
            (variant_dir / name).write_bytes(
                content.replace(dump_id, b"%d" % (int(dump_id) + i))
            )
    statuses = collect_sorted(
        loading.load_dumps(spark, "", dumps=str(tmp_path / "copies")).drop("dump_id")
    )
    assert statuses == [
        ("committed", len(TEXTS), 1, 2),
        *[("incomplete", 0, 0, 0)] * 2 * len(parts),
    ]
