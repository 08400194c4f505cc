"""Test JDBC access (with an in-process database) and the Spark catalog, using synthetic data."""

import pytest
from py4j.protocol import Py4JJavaError

from tablewarden import Field, TableSpec
from tablewarden.gazetteer import CITY, DataFolder
from tablewarden.plans.changes.applying import apply_city_changes
from tablewarden.plans.storage.named_tables import add_new_rows
from tablewarden.sources import catalog
from tablewarden.sources.jdbc import SETTINGS_PREFIX, SqlDatabase
from tests.comparing import sort_rows, collect_sorted
from tests.made_up import TEXTS, city, write_tables

NOTE = TableSpec(
    "note",
    (Field("id", "bigint"), Field("body", "string", comment="it's \\ text")),
    key=("id",),
)


@pytest.fixture
def database(spark):
    return SqlDatabase.in_process(spark)


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), NOTE.ddl).coalesce(1)


def table_names(database):
    tables = database.spark.read.jdbc(database.url, "sys.systables").collect()
    return [row.TABLENAME.lower() for row in tables if row.TABLETYPE == "T"]


def test_partitioned_read_returns_each_row_exactly_once(spark, hostile_dir, database):
    cities_df = DataFolder(spark, hostile_dir).read("city")
    database.replace(CITY, cities_df)
    for partition_column, n_partitions in [
        (None, None),
        ("id", 1),
        ("id", 7),
        ("population", 3),
    ]:
        actual_df = database.read(CITY, partition_column, n_partitions)
        assert actual_df.rdd.getNumPartitions() == (
            n_partitions or database.max_connections
        )
        assert (actual_df.dtypes, collect_sorted(actual_df)) == (
            cities_df.dtypes,
            collect_sorted(cities_df),
        )


def test_partitions_are_balanced_with_sparse_and_null_keys(spark, database):
    ids = [None, *range(97), 2**40, 2**50, 2**60]
    database.replace(NOTE, notes(spark, *((note_id, "") for note_id in ids)))
    assert database.read(NOTE, "id", ranges=4).rdd.glom().map(len).collect() == [
        26,
        25,
        25,
        25,
    ]


def test_partitions_are_balanced_with_string_keys(spark, database):
    tag_spec = TableSpec("tag", (Field("name", "string"),), key=("name",))
    names = [
        (name,)
        for name in (
            *TEXTS,
            "it's",
            *(f"😀 shared beginning {number}" for number in range(800)),
        )
    ]
    database.replace(tag_spec, spark.createDataFrame(names, tag_spec.ddl))
    database.execute("INSERT INTO tag VALUES (NULL)")
    actual_df = database.read(tag_spec, ranges=4)
    assert collect_sorted(actual_df) == sort_rows([*names, (None,)])
    assert actual_df.rdd.glom().map(len).collect() == pytest.approx(
        [len(names) / 4] * 4, rel=0.07
    )


def test_for_job_drops_temporary_database_but_keeps_provided_one(spark, database):
    for provided_db in (None, database):
        with SqlDatabase.for_job(spark, provided_db) as job_db:
            job_db.replace(NOTE, notes(spark, (1, "a")))
        assert job_db.has_table("note") == (provided_db is not None)


def test_replace_and_append_leave_no_staging_table(spark, database):
    database.replace(NOTE, notes(spark, (1, "old"), (2, "old")))
    database.replace(NOTE, notes(spark, (2, None), (3, "")))
    assert collect_sorted(database.read(NOTE, "id")) == [(2, None), (3, "")]
    database.append(NOTE, notes(spark, (4, "more")))
    assert collect_sorted(database.read(NOTE)) == [(2, None), (3, ""), (4, "more")]
    assert table_names(database) == ["note"]


def test_task_retry_does_not_duplicate_rows_in_target_table(
    spark, database, monkeypatch
):
    original_write, attempts = SqlDatabase._write, []

    def write_duplicates_on_first_attempt(self, name, df, table):
        attempts.append(name)
        original_write(self, name, df.union(df) if len(attempts) == 1 else df, table)

    monkeypatch.setattr(SqlDatabase, "_write", write_duplicates_on_first_attempt)
    database.replace(NOTE, notes(spark, (1, "a")))
    assert collect_sorted(database.read(NOTE)) == [(1, "a")]
    assert (len(attempts), table_names(database)) == (2, ["note"])


def test_failed_statement_rolls_back_transaction(spark, database):
    database.replace(NOTE, notes(spark, (1, "a")))
    with pytest.raises(Py4JJavaError):
        database.execute("DELETE FROM note", "DELETE FROM missing")
    assert collect_sorted(database.read(NOTE)) == [(1, "a")]


def test_connection_uses_session_config_and_repr_hides_password(spark):
    # Dummy credentials.
    settings = {
        "url": "jdbc:example://db.invalid/x",
        "user": "ada",
        "password": "made-up",
    }
    for name, value in settings.items():
        spark.conf.set(SETTINGS_PREFIX + name, value)
    try:
        database = SqlDatabase.from_session(spark)
    finally:
        for name in settings:
            spark.conf.unset(SETTINGS_PREFIX + name)
    assert {"url": database.url, **database.properties} == settings
    assert "made-up" not in repr(database)


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="plain SQL name"):
        database.read(TableSpec("note; DROP TABLE city", NOTE.fields, NOTE.key))


def test_catalog_table_overwrite_preserves_column_comment(spark, output):
    catalog.replace_rows(
        "replaced_notes", notes(spark, (1, "old")), NOTE, output
    ).collect()
    catalog.replace_rows("replaced_notes", notes(spark, (2, "new")), NOTE, output)
    assert collect_sorted(spark.sql("SELECT * FROM replaced_notes")) == [(2, "new")]
    assert spark.catalog.listColumns("replaced_notes")[1].description == "it's \\ text"


def test_schema_evolution_adds_columns_without_rewriting_existing_rows(spark, output):
    original_files = set(
        add_new_rows(
            "evolving_notes", notes(spark, (1, "old")), NOTE, output
        ).inputFiles()
    )
    evolved_spec = TableSpec(
        "note", (Field("ID", "int"), Field("stars", "smallint")), key=("ID",)
    )
    incoming_df = spark.createDataFrame([(1, 4), (2, 5)], evolved_spec.ddl)
    for _ in range(2):
        stored_df = add_new_rows("evolving_notes", incoming_df, evolved_spec, output)
        assert stored_df.dtypes == [
            ("id", "bigint"),
            ("body", "string"),
            ("stars", "smallint"),
        ]
        assert collect_sorted(stored_df) == [(1, "old", None), (2, None, 5)]
    assert original_files < set(stored_df.inputFiles())
    assert catalog.update_schema(spark, "evolving_notes", evolved_spec, output) == []
