"""Test that the parallel replay produces the same final tables as running the transactions sequentially in SQLite."""

import sqlite3
from collections import defaultdict
from contextlib import closing

import pytest

from tablewarden.gazetteer import (
    CITY,
    CITY_LOGS,
    CONTINENTS,
    COUNTRY_LOGS,
    GAZETTEER,
    DataFolder,
)
from tablewarden.plans.changes.transactions import country_removals, replay_transactions
from tablewarden.sources.store import Store
from tests.comparing import sort_rows, collect_sorted
from tests.made_up import change, city, country, language, write_tables

COUNTRY_COLUMNS = [
    "code",
    "code2",
    "name",
    "continent",
    "population",
    "region",
    "capital",
]
COLUMNS = {
    "city": CITY.columns,
    "country": COUNTRY_COLUMNS,
    "country_language": ["country_code"],
}
SCHEMA = f"""
CREATE TABLE city (
    id BIGINT NOT NULL PRIMARY KEY, name TEXT NOT NULL, country_code TEXT NOT NULL REFERENCES country,
    district TEXT NOT NULL, population INT NOT NULL);
CREATE TABLE country (
    code TEXT NOT NULL PRIMARY KEY, code2 TEXT NOT NULL CHECK (length(code2) <= 2), name TEXT NOT NULL,
    continent TEXT NOT NULL CHECK (continent IN {CONTINENTS}),
    population INT NOT NULL CHECK (population BETWEEN -2147483648 AND 2147483647),
    region TEXT NOT NULL, capital BIGINT REFERENCES city);
CREATE TABLE country_language (country_code TEXT NOT NULL REFERENCES country);
"""


def insert(connection, table, values):
    placeholders = ", ".join("?" * len(values))
    connection.execute(
        f"INSERT INTO {table} ({', '.join(values)}) VALUES ({placeholders})",
        list(values.values()),
    )


def apply_change(connection, table, change_row):
    key, *value_columns = CITY.columns if table == "city" else COUNTRY_COLUMNS[:5]
    if change_row.op not in ("save", "delete") or change_row[key] is None:
        raise sqlite3.IntegrityError("malformed change")
    if change_row.op == "delete":
        connection.execute(f"DELETE FROM {table} WHERE {key} = ?", [change_row[key]])
        return
    values = {column: change_row[column] for column in (*value_columns, key)}
    if values.get("code2") is not None:
        values["code2"] = values["code2"].rstrip(" ").ljust(2)
    assignments = ", ".join(f"{column} = ?" for column in value_columns)
    if not connection.execute(
        f"UPDATE {table} SET {assignments} WHERE {key} = ?", list(values.values())
    ).rowcount:
        insert(connection, table, values)


def replay_sequentially(data):
    """Replay the logs in SQLite and return the final city and country rows and each log's rejected change IDs."""
    batches = defaultdict(list)
    for row in sorted(
        set(data.read("city_changes").collect()),
        key=lambda row: (row.made_at, row.change_id),
    ):
        batches[row.batch_id].append(row)
    transactions = [
        (rows[-1].made_at, "city", rows[-1].change_id, rows)
        for rows in batches.values()
    ]
    for row in set(data.read("country_changes").collect()):
        transactions.append((row.made_at, "country", row.change_id, [row]))

    rejected_ids = {"city": [], "country": []}
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(SCHEMA)
        for table, columns in COLUMNS.items():
            for row in data.read(table).select(columns).collect():
                insert(connection, table, row.asDict())
        connection.commit()
        connection.execute("PRAGMA foreign_keys = ON")
        for _, table, _, rows in sorted(transactions):
            try:
                with connection:
                    for row in rows:
                        apply_change(connection, table, row)
            except sqlite3.IntegrityError:
                rejected_ids[table] += [(row.change_id,) for row in rows]
        return {
            table: sort_rows(connection.execute(f"SELECT * FROM {table}"))
            for table in rejected_ids
        }, rejected_ids


def assert_replay_matches_database(spark, data_dir, output):
    data = DataFolder(spark, data_dir)
    report_df = replay_transactions(spark, data_dir, output)
    store = Store.open(spark, output)
    tables, rejected_ids = replay_sequentially(data)
    assert collect_sorted(store.read("city")) == tables["city"]
    assert (
        collect_sorted(store.read("country").select(COUNTRY_COLUMNS))
        == tables["country"]
    )
    for table, ids in rejected_ids.items():
        assert collect_sorted(
            store.read(f"quarantine/{table}_changes").select("change_id")
        ) == sort_rows(ids)
    assert (
        report_df.count()
        == len(tables["city"])
        + len(tables["country"])
        + data.read("country_language").count()
    )
    return tables


def test_replay_matches_sqlite_on_sample_tables(spark, medium_dir, output):
    assert_replay_matches_database(spark, medium_dir, output)


def test_replay_matches_sqlite_on_merged_sample_logs(
    spark, medium_dir, tmp_path, output
):
    def read_rows(*names):
        return [
            row.asDict()
            for name in names
            for row in DataFolder(spark, medium_dir).read(name).collect()
        ]

    tables = {name: read_rows(name) for name in GAZETTEER.names}
    logs = {
        "city_changes": read_rows(*CITY_LOGS),
        "country_changes": read_rows(*COUNTRY_LOGS),
    }
    merged_dir = write_tables(tables | logs, tmp_path)
    remaining_codes = {
        row[0]
        for row in assert_replay_matches_database(spark, merged_dir, output)["country"]
    }
    deleted_codes = {
        row.code
        for row in country_removals(spark, medium_dir).collect()
        if row.removed_at
    }
    assert (
        deleted_codes
        == {row["code"] for row in tables["country"]} - remaining_codes
        != set()
    )


@pytest.mark.usefixtures("as_if_large")
def test_replay_matches_sqlite_on_edge_case_tables(spark, hostile_dir, output):
    assert_replay_matches_database(spark, hostile_dir, output)


def test_chained_deletes_respect_foreign_key_order(spark, tmp_path, output):
    """Each synthetic country's only city is the previous country's capital, so deletes only succeed in order."""
    tables = {
        "country": [
            country("AAA", 1),
            country("BBB", 2),
            country("CCC", 3),
            country("DDD"),
            country("EEE"),
        ],
        "city": [city(1, "BBB"), city(2, "CCC"), city(3, "DDD"), city(4, "EEE")],
        "country_language": [language("DDD")],
        "city_changes": [
            change(1, city(1), op="delete"),
            change(4, city(1), op="delete"),
            change(6, city(2), op="delete"),
            change(8, city(3), op="delete"),
            change(10, city(4, "AAA")),
        ],
        "country_changes": [
            change(change_id, country(code), op="delete")
            for change_id, code in [
                (2, "BBB"),
                (3, "AAA"),
                (5, "BBB"),
                (7, "CCC"),
                (9, "DDD"),
                (11, "EEE"),
                (12, "AAA"),
            ]
        ],
    }
    tables["country_changes"].append(change(13, country("AAA")))
    final_tables = assert_replay_matches_database(
        spark, write_tables(tables, tmp_path), output
    )
    assert [row[0] for row in final_tables["country"]] == ["DDD", "EEE"]
    assert [row[:3] for row in final_tables["city"]] == [(4, "Alder", "EEE")]
    deleted_rows = [("AAA", 2, 0, 3, 1), ("BBB", 2, 1, 5, 0), ("CCC", 1, 0, 7, 0)]
    retained_rows = [("DDD", 1, 1, None, 0), ("EEE", 1, 1, None, 0)]
    assert (
        collect_sorted(country_removals(spark, str(tmp_path)).drop("removed_at"))
        == deleted_rows + retained_rows
    )


def test_missing_capital_blocks_deletes_only_after_insert(spark, tmp_path, output):
    """Each synthetic batch also inserts a unique city, which shows whether the batch was committed."""
    ops_by_batch = {
        10: ["delete"],
        20: ["save", "delete"],
        30: ["delete", "save"],
        40: ["delete"],
    }
    changes = []
    for batch_id, ops in ops_by_batch.items():
        changes += [
            change(batch_id + offset, city(1), op, batch_id)
            for offset, op in enumerate(ops)
        ]
        changes.append(change(batch_id + 9, city(batch_id), batch_id=batch_id))
    data_dir = write_tables(
        {"country": [country("AAA", capital=1)], "city_changes": changes}, tmp_path
    )
    assert [
        row[0]
        for row in assert_replay_matches_database(spark, data_dir, output)["city"]
    ] == [1, 10, 30]


def test_changes_within_batch_apply_in_timestamp_order(spark, tmp_path, output):
    first_change = change(1, city(1, name="first"), batch_id=1) | {"change_id": 3}
    tables = {
        "country": [country("AAA")],
        "city_changes": [first_change, change(2, city(1, name="last"), batch_id=1)],
    }
    assert (
        assert_replay_matches_database(spark, write_tables(tables, tmp_path), output)[
            "city"
        ][0][1]
        == "last"
    )
