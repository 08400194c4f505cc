"""Read and write SQL database tables over JDBC.

Each Spark task commits independently, so a task retried after its commit writes duplicate rows. Spark therefore never
writes directly to a target table: it loads a staging table, the row count is verified, and a single database
transaction applies the change. These statements run on the Spark driver, which also needs the database's JDBC jar on
its classpath.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conform import finite_or_null
from tablewarden.operators.frames import Frames
from tablewarden.operators.keyed import project_to_entity
from tablewarden.session import is_local_mode
from tablewarden.sources.key_ranges import even_ranges
from tablewarden.sources.statements import (
    DerbyStatements,
    Statements,
    listed,
    plain_name,
    quoted,
)
from tablewarden.spec import FLOAT_TYPES, INTEGER_TYPES, TableSpec

SETTINGS_PREFIX = "spark.tablewarden.jdbc."
MAX_WRITE_ATTEMPTS = 3
BATCH_ROWS = 10_000

# String key columns need a bounded type to be indexed. Other string columns use the database's unbounded type.
TEXT_KEY_TYPE = "VARCHAR(4000)"


@dataclass(frozen=True)
class SqlDatabase:
    """A JDBC database client. `properties`, such as `user` and `password`, are passed to the connection unchanged."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def from_session(cls, spark: SparkSession) -> SqlDatabase:
        """Create a client for `spark.tablewarden.jdbc.url`, using the other settings with that prefix as properties.

        Falls back to a new `in_process` database if the URL is not set.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return (
            cls(spark, settings.pop("url"), settings)
            if "url" in settings
            else cls.in_process(spark)
        )

    @classmethod
    @contextmanager
    def for_job(
        cls, spark: SparkSession, existing_database: SqlDatabase | None = None
    ) -> Iterator[SqlDatabase]:
        """Yield `existing_database` or the session's database. An in-process one created here is dropped on exit."""
        database = existing_database or cls.from_session(spark)
        try:
            yield database
        finally:
            if not existing_database and not spark.conf.get(
                f"{SETTINGS_PREFIX}url", None
            ):
                database._drop_in_process()

    @classmethod
    def in_process(cls, spark: SparkSession) -> SqlDatabase:
        """Create an embedded in-memory Derby database in the driver JVM, for local testing. No server is started."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors cannot reach an in-process database: set {SETTINGS_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def read(
        self,
        table: TableSpec,
        partition_column: str | None = None,
        ranges: int | None = None,
    ) -> DataFrame:
        """Read a table's declared columns in parallel, using up to `ranges` balanced range partitions.

        `partition_column` must be an integer or string column and defaults to the first one, preferring key columns.
        `ranges` defaults to `max_connections`.
        """
        table_name = plain_name(table.name)
        predicates = None
        candidate_columns = [
            name
            for name in (*table.key, *table.columns)
            if table.field(name).type in (*INTEGER_TYPES, "string")
        ]
        if column := partition_column or next(iter(candidate_columns), None):
            predicates = even_ranges(
                self._rows, table_name, quoted(column), ranges or self.max_connections
            )
        properties = {"fetchsize": str(BATCH_ROWS), **self.properties}
        return project_to_entity(
            self.spark.read.jdbc(
                self.url, table_name, predicates=predicates, properties=properties
            ),
            table,
        )

    def replace(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite the table with `df` in a single transaction. See `replace_all`."""
        self.replace_all([table], {table.name: df})

    def replace_all(
        self,
        tables: Collection[TableSpec],
        frames: Frames,
        with_constraints: bool = False,
    ) -> None:
        """Overwrite all `tables` in a single transaction, so a failure leaves them all unchanged.

        If `with_constraints` is set, the tables are recreated with their types, constraints and comments, and the
        database enforces that schema on later writes. Otherwise existing definitions are kept, and missing tables are
        created with an index on their key.
        """
        sql = DerbyStatements() if self.url.startswith("jdbc:derby:") else Statements()
        declared_fks = [(table, key) for table in tables for key in table.foreign_keys]
        # Foreign keys may be circular, so drop them during the load and restore them afterwards.
        existing_fks = [
            (table, key)
            for table, key in declared_fks
            if key.name.lower() in self._foreign_keys_of(table.name)
        ]
        statements = [sql.drop_foreign_key(table, key) for table, key in existing_fks]
        with ExitStack() as stack:
            for table in tables:
                target_table, exists = plain_name(table.name), self.has_table(
                    table.name
                )
                staging_table = stack.enter_context(
                    self._work_table(
                        sanitize_for_jdbc(frames[table.name], table), table
                    )
                )
                if with_constraints:
                    statements += [f"DROP TABLE {target_table}"] if exists else []
                    statements += [
                        sql.create_table(table),
                        _insert_select_sql(staging_table, table),
                        sql.add_primary_key(table),
                    ]
                    statements += sql.comments(table)
                elif exists:
                    statements += [
                        f"DELETE FROM {target_table}",
                        _insert_select_sql(staging_table, table),
                    ]
                else:
                    statements.append(sql.rename_table(staging_table, target_table))
            self.execute(
                *statements,
                *(
                    sql.add_foreign_key(*table_and_fk)
                    for table_and_fk in (
                        declared_fks if with_constraints else existing_fks
                    )
                ),
            )

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Append `df` to an existing table in a single transaction."""
        with self._work_table(sanitize_for_jdbc(df, table), table) as staging_table:
            self.execute(_insert_select_sql(staging_table, table))

    def apply(self, table: TableSpec, changes_df: DataFrame) -> None:
        """Apply upserts and deletes idempotently in a single transaction. Expects one row per key, with an `action`."""
        target_table = plain_name(table.name)
        is_delete = F.col("action") == "delete"
        with (
            self._work_table(
                changes_df.where(is_delete).select(*table.key), table
            ) as deletes_table,
            self._work_table(
                sanitize_for_jdbc(changes_df.where(~is_delete), table), table
            ) as upserts_table,
        ):
            assignments = ", ".join(
                f"{column} = (SELECT {column} FROM {upserts_table} WHERE {_key_match_sql(table, upserts_table, target_table)})"
                for column in map(quoted, table.value_columns)
            )
            self.execute(
                f"DELETE FROM {target_table} WHERE {_key_exists_sql(table, deletes_table, target_table)}",
                f"UPDATE {target_table} SET {assignments} WHERE {_key_exists_sql(table, upserts_table, target_table)}",
                f"{_insert_select_sql(upserts_table, table)} WHERE NOT {_key_exists_sql(table, target_table, upserts_table)}",
            )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for statement in statements:
                        jdbc_statement.execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def has_table(self, table_name: str) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {plain_name(table_name)} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE class 42 covers undefined objects. Anything else, such as a lost connection, is a real failure.
            if not _sql_state(error).startswith("42"):
                raise
            return False
        return True

    @contextmanager
    def _work_table(self, df: DataFrame, table: TableSpec) -> Iterator[str]:
        """Write `df` exactly once to a new staging table indexed by key, yield its name, and drop it on exit."""
        expected_count = df.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"work_{uuid.uuid4().hex[:16]}"
            try:
                self._write(staging_table, df, table)
                if self._rows(f"SELECT COUNT(*) FROM {staging_table}") == [
                    (expected_count,)
                ]:
                    self.execute(
                        f"CREATE INDEX {staging_table}_key ON {staging_table} ({listed(table.key)})"
                    )
                    yield staging_table
                    return
            finally:
                if self.has_table(staging_table):
                    self.execute(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"could not write the {expected_count} rows of {table.name} exactly once"
        )

    def _write(self, table_name: str, df: DataFrame, table: TableSpec) -> None:
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=BATCH_ROWS
        )
        if key_column_types := [
            f"`{key}` {TEXT_KEY_TYPE}"
            for key in table.key
            if table.field(key).type == "string"
        ]:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(key_column_types)
            )
        writer.jdbc(self.url, table_name, properties=dict(self.properties))

    def _rows(self, query: str) -> list[tuple]:
        """Run a query and fetch all rows. Intended for small result sets of integers and strings."""
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as jdbc_statement,
        ):
            result_set = jdbc_statement.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return [
                tuple(map(result_set.getObject, column_indexes))
                for _ in iter(result_set.next, False)
            ]

    def _foreign_keys_of(self, table_name: str) -> set[str]:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name.lower()
            )
            with closing(
                metadata.getImportedKeys(None, connection.getSchema(), stored_name)
            ) as keys:
                return {
                    keys.getString("FK_NAME").lower() for _ in iter(keys.next, False)
                }

    def _drop_in_process(self) -> None:
        try:
            replace(self, url=self.url.replace(";create=true", ";drop=true")).execute()
        except Py4JJavaError as error:
            # Derby reports a successful drop as a lost connection (08006) and an unused database as not found (XJ004).
            if _sql_state(error) not in ("08006", "XJ004"):
                raise

    def _connect(self) -> closing[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def sanitize_for_jdbc(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select the table's columns, replacing NaN and infinite values with null because many databases reject them."""
    float_columns = [field.name for field in table.fields if field.type in FLOAT_TYPES]
    return project_to_entity(
        df.withColumns({name: finite_or_null(F.col(name)) for name in float_columns}),
        table,
    )


def _sql_state(error: Py4JJavaError) -> str:
    return error.java_exception.getSQLState() or ""


def _insert_select_sql(staging_table: str, table: TableSpec) -> str:
    columns = listed(table.columns)
    return f"INSERT INTO {plain_name(table.name)} ({columns}) SELECT {columns} FROM {staging_table}"


def _key_match_sql(table: TableSpec, left_table: str, right_table: str) -> str:
    return " AND ".join(
        f"{left_table}.{column} = {right_table}.{column}"
        for column in map(quoted, table.key)
    )


def _key_exists_sql(table: TableSpec, inner_table: str, outer_table: str) -> str:
    return f"EXISTS (SELECT 1 FROM {inner_table} WHERE {_key_match_sql(table, inner_table, outer_table)})"
