"""List, look up, upsert and delete rows by key.

Files cannot be modified in place, so every change returns the table's new contents for the caller to publish.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conform import try_cast_text
from tablewarden.functions.display import format_count
from tablewarden.functions.logic import all_of, sum_or_zero
from tablewarden.operators.constraints import count_references_to
from tablewarden.operators.frames import Frames, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.spec import DatabaseSpec, Field, TableSpec
from tablewarden.workspace import materialize


class UnknownKeyError(LookupError):
    """Raised when no row has the given key."""


class ReferencedKeyError(ValueError):
    """Raised when other rows still reference the given key."""


def cast_to_field(field: Field) -> Column:
    """Cast the field's column to its declared type and attach its comment as metadata."""
    value = F.col(field.name).cast(field.type)
    return (
        value.alias(field.name, metadata={"comment": field.comment})
        if field.comment
        else value.alias(field.name)
    )


def project_to_entity(
    df: DataFrame, entity: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by the entity's fields, cast to their declared types."""
    return df.select(*keep, *(cast_to_field(field) for field in entity.fields))


def cluster_by_key(df: DataFrame, table: TableSpec) -> DataFrame:
    """Range-partition and sort by key, so that output files have disjoint key ranges and a lookup reads only one."""
    return df.repartitionByRange(*table.key).sortWithinPartitions(*table.key)


def pad_to_widths(df: DataFrame, table: TableSpec, columns: Sequence[str]) -> DataFrame:
    """Pad the fixed-width fields among `columns` to their declared widths. Values that are too long become null."""
    fields = [field for field in table.fields if field.width and field.name in columns]
    return df.withColumns(
        {field.name: try_cast_text(F.col(field.name), field) for field in fields}
    )


def count_rows(df: DataFrame, unit: str) -> DataFrame:
    """Return a single row with the count `n` and a human-readable `label`."""
    return df.agg(F.count("*").alias("n")).withColumn(
        "label", format_count(F.col("n"), unit)
    )


def find_by_id(df: DataFrame, table: TableSpec, *key: Any) -> DataFrame:
    """Return the row with the given key, if any. Predicate pushdown lets the scan skip most files."""
    return df.where(_matches_key(table, key))


def exists_by_id(df: DataFrame, table: TableSpec, ids_df: DataFrame) -> DataFrame:
    """Add a `found` flag to `ids_df` indicating whether the key exists in `df`. `ids_df` must have one row per key."""
    existing_df = df.select(*table.key, F.lit(True).alias("found"))
    return lookup_join(ids_df, existing_df, table.key, "left", spread_by=()).withColumn(
        "found", F.isnotnull("found")
    )


def find_all_by_id(
    df: DataFrame, table: TableSpec, ids_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the rows matching `ids_df`, once for each request identified by `per`. Skip null and unknown ids."""
    requests_df = (
        ids_df.select(*per, *table.key).dropna(subset=list(table.key)).distinct()
    )
    return lookup_join(requests_df, df, table.key, spread_by=per).select(
        *per, *df.columns
    )


def upsert(target_df: DataFrame, source_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge `source_df`, which must have one row per key, into `target_df` and record each row's outcome in `action`.

    Source columns overwrite those of a matched row, even with nulls (`updated`, or `unchanged` if all were equal).
    Other columns keep their values, and are null in a new row (`inserted`). Unmatched target rows are `kept`.

    A full outer join would always shuffle the target. A left join plus an anti join avoids that for a small source.
    """
    key, source_df = list(key), materialize(source_df)
    update_cols = [column for column in source_df.columns if column not in key]
    source_row = F.col("_saved")
    action = (
        F.when(source_row.isNull(), "kept")
        .when(
            all_of(
                source_row[column].eqNullSafe(F.col(column)) for column in update_cols
            ),
            "unchanged",
        )
        .otherwise("updated")
    )
    values = {
        column: F.when(source_row.isNull(), F.col(column)).otherwise(source_row[column])
        for column in update_cols
    }
    joined_df = target_df.join(
        source_df.select(*key, F.struct(*update_cols).alias("_saved")), key, "left"
    )
    existing_df = joined_df.withColumns({"action": action, **values}).select(
        *target_df.columns, "action"
    )
    inserts_df = lookup_join(
        source_df, target_df.select(*key), key, "left_anti", spread_by=()
    )
    return union_all([existing_df, inserts_df.withColumn("action", F.lit("inserted"))])


def delete_by_id(
    table: TableSpec, frames: Frames, database: DatabaseSpec, *key: Any
) -> DataFrame:
    """Return the table without the row that has the given key. Raise if the row is missing or still referenced."""
    df = frames[table.name]
    if find_by_id(df, table, *key).isEmpty():
        raise UnknownKeyError(f"{table.name} has no row with key {key}")
    if reference := find_by_id(
        count_references_to(table, frames, database), table, *key
    ).first():
        raise ReferencedKeyError(
            f"{reference.child_table} still refers to {table.name} {key}"
        )
    return df.where(~_matches_key(table, key).eqNullSafe(True))


def delete_rows(
    table: TableSpec, frames: Frames, database: DatabaseSpec, ids_df: DataFrame
) -> DataFrame:
    """Return the table without the rows in `ids_df`. Referenced rows are retained and flagged `delete_refused`."""
    key = list(table.key)
    referenced_df = count_references_to(table, frames, database).select(*key).distinct()
    requests_df = materialize(
        exists_by_id(referenced_df, table, ids_df.select(*key).dropna().distinct())
    )
    flagged_df = frames[table.name].join(
        requests_df.withColumnRenamed("found", "delete_refused"), key, "left"
    )
    is_refused = F.col("delete_refused")
    return flagged_df.where(is_refused.isNull() | is_refused).withColumn(
        "delete_refused", is_refused.isNotNull()
    )


def find_blocking_references(
    table: TableSpec,
    frames: Frames,
    database: DatabaseSpec,
    ids_df: DataFrame | None = None,
) -> DataFrame:
    """Return the references that block deleting the existing rows in `ids_df`, or all rows if it is omitted.

    The result has the same columns as `count_references_to`.
    """
    key = list(table.key)
    references_df = count_references_to(table, frames, database)
    if ids_df is not None:
        references_df = references_df.join(ids_df.select(*key).distinct(), key)
    return references_df.join(frames[table.name].select(*key), key)


def count_blocking_rows(
    table: TableSpec, frames: Frames, database: DatabaseSpec
) -> int:
    """Count the rows that would be orphaned if the table were truncated."""
    if not database.referrers(table.name):
        return 0
    external_refs_df = find_blocking_references(table, frames, database).where(
        F.col("child_table") != table.name
    )
    return external_refs_df.agg(sum_or_zero("n_rows")).first()[0]


def _matches_key(table: TableSpec, key: Sequence[Any]) -> Column:
    return all_of(
        F.col(column) == F.lit(value)
        for column, value in zip(table.key, key, strict=True)
    )
