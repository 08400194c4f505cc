"""Validation and replay of change logs: saves (upserts) and deletes against a keyed table.

A change has `change_id`, `made_at`, `op` and the table's columns. Changes are applied in order of `made_at`, then
`change_id`, regardless of arrival order. A save carries the full row and a delete removes it, so the state after a
change never depends on the previous state. This allows a log to be replayed in parallel.

A raw log may contain duplicate changes. `validate_changes` accepts such a log and deduplicates it; the replay
functions require deduplicated input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.logic import any_null, first_matching_label
from tablewarden.operators import constraints
from tablewarden.operators.frames import Frames, make_struct, union_all
from tablewarden.operators.joins import lookup_join, mark_matches
from tablewarden.operators.ordering import (
    OrderedGroups,
    last_before,
    latest_per_key,
    next_value,
    sum_before,
)
from tablewarden.spec import DatabaseSpec, TableSpec
from tablewarden.workspace import materialize

SAVE, DELETE = "save", "delete"
CHANGE_ORDER = ("made_at", "change_id")


def is_save() -> Column:
    return F.col("op") == SAVE


def is_delete() -> Column:
    return F.col("op") == DELETE


def malformed_reason(table: TableSpec) -> Column:
    """Return `unknown_op` or `no_key` for a malformed change, otherwise null."""
    return first_matching_label(
        [
            ("unknown_op", ~F.col("op").isin(SAVE, DELETE)),
            ("no_key", any_null(table.key)),
        ]
    )


def row_rejection_reason(table: TableSpec) -> Column:
    """Return the rejection reason for a malformed change or a save that violates a row-level rule, otherwise null."""
    violations = [("null_value", any_null(table.required_columns))]
    violations += [
        (f"bad_{check.column}", constraints.violates_check(check))
        for check in table.checks
    ]
    return F.coalesce(
        malformed_reason(table), F.when(is_save(), first_matching_label(violations))
    )


def validate_changes(
    changes: DataFrame, table: TableSpec, frames: Frames, database: DatabaseSpec
) -> DataFrame:
    """Deduplicate the changes, add the rejection reason as `refusal` (null if valid), and materialize the result.

    The reason comes from `row_rejection_reason`, or else is `unknown_<parent table>` for a save whose parent is not in
    `frames`, or `blocked` for a delete of a key that is referenced by a row in `frames`.
    """
    # Deduplicate before the joins, since salting cannot spread identical rows across partitions.
    deduplicated, cases = changes.distinct(), []
    for foreign_key in table.foreign_keys:
        parent_keys = constraints.get_parent_keys(foreign_key, frames, database)
        deduplicated = mark_matches(
            deduplicated,
            parent_keys,
            foreign_key.columns,
            foreign_key.name,
            spread_by=["change_id"],
        )
        is_orphan = ~any_null(foreign_key.columns) & ~F.col(foreign_key.name)
        cases.append((f"unknown_{foreign_key.parent}", is_save() & is_orphan))
    references = constraints.count_references_to(table, frames, database)
    deduplicated = mark_matches(
        deduplicated, references, table.key, "_referenced", spread_by=["change_id"]
    )
    cases.append(("blocked", is_delete() & F.col("_referenced")))
    rejection_reason = F.coalesce(
        row_rejection_reason(table), first_matching_label(cases)
    )
    return materialize(
        deduplicated.select(*changes.columns, rejection_reason.alias("refusal"))
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.isnull("refusal")).drop("refusal")


def filter_rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.isnotnull("refusal"))


def apply_changes(
    snapshot: DataFrame,
    changes: DataFrame,
    table: TableSpec,
    order: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Apply valid `changes` to the snapshot, adding the `last_change_id` that wrote each row (null if none did).

    The latest change per key is materialized first. If that result is small, the table is filtered without a shuffle.
    """
    key = list(table.key)
    latest_changes = materialize(
        latest_per_key(changes.select(*order, "op", *table.columns), key, order)
    )
    upserts = latest_changes.where(is_save()).select(
        *table.columns, F.col("change_id").alias("last_change_id")
    )
    return union_all(
        [upserts, snapshot.select(table.columns).join(latest_changes, key, "left_anti")]
    )


def compute_net_changes(
    snapshot: DataFrame, changes: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the minimal set of writes equivalent to valid `changes`, with the same schema as `diff_snapshots`."""
    key = list(table.key)
    latest_changes = latest_per_key(
        changes.select(*key, *CHANGE_ORDER, _after_image(table).alias("_after")),
        key,
        CHANGE_ORDER,
    )
    return _to_write_actions(
        _with_stored_row(latest_changes, snapshot, table, "_before"), table
    )


def diff_snapshots(before: DataFrame, after: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per changed key: the key, `action` (`insert`, `update` or `delete`) and the new values."""
    key = list(table.key)
    old = before.select(*key, _value_struct(table).alias("_before"))
    new = after.select(*key, _value_struct(table).alias("_after"))
    return _to_write_actions(old.join(new, key, "full"), table)


def classify_changes(
    snapshot: DataFrame, validated: DataFrame, table: TableSpec
) -> DataFrame:
    """Return one row per change: `change_id`, the key, its `outcome`, and the previous row, if any, as `before`.

    The outcome is the rejection reason, or else `inserted`, `unchanged`, `updated`, `unknown_id` or `deleted`.
    """
    state = F.when(F.isnull("refusal"), _wrap_state(_after_image(table)))
    events = validated.select(
        *table.key, *CHANGE_ORDER, "refusal", state.alias("_state")
    )
    timeline = _build_timeline(snapshot, events, table).rows.where(
        F.isnotnull("change_id")
    )
    before = F.col("_before.row")
    after = F.col("_state.row")
    change_type = (
        F.when(
            after.isNull(), F.when(before.isNull(), "unknown_id").otherwise("deleted")
        )
        .when(before.isNull(), "inserted")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    outcome = F.coalesce("refusal", change_type)
    return timeline.select(
        "change_id", *table.key, outcome.alias("outcome"), before.alias("before")
    )


def build_version_history(
    snapshot: DataFrame, changes: DataFrame, table: TableSpec
) -> DataFrame:
    """Build an SCD Type 2 history from valid `changes`, with each version's validity interval and `change_id`.

    A snapshot row becomes the first version, with a null `valid_from`. No-op changes do not create a version.
    """
    key = list(table.key)
    timeline = _build_timeline(snapshot, _to_events(changes, table), table)
    effective = timeline.where(~F.col("_state.row").eqNullSafe(F.col("_before.row")))
    starts_version = F.isnotnull("_state.row")
    numbered = effective.scan(
        valid_to=next_value(F.col("made_at")),
        _earlier=sum_before(starts_version.cast("int")),
    )
    versions = numbered.rows.where(starts_version).select(
        *key,
        (F.col("_earlier") + 1).cast("int").alias("version_no"),
        "_state.row.*",
        F.col("made_at").alias("valid_from"),
        "valid_to",
        "change_id",
    )
    unchanged = snapshot.join(
        effective.rows.where(F.isnull("change_id")).select(*key), key, "left_anti"
    )
    return union_all([versions, unchanged.withColumn("version_no", F.lit(1))])


def lookup_as_of(
    snapshot: DataFrame,
    changes: DataFrame,
    table: TableSpec,
    lookups: DataFrame,
    time: str,
) -> DataFrame:
    """Return each distinct lookup with a `found` flag and the row's values as of its `time` (inclusive).

    Lookups and changes are sorted into one timeline per key, which avoids joining each lookup to all of its key's changes.
    """
    extra_columns = [
        column for column in lookups.columns if column not in (*table.key, time)
    ]
    distinct_lookups = (
        lookups.dropna(subset=list(table.key))
        .distinct()
        .withColumnRenamed(time, "made_at")
    )
    events = union_all(
        [
            _to_events(changes, table),
            distinct_lookups.withColumn("_is_lookup", F.lit(True)),
        ]
    )
    timeline = _build_timeline(
        snapshot,
        events,
        table,
        order=["made_at", "_is_lookup", "change_id", *extra_columns],
    )
    results = timeline.rows.where("_is_lookup").withColumnRenamed("made_at", time)
    return results.select(
        *lookups.columns, F.isnotnull("_before.row").alias("found"), "_before.row.*"
    )


def compute_daily_transitions(
    snapshot: DataFrame, changes: DataFrame, table: TableSpec
) -> DataFrame:
    """Return each key's row `before` and `after` every `day` with valid changes, or null where the row is absent.

    Only the last change of each day is kept, so even a hot key has just one row per day in the window.
    """
    key = list(table.key)
    dated = changes.select(
        *key,
        *CHANGE_ORDER,
        F.to_date("made_at").alias("day"),
        _after_image(table).alias("after"),
    )
    end_of_day = _with_stored_row(
        latest_per_key(dated, [*key, "day"], CHANGE_ORDER), snapshot, table, "_first"
    )
    window = Window.partitionBy(*key).orderBy("day")
    before = F.when(F.row_number().over(window) == 1, F.col("_first")).otherwise(
        F.lag("after").over(window)
    )
    return end_of_day.select(*key, "day", before.alias("before"), "after")


def _value_struct(table: TableSpec) -> Column:
    return F.struct(*table.value_columns)


def _after_image(table: TableSpec) -> Column:
    return F.when(is_save(), _value_struct(table))


def _with_stored_row(
    compacted_log: DataFrame, snapshot: DataFrame, table: TableSpec, output_column: str
) -> DataFrame:
    """Join each key's snapshot row onto a log that has been compacted to a few changes per key."""
    stored = snapshot.select(*table.key, _value_struct(table).alias(output_column))
    return lookup_join(
        materialize(compacted_log), stored, table.key, "left", spread_by=()
    )


def _wrap_state(row: Column) -> Column:
    """Wrap a row in a struct to distinguish a delete (null row) from an event that sets no state (null struct)."""
    return make_struct(row=row)


def _to_events(changes: DataFrame, table: TableSpec) -> DataFrame:
    return changes.select(
        *table.key, *CHANGE_ORDER, _wrap_state(_after_image(table)).alias("_state")
    )


def _build_timeline(
    snapshot: DataFrame,
    events: DataFrame,
    table: TableSpec,
    order: Sequence[str] = CHANGE_ORDER,
) -> OrderedGroups:
    """Add each event's previous state as `_before`. A key's snapshot row is its first event, since nulls sort first."""
    key = list(table.key)
    affected_rows = snapshot.join(events.select(*key).distinct(), key, "left_semi")
    all_events = union_all(
        [
            events,
            affected_rows.select(
                *key, _wrap_state(_value_struct(table)).alias("_state")
            ),
        ]
    )
    return OrderedGroups.of(all_events, key, order).scan(
        _before=last_before(F.col("_state"))
    )


def _to_write_actions(row_images: DataFrame, table: TableSpec) -> DataFrame:
    before, after = F.col("_before"), F.col("_after")
    action = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return row_images.where(~before.eqNullSafe(after)).select(
        *table.key, action.alias("action"), "_after.*"
    )
