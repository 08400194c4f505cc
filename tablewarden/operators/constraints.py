"""Queries that validate declared constraints.

`scope` lists the columns, such as a load ID, that split the rows into batches which are validated independently.
With an empty scope the tables are validated as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conform import is_out_of_range, too_wide
from tablewarden.functions.logic import (
    any_null,
    any_of,
    first_matching_label,
    sum_or_zero,
)
from tablewarden.operators.frames import Frames, explode_records, make_struct, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.spec import INTEGER_TYPES, Check, DatabaseSpec, ForeignKey, TableSpec
from tablewarden.workspace import materialize


def violates_check(check: Check) -> Column:
    """Return whether a row violates the check constraint. The result is never null."""
    return F.expr(check.condition).eqNullSafe(False)


def first_violated_rule(table: TableSpec) -> Column:
    """Return the first violated row-level rule as a `(rule, column)` struct, or null if there is none.

    `rule` is `not_null`, or the name of the checked column for a failed check.
    """
    null_cases = [
        (make_struct(rule="not_null", column=name), F.isnull(name))
        for name in table.required_columns
    ]
    check_cases = [
        (make_struct(rule=check.column, column=check.column), violates_check(check))
        for check in table.checks
    ]
    return first_matching_label([*null_cases, *check_cases]).cast(
        "struct<rule: string, column: string>"
    )


def storage_rejection_reason(table: TableSpec, columns: Sequence[str]) -> Column:
    """Return the reason the table would reject a row's `columns`, or null if they can be stored.

    The reason is the first match among `null_value`, `too_wide`, `out_of_range` and `bad_<checked column>`.
    """
    fields = [table.field(name) for name in columns]
    integer_fields = [field for field in fields if field.type in INTEGER_TYPES]
    return first_matching_label(
        [
            ("null_value", any_null(field.name for field in fields if field.required)),
            (
                "too_wide",
                any_of(
                    too_wide(F.col(field.name), field.width)
                    for field in fields
                    if field.width
                ),
            ),
            (
                "out_of_range",
                any_of(
                    is_out_of_range(F.col(field.name), field.type)
                    for field in integer_fields
                ),
            ),
            *(
                (f"bad_{check.column}", violates_check(check))
                for check in table.checks
                if check.column in columns
            ),
        ]
    )


def find_null_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per null value in `columns`, with the `keep` columns and `column_name`."""
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in columns))
    )
    return df.where(any_null(columns)).select(
        *keep, F.explode(null_columns).alias("column_name")
    )


def find_key_violations(
    df: DataFrame, key: Sequence[str], scope: Sequence[str] = (), *aggregates: Column
) -> DataFrame:
    """Return one row per key value that contains a null (`problem` is `null_key`) or is not unique (`duplicate`)."""
    key_counts = df.groupBy(*scope, *key).agg(F.count("*").alias("n_rows"), *aggregates)
    problem = first_matching_label(
        [("null_key", any_null(key)), ("duplicate", F.col("n_rows") > 1)]
    )
    return key_counts.withColumn("problem", problem).where(F.isnotnull("problem"))


def mark_duplicates(
    df: DataFrame,
    key: Sequence[str],
    scope: Sequence[str],
    position_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the position of the key's first occurrence, or null for that first row itself."""
    join_keys = [*scope, *key]
    duplicate_keys = materialize(
        find_key_violations(
            df, key, scope, F.min(position_column).alias(output_column)
        ).select(*join_keys, output_column)
    )
    marked = lookup_join(
        df, duplicate_keys, join_keys, "left", spread_by=[position_column]
    )
    return marked.select(
        *df.columns, F.nullif(output_column, position_column).alias(output_column)
    )


def get_parent_keys(
    foreign_key: ForeignKey,
    frames: Frames,
    database: DatabaseSpec,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the parent table's keys, renamed to match the foreign key columns."""
    parent = database[foreign_key.parent]
    return (
        frames[parent.name]
        .select(*scope, *parent.key)
        .toDF(*scope, *foreign_key.columns)
    )


def find_orphans(
    df: DataFrame,
    foreign_key: ForeignKey,
    frames: Frames,
    database: DatabaseSpec,
    scope: Sequence[str] = (),
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Return the rows whose foreign key is not null and has no match in the parent table in `frames`."""
    parent_keys = get_parent_keys(foreign_key, frames, database, scope).distinct()
    child_rows = df.where(~any_null(foreign_key.columns))
    return lookup_join(
        child_rows, parent_keys, parent_keys.columns, "left_anti", spread_by=spread_by
    )


def count_references_to(
    table: TableSpec, frames: Frames, database: DatabaseSpec
) -> DataFrame:
    """Count the rows that reference the table, as `n_rows` per key and `child_table`."""
    references = [
        frames[child.name]
        .select(*foreign_key.columns, F.lit(child.name))
        .toDF(*table.key, "child_table")
        for child, foreign_key in database.referrers(table.name)
    ]
    if not references:
        references = [
            frames[table.name]
            .select(*table.key, F.lit("").alias("child_table"))
            .where(F.lit(False))
        ]
    child_rows = union_all(references).where(~any_null(table.key))
    return child_rows.groupBy(*table.key, "child_table").agg(
        F.count("*").alias("n_rows")
    )


def row_rules(database: DatabaseSpec) -> list[str]:
    return [
        name
        for table in database
        for name in (table.not_null_rule, *(check.name for check in table.checks))
    ]


def primary_key_rules(database: DatabaseSpec) -> list[str]:
    return [table.key_rule for table in database]


def foreign_key_rules(database: DatabaseSpec) -> list[str]:
    return [
        foreign_key.name for table in database for foreign_key in table.foreign_keys
    ]


def all_rules(database: DatabaseSpec) -> list[str]:
    return [
        *row_rules(database),
        *primary_key_rules(database),
        *foreign_key_rules(database),
    ]


def violates_any(rules: Sequence[str]) -> Column:
    """Return whether a row of `count_violations` reports a violation of any of `rules`."""
    return any_of(F.col(rule) > 0 for rule in rules)


def count_violations(
    frames: Frames, database: DatabaseSpec, scope: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that violate each rule, returning one row per batch and one column per rule.

    Foreign keys are checked within the batch, so tables may have circular references. Each table is scanned once,
    and key occurrences are partially aggregated within each task; there is no join for a hot key to skew.
    """
    rules = all_rules(database)
    facts = union_all(
        frames[table.name].select(*scope, _explode_row_facts(table, database))
        for table in database
    )
    n_roles = 1 + max(len(database.referrers(name)) for name in database.names)
    fact_counts = (
        facts.where(F.isnotnull("_rule"))
        .groupBy(facts.drop("_use").columns)
        .agg(
            *(
                F.count_if(F.col("_use") == role).alias(f"_n_{role}")
                for role in range(n_roles)
            )
        )
    )

    row_count = F.col("_n_0")
    violations = {
        rule: F.when(F.col("_rule") == rules.index(rule), row_count)
        for rule in row_rules(database)
    }
    for table in database:
        is_key = F.col("_rule") == rules.index(table.key_rule)
        has_null = any_null(_fact_key_columns(table))
        violations[table.key_rule] = F.when(
            is_key & (has_null | (row_count > 1)), row_count
        )
        for role, (_, foreign_key) in enumerate(
            database.referrers(table.name), start=1
        ):
            violations[foreign_key.name] = F.when(
                is_key & ~has_null & (row_count == 0), F.col(f"_n_{role}")
            )
    return fact_counts.groupBy(*scope).agg(
        *(sum_or_zero(violations[rule]).alias(rule) for rule in rules)
    )


def unpivot_violations(
    counts: DataFrame, rules: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the result of `count_violations` to one row per batch and rule. Extra columns are kept at the end."""
    extra_columns = [
        column
        for column in counts.columns
        if column not in rules and column not in scope
    ]
    per_rule = explode_records(
        make_struct(rule_name=rule, violations=F.col(rule)) for rule in rules
    )
    return counts.select(*scope, per_rule, *extra_columns)


def _fact_key_columns(table: TableSpec) -> list[str]:
    """Return the names of the fact columns that hold the table's key value."""
    return [f"_{table.name}_key_{index}" for index in range(len(table.key))]


def _explode_row_facts(table: TableSpec, database: DatabaseSpec) -> Column:
    """Return a generator for `select` that emits one fact per violated row-level rule and per key value in the row.

    `_rule` is the index of that row-level rule, or of the primary key rule that the value belongs to. `_use` is the
    fact's role: 0 for the row itself, otherwise the 1-based index of the foreign key among those that reference that
    primary key. Rules that pass emit a row of nulls.
    """
    rules = all_rules(database)
    null_keys = {
        column: None for spec in database for column in _fact_key_columns(spec)
    }

    def violation_fact(rule: str, condition: Column) -> Column:
        return F.when(
            condition, make_struct(_rule=rules.index(rule), _use=0, **null_keys)
        )

    def key_fact(key_table: TableSpec, role: int, columns: Sequence[str]) -> Column:
        key_values = dict(zip(_fact_key_columns(key_table), map(F.col, columns)))
        return make_struct(
            _rule=rules.index(key_table.key_rule), _use=role, **(null_keys | key_values)
        )

    facts = [
        key_fact(table, 0, table.key),
        violation_fact(table.not_null_rule, any_null(table.required_columns)),
    ]
    facts += [
        violation_fact(check.name, violates_check(check)) for check in table.checks
    ]
    for key in table.foreign_keys:
        facts.append(
            key_fact(
                database[key.parent],
                1 + database.referrers(key.parent).index((table, key)),
                key.columns,
            )
        )
    return explode_records(facts)
