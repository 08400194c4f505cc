"""Table schemas and constraint definitions.

Spark does not enforce constraints on files, so they are declared here as plain values, and
`tablewarden.operators.constraints` turns them into queries.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True)
class Field:
    """A column definition. `type` is a Spark SQL type name; `width` makes text fixed-width, like `character(n)`."""

    name: str
    type: str
    required: bool = False
    width: int | None = None
    comment: str | None = None


@dataclass(frozen=True)
class Check:
    """A row-level CHECK constraint. As in SQL, only false is a violation: a null result passes.

    `column` is the column that violations are reported against.
    """

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """`columns` must match the primary key of a row in table `parent`, unless one of them is null."""

    name: str
    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """The schema and constraints of a table or an entity (a keyed subset of columns exposed to an application)."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"table {self.name} needs a primary key")
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(f"table {self.name} declares a column twice")
        referenced = {*self.key, *(check.column for check in self.checks)}
        referenced.update(
            column
            for foreign_key in self.foreign_keys
            for column in foreign_key.columns
        )
        if undeclared := referenced.difference(self.columns):
            raise ValueError(
                f"the rules of table {self.name} use undeclared columns: {sorted(undeclared)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def value_columns(self) -> list[str]:
        """The columns that are not part of the primary key."""
        return [column for column in self.columns if column not in self.key]

    @property
    def key_rule(self) -> str:
        """The rule name reported for primary key violations."""
        return f"{self.name}_pkey"

    @property
    def not_null_rule(self) -> str:
        """The rule name reported for a null in any required column."""
        return f"{self.name}_not_null"

    @property
    def type_rule(self) -> str:
        """The rule name reported for a type, range or width violation in any column."""
        return f"{self.name}_types"

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, as accepted by Spark readers."""
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from parsed JSON whose keys match this class's attributes."""
        return cls(
            name=config["name"],
            fields=tuple(Field(**field) for field in config["fields"]),
            key=tuple(config["key"]),
            checks=tuple(Check(**check) for check in config.get("checks", ())),
            foreign_keys=tuple(
                ForeignKey(fk["name"], tuple(fk["columns"]), fk["parent"])
                for fk in config.get("foreign_keys", ())
            ),
        )


@dataclass(frozen=True)
class DatabaseSpec:
    """Tables that are validated and published together. Their foreign keys may form cycles."""

    tables: tuple[TableSpec, ...]

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names):
            raise ValueError("a table is declared twice")
        for table in self:
            for foreign_key in table.foreign_keys:
                if foreign_key.parent not in self.names:
                    raise ValueError(
                        f"{foreign_key.name} refers to the undeclared table {foreign_key.parent}"
                    )
                if len(foreign_key.columns) != len(self[foreign_key.parent].key):
                    raise ValueError(
                        f"{foreign_key.name} does not match the key of {foreign_key.parent}"
                    )

    def __iter__(self) -> Iterator[TableSpec]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> TableSpec:
        return {table.name: table for table in self}[name]

    @property
    def names(self) -> list[str]:
        return [table.name for table in self]

    def referrers(self, parent: str) -> list[tuple[TableSpec, ForeignKey]]:
        """Return a (child table, foreign key) pair for every foreign key that references `parent`."""
        return [
            (table, fk)
            for table in self
            for fk in table.foreign_keys
            if fk.parent == parent
        ]

    def around(self, name: str) -> DatabaseSpec:
        """Return the subset of this spec that a change to table `name` can violate.

        This covers the table's own constraints and the keys that link it to its parent and child tables.
        """
        target = self[name]

        def keep_key_constraints(table: TableSpec) -> TableSpec:
            nullable_fields = tuple(
                replace(field, required=False) for field in table.fields
            )
            referencing_fks = tuple(
                fk for fk in table.foreign_keys if fk.parent == name
            )
            return replace(
                table, fields=nullable_fields, checks=(), foreign_keys=referencing_fks
            )

        others = [keep_key_constraints(table) for table in self if table is not target]
        parents = {fk.parent for fk in target.foreign_keys}
        return DatabaseSpec(
            (
                target,
                *(
                    table
                    for table in others
                    if table.foreign_keys or table.name in parents
                ),
            )
        )

    def with_type_rules(self, condition: str) -> DatabaseSpec:
        """Add each table's `type_rule` as a check. The SQL `condition` says whether a row's values fit their types."""
        checks = {
            table.name: (Check(table.type_rule, table.key[0], condition), *table.checks)
            for table in self
        }
        return DatabaseSpec(
            tuple(replace(table, checks=checks[table.name]) for table in self)
        )

    @classmethod
    def from_json(cls, text: str) -> DatabaseSpec:
        """Parse a JSON object whose `tables` key lists table specs in the `TableSpec.from_dict` format."""
        return cls(
            tuple(TableSpec.from_dict(table) for table in json.loads(text)["tables"])
        )

    @classmethod
    def from_file(cls, path: str | Path) -> DatabaseSpec:
        return cls.from_json(Path(path).read_text(encoding="utf-8"))
