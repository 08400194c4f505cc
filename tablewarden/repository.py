"""CRUD repository over a single store table, with access by primary key."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import constraints, keyed
from tablewarden.operators.gate import STACKED_BY, current_rows
from tablewarden.sources.store import Store
from tablewarden.spec import DatabaseSpec, TableSpec


class RuleViolationError(ValueError):
    """Raised when a write is rejected. `violations` maps each constraint or rejection reason to its row count."""

    def __init__(self, violations: dict[str, int]) -> None:
        super().__init__(
            ", ".join(f"{rule}: {count}" for rule, count in violations.items())
        )
        self.violations = violations


@dataclass(frozen=True)
class Repository:
    """Repository for table `entity.name` in the store at `folder`, projected to the entity's schema.

    Every call reads the latest store version. A write publishes a new version only if the result satisfies all
    constraints in `database`; otherwise it raises and nothing is published. Each write rewrites the whole table sorted
    by key, so batch changes into a single call.

    A store with stacked deliveries, as produced by a load, is read-only and returns each key's row from the latest
    delivery.
    """

    spark: SparkSession
    folder: str
    database: DatabaseSpec
    entity: TableSpec

    def find_all(self) -> DataFrame:
        return keyed.project_to_entity(
            current_rows(self._open(), self.entity), self.entity
        )

    def count(self) -> int:
        return self.find_all().count()

    def find_by_id(self, *key: Any) -> DataFrame:
        return keyed.find_by_id(self.find_all(), self.entity, *key)

    def exists_by_id(self, *key: Any) -> bool:
        return not self.find_by_id(*key).isEmpty()

    def find_all_by_id(self, ids_df: DataFrame) -> DataFrame:
        return keyed.find_all_by_id(self.find_all(), self.entity, ids_df)

    def save_all(self, entities_df: DataFrame) -> Store:
        """Upsert entities, one per key. Columns outside the entity's schema keep their values."""
        store, table = self._open_to_change(), self._table
        upserts_df = keyed.project_to_entity(entities_df, self.entity)
        rejections_df = upserts_df.select(
            constraints.storage_rejection_reason(table, self.entity.columns).alias(
                "reason"
            )
        ).dropna()
        if rejection_counts := dict(rejections_df.groupBy("reason").count().collect()):
            raise RuleViolationError(rejection_counts)
        padded_df = keyed.pad_to_widths(upserts_df, table, upserts_df.columns)
        return self._publish(
            store, keyed.upsert(store.read(table.name), padded_df, table.key)
        )

    def delete_by_id(self, *key: Any) -> Store:
        """Delete one row. Raises `UnknownKeyError` if it is missing or `ReferencedKeyError` if it is referenced."""
        store = self._open_to_change()
        remaining_df = keyed.delete_by_id(
            self._table, self._frames(store), self.database, *key
        )
        return store.publish(
            {self.entity.name: keyed.cluster_by_key(remaining_df, self._table)}
        )

    def delete_all(self, ids_df: DataFrame | None = None) -> Store:
        """Delete the rows whose keys are in `ids_df`, or all rows if it is omitted. Unknown keys are ignored."""
        store = self._open_to_change()
        df = store.read(self.entity.name)
        key_columns = list(self.entity.key)
        remaining_df = (
            df.where(F.lit(False))
            if ids_df is None
            else df.join(
                ids_df.select(key_columns).distinct(), key_columns, "left_anti"
            )
        )
        return self._publish(store, remaining_df)

    @property
    def _table(self) -> TableSpec:
        return self.database[self.entity.name]

    def _open(self) -> Store:
        return Store.open(self.spark, self.folder)

    def _open_to_change(self) -> Store:
        if STACKED_BY in (store := self._open()).notes:
            raise ValueError(
                f"{self.folder} holds its deliveries side by side; promote them to served tables first"
            )
        return store

    def _frames(self, store: Store) -> dict[str, DataFrame]:
        return {name: store.read(name) for name in self.database.names}

    def _publish(self, store: Store, df: DataFrame) -> Store:
        """Stage `df`, validate only the constraints involving this table, and commit. Keeps undeclared columns."""
        table = self._table
        undeclared_columns = [
            column
            for column in store.schema(table.name).names
            if column not in table.columns
        ]
        staged = store.stage(
            {
                table.name: keyed.cluster_by_key(
                    keyed.project_to_entity(df, table, keep=undeclared_columns), table
                )
            }
        )
        counts = constraints.count_violations(
            self._frames(staged.content), self.database.around(table.name)
        ).first()
        if violations := {
            rule: count for rule, count in counts.asDict().items() if count
        }:
            raise RuleViolationError(violations)
        return staged.commit()
