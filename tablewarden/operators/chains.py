"""Transitive foreign key traversal over chains and cycles of any length.

Each table may have at most one foreign key here, so a row has at most one parent and its ancestors form a chain.
Chains are traversed by pointer doubling: each iteration doubles the distance covered, so a chain of a thousand rows
takes ten iterations. Only referenced rows take part in the iterations; all others are resolved by one final join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.hashing import length_prefixed
from tablewarden.operators.frames import Frames, union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.spec import DatabaseSpec, TableSpec
from tablewarden.workspace import materialize, materialize_and_release


def add_depth_from_marked(
    frames: Frames, database: DatabaseSpec, flag_column: str
) -> dict[str, DataFrame]:
    """Add `depth`, the number of foreign key hops to the nearest row whose `flag_column` is true.

    The depth is 0 for a marked row, and null if no ancestor is marked. Keys must be unique.
    """
    linked = _with_links(frames, database)
    is_marked = F.col(flag_column)
    parents = _referenced_rows(linked, [], [flag_column]).where(
        is_marked | F.isnotnull("_parent")
    )
    start = parents.select(
        "_node",
        F.when(~is_marked, F.col("_parent")).alias("_target"),
        (~is_marked).cast("int"),
    )
    with_depth = _attach_depth(
        linked, _resolve_chain_ends(start.toDF("_node", "_target", "_hops"), []), []
    )
    return {
        name: df.withColumn("depth", F.when(is_marked, 0).otherwise(df.depth))
        for name, df in with_depth.items()
    }


def add_depth_from_missing(
    frames: Frames, database: DatabaseSpec, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Add `depth`, the number of foreign key hops to a parent that is missing from the row's `scope`.

    The depth is 1 for an orphan, and null if the chain ends in a null foreign key or a cycle. Keys must be unique.
    """
    linked = _with_links(frames, database)
    exists = F.isnotnull("_exists")
    parents = _referenced_rows(linked, scope).where(~exists | F.isnotnull("_parent"))
    start = parents.select(
        *scope,
        "_node",
        F.col("_parent").alias("_target"),
        exists.cast("int").alias("_hops"),
    )
    return _attach_depth(linked, _resolve_chain_ends(start, scope), scope)


def compute_referential_closure(
    frames: Frames, database: DatabaseSpec, label: str
) -> dict[str, DataFrame]:
    """Extend subsets of a database with all rows that they reference, directly or transitively.

    The `label` column identifies a row's initial subset, if any. The result has each row once per subset that
    contains it, with the minimum number of hops needed to reach it as `depth`. Keys must be unique.
    """
    linked = _with_links(frames, database)
    direct_parents = union_all(
        df.select(label, F.col("_parent").alias("_node")) for df in linked.values()
    )
    reached = materialize(
        direct_parents.dropna().distinct().withColumn("depth", F.lit(1))
    )
    pointers = materialize(
        _referenced_rows(linked, [])
        .select("_node", F.col("_parent").alias("_target"))
        .dropna()
    )
    stride, previous_count = 1, 0
    while (count := reached.count()) > previous_count:
        if previous_count:
            pointers = materialize_and_release(
                pointers,
                _follow_pointers(pointers, pointers, "_target", spread_by=["_node"]),
            )
            stride = stride * 2
        ancestors = _follow_pointers(
            reached, pointers, "_node", spread_by=[label]
        ).withColumn("depth", F.col("depth") + stride)
        min_depths = (
            reached.unionByName(ancestors)
            .groupBy(label, "_node")
            .agg(F.min("depth").alias("depth"))
        )
        reached, previous_count = materialize_and_release(reached, min_depths), count

    def expand_subsets(df: DataFrame) -> DataFrame:
        seed_rows = df.where(F.isnotnull(label)).withColumn("depth", F.lit(0))
        referenced_rows = lookup_join(
            reached, df.withColumnRenamed(label, "_home"), ["_node"], spread_by=[label]
        )
        added_rows = referenced_rows.where(
            ~F.col(label).eqNullSafe(F.col("_home"))
        ).drop("_home")
        return seed_rows.unionByName(added_rows).drop("_node", "_parent")

    return {name: expand_subsets(df) for name, df in linked.items()}


def _with_links(frames: Frames, database: DatabaseSpec) -> dict[str, DataFrame]:
    """Add `_node` and `_parent`, the IDs of a row and its parent in a format shared by all tables."""

    def node_id(table_name: str, columns: Sequence[str]) -> Column:
        return length_prefixed(
            [F.lit(database.names.index(table_name)), *map(F.col, columns)]
        )

    def parent_id(table: TableSpec) -> Column:
        if len(table.foreign_keys) > 1:
            raise ValueError(
                f"cannot follow chains through {table.name}, which has several foreign keys"
            )
        return next(
            (node_id(key.parent, key.columns) for key in table.foreign_keys),
            F.lit(None).cast("string"),
        )

    return {
        table.name: frames[table.name].withColumns(
            {"_node": node_id(table.name, table.key), "_parent": parent_id(table)}
        )
        for table in database
    }


def _referenced_rows(
    linked: Frames, scope: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per referenced node. `_exists` and the other non-key columns are null if its row is missing."""
    links = union_all(
        df.select(*scope, "_node", "_parent", *keep) for df in linked.values()
    )
    join_keys = [*scope, "_node"]
    referenced = materialize(
        links.select(*scope, F.col("_parent").alias("_node")).dropna().distinct()
    )
    existing = links.join(referenced, join_keys, "left_semi").withColumn(
        "_exists", F.lit(True)
    )
    return referenced.join(existing, join_keys, "left")


def _resolve_chain_ends(start: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the nodes that reach a terminal node (one with a null `_target`), with the distance in `_hops`.

    Distances are contiguous, so once an iteration resolves no new node, all remaining nodes lead into cycles.
    """
    state = materialize(start)
    previous_resolved_count = 0
    while True:
        total_count, pending_count = state.agg(F.count("*"), F.count("_target")).first()
        resolved = state.where(F.isnull("_target"))
        if pending_count == 0 or total_count - pending_count == previous_resolved_count:
            return resolved.drop("_target")
        targets = state.toDF(*scope, "_target", "_beyond", "_more_hops")
        joined = lookup_join(
            state.where(F.isnotnull("_target")),
            targets,
            [*scope, "_target"],
            spread_by=["_node"],
        )
        advanced = joined.select(
            *scope, "_node", "_beyond", F.col("_hops") + F.col("_more_hops")
        )
        state = materialize_and_release(state, resolved.union(advanced))
        previous_resolved_count = total_count - pending_count


def _attach_depth(
    linked: Frames, resolved: DataFrame, scope: Sequence[str]
) -> dict[str, DataFrame]:
    child_depths = resolved.select(
        *scope, F.col("_node").alias("_parent"), (F.col("_hops") + 1).alias("depth")
    )
    return {
        name: lookup_join(
            df, child_depths, [*scope, "_parent"], "left", spread_by=["_node"]
        ).drop("_node", "_parent")
        for name, df in linked.items()
    }


def _follow_pointers(
    df: DataFrame, pointers: DataFrame, column: str, spread_by: Sequence[str]
) -> DataFrame:
    """Replace the node in `column` with its target in `pointers`, dropping rows that have no target."""
    joined = lookup_join(
        df, pointers.toDF(column, "_beyond"), [column], spread_by=spread_by
    )
    return joined.withColumn(column, F.col("_beyond")).select(*df.columns)
