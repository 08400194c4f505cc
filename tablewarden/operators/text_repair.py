"""Repair characters corrupted to U+FFFD, using intact values from the same table.

Each value is split into `shape` (the text with every non-ASCII character masked) and `accents` (those characters in
order). A corrupted value has the same shape as its candidates, so only the accents need to be matched.

To avoid pairwise comparisons, the intact values of each shape form a compressed trie keyed by their accents, and each
corrupted value descends one level per iteration. If its characters are missing at a branching point, the same positions
are masked in the intact values of its branch. Only branches reached by a corrupted value are expanded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.encoding import REPLACEMENT_CHAR
from tablewarden.operators.frames import union_all
from tablewarden.operators.joins import lookup_join
from tablewarden.workspace import materialize


def repair_text(
    df: DataFrame, key: str, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return one row per corrupted value, with `key`, `column_name`, `damaged`, `n_candidates` and `repaired`.

    A candidate is an intact value from the same column and `within` group that has a non-ASCII character wherever the
    corrupted value has U+FFFD and matches it elsewhere. `repaired` is null unless there is exactly one candidate.
    """
    group_cols = [*within, "column_name", "shape"]
    value = F.col("value")
    cells = (
        df.unpivot([key, *within], list(columns), "column_name", "value")
        .where(F.octet_length(value) > F.length(value))
        .withColumn("shape", F.regexp_replace(value, r"\P{ASCII}", REPLACEMENT_CHAR))
        .withColumn("accents", F.regexp_replace(value, r"\p{ASCII}", ""))
    )
    corrupted = materialize(cells.where(value.contains(REPLACEMENT_CHAR)))
    shapes = corrupted.select(group_cols).distinct()
    intact = lookup_join(
        cells.where(~value.contains(REPLACEMENT_CHAR)),
        shapes,
        group_cols,
        "left_semi",
        spread_by=[key],
    )

    distinct_corrupted = corrupted.select(*group_cols, "accents").distinct()
    candidates = union_all(
        _walk_trie(
            materialize(intact.drop(key).distinct()), distinct_corrupted, group_cols
        )
    )
    n_candidates = F.coalesce("n_candidates", F.lit(0))
    return lookup_join(
        corrupted, candidates, [*group_cols, "accents"], "left", spread_by=[key]
    ).select(
        key,
        "column_name",
        value.alias("damaged"),
        n_candidates.alias("n_candidates"),
        F.when(n_candidates == 1, F.col("candidate")).alias("repaired"),
    )


def _walk_trie(
    intact: DataFrame, corrupted: DataFrame, group_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield, per level, the corrupted `accents` matching all values of their node, with `n_candidates` and `candidate`.

    A node is identified by `path`, the accents up to and including its branching character. `stem` is the longest
    common prefix of the node's accents.
    """
    join_keys = [*group_cols, "path"]
    stem = F.col("stem")
    n_lost = F.col("n_lost")
    intact, corrupted = (df.withColumn("path", F.lit("")) for df in (intact, corrupted))
    suffix = F.substr("accents", F.length(stem) + 1)
    trimmed_suffix = F.ltrim(suffix, F.lit(REPLACEMENT_CHAR))
    step_cols = {
        "n_lost": F.length(suffix) - F.length(trimmed_suffix),
        "goes_on": trimmed_suffix != "",
    }
    masked = F.concat(
        stem, F.repeat(F.lit(REPLACEMENT_CHAR), n_lost), F.substr(suffix, n_lost + 1)
    )
    child_path = F.left(masked, F.length(stem) + n_lost + 1).alias("path")
    while True:
        nodes = intact.groupBy(join_keys).agg(
            _common_prefix(F.min("accents"), F.max("accents")).alias("stem"),
            F.count("*").alias("n_candidates"),
            F.min("value").alias("candidate"),
        )
        joined = lookup_join(corrupted, nodes, join_keys, spread_by=["accents"])
        matched = materialize(
            joined.where(_matches_prefix(F.col("accents"), stem)).withColumns(step_cols)
        )
        yield matched.where("NOT goes_on").select(
            *group_cols, "accents", "n_candidates", "candidate"
        )
        if (pending := matched.where("goes_on")).isEmpty():
            return
        descendants = lookup_join(
            intact,
            pending.select(*join_keys, stem, n_lost).distinct(),
            join_keys,
            spread_by=["value"],
        )
        intact = materialize(
            descendants.select(
                *group_cols, "value", masked.alias("accents"), child_path
            )
        )
        corrupted = pending.select(*group_cols, "accents", child_path)


def _common_prefix(left: Column, right: Column) -> Column:
    """Return the longest common prefix of two strings of equal length."""
    mismatch_pos = F.array_position(
        _compare_chars(left, right, lambda x, y: x != y), True
    )
    return F.when(left == right, left).otherwise(
        F.left(left, (mismatch_pos - 1).cast("int"))
    )


def _matches_prefix(corrupted: Column, prefix: Column) -> Column:
    matches = _compare_chars(
        F.left(corrupted, F.length(prefix)),
        prefix,
        lambda x, y: x.isin(REPLACEMENT_CHAR, y),
    )
    return ~F.array_contains(matches, False)


def _compare_chars(
    left: Column, right: Column, compare: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(F.split(left, ""), F.split(right, ""), compare)
