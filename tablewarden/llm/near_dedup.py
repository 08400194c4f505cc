"""Near-duplicate detection using bottom-k MinHash sketches, verified by exact Jaccard similarity.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Build an inverted index of the sketch hashes and apply prefix filtering: a similar pair shares so many hashes that
   it must share one of its rarer ones, so each text is indexed only under those. Posting lists with the same smallest
   id form a *candidate group*.
3. Split each group into blocks and pair every block with the first. One task filters and verifies each block pair
   (*tile*), emitting at most one edge per text. This resolves small groups and near-identical clusters of any size.
4. In large groups that still have multiple connected components, prune texts that share too few shingles with other
   components. Compare the remaining blocks in further tiles, skipping pairs of blocks from the same component.

Posting lists and candidates are never truncated, and document pairs are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bloom import BloomFilter, sparse_join
from tablewarden.llm.bottom_k import SimilarityConfig, SketchBlock, build_shingle_sets
from tablewarden.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    repartition_if_small,
    drop_rows_by_key,
)
from tablewarden.llm.tasks import Batches, to_list_array, map_batches, slice_batches
from tablewarden.operators.components import connected_components
from tablewarden.operators.joins import lookup_join
from tablewarden.workspace import materialize

# A text uses one block slot per this many shingles, which bounds memory usage per tile.
_SHINGLES_PER_SLOT = 2048
_SLICE_BYTES = 4 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Flag near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per input row.

    `component_id` is the smallest id in the row's connected component. Texts without words, including null and empty
    ones, never match. Rows that share an id are treated as one document, which can match through any of its texts.
    Rows with a null id are excluded from matching and kept with a null component. Long texts are not truncated, other
    columns are ignored, and empty input produces an empty result.

    `block_size` is the number of slots per block. It controls the work per task and does not affect the result.
    """
    return _classify_documents(docs, similarity, block_size).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 256,
) -> DataFrame:
    """Keep one document per component, as chosen by `find_near_duplicates`, preserving all columns."""
    duplicates = _classify_documents(docs, similarity, block_size).where("NOT kept")
    return drop_rows_by_key(docs, materialize(duplicates.select(*ROW_KEY)))


def _classify_documents(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    sketches = materialize(
        _with_sketches(
            repartition_if_small(texts), similarity.width, similarity.sketch_size
        )
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representative = F.min(F.struct(*ROW_KEY, "n_shingles", "values")).alias("first")
    deduplicated = (
        sketches.where(is_eligible)
        .groupBy("fingerprint")
        .agg(representative, F.count("*").alias("n_rows"))
    )
    deduplicated = materialize(deduplicated.select("fingerprint", "n_rows", "first.*"))

    roots = deduplicated.where("n_rows > 1").select(
        "fingerprint", F.col("doc").alias("root")
    )
    rows = sketches.drop("values")
    exact_edges = lookup_join(
        rows.where(is_eligible), roots, ["fingerprint"], spread_by=ROW_KEY
    ).select("doc", "root")
    components = _SimilaritySearch(
        texts.drop("doc_id"), similarity, block_size
    ).components(deduplicated, exact_edges)

    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    result_cols = {
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("doc_id")),
    }
    return (
        _with_component(rows, components)
        .withColumns(result_cols)
        .select(*ROW_KEY, "doc_id", "n_shingles", *result_cols)
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Steps 2 to 4 of the algorithm. The `hub` column identifies a candidate group, whose texts are its members."""

    texts: DataFrame
    similarity: SimilarityConfig
    block_seats: int

    def components(self, sketches: DataFrame, known_edges: DataFrame) -> DataFrame:
        members = materialize(self._members(sketches))
        # Put the most representative member in the first block to find clusters connected only through their original.
        centre = F.max_by("doc", F.struct("typicality", "doc")).alias("centre")
        hubs = members.groupBy("hub").agg(
            F.count("*").alias("n_members"), self._n_blocks().alias("n_blocks"), centre
        )
        hubs = materialize(hubs.where("n_members > 1").drop("n_members"))
        members = lookup_join(members, hubs, ["hub"], spread_by=ROW_KEY).withColumn(
            "component", F.col("doc")
        )

        block = F.when(F.col("doc") == F.col("centre"), 0).otherwise(
            F.pmod("stamp", "n_blocks")
        )
        paired_blocks = F.when(
            block == 0,
            F.sequence(F.lit(1), F.greatest(F.col("n_blocks") - 1, F.lit(1))),
        )
        assignments = members.withColumn(
            "other", F.explode(F.coalesce(paired_blocks, F.array(block)))
        )
        components = connected_components(
            known_edges.union(self._links(assignments, F.xxhash64("hub", "other")))
        )

        if hubs.where("n_blocks > 2").isEmpty():
            return components
        unresolved = _filter_multi_component_hubs(
            _with_component(members.where("n_blocks > 2"), components)
        )
        if not unresolved.isEmpty():
            unresolved = _filter_multi_component_hubs(self._able_to_link(unresolved))
        if unresolved.isEmpty():
            return components
        new_edges = materialize(self._links_across_components(unresolved))
        return (
            components
            if new_edges.isEmpty()
            else connected_components(components.union(new_edges))
        )

    def _members(self, sketches: DataFrame) -> DataFrame:
        """Assign texts to candidate groups by prefix filtering their posting lists, shortest first.

        The longest lists are skipped because a similar text must also appear in at least one of the others.
        """
        postings = sketches.select(
            *ROW_KEY, "n_shingles", F.explode("values").alias("value")
        )
        list_stats = postings.groupBy("value").agg(
            F.count("*").alias("length"), F.min("doc").alias("hub")
        )
        shared = sparse_join(
            postings,
            materialize(list_stats.where("length > 1")),
            ["value"],
            spread_by=ROW_KEY,
        )
        per_text = shared.groupBy(*ROW_KEY, "n_shingles").agg(
            F.sort_array(F.collect_list(F.struct("length", "value", "hub")))[
                "hub"
            ].alias("hubs"),
            F.sum("length").alias("typicality"),
        )
        threshold = self.similarity.share
        small_set_overlap = F.floor(
            F.col("n_shingles") * threshold.numerator / threshold.denominator
        ).cast("int")
        prefix_length = (
            F.size("hubs")
            - F.least(small_set_overlap, F.lit(self.similarity.min_overlap))
            + 1
        )
        hubs = F.array_distinct(F.slice("hubs", 1, F.greatest(prefix_length, F.lit(0))))
        return per_text.select(
            *ROW_KEY, "n_shingles", "typicality", F.explode(hubs).alias("hub")
        )

    def _n_blocks(self) -> Column:
        return F.ceil(
            F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)) / self.block_seats
        )

    def _with_texts(self, df: DataFrame, spread_by: list[str]) -> DataFrame:
        """Join texts onto the materialized `df`, using a Bloom filter to avoid shuffling unrelated documents."""
        _, candidate_texts = BloomFilter.of(df, F.col("stamp")).split(
            self.texts, F.col("stamp")
        )
        return lookup_join(df, candidate_texts, ROW_KEY, spread_by=spread_by)

    def _links(self, assignments: DataFrame, tile_id: Column) -> DataFrame:
        """Compare the texts within each tile and return edges between components that should be merged."""
        similarity = self.similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            labels = tile["component"].to_numpy()
            roots = SketchBlock(
                build_shingle_sets(tile["text"].combine_chunks(), similarity.width),
                similarity,
            ).merge(labels)
            return pa.table(
                {"node": labels[labels != roots], "root": roots[labels != roots]}
            )

        assignments = materialize(
            assignments.select(*ROW_KEY, "component", tile_id.alias("tile"))
        )
        tiles = self._with_texts(assignments, ["tile"]).drop(*ROW_KEY).groupBy("tile")
        return tiles.applyInArrow(find_edges, "node bigint, root bigint")

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Keep members that share enough shingles with other components to possibly match one of their texts."""
        texts = self._with_texts(
            materialize(members.select(*ROW_KEY, "component").distinct()), []
        )
        shingle_sets = materialize(_with_sketches(texts, self.similarity.width, None))
        shingles = shingle_sets.select(
            *ROW_KEY, "component", F.explode("values").alias("value")
        )
        shared_hashes = (
            shingles.groupBy("value")
            .agg(_has_multiple_components().alias("mixed"))
            .where("mixed")
            .select("value")
        )
        shared_shingles = sparse_join(
            shingles,
            materialize(shared_hashes),
            ["value"],
            "left_semi",
            spread_by=ROW_KEY,
        )
        with_counts = members.join(
            shared_shingles.groupBy(*ROW_KEY).count(), list(ROW_KEY)
        )
        # Upper bound on similarity: assume the match is as small as the group allows and has all the shared shingles.
        min_union_size = F.col("n_shingles") + F.greatest(
            F.col("smallest") - F.col("count"), F.lit(0)
        )
        return with_counts.where(
            self.similarity.reached(F.col("count"), min_union_size)
        )

    def _links_across_components(self, members: DataFrame) -> DataFrame:
        """Find edges between the components of each candidate group.

        Each large component gets its own `side`, whose blocks are never paired with each other. Small components share
        the null `side`.
        """
        sizes = members.groupBy("hub", "component").agg(
            self._n_blocks().alias("n_blocks")
        )
        large = sizes.where("n_blocks > 1").select(
            "hub", "component", F.col("component").alias("side")
        )
        with_side = materialize(
            lookup_join(
                members,
                materialize(large),
                ["hub", "component"],
                "left",
                spread_by=ROW_KEY,
            )
        )
        sides = with_side.groupBy("hub", "side").agg(self._n_blocks().alias("n_blocks"))
        sides = sides.groupBy("hub").agg(
            F.collect_list(F.struct("side", "n_blocks")).alias("sides")
        )
        current_side = F.filter("sides", lambda x: x.side.eqNullSafe(F.col("side")))[0]
        assignments = (
            lookup_join(with_side, materialize(sides), ["hub"], spread_by=ROW_KEY)
            .withColumn(
                "block", F.xxhash64("side", F.pmod("stamp", current_side.n_blocks))
            )
            .withColumn("other", F.explode("sides"))
            .where("side IS NULL OR NOT side <=> other.side")
            .withColumn(
                "number", F.explode(F.sequence(F.lit(0), F.col("other.n_blocks") - 1))
            )
        )
        block_pair = F.sort_array(F.array("block", F.xxhash64("other.side", "number")))
        return self._links(assignments, F.xxhash64("hub", block_pair))


def _with_sketches(texts: DataFrame, width: int, retained: int | None) -> DataFrame:
    """Replace `text` with `n_shingles`, a 128-bit set `fingerprint` and the `retained` smallest hashes as `values`."""
    passthrough_fields = ", ".join(
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    )
    schema = f"{passthrough_fields}, n_shingles bigint, fingerprint binary, values array<bigint>"
    return map_batches(texts, partial(_compute_sketches, width, retained), schema)


def _compute_sketches(width: int, retained: int | None, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.column_names if name != "text"},
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "fingerprint": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "values": to_list_array(
                    [hashes[:retained] for hashes in shingle_sets], np.int64
                ),
            }
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("doc", "root"), "doc", "left")
    return joined.withColumn("component", F.coalesce("root", "doc")).drop("root")


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _filter_multi_component_hubs(members: DataFrame) -> DataFrame:
    """Keep members of candidate groups with multiple components, adding the group's minimum set size as `smallest`."""
    members = materialize(members.select("hub", *ROW_KEY, "n_shingles", "component"))
    hubs = members.groupBy("hub").agg(
        _has_multiple_components().alias("mixed"), F.min("n_shingles").alias("smallest")
    )
    return materialize(
        lookup_join(
            members, hubs.where("mixed").drop("mixed"), ["hub"], spread_by=ROW_KEY
        )
    )
