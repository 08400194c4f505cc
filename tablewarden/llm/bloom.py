"""Blocked Bloom filters, built and probed using only DataFrame functions.

A hash selects one 64-bit word and one bit in each of its four 16-bit lanes, so a probe is a single array access. The
words are broadcast. A filter that would exceed the size limit is folded to fit. This raises the false positive rate,
which costs time but never changes a result, since every caller verifies the candidate rows with an exact check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.frames import make_struct
from tablewarden.operators.joins import lookup_join
from tablewarden.operators.sizing import within_broadcast_threshold
from tablewarden.workspace import materialize

# Config key and default for a filter's maximum broadcast size. 128 MiB holds 130 million keys at 4% false positives.
MAX_BYTES_CONF_KEY = "spark.tablewarden.bloom.maxBytes"
DEFAULT_MAX_BYTES = 128 << 20

_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 64
_MASK_BITS = 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of `n_words` words, stored as one `words` array per `page`. All-zero pages are omitted."""

    pages: DataFrame
    n_words: int

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter from the 64-bit `hash_col`. `rows` is counted first, so it should be materialized."""
        n_words = _required_word_count(rows.count())
        hashes = rows.select(hash_col.alias("hash"))
        return cls._folded(
            hashes.select(
                _word_index("hash", n_words).alias("word"),
                _bit_mask("hash").alias("bits"),
            ),
            n_words,
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter from the values of `hash_col` that occur more than once.

        Each word tracks the bits set at least once and those set at least twice; only the latter are kept. Each task
        shuffles a cell (a word index and a mask) only once, so a skewed hash shared by a third of the rows costs no
        more than any other.
        """
        n_words = _required_word_count(rows.count())
        cell_counts = rows.groupBy(
            hash_col.bitwiseAND((n_words << _MASK_BITS) - 1).alias("cell")
        ).count()
        masks = F.collect_list(
            make_struct(mask=_bit_mask("cell"), repeated=F.col("count") > 1)
        )

        def merge_cell(acc: Column, cell: Column) -> Column:
            repeated_mask = F.when(cell.repeated, cell.mask).otherwise(
                acc.once.bitwiseAND(cell.mask)
            )
            return make_struct(
                once=acc.once.bitwiseOR(cell.mask),
                twice=acc.twice.bitwiseOR(repeated_mask),
            )

        repeated_bits = F.aggregate(
            masks,
            make_struct(once=_long_literal(0), twice=_long_literal(0)),
            merge_cell,
            lambda acc: acc.twice,
        )
        words = cell_counts.groupBy(_word_index("cell", n_words).alias("word")).agg(
            repeated_bits.alias("bits")
        )
        lanes = [
            F.shiftrightunsigned("bits", shift).bitwiseAND(0xFFFF)
            for shift in range(0, 64, 16)
        ]
        matchable_words = materialize(words.where(F.least(*lanes) > 0))
        return cls._folded(
            matchable_words,
            min(
                n_words, _required_word_count(_KEYS_PER_WORD * matchable_words.count())
            ),
        )

    @classmethod
    def _folded(cls, words: DataFrame, requested_words: int) -> BloomFilter:
        max_words = (
            int(words.sparkSession.conf.get(MAX_BYTES_CONF_KEY, str(DEFAULT_MAX_BYTES)))
            // 8
        )
        n_words = min(requested_words, 1 << max(0, max_words.bit_length() - 1))
        page, slot = _page_and_slot(F.col("word") % n_words)
        merged = words.groupBy(page.alias("page"), slot.alias("slot")).agg(
            F.bit_or("bits").alias("bits")
        )
        slots = merged.groupBy("page").agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("slots")
        )
        slot_indices = F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1))
        dense_words = F.transform(
            slot_indices,
            lambda i: F.coalesce(F.try_element_at("slots", i), _long_literal(0)),
        )
        return cls(
            materialize(slots.select("page", dense_words.alias("words"))), n_words
        )

    def split(self, rows: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into definite non-matches and candidate matches, without shuffling either."""
        hash_name, page_name, words_name = (
            unique_column_name(rows, name) for name in ("hash", "page", "words")
        )
        page, slot = _page_and_slot(_word_index(hash_name, self.n_words))
        pages = F.broadcast(self.pages.toDF(page_name, words_name))
        probed = rows.withColumn(hash_name, hash_col).join(
            pages, page == F.col(page_name), "left"
        )
        might_contain = (
            F.get(words_name, slot)
            .bitwiseAND(_bit_mask(hash_name))
            .eqNullSafe(_bit_mask(hash_name))
        )
        unmatched, candidates = (
            probed.where(condition).drop(hash_name, page_name, words_name)
            for condition in (~might_contain, might_contain)
        )
        return unmatched, candidates


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run a `lookup_join` optimized for wide `rows` with few matches in the materialized `lookup` table.

    If `lookup` is too large to broadcast, a Bloom filter on its join keys keeps most unmatched rows out of the shuffle.
    """
    if within_broadcast_threshold(lookup):
        return rows.join(lookup, list(on), how)
    key_hash = F.xxhash64(*on)
    unmatched, candidates = BloomFilter.of(lookup, key_hash).split(rows, key_hash)
    joined = lookup_join(candidates, lookup, on, how, spread_by=spread_by)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _required_word_count(n_keys: int) -> int:
    return 1 << (n_keys // _KEYS_PER_WORD).bit_length()


def _word_index(hash_col: str, n_words: int) -> Column:
    return F.shiftrightunsigned(hash_col, _MASK_BITS).bitwiseAND(n_words - 1)


def _bit_mask(hash_col: str) -> Column:
    bit_positions = (
        F.shiftrightunsigned(hash_col, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(4)
    )
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (
            F.call_function("shiftleft", _long_literal(1), p.cast("int"))
            for p in bit_positions
        ),
    )


def _page_and_slot(word_index: Column) -> tuple[Column, Column]:
    return F.call_function("div", word_index, F.lit(_WORDS_PER_PAGE)), (
        word_index % _WORDS_PER_PAGE
    ).cast("int")


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
