"""A Bloom filter stored as a table, so that it can scale beyond the memory of a single machine.

It is a split-block filter: a key hashes to one block (a row of eight 64-bit words) and sets one bit in each word.
The filter is built with an aggregation and probed with a join on the block index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.logic import all_of
from tablewarden.sources.store import Store

FILTER_TABLE = "key_filter"
WORDS_PER_BLOCK = 8

# Two bytes per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
BLOCKS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over a table's keys.

    `key` maps the key columns to their types, because equal values of different types hash differently.
    """

    blocks: DataFrame
    n_blocks: int
    key: dict[str, str]

    @classmethod
    def build(cls, df: DataFrame, key: Sequence[str]) -> KeyBloomFilter:
        key_types = dict(df.select(*key).dtypes)
        n_blocks = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
        words = [
            F.bit_or(mask).alias(word) for word, mask in _bit_masks(key_types).items()
        ]
        return cls(
            df.groupBy(_block_index(key_types, n_blocks)).agg(*words),
            n_blocks,
            key_types,
        )

    @classmethod
    def load(cls, store: Store) -> KeyBloomFilter:
        return cls(store.read(FILTER_TABLE), **store.notes[FILTER_TABLE])

    def save(self, store: Store) -> Store:
        """Publish the filter as a small number of files.

        Dictionary encoding is disabled because the words are random, so it would only increase the file size.
        """
        output_df = self.blocks.repartition(
            math.ceil(self.n_blocks / BLOCKS_PER_FILE), "block"
        )
        metadata = {FILTER_TABLE: {"n_blocks": self.n_blocks, "key": self.key}}
        return store.publish(
            {FILTER_TABLE: output_df},
            notes=metadata,
            options={"parquet.enable.dictionary": "false"},
        )

    def screen(self, ids_df: DataFrame) -> DataFrame:
        """Return each distinct non-null key in `ids_df` with a `maybe_present` flag, which has no false negatives."""
        keys_df = ids_df.select(*self.key).dropna().distinct()
        probed_df = keys_df.select("*", _block_index(self.key, self.n_blocks)).join(
            self.blocks, "block", "left"
        )
        all_bits_set = all_of(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bit_masks(self.key).items()
        )
        return probed_df.select(
            *self.key, all_bits_set.eqNullSafe(True).alias("maybe_present")
        )


def _hash_key(key_types: dict[str, str], salt: str) -> Column:
    return F.xxhash64(
        F.lit(salt),
        *(F.col(column).try_cast(dtype) for column, dtype in key_types.items()),
    )


def _block_index(key_types: dict[str, str], n_blocks: int) -> Column:
    return F.pmod(_hash_key(key_types, "block"), F.lit(n_blocks)).alias("block")


def _bit_masks(key_types: dict[str, str]) -> dict[str, Column]:
    """Return a single-bit mask for each word, using six bits of the key's hash as the bit offset."""
    offsets = (
        F.shiftright(_hash_key(key_types, "bits"), 6 * word).bitwiseAND(63).cast("int")
        for word in range(WORDS_PER_BLOCK)
    )
    one = F.lit(1).cast("bigint")
    return {
        f"word_{word}": F.call_function("shiftleft", one, offset)
        for word, offset in enumerate(offsets)
    }
