"""An adaptive context-mixing range coder for one block of token ids.

Three models predict each id. Order 0 counts all ids seen so far. Orders 1 and 2 use the previous one or two ids as
context, and store a predicted next id and a confidence per context. Predictions are mixed linearly, with weights
learned separately for each combination of confidences. Model state is reset per block, so blocks decode independently.

A block is split into *lanes* that advance in lockstep, each with its own coder but all sharing the models, so each step
is vectorized across lanes. All arithmetic uses integers, which makes the encoding portable across machines.
"""

from __future__ import annotations

import math

import numpy as np

from tablewarden.llm.tasks import lengths_to_offsets, concat_ranges

_COUNT_BITS = 20
_WEIGHT_BITS = 10
_PROBABILITY_BITS = np.uint64(_COUNT_BITS + _WEIGHT_BITS)
_ORDER_2_BITS = 18
_IDS_PER_LANE = 1024
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)

# Every id needs a nonzero count, with headroom left for frequent ids.
MAX_SYMBOLS = 1 << (_COUNT_BITS - 1)


def encode(ids: np.ndarray, n_symbols: int) -> bytes:
    """Encode a non-empty array of ids below `n_symbols` as per-lane word counts followed by the 32-bit words."""
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids.astype(np.int32, copy=False), (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, -1)
        .T.copy()
    )
    model = _MixtureModel(n_lanes, n_symbols)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, np.iinfo(np.uint64).max, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 1), "<u4")
    starts = np.arange(n_lanes) * (n_steps + 1)
    ends = starts.copy()

    def add_with_carry(increment: np.ndarray | np.uint64) -> None:
        """Add `increment` to `low` and propagate any carry into the words already written."""
        np.add(low, increment, out=low)
        positions = ends[low < increment]
        while len(positions):
            positions = positions - 1
            words[positions] += 1
            positions = positions[words[positions] == 0]

    for symbols in ids_by_step:
        model.predict()
        start, size = model.take(symbols)
        unit = width >> _PROBABILITY_BITS
        add_with_carry(unit * start)
        width = unit * size
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        renorm_low, positions = low[renorm_lanes], ends[renorm_lanes]
        words[positions], low[renorm_lanes], ends[renorm_lanes] = (
            renorm_low >> _WORD_BITS,
            renorm_low << _WORD_BITS,
            positions + 1,
        )
        width[renorm_lanes] <<= _WORD_BITS

    # Flush the coder. After rounding up to a whole word, `low` still lies within the interval.
    add_with_carry(_WORD_MASK)
    words[ends] = low >> _WORD_BITS
    lengths = ends + 1 - starts
    return (
        lengths.astype("<u2").tobytes()
        + words[concat_ranges(starts, lengths)].tobytes()
    )


def decode(payload: bytes, n_ids: int, n_symbols: int) -> np.ndarray:
    """Decode `n_ids` token ids from a payload produced by `encode`."""
    n_lanes, n_steps = _lane_shape(n_ids)
    lane_offsets = lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes))
    words = np.insert(
        np.frombuffer(payload, "<u4", offset=2 * n_lanes), lane_offsets[1:], 0
    )
    positions = lane_offsets[:-1] + np.arange(n_lanes) + 1
    code = words[positions - 1].astype(np.uint64) << _WORD_BITS | words[positions]
    width = np.full(n_lanes, np.iinfo(np.uint64).max, np.uint64)
    model = _MixtureModel(n_lanes, n_symbols)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for symbols in ids_by_step:
        model.predict()
        unit = width >> _PROBABILITY_BITS
        symbols[:] = model.locate((code // unit).astype(np.int32))
        start, size = model.take(symbols)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width <= _WORD_MASK)
        positions[renorm_lanes] = next_positions = positions[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[next_positions]
        width[renorm_lanes] <<= _WORD_BITS
    return ids_by_step.T.ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = math.ceil(n_ids / _IDS_PER_LANE)
    return n_lanes, math.ceil(n_ids / n_lanes)


class _MixtureModel:
    """Assigns each id an interval: its weighted order-0 frequency, plus a bonus from each order that predicts it.

    Each step calls `predict`, then `locate` (decoding only), then `take`. Two-row arrays hold orders 1 and 2.
    """

    def __init__(self, n_lanes: int, n_symbols: int) -> None:
        self._n_symbols, self._n_steps = n_symbols, 0
        self._counts = np.zeros(n_symbols, np.int64)
        self._uncounted = []
        # One entry per context: the predicted id, with its confidence packed into the two lowest bits.
        self._memory = np.zeros(n_symbols + (1 << _ORDER_2_BITS), np.int32)
        self._contexts = np.repeat([[0], [n_symbols]], n_lanes, axis=1)
        self._previous = np.zeros(n_lanes, np.uint32)
        # Each order's share of recent ids' probability, per mixer context (both confidences and an agreement flag).
        self._credits = np.full((3, 32), 1 << _WEIGHT_BITS)
        self._set_frequencies()
        self._set_weights()

    def predict(self) -> None:
        self._entries = self._memory.take(self._contexts)
        self._expected, self._confidence = self._entries >> 2, self._entries & 3
        orders_agree = self._expected[0] == self._expected[1]
        self._situations = (
            self._confidence[0] << 3 | self._confidence[1] << 1 | orders_agree
        ).astype(np.intp)
        self._bonus = self._weights.take(self._situations, axis=1)
        self._scale = (1 << _WEIGHT_BITS) - (
            self._bonus[0] + self._bonus[1] >> _COUNT_BITS
        )

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `targets`. Removing both bonuses reduces this to an order-0 lookup."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(self._n_symbols, dtype=np.min_scalar_type(self._n_symbols)),
                self._sizes,
            )
        bonus_offsets = targets - self._scale * self._starts.take(self._expected)
        order_2_is_lower = self._expected[1] < self._expected[0]
        bonus_offsets[0] -= self._bonus[1] * order_2_is_lower
        bonus_offsets[1] -= self._bonus[0] * ~order_2_is_lower
        bonus_offsets = np.minimum(np.maximum(bonus_offsets, 0), self._bonus)
        return self._id_at.take(
            (targets - bonus_offsets[0] - bonus_offsets[1]).view(np.uint32)
            // self._scale.view(np.uint32)
        )

    def take(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's current interval, and update the models with the ids."""
        hits = self._expected == ids
        preceding_bonus = self._bonus * (self._expected < ids)
        hit_bonus = self._bonus * hits
        indices = ids.astype(np.intp)
        base_size = self._scale * self._sizes.take(indices)
        start = (
            self._scale * self._starts.take(indices)
            + preceding_bonus[0]
            + preceding_bonus[1]
        )
        size = base_size + hit_bonus[0] + hit_bonus[1]

        self._n_steps += 1
        self._uncounted.append(ids)
        self._remember(ids, hits)
        if self._n_steps.bit_count() == 1:
            self._set_frequencies()
        if self._n_steps < 16 or self._n_steps % 16 == 0:
            contributions = (
                np.vstack([base_size, hit_bonus]).astype(np.int64) << _WEIGHT_BITS
            ) // size
            self._credits -= self._credits >> 3
            self._credits += np.array(
                [
                    np.bincount(self._situations, contribution, 32)
                    for contribution in contributions
                ],
                np.int64,
            )
            self._set_weights()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _remember(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Increment each context's confidence on a hit and decrement it on a miss. A miss at zero replaces its id."""
        confidence = np.minimum(self._confidence + (hits.view(np.int8) * 2 - 1), 3)
        replace_mask = confidence >> 31
        self._memory[self._contexts] = (
            ids << 2 & replace_mask
            | (self._entries - self._confidence + confidence) & ~replace_mask
        )
        id_hashes = ids.view(np.uint32) * np.uint32(0x9E3779B1)
        self._contexts[0] = ids
        self._contexts[1] = (
            id_hashes + self._previous >> 32 - _ORDER_2_BITS
        ) + self._n_symbols
        self._previous = id_hashes * np.uint32(0x85EBCA6B)

    def _set_frequencies(self) -> None:
        if self._uncounted:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._n_symbols
            )
        smoothed = 64 * self._counts + 1
        self._sizes = (
            1 + smoothed * ((1 << _COUNT_BITS) - self._n_symbols) // smoothed.sum()
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._sizes).astype(np.int32)
        self._uncounted, self._id_at = [], None

    def _set_weights(self) -> None:
        """Recompute the mixing weights for orders 1 and 2. Order 0 gets the remainder, which is always positive."""
        weights = 1 + self._credits[1:] * (
            (1 << _WEIGHT_BITS) - 3
        ) // self._credits.sum(axis=0)
        self._weights = (weights << _COUNT_BITS).astype(np.int32)
