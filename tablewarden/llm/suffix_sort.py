"""NumPy routines for `suffix_dedup` tasks: suffix selection, per-bucket sorting and duplicate detection.

A *window* is a substring of the minimum match length. Its *anchor* is the position of its minimizer, the 16-byte
substring with the smallest hash, so equal windows have their anchors at the same offset. It is therefore enough to sort
the suffixes that start at anchors. Each suffix carries its *context*: the bytes before and after the anchor that its
windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tablewarden.llm.tasks import lengths_to_offsets, concat_ranges

ANCHOR_BYTES = 16

# `before` and `after` count the context bytes on either side of the anchor. `run` counts the additional bytes covered
# by consecutive repeats of the same suffix, as in periodic text.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("stamp", "<i8"),
        ("anchor", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
        ("run", "<i4"),
    ]
)

_POSITION_BITS = np.uint64(24)
_ODD_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def select_anchored_suffixes(
    data: bytes, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchored suffixes of the texts delimited by `offsets` in `data`, and the text index of each suffix.

    Each text must have at least `length` bytes, and the total must be under 16 MiB. Anchors are offsets into `data`.
    """
    minima = _window_minima(data, length)
    start_limits = offsets[1:] - length + 1
    change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    splits = np.union1d(change_points, np.concatenate([offsets[:-1], start_limits]))
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < start_limits[text_idx]
    text_idx = text_idx[in_bounds]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds] + length - 1

    hashes = minima[starts] >> _POSITION_BITS
    is_repeat = np.concatenate(
        [[False], (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])]
    )
    candidates = np.flatnonzero(is_repeat)
    bounds = np.stack(
        [
            starts[candidates - 1],
            ends[candidates - 1],
            starts[candidates],
            ends[candidates],
        ],
        axis=1,
    )
    is_repeat[candidates] = [data[a:b] == data[c:d] for a, b, c, d in bounds.tolist()]
    first_idx = np.flatnonzero(~is_repeat)
    last_idx = np.append(first_idx[1:], len(starts)) - 1

    suffixes = np.zeros(len(first_idx), SUFFIX_DTYPE)
    suffixes["anchor"] = minima[starts[first_idx]] - (
        hashes[first_idx] << _POSITION_BITS
    )
    suffixes["before"] = suffixes["anchor"] - starts[first_idx]
    suffixes["after"] = ends[first_idx] - suffixes["anchor"]
    suffixes["run"] = ends[last_idx] - ends[first_idx]
    return suffixes, text_idx[first_idx]


def _window_minima(data: bytes, length: int) -> np.ndarray:
    """Return each window's minimum hash, with its position in the low bits so that ties resolve to the leftmost."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    minima = (words[:-8] * _ODD_MULTIPLIERS[0] + words[8:]) * _ODD_MULTIPLIERS[1]
    minima >>= _POSITION_BITS
    minima <<= _POSITION_BITS
    minima |= np.arange(len(minima), dtype=np.uint64)
    width, target_width = 1, length - ANCHOR_BYTES + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def pad_strings(strings: Sequence[bytes], length: int) -> np.ndarray:
    """Zero-pad strings of up to `length` bytes to a fixed width that is a multiple of eight."""
    return np.array(strings, f"S{length + -length % 8}")


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the output of `pad_strings`, following Bentley and Sedgewick (1997).

    Each partition is split three ways on one 8-byte word, and only the partition equal to the pivot advances to the
    next word. All active partitions are split in a single vectorized step.
    """
    words = strings.view(">u8").reshape(len(strings), strings.itemsize // 8)
    order = np.arange(len(strings))
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    rng = np.random.default_rng(0)
    while (is_active := (sizes > 1) & (depths < words.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        offsets = lengths_to_offsets(sizes)[:-1]
        indices = order[positions]
        keys = words[indices, np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[offsets + rng.integers(sizes)], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = indices[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        starts = np.repeat(starts - offsets, 3) + lengths_to_offsets(sizes)[:-1]
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SuffixBucket:
    """The suffixes between two splitters. `contexts` holds the concatenated bytes around their anchors."""

    def __init__(
        self, suffixes: np.ndarray, contexts: bytes, splitters: np.ndarray, length: int
    ) -> None:
        anchors = (
            lengths_to_offsets(suffixes["before"] + suffixes["after"])[:-1]
            + suffixes["before"]
        )
        forward_keys = pad_strings(
            slice_bytes(contexts, anchors, anchors + suffixes["after"]), length
        )
        order = multikey_quicksort(forward_keys)
        forward_keys = forward_keys[order]
        splitter_lcp = np.zeros(len(order), np.int64)
        for i in range(len(splitters)):
            splitter_lcp = np.maximum(
                splitter_lcp, _common_prefix_lengths(forward_keys, splitters[i : i + 1])
            )

        max_lcp = np.maximum(
            _max_neighbour_lcp(_lcp_with_previous(forward_keys)), splitter_lcp
        )
        is_candidate = max_lcp + suffixes["before"][order] >= length
        self.suffixes = suffixes[order[is_candidate]]
        self._anchors = anchors[order[is_candidate]]
        self._contexts = contexts
        self._length = length
        self._with_splitter = splitter_lcp[is_candidate]
        self._shared_forward = _lcp_with_previous(forward_keys[is_candidate])

        left_contexts = slice_bytes(
            contexts, self._anchors - self.suffixes["before"], self._anchors
        )
        backward_keys = pad_strings(
            [context[::-1] for context in left_contexts], length
        )
        backward_order = multikey_quicksort(backward_keys)
        self._backward_rank = np.argsort(backward_order)
        self._shared_backward = _lcp_with_previous(backward_keys[backward_order])

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Iterate over the windows by lookback, the distance from the start of a window to its anchor.

        Yields the lookback, the indices of suffixes whose window is duplicated in this bucket, and one suffix index per
        distinct window that matches a splitter from its anchor onward. Only the latter can have a duplicate in another
        bucket. Two windows are equal if they share a common-prefix group in both the forward and backward sort orders.
        """
        max_forward_lcp = _max_neighbour_lcp(self._shared_forward)
        max_backward_lcp = _max_neighbour_lcp(self._shared_backward)[
            self._backward_rank
        ]
        before = self.suffixes["before"].copy()
        after = self.suffixes["after"].copy()
        for lookback in range(before.max(initial=-1) + 1):
            lookahead = self._length - lookback
            at_boundary = self._with_splitter >= lookahead
            is_candidate = at_boundary | (max_forward_lcp >= lookahead) & (
                max_backward_lcp >= lookback
            )
            indices = np.flatnonzero(
                is_candidate & (before >= lookback) & (after >= lookahead)
            )
            forward_group = np.cumsum(self._shared_forward < lookahead)[indices]
            backward_group = np.cumsum(self._shared_backward < lookback)[
                self._backward_rank[indices]
            ]
            groups = np.unique_all(forward_group << 32 | backward_group)
            distinct_idx = indices[groups.indices]
            yield lookback, indices[
                groups.counts[groups.inverse_indices] > 1
            ], distinct_idx[at_boundary[distinct_idx]]

    def window_bytes(self, indices: np.ndarray, lookback: int) -> list[bytes]:
        starts = self._anchors[indices] - lookback
        return slice_bytes(self._contexts, starts, starts + self._length)


def _common_prefix_lengths(strings: np.ndarray, others: np.ndarray) -> np.ndarray:
    width = strings.itemsize
    mismatches = strings.view(np.uint8).reshape(-1, width) != others.view(
        np.uint8
    ).reshape(-1, width)
    first_mismatch = mismatches.argmax(axis=1)
    return np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        width,
    )


def _lcp_with_previous(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each string and its predecessor."""
    return np.concatenate(
        [
            np.zeros(min(1, len(strings)), np.int64),
            _common_prefix_lengths(strings[1:], strings[:-1]),
        ]
    )


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Given the LCP array of sorted strings, return each string's maximum LCP with any other string."""
    return np.maximum(lcp, np.roll(lcp, -1))
