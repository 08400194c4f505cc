"""NumPy routines run inside `near_dedup` tasks: shingling, bottom-k sketching and linking similar sets within a tile.

Each set is stored as a sorted array of 64-bit shingle hashes, so its bottom-k sketch is its first k elements.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tablewarden.llm.tasks import (
    hash_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    With sketches of `sketch_size` hashes, the false negative probability is at most `miss_probability` for a pair at
    the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    width: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                f"threshold must be in (0, 1] and width positive, not {self.threshold} and {self.width}"
            )
        if self.min_overlap < 1:
            raise ValueError(
                f"a threshold of {self.threshold} needs sketches of more than {self.sketch_size} hashes"
            )

    @cached_property
    def share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def min_overlap(self) -> int:
        """Lower bound on the number of shared hashes in a similar pair's union sketch, from the binomial tail."""
        n, p = self.sketch_size, self.threshold
        probabilities = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n)
        )
        return sum(
            tail <= self.miss_probability
            for tail in itertools.accumulate(probabilities)
        )

    def reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            intersection_sizes * self.share.denominator
            >= union_sizes * self.share.numerator
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle hashes after ASCII lowercasing. Fewer than `width` words form a single shingle."""
    vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
    word_hashes = hash_words(vocabulary)[word_ids]
    # Word hashes are already random, so one odd multiplier per position is enough to hash a shingle.
    factors = np.array(
        [xxhash.xxh3_64_intdigest(b"", pos) | 1 for pos in range(width)], np.uint64
    ).view(np.int64)
    n_windows = max(0, len(word_hashes) - width + 1)
    window_hashes = sum(
        word_hashes[pos : pos + n_windows] * factor
        for pos, factor in enumerate(factors)
    )
    shingle_sets = []
    for start, end in itertools.pairwise(offsets):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(
                sorted_hashes[
                    np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
                ]
            )
        else:
            shingle_sets.append(
                np.cumsum(word_hashes[start:end] * factors[: end - start])[-1:]
            )
    return shingle_sets


class SketchBlock:
    """A bounded group of non-empty shingle sets, with an inverted index over their sketch hashes."""

    def __init__(
        self, shingle_sets: list[np.ndarray], similarity: SimilarityConfig
    ) -> None:
        self._similarity = similarity
        self._sizes = np.array([len(hashes) for hashes in shingle_sets])
        self._starts = lengths_to_offsets(self._sizes)
        unique_hashes, self._codes = np.unique_inverse(np.concatenate(shingle_sets))
        # Position of each hash in the current query set, or -1 if absent. The last code pads short sketches.
        self._places = np.full(len(unique_hashes) + 1, -1)
        self._retained = np.minimum(self._sizes, similarity.sketch_size)
        valid_mask = np.arange(similarity.sketch_size) < self._retained[:, None]
        codes = self._codes[concat_ranges(self._starts[:-1], self._retained)]
        self._sketches = np.full(valid_mask.shape, len(unique_hashes))
        self._sketches[valid_mask] = codes
        self._postings = np.nonzero(valid_mask)[0][np.argsort(codes)]
        self._list_sizes = np.bincount(codes, minlength=len(unique_hashes))
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def merge(self, labels: np.ndarray) -> np.ndarray:
        """Assign each connected component of similar sets its smallest label. Pairs that share a label are skipped."""
        labels = labels.copy()
        for query_idx in range(len(labels) - 1):
            unmerged = (
                query_idx
                + 1
                + np.flatnonzero(labels[query_idx + 1 :] != labels[query_idx])
            )
            if not len(unmerged):
                break
            codes = self._codes[self._starts[query_idx] : self._starts[query_idx + 1]]
            self._places[codes] = np.arange(len(codes))
            candidates = self._candidates(query_idx, unmerged)
            batch_size = 4
            while len(candidates):
                matched_labels = labels[
                    np.append(
                        self._verified(query_idx, candidates[:batch_size]), query_idx
                    )
                ]
                if len(matched_labels) > 1:
                    labels[np.isin(labels, matched_labels)] = matched_labels.min()
                candidates = candidates[batch_size:][
                    labels[candidates[batch_size:]] != labels[query_idx]
                ]
                batch_size *= 16
            self._places[codes] = -1
        return labels

    def _candidates(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Filter candidates by overlap in the inverted index, then in the union sketch. Best matches come first."""
        sketch_size = self._similarity.sketch_size
        sketch = self._sketches[query_idx, : self._retained[query_idx]]
        postings = self._postings[
            concat_ranges(self._list_starts[sketch], self._list_sizes[sketch])
        ]
        overlaps = np.bincount(postings, minlength=len(self._sizes))[candidates]
        union_sizes = np.minimum(
            sketch_size,
            self._retained[query_idx] + self._retained[candidates] - overlaps,
        )
        is_plausible = self._plausible(overlaps, union_sizes)
        candidates = candidates[is_plausible]
        union_sizes = union_sizes[is_plausible]

        positions = self._places[self._sketches[candidates]]
        is_shared = positions >= 0
        union_positions = (
            np.arange(1, sketch_size + 1) + positions - np.cumsum(is_shared, axis=1)
        )
        estimates = np.count_nonzero(
            is_shared & (union_positions < sketch_size), axis=1
        )
        is_plausible = self._plausible(estimates, union_sizes)
        return candidates[is_plausible][np.argsort(-estimates[is_plausible])]

    def _plausible(self, overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that may meet the threshold. Similarity is exact when the union fits in a sketch."""
        return (overlaps >= self._similarity.min_overlap) | self._similarity.reached(
            overlaps, union_sizes
        )

    def _verified(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        is_shared = (
            self._places[self._codes[concat_ranges(self._starts[candidates], sizes)]]
            >= 0
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self._similarity.reached(
                n_shared, self._sizes[query_idx] + sizes - n_shared
            )
        ]
