"""NumPy routines for `piece_sampling` tasks: the vocabulary, the segmentation lattice, and the sampling search.

The search is A* with Gumbel-perturbed scores (Maddison et al., "A* Sampling", 2014; Kool et al., "Stochastic Beams and
Where to Find Them", 2019). The k segmentations with the best perturbed scores are a sample without replacement.
"""

from __future__ import annotations

import heapq
import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from tablewarden.llm.tasks import to_binary_array, flatten_bytes, lengths_to_offsets

# SentencePiece's whitespace marker.
_SPACE_SYMBOL = "▁"

_RANDOM_RANGE = 1 << 32
_END = 0
_ANY_OTHER_EDGE = -1


class Vocabulary:
    """The pieces of a SentencePiece model as bytes, with their log probabilities and a lookup trie.

    The model must use byte fallback and apply no normalization other than prepending a space. Unigram models provide
    their own probabilities. BPE models only rank their pieces, so probabilities are derived using Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = "Aﬁ  \n"
        if (
            not model.is_byte(int(self.byte_ids[0]))
            or model.normalize(probe).replace(_SPACE_SYMBOL, " ") != f" {probe}"
        ):
            raise ValueError(
                f"{model_file} changes texts or has no byte fallback, so its ids would not decode exactly"
            )

        is_special = [
            model.is_control(id_) or model.is_unknown(id_) or model.is_unused(id_)
            for id_ in ids
        ]
        surfaces = [
            (
                b""
                if is_special[id_]
                else model.id_to_piece(id_).replace(_SPACE_SYMBOL, " ").encode()
            )
            for id_ in ids
        ]
        piece_to_id = {
            surfaces[id_]: id_
            for id_ in ids
            if not is_special[id_] and not model.is_byte(id_)
        }
        self.is_one_character = np.array(
            [len(surface.decode()) == 1 for surface in surfaces]
        )
        for byte, id_ in enumerate(self.byte_ids):
            surfaces[id_] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())

        self.log_probs = np.array([model.get_score(id_) for id_ in ids])
        piece_ids = list(piece_to_id.values())
        if (self.log_probs == self.log_probs.round()).all():
            zipf = 1 / np.arange(1, len(piece_to_id) + 1)
            self.log_probs[piece_ids] = np.log(zipf / zipf.sum())
        self.log_probs[self.byte_ids] = self.log_probs[piece_ids].min()

        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [
                left << 8 | right
                for piece in piece_to_id
                for left, right in itertools.pairwise(piece)
            ]
        ] = True
        self._build_trie(piece_to_id)

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        """Build an array-backed trie. Each node's slice of `_children` spans its lowest to highest child byte."""
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._parents = np.array(
            [-1, *(prefix_to_node[prefix[:-1]] for prefix in prefixes[1:])]
        )
        parents = self._parents[1:]
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(prefixes), 255)
        max_byte = np.zeros(len(prefixes), np.int64)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        child_offsets = 256 + lengths_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        self._bases = child_offsets[:-1] - min_byte
        self._children = np.zeros(child_offsets[-1] + 256, np.int64)
        self._children[self._bases[parents] + last_bytes] = np.arange(1, len(prefixes))

    def descend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the trie `nodes` that have a child for their next byte, and those children."""
        children = self._children[self._bases[nodes] + next_bytes]
        active_idx = np.flatnonzero(self._parents[children] == nodes)
        return active_idx, children[active_idx]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes and strip the prepended space. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        id_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if not (is_valid := (flat_ids >= 0) & (flat_ids < len(self.surfaces))).all():
            flat_ids, id_offsets = (
                flat_ids[is_valid],
                lengths_to_offsets(is_valid)[id_offsets],
            )
        data, byte_offsets = flatten_bytes(self.surfaces.take(flat_ids))
        content = data.tobytes()
        texts = [
            content[start:end].removeprefix(b" ")
            for start, end in itertools.pairwise(byte_offsets[id_offsets].tolist())
        ]
        return pa.array(texts, pa.binary())


@dataclass(frozen=True)
class Sample:
    """A sampled segmentation with its log probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities raised to `alpha`.

    Texts are split into *units* between adjacent bytes that no piece spans, and units are deduplicated. Nodes are
    positions within a unit, numbered in order of distance from the unit's end. Edges are pieces.
    """

    def __init__(
        self, texts: list[bytes], vocabulary: Vocabulary, alpha: float
    ) -> None:
        prefixed_texts = [b" " + text if text else b"" for text in texts]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        self.text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[self.text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        units = to_binary_array(data, boundaries).dictionary_encode()

        unit_bytes, unit_offsets = flatten_bytes(units.dictionary)
        distances = np.repeat(unit_offsets[1:], np.diff(unit_offsets)) - np.arange(
            len(unit_bytes)
        )
        positions = np.argsort(
            distances.astype(np.min_scalar_type(distances.max(initial=0))),
            kind="stable",
        )
        position_to_node = np.zeros(len(positions) + 1, np.int64)
        position_to_node[positions] = np.arange(1, len(positions) + 1)
        self._unit_starts = boundaries[:-1]
        self._unit_nodes = position_to_node[unit_offsets[:-1]][units.indices.to_numpy()]

        distances = distances[positions]
        rows, self._lengths, self._pieces = _match_pieces(
            unit_bytes, positions, distances, vocabulary
        )
        self._sources = rows + 1
        self._targets = np.where(
            self._lengths == distances[rows],
            _END,
            position_to_node[positions[rows] + self._lengths],
        )
        self._first_edges = lengths_to_offsets(
            np.bincount(self._sources, minlength=len(position_to_node))
        )
        self._weigh(
            alpha * vocabulary.log_probs[self._pieces],
            1 + lengths_to_offsets(np.bincount(distances)[1:]),
        )

    def _weigh(self, scores: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, whose path sums are an exact A* heuristic."""
        backward_scores = np.zeros(len(self._first_edges) - 1)
        for start, end in itertools.pairwise(level_offsets.tolist()):
            edges = slice(self._first_edges[start], self._first_edges[end])
            scores[edges] += backward_scores[self._targets[edges]]
            backward_scores[start:end] = np.logaddexp.reduceat(
                scores[edges], self._first_edges[start:end] - edges.start
            )
        # An edge gets probability 1 only if it has no alternatives, however unlikely those may be.
        has_alternatives = np.diff(self._first_edges)[self._sources] > 1
        self._log_probs = (
            np.minimum(scores - backward_scores[self._sources], -1e-300)
            * has_alternatives
        )
        # Accumulate in integers so an edge's sampling threshold doesn't depend on the rest of the lattice.
        cumulative_weights = lengths_to_offsets(
            (np.exp(self._log_probs) * _RANDOM_RANGE).astype(np.int64)
        )
        self._draw_limits = (
            cumulative_weights[1:]
            - cumulative_weights[self._first_edges[self._sources]]
        )
        self._draw_limits[self._first_edges[2:] - 1] = _RANDOM_RANGE

    def dive(self, random_values: np.ndarray) -> np.ndarray:
        """Sample a path (a rollout) through all texts at once, given a random 32-bit integer per byte.

        Returns the selected edge starting at each byte, or -1 where none starts.
        """
        selected_edges = np.full(len(random_values), -1, np.int32)
        positions = self._unit_starts
        nodes = self._unit_nodes
        while len(positions):
            edges = self._first_edges[nodes]
            draws = random_values[positions]
            pending_idx = np.flatnonzero(draws >= self._draw_limits[edges])
            while len(pending_idx):
                edges[pending_idx] += 1
                pending_idx = pending_idx[
                    draws[pending_idx] >= self._draw_limits[edges[pending_idx]]
                ]
            selected_edges[positions] = edges
            nodes = self._targets[edges]
            active_idx = np.flatnonzero(nodes != _END)
            positions = positions[active_idx] + self._lengths[edges[active_idx]]
            nodes = nodes[active_idx]
        return selected_edges

    def search(
        self, rollouts: list[np.ndarray], rng: np.random.Generator
    ) -> list[Sample]:
        """Sample `len(rollouts)` distinct segmentations of one text, or all of them if it has fewer.

        The frontier holds disjoint sets of paths, each keyed by its best perturbed score. A set shares a prefix with a
        sampled path, then either takes a specific edge or deviates at any later step. After popping an edge, A* would
        proceed directly to the end, sampling each step by its probability, so a precomputed rollout is used instead.
        """
        paths = []
        suffix_log_probs_by_path = []
        frontier = []
        path, step, score = rollouts[0][rollouts[0] >= 0], -1, rng.gumbel()
        while path is not None:
            suffix_log_probs = np.append(
                np.cumsum(self._log_probs.take(path[::-1]))[::-1], 0.0
            )
            paths.append(path)
            suffix_log_probs_by_path.append(suffix_log_probs)
            for log_mass, *deviation in _deviating_paths(suffix_log_probs, step + 1):
                truncated_score = -np.logaddexp(-score, -log_mass - rng.gumbel())
                heapq.heappush(frontier, (-truncated_score, len(paths) - 1, *deviation))
            path = None
            while frontier and path is None and len(paths) < len(rollouts):
                cost, path_idx, step, edge = heapq.heappop(frontier)
                score = -cost
                if edge == _ANY_OTHER_EDGE:
                    for subset_score, *subset in self._expand(
                        paths[path_idx],
                        suffix_log_probs_by_path[path_idx],
                        step,
                        score,
                        rng,
                    ):
                        heapq.heappush(frontier, (-subset_score, path_idx, *subset))
                else:
                    path = self._complete(
                        [*paths[path_idx][:step].tolist(), edge],
                        rollouts[len(paths)],
                        rng,
                    )
        next_best_score = -frontier[0][0] if frontier else -math.inf
        return [
            Sample(
                self._pieces.take(path),
                suffix_log_probs[0],
                _gumbel_log_survival(suffix_log_probs[0] - next_best_score),
            )
            for path, suffix_log_probs in zip(paths, suffix_log_probs_by_path)
        ]

    def _expand(
        self,
        path: np.ndarray,
        suffix_log_probs: np.ndarray,
        step: int,
        score: float,
        rng: np.random.Generator,
    ) -> list[tuple[float, int, int]]:
        """Split the paths deviating from `path` at or after `step`. One subset inherits `score`; others score lower."""
        path_edge = int(path[step])
        prefix_log_prob = suffix_log_probs[0] - suffix_log_probs[step]
        node = self._sources[path_edge]
        edges = range(self._first_edges[node], self._first_edges[node + 1])
        subsets = [
            (prefix_log_prob + self._log_probs[edge], step, edge)
            for edge in edges
            if edge != path_edge
        ]
        subsets += _deviating_paths(suffix_log_probs, step + 1)
        selection_gumbels, score_gumbels = rng.gumbel(size=(2, len(subsets))) + [
            log_mass for log_mass, _, _ in subsets
        ]
        scores = -np.logaddexp(-score, -score_gumbels)
        scores[selection_gumbels.argmax()] = score
        return [
            (subset_score, *subset[1:])
            for subset_score, subset in zip(scores.tolist(), subsets)
        ]

    def _complete(
        self, prefix: list[int], rollout: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Extend `prefix` by sampling to the end of its unit, where all paths converge, then follow `rollout`."""
        while (node := self._targets[prefix[-1]]) != _END:
            edge = self._first_edges[node]
            draw = rng.random() * _RANDOM_RANGE
            while draw >= self._draw_limits[edge]:
                edge += 1
            prefix.append(edge)
        suffix = rollout[self._lengths[prefix].sum() :]
        return np.concatenate([prefix, suffix[suffix >= 0]])


def _match_pieces(
    data: np.ndarray,
    positions: np.ndarray,
    max_lengths: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pieces that start at each of `positions` and fit within the corresponding `max_lengths`.

    Returns each match's index into `positions`, length and piece id, longest first within a position.
    Falls back to a byte token wherever no single-character piece matches.
    """
    matches, length = [], 0
    has_char_piece = np.zeros(len(positions), bool)
    rows = np.arange(len(positions))
    nodes = np.zeros(len(positions), np.int64)
    while len(rows):
        active_idx, nodes = vocabulary.descend(nodes, data[positions[rows] + length])
        rows, length = rows[active_idx], length + 1
        terminal_idx = np.flatnonzero(vocabulary.piece_at[nodes] >= 0)
        matched_rows = rows[terminal_idx]
        piece_ids = vocabulary.piece_at[nodes[terminal_idx]]
        matches.append(
            (matched_rows, np.full(len(matched_rows), length, np.int32), piece_ids)
        )
        has_char_piece[matched_rows[vocabulary.is_one_character[piece_ids]]] = True
        extendable_idx = np.flatnonzero(max_lengths[rows] > length)
        rows = rows[extendable_idx]
        nodes = nodes[extendable_idx]
    rows = np.flatnonzero(~has_char_piece)
    matches.insert(
        0,
        (
            rows,
            np.ones(len(rows), np.int32),
            vocabulary.byte_ids[data[positions[rows]]],
        ),
    )
    rows, lengths, piece_ids = map(np.concatenate, zip(*reversed(matches)))
    order = np.argsort(rows, kind="stable")
    return rows[order], lengths[order], piece_ids[order]


def _deviating_paths(
    suffix_log_probs: np.ndarray, step: int
) -> list[tuple[float, int, int]]:
    """Return one entry, with its log mass, for all paths deviating at or after `step`, or [] if there are none."""
    if suffix_log_probs[step] == 0:
        return []
    return [
        (
            suffix_log_probs[0]
            - suffix_log_probs[step]
            + math.log(-math.expm1(suffix_log_probs[step])),
            step,
            _ANY_OTHER_EDGE,
        )
    ]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log probability that `margin` plus Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
