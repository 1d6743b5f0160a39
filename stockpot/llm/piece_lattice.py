"""Tokenize text by finding a path through its lattice of subword pieces, for unigram and byte-pair (BPE) models.

Both models build edges the same way and relax them in position order. They differ only in how they select the best
of the edges ending at each position.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stockpot.functions.arrays import concatenated_ranges, list_parent_indices
from stockpot.llm.suffix_array import Patterns

# So few segments exceed this length that a vectorized step would cost more than looping over their edges.
LONG_SEGMENT_THRESHOLD = 1024
# Beyond that threshold, a segment's edges are relaxed in blocks of this many positions.
BLOCK_POSITIONS = 4096

_PAIR_CACHE_SIZE = 1_000_003
# A unigram model scores an out-of-vocabulary character this much below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10
# Sentinel piece IDs for the first byte and the continuation bytes of an out-of-vocabulary character.
_UNKNOWN, _UNKNOWN_REST = -1, -2


class _Edges(NamedTuple):
    """Occurrences of pieces in the text, as byte ranges."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _Edges:
        return _Edges(*(column[indices] for column in self))

    def in_blocks(self) -> Iterator[_Edges]:
        """Sort the edges by end and start, and split them into blocks by end position."""
        order = np.lexsort((self.starts, self.ends))
        block_starts = np.flatnonzero(
            np.diff(self.ends[order] // BLOCK_POSITIONS, prepend=-1)
        )
        return map(self.take, np.split(order, block_starts)[1:])


class _BestPaths:
    """The best path to each finalized position: its ``last`` piece, that piece's start (``previous``) and its ``score``.

    A cut point (``is_joint``) is a position that no edge crosses, so every path passes through it. The segments between
    cut points are independent.
    """

    def __init__(self, edges: _Edges, size: int):
        positions = np.arange(size + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, edges.starts + 1, edges.ends)
        self.is_joint = np.maximum.accumulate(max_ends) == positions
        self.stretch_start = np.maximum.accumulate(
            np.where(self.is_joint, positions, 0)
        )
        self.last = np.full(size + 1, _UNKNOWN)
        self.previous = positions - 1
        self.score = np.zeros(size + 1)

    def settle(self, best_edges: _Edges) -> None:
        self.last[best_edges.ends], self.previous[best_edges.ends] = (
            best_edges.pieces,
            best_edges.starts,
        )

    def token_ends(self) -> np.ndarray:
        """Backtrack from the cut points to find token ends: long segments one at a time, all others vectorized."""
        is_end = self.is_joint.copy()
        cut_points = np.flatnonzero(self.is_joint)
        is_long = np.diff(cut_points) > LONG_SEGMENT_THRESHOLD
        for end in cut_points[1:][is_long]:
            while not is_end[end := self.previous[end]]:
                is_end[end] = True
        ends = cut_points[1:][~is_long]
        while len(ends := self.previous[ends][~self.is_joint[self.previous[ends]]]):
            is_end[ends] = True
        return np.flatnonzero(is_end)[1:]


class Lattice(ABC):
    """Base class for tokenizing text with the vocabulary ``piece_ids``, a mapping from piece to ID."""

    def __init__(self, piece_ids: dict[str, int]):
        self._patterns = Patterns([piece.encode() for piece in piece_ids])
        self._numbers = np.array(list(piece_ids.values()))

    def _edges(self, text: bytes) -> _Edges:
        starts, pattern_ids = self._patterns.find(text)
        return _Edges(
            starts,
            starts + self._patterns.lengths[pattern_ids],
            self._numbers[pattern_ids],
        )

    @abstractmethod
    def _relax(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        """Return the index of the best edge for each end position.

        ``edges`` must include every edge ending at those positions, and their starts must already be finalized.
        """

    @abstractmethod
    def _relax_in_turn(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        """Like :meth:`_relax`, for edges sorted by end and start. An edge may start where an earlier one ends."""

    def segment(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and piece ID of each token in ``text``. Out-of-vocabulary bytes get a negative ID."""
        edges = self._edges(text)
        paths = _BestPaths(edges, len(text))
        # Relax all segments together, one position at a time, until only the long segments remain.
        depths = np.minimum(
            edges.ends - paths.stretch_start[edges.starts], LONG_SEGMENT_THRESHOLD + 1
        )
        edges = edges.take(
            np.argsort(
                depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
            )
        )
        bounds = np.unique(
            np.cumsum(np.bincount(depths, minlength=1)[: LONG_SEGMENT_THRESHOLD + 1])
        ).tolist()
        for low, high in pairwise(bounds):
            candidates = edges.take(slice(low, high))
            paths.settle(candidates.take(self._relax(candidates, paths)))
        for block in edges.take(slice(bounds[-1], None)).in_blocks():
            paths.settle(block.take(self._relax_in_turn(block, paths)))
        ends = paths.token_ends()
        return ends, paths.last[ends]


class UnigramLattice(Lattice):
    """Viterbi search for the path with the highest total piece score (Kudo 2018).

    A piece's ID is its index in ``scores``. Ties between paths to a position are broken by the longer last piece.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__({piece: piece_id for piece_id, piece in enumerate(scores)})
        self._is_character = np.array([len(piece) == 1 for piece in scores])
        self._scores = np.array([*scores.values(), 0, 0], float)
        self._scores[_UNKNOWN] = min(scores.values()) - _UNKNOWN_PENALTY

    def _edges(self, text: bytes) -> _Edges:
        """Add byte-level fallback edges for each out-of-vocabulary character, even where a longer piece covers it."""
        edges = super()._edges(text)
        char_edges = edges.take(self._is_character[edges.pieces])
        is_unknown = np.ones(len(text), bool)
        is_unknown[
            concatenated_ranges(char_edges.starts, char_edges.ends - char_edges.starts)
        ] = False
        starts = np.flatnonzero(is_unknown)
        is_continuation = np.frombuffer(text, np.uint8)[starts] >> 6 == 0b10
        unknown_edges = _Edges(
            starts, starts + 1, np.where(is_continuation, _UNKNOWN_REST, _UNKNOWN)
        )
        return _Edges(*map(np.concatenate, zip(edges, unknown_edges)))

    def _relax(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        path_scores = (
            np.where(paths.is_joint[edges.starts], 0, paths.score[edges.starts])
            + self._scores[edges.pieces]
        )
        order = np.lexsort((edges.starts, -path_scores, edges.ends))
        best_indices = order[np.diff(edges.ends[order], prepend=-1) != 0]
        paths.score[edges.ends[best_indices]] = path_scores[best_indices]
        return best_indices

    def _relax_in_turn(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        # Scores reset at each cut point, so treat edges starting there as if they started at position 0.
        starts = np.where(paths.is_joint[edges.starts], 0, edges.starts)
        ends = edges.ends.tolist()
        scores = dict(zip(starts.tolist(), paths.score[starts].tolist()))
        best_by_end = {}
        for index, (start, end, piece_score) in enumerate(
            zip(starts.tolist(), ends, self._scores[edges.pieces].tolist())
        ):
            if end not in best_by_end or scores[start] + piece_score > scores[end]:
                scores[end], best_by_end[end] = scores[start] + piece_score, index
        paths.score[list(best_by_end)] = [scores[end] for end in best_by_end]
        return np.array(list(best_by_end.values()))


class BytePairLattice(Lattice):
    """Finds the unique path produced by BPE merges ranked by ``scores``. A piece's ID is its index in ``scores``.

    Byte-pair encoding repeatedly merges the two adjacent symbols that form the highest-scoring piece. A sequence of
    pieces is a valid encoding if and only if every piece and every adjacent pair is unchanged when encoded on its own
    (Berglund and van der Merwe 2023). An edge is therefore selected if it is compatible with the piece ending at its
    start, and exactly one edge per end position is.
    """

    def __init__(self, scores: dict[str, float]):
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
        self._count = len(scores)
        max_steps = max(map(len, scores))
        # Merge history of each piece encoded on its own: each merge's score, and the first and last symbols before it.
        self._merges = np.full((self._count, max_steps), -np.inf, np.float32)
        self._heads, self._tails = np.zeros((2, self._count, max_steps), np.int32)
        super().__init__(
            {
                piece: piece_ids[piece]
                for piece in scores
                if self._trace(piece, scores, piece_ids)
            }
        )
        splits = (
            (piece[:i], piece[i:]) for piece in scores for i in range(1, len(piece))
        )
        pair_scores = {
            piece_ids[prefix] * self._count + piece_ids[suffix]: scores[prefix + suffix]
            for prefix, suffix in splits
            if prefix in scores and suffix in scores
        }
        self._joins, self._join_scores = map(
            np.array, zip(*sorted(pair_scores.items()), (self._count**2, -np.inf))
        )
        self._remembered = np.full(_PAIR_CACHE_SIZE, -1)

    def _trace(
        self, piece: str, scores: dict[str, float], piece_ids: dict[str, int]
    ) -> bool:
        """Record the merges applied to a piece's characters. Return whether they produce the whole piece."""
        symbols, piece_id = list(piece), piece_ids[piece]
        for step in range(len(piece)):
            self._heads[piece_id, step], self._tails[piece_id, step] = (
                piece_ids[symbols[0]],
                piece_ids[symbols[-1]],
            )
            merge_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            self._merges[piece_id, step] = best_score = max(
                merge_scores, default=-np.inf
            )
            if best_score == -np.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return len(symbols) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each pair of pieces. Return True where no merge across their boundary takes priority."""
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(active):
            left_index = (left[active], left_step[active])
            right_index = (right[active], right_step[active])
            left_score = self._merges[left_index]
            right_score = self._merges[right_index]
            boundary_keys = (
                self._tails[left_index].astype(np.int64) * self._count
                + self._heads[right_index]
            )
            positions = np.searchsorted(self._joins, boundary_keys)
            boundary_score = np.where(
                self._joins[positions] == boundary_keys,
                self._join_scores[positions],
                -np.inf,
            )
            # Break score ties in favor of the leftmost merge.
            is_compatible[active] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[active] += left_score >= right_score
            right_step[active] += left_score < right_score
            active = active[
                is_compatible[active] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_compatible

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize :meth:`_stay_apart` in a fixed-size cache whose entries are ``2 * pair_key + result``."""
        pair_keys = left * self._count + right
        entries = self._remembered[pair_keys % _PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, self._count)
            )
            self._remembered[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _relax(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        is_valid = paths.is_joint[edges.starts]
        interior_indices = np.flatnonzero(~is_valid)
        is_valid[interior_indices] = self._may_follow(
            paths.last[edges.starts[interior_indices]], edges.pieces[interior_indices]
        )
        return np.flatnonzero(is_valid)

    def _relax_in_turn(self, edges: _Edges, paths: _BestPaths) -> np.ndarray:
        """Check all adjacent edges for compatibility in one vectorized pass, so the loop only propagates selections."""
        low, high = (
            edges.ends.searchsorted(edges.starts, side) for side in ("left", "right")
        )
        predecessor_counts = np.where(paths.is_joint[edges.starts], 0, high - low)
        ready_indices = np.flatnonzero(predecessor_counts == 0)
        best_indices = set(
            ready_indices[self._relax(edges.take(ready_indices), paths)].tolist()
        )
        predecessors = concatenated_ranges(low, predecessor_counts)
        successors = list_parent_indices(predecessor_counts)
        is_compatible = self._may_follow(
            edges.pieces[predecessors], edges.pieces[successors]
        )
        for left, right in zip(
            predecessors[is_compatible].tolist(), successors[is_compatible].tolist()
        ):
            if left in best_indices:
                best_indices.add(right)
        return np.fromiter(best_indices, np.int64)
