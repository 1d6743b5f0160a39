"""Content-defined anchors for sliding word windows, computed by recompression (Jeż 2015).

Each level first replaces every run of equal symbols with a new symbol, then partitions the symbols into left and right
sets and replaces every left-right pair. Symbol IDs and sides are derived from content hashes, so all tasks in a job
parse consistently without a shared dictionary. Each symbol tracks its context: the range of words that determined its
creation. The same symbol is created wherever those words occur, so the symbols whose context lies inside a window
depend only on that window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stockpot.llm.words import hash_pairs, mix

# Each level shortens the parse by a quarter on average. Levels are added until a typical symbol reaches anchor length.
_LEVEL_GROWTH_FACTOR = 4 / 3
_ANCHORS_PER_WINDOW = 6
_LENGTH_BITS = 5
_WORDS_PER_CHUNK = 2**16


class _Parse(NamedTuple):
    """A symbol sequence in which symbol ``i`` covers words ``cuts[i]:cuts[i + 1]`` and has context ``low[i]:high[i]``."""

    names: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def looking(
        self, depends_on_right: np.ndarray, depends_on_left: np.ndarray
    ) -> _Parse:
        """Extend each context to include those of the neighbors it depends on. Masks have one entry per inner boundary."""
        low, high = self.low.copy(), self.high.copy()
        for current, neighbor, mask in (
            (slice(-1), slice(1, None), depends_on_right),
            (slice(1, None), slice(-1), depends_on_left),
        ):
            low[current] = np.minimum(
                low[current], np.where(mask, self.low[neighbor], low[current])
            )
            high[current] = np.maximum(
                high[current], np.where(mask, self.high[neighbor], high[current])
            )
        return self._replace(low=low, high=high)

    def merged(self, merge_mask: np.ndarray) -> tuple[_Parse, np.ndarray]:
        """Merge symbols across the inner boundaries in ``merge_mask``. Return the parse and the new symbols' indices."""
        boundaries = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        first, last = boundaries[:-1], boundaries[1:] - 1
        new_indices = np.flatnonzero(last > first)
        symbol_ids = self.names[first]
        symbol_ids[new_indices] = hash_pairs(
            hash_pairs(symbol_ids[new_indices], last[new_indices] - first[new_indices]),
            self.names[last[new_indices]],
        )
        low, high = self.low[first], self.high[first]
        removed_boundaries = np.flatnonzero(merge_mask)
        target_indices = removed_boundaries - np.arange(len(removed_boundaries))
        np.minimum.at(low, target_indices, self.low[removed_boundaries + 1])
        np.maximum.at(high, target_indices, self.high[removed_boundaries + 1])
        return _Parse(symbol_ids, self.cuts[boundaries], low, high), new_indices


def _compress_runs(parse: _Parse, word_hashes: np.ndarray) -> tuple[_Parse, np.ndarray]:
    """Merge runs of equal symbols. One adjacent word usually rules out an equal neighbor, which keeps contexts short."""
    first_words = word_hashes[parse.cuts[:-1]]
    last_words = word_hashes[parse.cuts[1:] - 1]
    same_start = first_words[:-1] == first_words[1:]
    same_end = last_words[:-1] == last_words[1:]
    parse = parse.looking(same_start, same_end)
    low = np.minimum(parse.low, parse.cuts[:-1] - 1)
    high = np.maximum(parse.high, parse.cuts[1:] + 1)
    return parse._replace(low=low, high=high).merged(
        same_start & same_end & (parse.names[:-1] == parse.names[1:])
    )


def _compress_pairs(parse: _Parse, level: int) -> tuple[_Parse, np.ndarray]:
    is_left = (parse.names >> level & 1).astype(bool)
    return parse.looking(is_left[:-1], ~is_left[1:]).merged(is_left[:-1] & ~is_left[1:])


class _RangeMaxTable:
    """Sparse table that tracks each window's maximum under range updates. Entries in row ``k`` span ``2 ** k`` windows."""

    def __init__(self, count: int, max_width: int):
        self._table = np.zeros((max_width.bit_length(), count), np.uint64)

    def offer(self, first: np.ndarray, last: np.ndarray, values: np.ndarray) -> None:
        row = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for start in (first, last + 1 - (1 << row)):
            np.maximum.at(
                self._table.ravel(), row * self._table.shape[1] + start, values
            )

    def best(self) -> np.ndarray:
        for row in range(len(self._table) - 1, 0, -1):
            parent = self._table[row]
            child = self._table[row - 1]
            half_width = 1 << (row - 1)
            np.maximum(child, parent, out=child)
            np.maximum(child[half_width:], parent[:-half_width], out=child[half_width:])
        return self._table[0]


def _compute_chunk_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    target_length = min(max(1, window // _ANCHORS_PER_WINDOW), 2**_LENGTH_BITS - 1)
    candidates = _RangeMaxTable(len(word_hashes), window)

    def add_candidates(parse: _Parse, indices: np.ndarray) -> None:
        first = np.maximum(parse.high[indices] - window, 0)
        last = parse.low[indices]
        valid = np.flatnonzero(first <= last)
        indices = indices[valid]
        length = np.minimum(
            parse.cuts[indices + 1] - parse.cuts[indices], target_length
        ).astype(np.uint64)
        candidates.offer(
            first[valid],
            last[valid],
            length << (64 - _LENGTH_BITS) | mix(parse.names[indices]) >> _LENGTH_BITS,
        )

    boundaries = np.arange(len(word_hashes) + 1, dtype=np.int32)
    parse = _Parse(word_hashes, boundaries, boundaries[:-1], boundaries[1:])
    add_candidates(parse, boundaries[:-1])
    for level in range(int(np.log(target_length) / np.log(_LEVEL_GROWTH_FACTOR)) + 1):
        parse, run_indices = _compress_runs(parse, word_hashes)
        add_candidates(parse, run_indices)
        parse, pair_indices = _compress_pairs(parse, level)
        add_candidates(parse, pair_indices)
    return candidates.best()


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return an anchor for the ``window`` word hashes starting at each position. Equal windows get the same anchor.

    The anchor identifies the longest symbol whose context lies inside the window. Lengths are capped at a sixth of the
    window, and ties are broken by hash. Adjacent windows usually share an anchor, while unrelated ones rarely collide.
    Since an anchor depends only on its window, long texts are parsed in overlapping chunks of bounded size.
    """
    starts = range(0, len(word_hashes), _WORDS_PER_CHUNK)
    chunk_anchors = (
        _compute_chunk_anchors(
            word_hashes[start : start + _WORDS_PER_CHUNK + window - 1], window
        )
        for start in starts
    )
    return np.concatenate(
        [word_hashes[:0], *(anchors[:_WORDS_PER_CHUNK] for anchors in chunk_anchors)]
    )
