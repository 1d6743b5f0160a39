"""Multi-pattern search over a batch of text using a suffix array."""

from __future__ import annotations

import numpy as np

from stockpot.functions.arrays import concatenated_ranges, list_parent_indices

# This byte never occurs in valid UTF-8, so no pattern can match across it.
SEPARATOR = b"\xff"

_KEY_BYTES = 8


def _build_suffix_array(keys: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by their first ``depth`` bytes, using prefix doubling (Manber and Myers 1993)."""
    order, prefix_len = np.argsort(keys), _KEY_BYTES
    sorted_keys = keys[order]
    while prefix_len < depth:
        ranks = np.full(len(order) + prefix_len, len(order))
        ranks[order] = sorted_ranks = np.append(
            0, np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        )
        sorted_keys = sorted_ranks << 32 | ranks[order + prefix_len]
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
        prefix_len = 2 * prefix_len
    return order


class Patterns:
    """UTF-8 search patterns, each stored as the lower and upper bounds of its matches in 8-byte keys."""

    def __init__(self, patterns: list[bytes]):
        self.lengths = np.array([len(pattern) for pattern in patterns])
        width = -(-self.lengths.max() // _KEY_BYTES) * _KEY_BYTES

        def pad(fill_byte: bytes) -> np.ndarray:
            data = b"".join(pattern.ljust(width, fill_byte) for pattern in patterns)
            return np.frombuffer(data, np.uint8).reshape(-1, width)

        self._bytes = pad(SEPARATOR)
        self._least, self._greatest = (
            rows.view(">u8").astype(np.uint64) for rows in (pad(b"\0"), self._bytes)
        )

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and pattern index of every match in ``text``."""
        data = np.frombuffer(
            text + SEPARATOR * (self._bytes.shape[1] + _KEY_BYTES), np.uint8
        )
        keys = np.ndarray(len(data) - _KEY_BYTES, ">u8", data, strides=1).astype(
            np.uint64
        )
        candidates = np.flatnonzero(
            (np.bincount(data, minlength=256) > 0)[self._bytes].all(axis=1)
        )
        depth = self.lengths[candidates].max(initial=0)
        suffixes = _build_suffix_array(keys[: len(text)], depth)

        def bisect(
            low: np.ndarray,
            high: np.ndarray,
            offset: int,
            bound: np.ndarray,
            compare: np.ufunc,
        ) -> np.ndarray:
            while (active := low < high).any():
                middle = (low + high) // 2
                is_before = active & compare(
                    keys[suffixes.take(middle, mode="clip") + offset], bound
                )
                low = np.where(is_before, middle + 1, low)
                high = np.where(is_before, high, middle)
            return low

        low = np.zeros(len(candidates), np.int64)
        high = np.full(len(candidates), len(text))
        for column, offset in enumerate(range(0, depth, _KEY_BYTES)):
            rows = np.flatnonzero((self.lengths[candidates] > offset) & (low < high))
            low[rows] = bisect(
                low[rows],
                high[rows],
                offset,
                self._least[candidates[rows], column],
                np.less,
            )
            high[rows] = bisect(
                low[rows],
                high[rows],
                offset,
                self._greatest[candidates[rows], column],
                np.less_equal,
            )
        return (
            suffixes[concatenated_ranges(low, high - low)],
            candidates[list_parent_indices(high - low)],
        )
