"""A frequent-pattern tree (FP-tree; Han, Pei and Yin 2000) over the rows a task holds in memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOT = -1


class PatternTree(NamedTuple):
    """A prefix tree in which rows that start with the same items share a path.

    Each node stores its item's index in the flattened rows (``place``), its ``parent``, and the total ``weight`` of
    the rows that pass through it.
    """

    place: np.ndarray
    parent: np.ndarray
    weight: np.ndarray

    @classmethod
    def grow(
        cls, items: np.ndarray, lengths: np.ndarray, multiplicities: np.ndarray
    ) -> PatternTree:
        """Build the tree level by level from rows given as flattened integer ``items`` and per-row ``lengths``."""
        items = np.unique(items, return_inverse=True)[1]
        ends = np.cumsum(lengths)
        cursors = np.array(
            [ends - lengths, ends, np.full(len(ends), ROOT), multiplicities]
        )
        levels, num_nodes = [], 0
        while (cursors := cursors[:, cursors[0] < cursors[1]]).size:
            position, end, node, row_weights = cursors
            _, first_indices, child = np.unique(
                node * len(items) + items[position],
                return_index=True,
                return_inverse=True,
            )
            node_weights = np.zeros(len(first_indices), np.int64)
            np.add.at(node_weights, child, row_weights)
            levels.append([position[first_indices], node[first_indices], node_weights])
            cursors = np.array([position + 1, end, num_nodes + child, row_weights])
            num_nodes = num_nodes + len(first_indices)
        return cls(*np.concatenate(levels, axis=1))

    def ancestry(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(nodes, ancestors)`` arrays covering each pair once: parents first, then grandparents, and so on."""
        nodes = np.arange(len(self.parent))
        ancestors = self.parent
        while (has_ancestor := ancestors != ROOT).any():
            nodes = nodes[has_ancestor]
            ancestors = ancestors[has_ancestor]
            yield nodes, ancestors
            ancestors = self.parent[ancestors]
