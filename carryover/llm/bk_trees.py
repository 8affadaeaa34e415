"""Batched construction and search of Burkhard-Keller trees over 64-bit fingerprints.

A tree is stored as an array of fingerprints, root first, and an array of parent indices. Each
edge is keyed by the Hamming distance between the child and its parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from carryover.llm.arrays import iter_batch_spans, lengths_to_offsets, concat_ranges

BITS = 64
# Edge keys are encoded as ``parent * _NUM_DISTANCES + distance``, so a node's edges sort together.
_NUM_DISTANCES = BITS + 1
_VISIT_BATCH_SIZE = 1 << 18


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between signed 64-bit fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _roots(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(offsets[:-1], np.diff(offsets))


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per segment of distinct fingerprints and return each node's parent index.

    Indices are relative to the tree, and a root's parent is -1. All nodes are inserted together,
    level by level: the first to reach a free edge takes it, and the rest descend into its subtree.
    """
    roots = _roots(offsets)
    parents = np.full(len(fingerprints), -1, np.int32)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    current = roots[pending]
    while len(pending):
        edge_keys = current * _NUM_DISTANCES + hamming(
            fingerprints[pending], fingerprints[current]
        )
        _, first_idx, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        inserted = pending[first_idx]
        parents[inserted] = current[first_idx] - roots[inserted]
        pending = np.delete(pending, first_idx)
        current = np.delete(inserted[inverse], first_idx)
    return parents


class BKForest:
    """A search index over the trees built by :func:`build_trees`."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, offsets: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._roots = offsets[:-1]
        children = np.flatnonzero(parents >= 0)
        parent_idx = (parents + _roots(offsets))[children]
        edge_keys = parent_idx * _NUM_DISTANCES + hamming(
            fingerprints[children], fingerprints[parent_idx]
        )
        order = np.argsort(edge_keys)
        self._edges = edge_keys[order]
        self._children = children[order]

    def within(
        self, probes: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices for matches within ``radius`` in the probe's tree.

        From a node at distance d, only edges keyed d - radius to d + radius can lead to a match.
        """
        stack = [(np.arange(len(probes)), self._roots[tree_ids])]
        while stack:
            probe_idx, node_idx = stack.pop()
            distance = hamming(probes[probe_idx], self._fingerprints[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            min_keys = node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_keys = node_idx * _NUM_DISTANCES + np.minimum(distance + radius, BITS)
            edge_starts = np.searchsorted(self._edges, min_keys)
            edge_counts = np.searchsorted(self._edges, max_keys, "right") - edge_starts
            for start, stop in iter_batch_spans(
                lengths_to_offsets(edge_counts), _VISIT_BATCH_SIZE
            ):
                edge_idx = concat_ranges(
                    edge_starts[start:stop], edge_counts[start:stop]
                )
                if len(edge_idx):
                    next_probe_idx = np.repeat(
                        probe_idx[start:stop], edge_counts[start:stop]
                    )
                    stack.append((next_probe_idx, self._children[edge_idx]))
