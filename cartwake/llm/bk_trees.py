"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints, using Hamming distance.

See Burkhard and Keller, "Some Approaches to Best-Match File Searching" (1973).
"""

from collections.abc import Iterator

import numpy as np

from cartwake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    find_runs,
)

# Hamming distances range from 0 to 64.
_EDGE_LABELS = 65
# Number of (query, node) pairs visited per step.
_FRONTIER = 1 << 16


class BKForest:
    """One BK-tree per run of `fingerprints`, with run lengths `sizes`. Children are keyed by distance to the parent."""

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        self._prints = fingerprints.view(np.uint64)
        self._trees = lengths_to_run_ids(sizes)
        self._roots = lengths_to_offsets(sizes)[self._trees]
        edges = [np.zeros(0, np.int64)]
        children = [np.zeros(0, np.int64)]
        pending = np.flatnonzero(self._roots != np.arange(len(fingerprints)))
        parents = self._roots[pending]
        while len(pending):
            # The first node with each edge key becomes the child; the rest are inserted into its subtree.
            edge_keys = parents * _EDGE_LABELS + self._distances(pending, parents)
            new_edges, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(new_edges)
            children.append(pending[first_idx])
            parents = children[-1][edge_idx]
            pending, parents = pending[parents != pending], parents[parents != pending]
        order = np.argsort(np.concatenate(edges))
        self._edges = np.concatenate(edges)[order]
        self._children = np.concatenate(children)[order]

    def _distances(self, left_nodes: np.ndarray, right_nodes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            self._prints[left_nodes] ^ self._prints[right_nodes]
        ).astype(np.int64)

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, node) pairs from the same tree that are at most `radius` apart, in batches of bounded size."""
        stack = [(queries, self._roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            distances = self._distances(queries, nodes)
            yield queries[distances <= radius], nodes[distances <= radius]
            # By the triangle inequality, only edges within the radius of this distance can lead to a match.
            low = np.searchsorted(
                self._edges, nodes * _EDGE_LABELS + np.maximum(distances - radius, 0)
            )
            high = np.searchsorted(
                self._edges,
                nodes * _EDGE_LABELS + np.minimum(distances + radius + 1, _EDGE_LABELS),
            )
            queries = np.repeat(queries, high - low)
            nodes = self._children[ranges(low, high - low)]
            for start in range(0, len(nodes), _FRONTIER):
                stack.append(
                    (
                        queries[start : start + _FRONTIER],
                        nodes[start : start + _FRONTIER],
                    )
                )

    def groups(
        self, radius: int, initial_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Label each node with the lowest index in its connected component, linking same-tree nodes within `radius`.

        A link between two components can be found from either end, so one component per tree can be skipped. Queries
        run in growing batches and skip the largest component, which keeps trees full of near-duplicates cheap.
        `initial_labels` supplies precomputed components in the same format as the result.
        """
        labels = (
            np.arange(len(self._prints))
            if initial_labels is None
            else initial_labels.copy()
        )
        searched = np.zeros(len(self._prints), bool)
        queries_per_tree = 32
        while len(
            pending := np.flatnonzero(~searched & (labels != self._largest(labels)))
        ):
            queries = pending[
                ranges(0, find_runs(self._trees[pending])[1]) < queries_per_tree
            ]
            for pairs in self.within(queries, radius):
                labels = _union_groups(labels, *pairs)
            searched[queries], queries_per_tree = True, 2 * queries_per_tree
        return labels

    def _largest(self, labels: np.ndarray) -> np.ndarray:
        """Return the label of the largest component in each node's tree."""
        return np.lexsort((-np.bincount(labels, minlength=len(labels)), self._trees))[
            self._roots
        ]


def _union_groups(
    labels: np.ndarray, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> np.ndarray:
    """Merge the components of each (left, right) node pair using union-find and return the updated labels."""
    while (is_unmerged := labels[left_nodes] != labels[right_nodes]).any():
        left_nodes = labels[left_nodes[is_unmerged]]
        right_nodes = labels[right_nodes[is_unmerged]]
        np.minimum.at(
            labels,
            np.maximum(left_nodes, right_nodes),
            np.minimum(left_nodes, right_nodes),
        )
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels
