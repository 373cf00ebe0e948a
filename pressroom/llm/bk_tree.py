"""BK-trees over 64-bit fingerprints, built and searched with numpy, many trees at a time.

The child of a node is keyed by its Hamming distance to the node.  By the
triangle inequality a search with radius r needs to follow only the edges
whose key lies within r of the query's own distance to the node.
"""

from __future__ import annotations

import numpy as np

# Queries that walk the trees together; bounds the memory of a search.
QUERIES_AT_ONCE = 2048


class Forest:
    """One BK-tree for each distinct value of ``tree``; ``points`` are distinct within a tree."""

    def __init__(self, tree: np.ndarray, points: np.ndarray):
        self.points = points
        self.trees, self.roots = np.unique(tree, return_index=True)
        at = self.roots[np.searchsorted(self.trees, tree)]
        waiting = np.setdiff1d(np.arange(len(points)), self.roots)
        at, keys, nodes = at[waiting], [], []
        while waiting.size:
            # Of the points that reach a node at the same distance the first becomes its child.
            key = at * 65 + np.bitwise_count(points[waiting] ^ points[at])
            edges, first, edge = np.unique(key, return_index=True, return_inverse=True)
            children = waiting[first]
            keys.append(edges)
            nodes.append(children)
            rest = np.ones(len(waiting), dtype=bool)
            rest[first] = False
            at, waiting = children[edge][rest], waiting[rest]
        keys, nodes = np.concatenate([*keys, np.empty(0, np.int64)]), np.concatenate([*nodes, np.empty(0, np.int64)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.nodes = keys[order].astype(np.int64), nodes[order].astype(np.int64)

    def within(self, tree: np.ndarray, queries: np.ndarray, radius: int):
        """Pairs (query index, point index) at most ``radius`` bits apart in the query's tree, in pieces."""
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            query = np.arange(start, min(start + QUERIES_AT_ONCE, len(queries)))
            place = np.minimum(np.searchsorted(self.trees, tree[query]), len(self.trees) - 1)
            query, place = query[self.trees[place] == tree[query]], place[self.trees[place] == tree[query]]
            node = self.roots[place]
            while query.size:
                distance = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
                near = distance <= radius
                yield query[near], node[near]
                low = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), side="right")
                edges = high - low
                query = np.repeat(query, edges)
                first = np.repeat(low - np.concatenate([[0], np.cumsum(edges)[:-1]]), edges)
                node = self.nodes[first + np.arange(len(first))]


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of 0 .. n-1 the smallest number reachable over the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
