"""BK-trees over 64-bit fingerprints, many of them at once."""

from __future__ import annotations

import numpy as np

#: Fingerprints that searches running side by side can visit, which bounds their memory.
VISITS_AT_ONCE = 4_000_000

_LABELS = 65


class BkForest:
    """One tree for each value of ``tree``, over the fingerprints that have it.

    A node has at most one child at each Hamming distance; what lies at this distance from
    the node hangs below it.  All trees grow by one level at a time.
    """

    def __init__(self, prints: np.ndarray, tree: np.ndarray) -> None:
        self.prints = prints
        _, first, which, self.sizes = np.unique(tree, return_index=True, return_inverse=True, return_counts=True)
        self.root = first[which]
        self.sizes = self.sizes[which]
        rest = np.flatnonzero(self.root != np.arange(len(prints)))
        at, edges, children = self.root[rest], [], []
        while len(rest):
            edge = at * _LABELS + np.bitwise_count(prints[rest] ^ prints[at])
            kinds, first, which = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(kinds)
            children.append(rest[first])
            at = rest[first][which]
            below = at != rest
            rest, at = rest[below], at[below]
        edges, children = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def _search(self, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        found = []
        node = self.root[query]
        while len(query):
            distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            found.append((query[near], node[near]))
            low = np.searchsorted(self.edges, node * _LABELS + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * _LABELS + np.minimum(distance + radius, _LABELS - 1), side="right")
            count = high - low
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), self.children[np.repeat(low, count) + within]
        return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])

    def groups(self, radius: int) -> np.ndarray:
        """For each fingerprint, the first of those in its tree that steps of at most ``radius`` lead to.

        Each fingerprint is searched for in its own tree, following only edges whose distance differs
        by at most ``radius`` from that of the node.
        """
        least = np.arange(len(self.prints))
        queries = np.flatnonzero(self.sizes > 1)
        portion = np.cumsum(self.sizes[queries]) // VISITS_AT_ONCE
        for part in np.split(queries, np.flatnonzero(np.diff(portion)) + 1):
            if len(part):
                least = joined(least, *self._search(part, radius))
        return least


def joined(least: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``least`` (the first member of each one's group) once the groups of ``first`` and ``second`` are joined, pair by pair."""
    while True:
        a, b = least[first], least[second]
        apart = a != b
        if not apart.any():
            return least
        least = least.copy()
        np.minimum.at(least, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (least[least] != least).any():
            least = least[least]
