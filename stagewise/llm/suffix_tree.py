"""Suffix trees, and how far two places of a sequence go on alike."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``symbols`` (positive integers) and an end mark, built from left to right (Ukkonen).

    ``start`` and ``stop`` bound the part of the sequence on the edge to a node; ``children`` maps
    the first symbol of an edge to its node and is None for a leaf.
    """

    def __init__(self, symbols: list[int]) -> None:
        self.text = text = [*symbols, 0]
        self.start, self.stop, self.children = start, stop, children = [0], [0], [{}]
        link, size = [0], len(text)
        node, edge, length, left = 0, 0, 0, 0
        for i, symbol in enumerate(text):
            left += 1
            unlinked = 0
            while left:
                if not length:
                    edge = i
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(start)
                    start.append(i)
                    stop.append(size)
                    children.append(None)
                    link.append(0)
                    branch = node
                else:
                    on_edge = min(stop[child], i + 1) - start[child]
                    if length >= on_edge:
                        edge, length, node = edge + on_edge, length - on_edge, child
                        continue
                    middle = start[child] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    branch = len(start)
                    start += [start[child], i]
                    stop += [middle, size]
                    children += [{text[middle]: child, symbol: branch + 1}, None]
                    link += [0, 0]
                    children[node][text[edge]] = branch
                    start[child] = middle
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, i - left + 1

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in alphabetical order, and the length of what each shares with the one before.

        The tour around the tree goes from one leaf to the next over their lowest common ancestor,
        whose depth is that length.  With ``falling`` the alphabet is reversed; the end mark stays first.
        """
        suffixes, turns, turn = [], [], None
        stack = [(0, 0)]
        start, stop, children = self.start, self.stop, self.children
        while stack:
            node, above = stack.pop()
            if turn is None:
                turn = above
            below = children[node]
            if below is None:
                suffixes.append(start[node] - above)
                turns.append(turn)
                turn = None
                continue
            depth = above + stop[node] - start[node]
            order = sorted(below, reverse=not falling)
            if falling and order[0] == 0:
                order = [*order[1:], 0]
            stack += [(below[symbol], depth) for symbol in order]
        return np.array(suffixes), np.array(turns)


class CommonLength:
    """How many symbols the suffixes at two places share, in constant time for each pair.

    It is the least turn of the tour between their leaves, read from a table of the least
    turns in all stretches whose length is a power of two.
    """

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.least = [turns.astype(np.int32)]
        width = 1
        while 2 * width <= len(turns):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For places that differ, pair by pair."""
        low, high = np.sort([self.rank[first], self.rank[second]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][low[own] + 1], self.least[k][high[own] + 1 - (1 << k)])
        return found
