"""A lexicographic trie over distinct rows of whole numbers, for distances to a few entries.

Rows that begin alike share a path. The squared distance of a row to an entry is a sum over
dimensions, so it is added up once for each common beginning. The trie is kept as its
sorted rows: a node is a range of them.
"""

from __future__ import annotations

import numpy as np

# Rows below which a subtree is finished level by level, all nodes of a level at once.
BLOCK = 8192


class Trie:
    """``rows`` (sorted, distinct), ``weights`` (how often each was given), ``places`` (of the given rows)."""

    def __init__(self, given: np.ndarray):
        n, self.width = given.shape
        order = np.lexsort(given.T[::-1]) if self.width else np.arange(n)
        ordered = given[order]
        differs = ordered[1:] != ordered[:-1]
        new = np.concatenate([[True], differs.any(1)])[:n]
        self.rows = ordered[new]
        self.weights = np.diff(np.append(np.flatnonzero(new), n))
        self.places = np.empty(n, np.int64)
        self.places[order] = np.cumsum(new) - 1
        self._index()

    @classmethod
    def of_sorted(cls, rows: np.ndarray, weights: np.ndarray) -> Trie:
        """The trie of rows that another one has sorted."""
        trie = cls.__new__(cls)
        trie.rows, trie.weights, trie.width = rows, weights, rows.shape[1]
        trie._index()
        return trie

    def _index(self) -> None:
        """``shared``: the number of first dimensions in which a row equals the one before it."""
        self.shared = np.full(len(self.rows), -1)
        if self.width and len(self.rows):
            self.shared[1:] = (self.rows[1:] != self.rows[:-1]).argmax(1)

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct row, the place of its nearest entry, ties to the first, and the squared distance.

        Goes depth first. A frame is a run of neighbouring nodes of one depth, with the distances that
        their common beginnings have to all entries. Large frames are cut into runs of their children, so
        that little is held at once.
        """
        best, distance = np.zeros(len(self.rows), np.int64), np.zeros(len(self.rows), np.int64)
        frames = [(0, len(self.rows), 0, np.zeros(1, np.int64), np.zeros((1, len(entries)), np.int64))]
        while frames:
            low, high, depth, starts, so_far = frames.pop()
            while depth < self.width:
                children = low + np.flatnonzero(self.shared[low:high] <= depth)
                children[:1] = low
                parents = np.searchsorted(starts, children, side="right") - 1
                so_far = so_far[parents] + (self.rows[children, depth, None].astype(np.int64) - entries[:, depth]) ** 2
                starts, depth = children, depth + 1
                if high - low > BLOCK:
                    break
            if depth == self.width and len(starts) == high - low:
                best[low:high] = so_far.argmin(1)
                distance[low:high] = so_far.min(1)
                continue
            # Runs of nodes with about BLOCK rows; a larger node is a run by itself.
            _, first = np.unique((starts - low) // BLOCK, return_index=True)
            cuts = [*first, len(starts)]
            for a, b in reversed(list(zip(cuts, cuts[1:]))):
                end = int(starts[b]) if b < len(starts) else high
                frames.append((int(starts[a]), end, depth, starts[a:b], so_far[a:b]))
        return best, distance

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per entry, the sum of the given rows nearest to it, and their number."""
        best, _ = self.nearest(entries)
        total = np.zeros(entries.shape, np.int64)
        np.add.at(total, best, self.rows * self.weights[:, None])
        return total, np.bincount(best, self.weights, len(entries)).astype(np.int64)
