"""One-dimensional cutting stock by column generation.

Items of known lengths are put into as few bins of one capacity as possible. Only the
histogram of lengths matters, so the work does not grow with the number of items.
A column is a pattern: how many items of each length share a bin. A linear program
over the patterns so far puts a price on each length; a knapsack by dynamic programming finds the
most valuable new pattern; when none is worth more than a bin, the program is solved.
"""

from __future__ import annotations

import numpy as np

# The program counts as solved once its bins are within this share of the least possible.
TOLERANCE = 1e-3
# Exchanges between two knapsacks, for each length.
EXCHANGES = 5
# Patterns stay at hand while they are worth this share of a bin.
KEPT_WORTH = 0.98
# The search may take so many knapsacks. Where hardly any sequence has room left, many patterns are worth
# almost a bin, and proving the last thousandths takes longest.
ROUNDS = 150


def length_classes(capacity: int, exact: int = 64) -> np.ndarray:
    """Lengths that items are rounded up to: all up to ``exact``, then steps of about 1/``exact``."""
    out = [0]
    while out[-1] < capacity:
        out.append(min(capacity, out[-1] + max(1, out[-1] // exact)))
    return np.array(out[1:])


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each length, the most valuable pattern that holds it: one a column. ``lengths`` ascend."""
    best, item = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    left = np.zeros(capacity + 1, np.int64)  # room left once the item is in
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], item[room], left[room] = best[room - 1], item[room - 1], left[room - 1]
        if fits[room]:
            value = best[room - lengths[: fits[room]]] + prices[: fits[room]]
            i = int(value.argmax())
            if value[i] > best[room] + 1e-12:
                best[room], item[room], left[room] = value[i], i, room - lengths[i]
    patterns, rooms = np.eye(len(lengths)), capacity - lengths
    while len(open_ := np.flatnonzero(item[rooms] >= 0)):
        patterns[item[rooms[open_]], open_] += 1
        rooms[open_] = left[rooms[open_]]
    return patterns


def _greedy(lengths: np.ndarray, left: np.ndarray, capacity: int) -> tuple[np.ndarray, int | float]:
    """A pattern filled from the longest items down, and how many such bins the items left allow."""
    pattern, room = np.zeros(len(lengths), np.int64), capacity
    for i in np.flatnonzero(left)[::-1]:
        pattern[i] = min(np.ceil(left[i]), room // lengths[i])
        room -= pattern[i] * lengths[i]
    return pattern, (left[pattern > 0] / pattern[pattern > 0]).min()


def _start(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that cover ``wanted``, one for each length: each uses up the last of one."""
    patterns, bins, left = np.diag(capacity // lengths).astype(float), np.zeros(len(lengths)), wanted.copy()
    while left.any():
        pattern, n = _greedy(lengths, left, capacity)
        rest = np.where(pattern > 0, left - n * pattern, np.inf)
        i = int(rest.argmin())
        patterns[:, i], bins[i] = pattern, n
        left = np.maximum(left - n * pattern, 0)
        left[i] = 0
    return patterns, bins


def _improve(patterns: np.ndarray, wanted: np.ndarray, pool: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exchange patterns for better ones of the ``pool`` until none there is worth more than a bin."""
    n = len(wanted)
    inverse = np.linalg.inv(patterns)
    bins = np.maximum(inverse @ wanted, 0)
    for _ in range(EXCHANGES * n):
        worth = inverse.sum(axis=0) @ pool
        best = int(worth.argmax())
        if worth[best] <= 1 + TOLERANCE / 2:
            break
        step = inverse @ pool[:, best]
        ratio = np.full(n, np.inf)
        np.divide(bins, step, out=ratio, where=step > 1e-7)
        out = int(ratio.argmin())
        bins = np.maximum(bins - ratio[out] * step, 0)
        bins[out] = ratio[out]
        patterns[:, out] = pool[:, best]
        inverse[out] /= step[out]
        rest = np.arange(n) != out
        inverse[rest] -= np.outer(step[rest], inverse[out])
    return patterns, inverse.sum(axis=0)


def _relaxed(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Patterns and fractional numbers of bins that cover ``wanted``.

    The knapsack ends the search. Under any prices, the worth of all items over that of the best
    pattern is a number of bins that no solution can do without; the search is over once the present
    bins are within ``TOLERANCE`` of the highest such number.
    """
    # Slightly unequal demands keep exchanges from going round in circles.
    n = len(lengths)
    apart = wanted + 1e-3 * (1 + np.arange(n) * 0.618 % 1)
    patterns = _start(lengths, wanted, capacity)[0]
    pool = np.eye(n)
    prices = np.linalg.inv(patterns).sum(axis=0)
    # Prices swing at first. Averaged with a steady guess, the share of a bin, they find patterns that last.
    steady, least = lengths / capacity, 0.0
    for _ in range(ROUNDS):
        for weight in (0.0, 0.5):
            guess = np.maximum(weight * steady + (1 - weight) * prices, 0)
            found = _knapsack(lengths, guess, capacity)
            least = max(least, float(wanted @ guess / (guess @ found).max()))
            # A pattern may leave out what has no value.
            pool = np.hstack([pool, np.where(prices[:, None] > 0, found, 0)])
        if prices @ wanted <= (1 + TOLERANCE) * least:
            break
        # Patterns far below the worth of a bin seldom come back; the knapsack finds those that do.
        pool = np.unique(pool[:, prices @ pool > KEPT_WORTH], axis=1)
        patterns, prices = _improve(patterns, apart, pool)
    bins = np.maximum(np.linalg.solve(patterns, wanted), 0)
    return [(patterns[:, i].astype(np.int64), float(bins[i])) for i in range(n)]


def cut(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and whole numbers of bins that together hold exactly ``wanted`` items of each length.

    The program's numbers are rounded down; what remains, less than one bin a
    pattern, is filled in from the longest items down.
    """
    lengths, left = np.asarray(lengths), np.array(wanted, np.int64)
    used = np.flatnonzero(left)
    out = []
    if len(used):
        for own, bins in _relaxed(lengths[used], left[used].astype(float), capacity):
            if n := int(bins + 1e-9):
                pattern = np.zeros(len(lengths), np.int64)
                pattern[used] = own
                n = min([n, *(left[pattern > 0] // pattern[pattern > 0])])
                out.append((pattern, int(n)))
                left -= n * pattern
    while left.any():
        pattern, n = _greedy(lengths, left, capacity)
        out.append((pattern, int(n)))
        left -= int(n) * pattern
    return [(p, n) for p, n in out if n]
