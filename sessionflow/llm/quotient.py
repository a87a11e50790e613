"""Counting quotient filters: exact counters of keys that store only a part of each key.

A key is a row of one or two 64-bit numbers. An invertible mix spreads the first numbers evenly. The first bits of a
mixed key, its quotient, are told by the entry's place; only the others, its remainder, are stored, so no key is lost
and each can be given back. Filters are sorted, so those of many shards merge like sorted lists. A filter is cut by its
first bits into slices that merge apart from each other.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_ODD = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_BACK = tuple(pow(m, -1, 1 << 64) for m in _ODD)
_HALF = np.uint64(32)


def spread(x: np.ndarray) -> np.ndarray:
    """64-bit numbers evenly spread, each to another one."""
    x = x ^ x >> _HALF
    for m in _ODD:
        x = x * np.uint64(m)
        x ^= x >> _HALF
    return x


def _gathered(x: np.ndarray) -> np.ndarray:
    """What ``spread`` began with."""
    x = x.copy()
    for m in reversed(_BACK):
        x ^= x >> _HALF
        x = x * np.uint64(m)
    return x ^ x >> _HALF


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys whose first number is evenly spread and depends on all; ``unmixed`` takes it back."""
    out = keys.copy()
    for other in keys.T[1:]:
        out[:, 0] ^= spread(other)
    out[:, 0] = spread(out[:, 0])
    return out


def unmixed(keys: np.ndarray) -> np.ndarray:
    out = keys.copy()
    out[:, 0] = _gathered(out[:, 0])
    for other in keys.T[1:]:
        out[:, 0] ^= spread(other)
    return out


def merged(filters: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Mixed keys in order and their counts, added up over ``filters`` of the same form."""
    parts = list(filters)
    keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.lexsort(keys.T[::-1])
    return _added(keys[order], counts[order])


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter of unsorted ``keys``."""
    own = mixed(keys)
    own = np.sort(own, axis=0) if own.shape[1] == 1 else own[np.lexsort(own.T[::-1])]
    return _added(own, np.ones(len(own), np.int64))


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    new = (keys[1:] != keys[:-1]).any(1)
    first = np.flatnonzero(np.concatenate([[True], new])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _quotient_bits(slice_bits: int) -> int:
    """Bits that are not stored: those of the slice and at least four more, so that whole bytes remain."""
    return (slice_bits + 11) // 8 * 8


def packed(keys: np.ndarray, counts: np.ndarray, slice_bits: int) -> list[tuple[int, bytes, bytes, bytes, bytes]]:
    """A filter's slices that hold something: number, entries of each quotient, remainders, counts and counts above 254."""
    bits = _quotient_bits(slice_bits)
    quotients = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64)
    within = bits - slice_bits
    remainders = np.delete(np.ascontiguousarray(keys).view(np.uint8), np.s_[8 - bits // 8 : 8], 1)
    small = np.minimum(counts, 255).astype(np.uint8)
    slices, first = np.unique(quotients >> within, return_index=True)
    out = []
    for number, a, b in zip(slices.tolist(), first, [*first[1:], len(keys)]):
        runs = np.bincount(quotients[a:b] & (1 << within) - 1, minlength=1 << within).astype(np.uint32)
        large = counts[a:b][small[a:b] == 255].astype(np.int64)
        out.append((number, runs.tobytes(), remainders[a:b].tobytes(), small[a:b].tobytes(), large.tobytes()))
    return out


def unpacked(number: int, runs: bytes, remainders: bytes, counts: bytes, large: bytes, slice_bits: int, columns: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The filter that a slice of ``packed`` holds, with keys of ``columns`` numbers."""
    bits = _quotient_bits(slice_bits)
    runs_ = np.frombuffer(runs, np.uint32)
    quotients = np.repeat(np.arange(len(runs_), dtype=np.uint64), runs_) + np.uint64(number << (bits - slice_bits))
    wide, told = np.zeros((len(quotients), 8 * columns), np.uint8), 8 - bits // 8
    stored = np.frombuffer(remainders, np.uint8).reshape(len(quotients), 8 * columns - bits // 8)
    wide[:, :told], wide[:, 8:] = stored[:, :told], stored[:, told:]
    keys = wide.view(np.uint64)
    keys[:, 0] |= quotients << np.uint64(64 - bits)
    counts_ = np.frombuffer(counts, np.uint8).astype(np.int64)
    counts_[counts_ == 255] = np.frombuffer(large, np.int64)
    return keys, counts_
