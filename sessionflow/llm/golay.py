"""Fuzzy keys for bit segments from the binary Golay code.

The (23, 12) code is perfect: every 23-bit word is within 3 bits of exactly one
codeword. A word's keys are the numbers of its nearest codeword and, if that is 3
bits away, of the 5 codewords at 4 bits. Any two words that differ in at most
2 bits then share a key.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np

BITS = 23
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# Keys of a word, the sixfold place of a word with a single key filled with it.
KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 bits, and per remainder its error words and their number."""
    high = np.array([_remainder(i << 11) for i in range(1 << 12)], np.int32)
    errors = np.zeros((1 << 11, KEYS), np.int32)
    count = np.zeros(1 << 11, np.int8)
    single = [_remainder(1 << i) for i in range(BITS)]
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            rest = word = 0
            for b in bits:
                rest ^= single[b]
                word |= 1 << b
            if weight < 4 or errors[rest, 0].item().bit_count() == 3:
                errors[rest, count[rest]] = word
                count[rest] += 1
    alone = count == 1
    errors[alone] = errors[alone, :1]
    return high, errors, count


def keys(words: np.ndarray) -> np.ndarray:
    """n x 6 key numbers (12 bits each) of n words; a single key is repeated."""
    high, errors, _ = _tables()
    rest = high[words >> 11] ^ (words & 0x7FF)
    return (words[:, None] ^ errors[rest]) >> 11


def key_counts(words: np.ndarray) -> np.ndarray:
    """How many different keys each word has: 1 or 6."""
    high, _, count = _tables()
    return count[high[words >> 11] ^ (words & 0x7FF)]
