"""Error-tolerant keys for bit strings from the binary Golay code.

The perfect Golay code has 4,096 codewords of 23 bits, and every 23-bit word lies
within three bits of exactly one of them.  A word's keys are the numbers of all
codewords within four bits: one key, or six where the nearest codeword is three
bits away.  Two words that differ in at most two bits always share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, a generator polynomial of the code.
GENERATOR = 0b101011100011
MOST_KEYS = 6


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of the words, as polynomials over GF(2), by the generator."""
    rest = words.copy()
    for bit in range(BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def _patterns() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits that have it; -1 fills the row."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(BITS), n)])
    table = np.full((1 << 11, MOST_KEYS), -1, np.int64)
    used = np.zeros(1 << 11, np.int64)
    for error, syndrome in zip(errors, _syndrome(errors), strict=True):
        # Four-bit patterns matter only where the nearest codeword is three bits away.
        if error.bit_count() < 4 or table[syndrome, 0].item().bit_count() == 3:
            table[syndrome, used[syndrome]] = error
            used[syndrome] += 1
    return table


def keys(words: np.ndarray) -> np.ndarray:
    """A row of six codeword numbers (0 to 4,095) for each 23-bit word, filled up with -1."""
    words = words.astype(np.int64)
    errors = _patterns()[_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
