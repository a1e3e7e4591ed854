"""Fuzzy hash keys from the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word lies within three bits
of exactly one codeword. A word at distance three also lies at distance four
from five other codewords. Taking all codewords within distance four as keys
gives one or six keys per word, and any two words that differ in at most two
bits share at least one key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the code.
GENERATOR = 0b101011100011
LENGTH, PARITY = 23, 11


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, PARITY - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - PARITY)
    return word


def _error_patterns() -> np.ndarray:
    """For each of the 2,048 syndromes, the errors of up to four bits; unused places repeat the first."""
    of_bit = [_remainder(1 << i) for i in range(LENGTH)]
    found: list[list[int]] = [[] for _ in range(1 << PARITY)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= of_bit[i]
            found[syndrome].append(sum(1 << i for i in bits))
    return np.array([x + x[:1] * (6 - len(x)) for x in found], dtype=np.int64)


_HIGH = np.array([_remainder(i << PARITY) for i in range(1 << (LENGTH - PARITY))], dtype=np.int64)
_ERRORS = _error_patterns()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4,095) of the codewords near each word: one row of six, repeats included."""
    syndromes = (words & ((1 << PARITY) - 1)) ^ _HIGH[words >> PARITY]
    return (words[:, None] ^ _ERRORS[syndromes]) >> PARITY


#: (shift, bits) of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint_keys(fingerprints: np.ndarray) -> np.ndarray:
    """18 keys per 64-bit fingerprint; two that differ in at most two bits share one.

    Two errors leave at least one of three segments untouched, and the segment
    after it has at most two. A key is therefore one whole segment joined with
    a near codeword of the next: about 33 bits, so unrelated fingerprints
    seldom meet.
    """
    parts = [(fingerprints >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in SEGMENTS]
    near = [codeword_indices(p) for p in parts]
    return np.concatenate(
        [(np.int64(i) << 34) | (parts[i][:, None] << 12) | near[(i + 1) % 3] for i in range(3)], axis=1
    )
