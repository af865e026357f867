"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a word and its 23 neighbours gives one or six distinct codewords. Two words
within Hamming distance 2 have overlapping neighbourhoods, so they share a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each word."""
    return (words ^ _ERROR_BY_SYNDROME[_compute_syndromes(words)]) >> _CHECK_BITS


def find_nearby_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each word and its neighbours into distinct (word index, codeword index) pairs."""
    indices = np.sort(decode(words[:, None] ^ _generate_error_patterns(1)), axis=1)
    rows, columns = np.nonzero(np.diff(indices, axis=1, prepend=-1))
    return rows, indices[rows, columns]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


def _generate_error_patterns(max_weight: int) -> np.ndarray:
    bit_sets = (
        bits
        for n in range(max_weight + 1)
        for bits in combinations(range(WORD_BITS), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int32)


# The 2,048 error patterns of up to three bits map one-to-one to the syndromes.
_ERROR_BY_SYNDROME = _generate_error_patterns(3)[
    np.argsort(_compute_syndromes(_generate_error_patterns(3)))
]
