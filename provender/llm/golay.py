"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word lies within 3 bits of exactly one of its 4,096 codewords.
Decoding a word and its 23 one-bit neighbours therefore gives it one or six 12-bit indices. Two
words within Hamming distance 2 have a neighbour in common, and so share an index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _generate_error_patterns(max_weight: int) -> np.ndarray:
    bit_masks = [1 << position for position in range(WORD_BITS)]
    return np.array(
        [
            sum(subset)
            for n in range(max_weight + 1)
            for subset in combinations(bit_masks, n)
        ]
    )


_SINGLE_BIT_ERRORS = _generate_error_patterns(1)
_CORRECTABLE_ERRORS = _generate_error_patterns(3)
_ERROR_BY_SYNDROME = _CORRECTABLE_ERRORS[
    np.argsort(_compute_syndromes(_CORRECTABLE_ERRORS))
]


def find_nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's distinct codeword indices as parallel (word position, index) arrays."""
    syndromes = _compute_syndromes(words)[:, None] ^ _compute_syndromes(
        _SINGLE_BIT_ERRORS
    )
    indices = np.sort(
        (words[:, None] ^ _SINGLE_BIT_ERRORS ^ _ERROR_BY_SYNDROME[syndromes])
        >> _CHECK_BITS
    )
    is_distinct = np.diff(indices, prepend=-1) > 0
    return np.nonzero(is_distinct)[0], indices[is_distinct]
