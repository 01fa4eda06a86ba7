"""A minimal perfect hash function over 64-bit keys (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move on to a smaller array.
A key's index is its rank: the number of set bits before its own. This takes about 3.3 bits per key and 1.6 probes per
lookup.
"""

import numpy as np

from barloom.errors import require
from barloom.llm.arrays import mix64, lengths_to_offsets, random_uint64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps the n keys it was built from to distinct indices 0 to n - 1. Unknown keys get an arbitrary index or -1."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words, self._bits = level_words, bits
        self._bits_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct unsigned keys."""
        levels = []
        while len(keys):
            require(
                len(levels) < _MAX_LEVELS, "the keys of a perfect hash must be distinct"
            )
            n_words = -(-len(keys) * _BITS_PER_KEY // 64)
            positions = _bit_positions(keys, len(levels), n_words)
            has_single_key = np.bincount(positions, minlength=n_words * 64) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        return cls(
            np.array([len(level) for level in levels], "<u8"),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        """Deserialise the output of ``to_bytes``."""
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialise as little-endian 64-bit words: the level count, each level's word count, then the bit arrays."""
        return (
            len(self._level_words).to_bytes(8, "little")
            + self._level_words.tobytes()
            + self._bits.tobytes()
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Look up the index of each key."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            positions = _bit_positions(keys[pending], level, n_words)
            word_index = word_offset + (positions >> 6)
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self._bits[word_index] & bit_mask != 0
            ranks = self._bits_before[word_index] + np.bitwise_count(
                self._bits[word_index] & (bit_mask - np.uint64(1))
            )
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(keys ^ random_uint64("levels", 1, level)) % np.uint64(n_words * 64)
    ).astype(np.int64)
