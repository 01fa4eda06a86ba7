"""An edit distance prefilter whose recall is independent of text length and edit positions.

An edit changes at most q of a text's q-grams (Ukkonen, "Approximate string-matching with q-grams and maximal matches",
1992), which bounds the number of n-grams in which two matching texts differ. A count sketch hashes each n-gram to a
cell with a random sign. The squared distance between two sketches estimates that number with an approximately
chi-squared error, so the tolerance can be derived from the miss probability. One matrix product filters a whole batch
of pairs.

Texts are bucketed by length. Each pair is checked in the bucket of its longer text.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor, log

from barloom.errors import require
from barloom.llm.arrays import to_code_points, mix64, run_start_mask

_MIN_CELLS = 640
_CHARACTERS_PER_CELL = 4
_MAX_NGRAM_LENGTH = 16
_ROWS_PER_BATCH = 512
_PIECE_LENGTH = 6
_NUM_ZONES = 128
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class NgramPrefilter:
    """Selects candidate pairs whose edit distance may be at most ``max_share`` of the longer text's length.

    The false negative rate is about ``miss_probability`` for a pair exactly at that limit with worst-case edit
    positions, and much lower for other pairs. The cost is quadratic in the number of texts of similar length.
    """

    max_share: float
    miss_probability: float

    def __post_init__(self):
        require(0 <= self.max_share < 1, "the share of edits must lie in [0, 1)")
        require(
            0 < self.miss_probability < 1, "the miss probability must lie in (0, 1)"
        )

    def bucket(self, size: Column) -> Column:
        """Return the bucket for a text length, which must be positive."""
        return floor(log(self._class_ratio, size))

    def partners(
        self,
        bucket: int,
        sketches: Sequence[bytes],
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each index in ``left`` that has candidate matches in ``right``, along with those candidates."""
        ngram_size, n_cells, repeats = self._shape(bucket)
        variance = 2 / (9 * n_cells)
        slack = (
            1
            - variance
            - NormalDist().inv_cdf(self.miss_probability) * math.sqrt(variance)
        ) ** 3
        max_edits = (self.max_share * sizes).astype(np.int64)

        def decompress_sketches(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            vectors = np.frombuffer(
                b"".join(zlib.decompress(sketches[idx]) for idx in indices), np.int8
            )
            vectors = vectors.reshape(len(indices), n_cells).astype(np.float32)
            return vectors, np.einsum("ij,ij->i", vectors, vectors)

        left, right = (side[np.argsort(sizes[side])] for side in (left, right))
        right_vectors, right_norms = decompress_sketches(right)
        for batch_start in range(0, len(left), _ROWS_PER_BATCH):
            batch = left[batch_start : batch_start + _ROWS_PER_BATCH]
            right_start = np.searchsorted(
                sizes[right], sizes[batch[0]] - max_edits[batch[0]]
            )
            left_vectors, left_norms = decompress_sketches(batch)
            dist = (-2 * left_vectors) @ right_vectors[right_start:].T
            dist += right_norms[right_start:]
            is_near = (
                dist
                <= (
                    slack * repeats * 2 * ngram_size * int(max_edits.max()) - left_norms
                )[:, None]
            )
            for row in np.flatnonzero(is_near.any(axis=1)):
                idx, hits = batch[row], right[right_start:][is_near[row]]
                limit = np.maximum(max_edits[idx], max_edits[hits])
                length_diff = np.abs(sizes[idx] - sizes[hits])
                in_range = dist[row, is_near[row]] + left_norms[
                    row
                ] <= slack * repeats * (2 * ngram_size * limit - length_diff)
                if len(candidates := hits[in_range & (length_diff <= limit)]):
                    yield idx, candidates

    @property
    def _class_ratio(self) -> float:
        """The bucket growth factor, slightly above the maximum length ratio of two matching texts."""
        return 1.001 / (1 - self.max_share)

    def _shape(self, bucket: int) -> tuple[int, int, int]:
        """Return the bucket's n-gram size, number of sketch cells and number of insertions per n-gram.

        Longer texts share more n-grams by chance, so they use longer n-grams and more cells. The n-grams of short texts
        are inserted several times, since the error of a nearly empty sketch is not chi-squared.
        """
        length = self._class_ratio ** (bucket + 1)
        max_edits = max(1.0, self.max_share * length)
        changed_ratio = min(0.8, max(0.5, math.log(length) / 13.5))
        ngram_size = min(
            _MAX_NGRAM_LENGTH, max(1, round(changed_ratio * length / max_edits))
        )
        n_cells = _MIN_CELLS + int(length / _CHARACTERS_PER_CELL)
        return ngram_size, n_cells, math.ceil(n_cells / (2 * ngram_size * max_edits))

    def sketch(self, text: str, bucket: int) -> bytes:
        """Build a compressed count sketch of the text's n-grams.

        Repeated n-grams are numbered to make them distinct. Clipping a cell can only reduce the distance between two
        sketches.
        """
        ngram_size, n_cells, repeats = self._shape(bucket)
        ngrams = np.sort(_hash_ngrams(text, ngram_size))
        positions = np.arange(len(text), dtype=np.uint64)
        ngrams += positions - np.maximum.accumulate(positions * run_start_mask(ngrams))
        hashes = mix64(
            (
                ngrams * _HASH_MULTIPLIER + np.arange(repeats, dtype=np.uint64)[:, None]
            ).ravel()
        )
        signed_cells = (hashes >> np.uint64(32)) * np.uint64(2 * n_cells) >> np.uint64(
            32
        )
        counts = np.bincount(signed_cells.view(np.int64), minlength=2 * n_cells)
        encoder = zlib.compressobj(memLevel=5, strategy=zlib.Z_HUFFMAN_ONLY)
        return (
            encoder.compress(
                (counts[:n_cells] - counts[n_cells:]).clip(-127, 127).astype(np.int8)
            )
            + encoder.flush()
        )


@dataclass(frozen=True)
class IndexedText:
    """A text with an n-gram index that cheaply rejects most non-matching texts, with no false negatives."""

    text: str

    def may_be_within(self, other: "IndexedText", limit: int) -> bool:
        """Return whether the edit distance to ``other`` could be at most ``limit``.

        Each non-overlapping n-gram that is missing from ``other`` within the possible shift requires at least one edit.
        """
        length_diff = len(other.text) - len(self.text)
        size = len(other.text)
        if abs(length_diff) > limit or not size:
            return abs(length_diff) <= limit
        (hashes, positions), margin = self._pieces, (limit - abs(length_diff)) // 2
        low, high = (
            hashes
            + ((positions + shift).clip(0, size - 1) * _NUM_ZONES // size).astype(
                np.uint32
            )
            for shift in (min(length_diff, 0) - margin, max(length_diff, 0) + margin)
        )
        nearest = other._index.take(other._index.searchsorted(low), mode="clip")
        return np.count_nonzero((nearest < low) | (nearest > high)) <= limit

    @cached_property
    def _index(self) -> np.ndarray:
        """Sorted lookup keys, each combining an n-gram's hash with the zone of the text where it starts."""
        return np.sort(
            self._hashes()
            + (np.arange(len(self.text)) * _NUM_ZONES // len(self.text)).astype(
                np.uint32
            )
        )

    @cached_property
    def _pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of the complete, non-overlapping n-grams, and their positions."""
        hashes = self._hashes()[::_PIECE_LENGTH][: len(self.text) // _PIECE_LENGTH]
        order = np.argsort(hashes)
        return hashes[order], order * _PIECE_LENGTH

    def _hashes(self) -> np.ndarray:
        return (_hash_ngrams(self.text, _PIECE_LENGTH) >> np.uint64(32)).astype(
            np.uint32
        ) & ~np.uint32(_NUM_ZONES - 1)


def _hash_ngrams(text: str, length: int) -> np.ndarray:
    """Hash the n-gram that starts at each character, padding the trailing n-grams."""
    code_points = to_code_points(text + "\0" * (length - 1)).astype(np.uint64)
    hashes = np.zeros(len(text), np.uint64)
    for offset in range(length):
        hashes += code_points[offset : offset + len(text)]
        hashes *= _HASH_MULTIPLIER
    return hashes
