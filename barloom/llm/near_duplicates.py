"""Near-duplicate detection with MinHash LSH and sequential Bayesian verification (Satuluri and Parthasarathy, "Bayesian
Locality Sensitive Hashing for Fast Similarity Search", 2012).

The signatures of a candidate pair are compared batch by batch. The pair is pruned as soon as the posterior probability
that it reaches the threshold falls below the chosen miss probability. The remaining pairs are verified on their full
shingle sets, so every match is based on the exact similarity.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from barloom.errors import require
from barloom.llm.arrays import (
    MIB,
    mix64,
    random_uint64,
    run_start_mask,
    to_struct_array,
    make_text_udf,
    hash_words,
)
from barloom.llm.banding import SKETCH_SCHEMA, group_documents, deduplicate_by_group

_BATCH_SIZE = 32
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_BATCH = 512


class MinHash:
    """Matches documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words has one
    shingle, and a text without words has none. Shingles are identified by 64-bit hashes. For a pair exactly at the
    threshold, banding and pruning each have a false negative rate of ``miss_probability``. The rate is much lower for
    more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-6,
        band_width: int = 6,
    ):
        require(
            shingle_words >= 1 and band_width >= 1, "shingles and bands cannot be empty"
        )
        require(
            0 < threshold < 1 and 0 < miss_probability < 1,
            "threshold and miss probability must lie in (0, 1)",
        )
        self.shingle_words = shingle_words
        self.band_width = band_width
        self.threshold = Fraction(str(threshold))
        self.bands = math.ceil(
            math.log(miss_probability) / math.log1p(-(threshold**band_width))
        )
        require(self.bands <= 1000, "so low a threshold needs narrower bands")
        n_batches = math.ceil(self.bands * band_width / _BATCH_SIZE)
        self.least_matches = [
            least_matches(_BATCH_SIZE * i, threshold, miss_probability / n_batches)
            for i in range(1, n_batches + 1)
        ]
        self._permutations = random_uint64("minhash", n_batches * _BATCH_SIZE).astype(
            np.uint32
        ) | np.uint32(1)

    def sketch(self, text: Column) -> Column:
        """Return a struct with the digest, signature and size of the text's shingle set."""
        return make_text_udf(self._sketches, SKETCH_SCHEMA, 4 * MIB)(text)

    def prepare(self, text: str) -> np.ndarray:
        """Return the text's distinct shingle hashes in sorted order."""
        word_hashes = hash_words(text.encode().lower().split())
        shingles = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            shingles = mix64(shingles[:-1]) ^ word_hashes[offset:]
        shingles = np.sort(shingles)
        return shingles[run_start_mask(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, hashing the minimum under each permutation to one byte."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            len(self._permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = (
                values[start : start + _SHINGLES_PER_BATCH, None] * self._permutations
            )
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        return mix64(min_hashes).astype(np.uint8)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compare signatures batch by batch and return a mask of the pairs that were not pruned."""
        is_candidate = np.ones(len(left), bool)
        matches = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            if not is_candidate.any():
                break
            batch = signatures[
                :, batch_index * _BATCH_SIZE : (batch_index + 1) * _BATCH_SIZE
            ]
            matches[is_candidate] += (
                batch[left[is_candidate]] == batch[right[is_candidate]]
            ).sum(axis=1)
            is_candidate &= matches >= min_matches
        return is_candidate

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity meets the threshold, using integer arithmetic."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return (
            n_common * self.threshold.denominator
            >= (len(left) + len(right) - n_common) * self.threshold.numerator
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = [self.prepare(text) for text in texts.to_pylist()]
        signatures = [
            self.signature(shingles).tobytes() if len(shingles) else None
            for shingles in shingle_sets
        ]
        return to_struct_array(
            content=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            signature=pa.array(signatures, pa.binary()),
            size=pa.array(map(len, shingle_sets), pa.int64()),
        )


def least_matches(n_compared: int, threshold: float, miss_probability: float) -> int:
    """Return the fewest matches among ``n_compared`` values for which P(similarity >= threshold) >= miss_probability.

    The prior is uniform. Two one-byte values match with probability equal to the similarity, or else by hash collision.
    """
    similarity = (np.arange(4000) + 0.5) / 4000
    match_rate = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    for matches in range(n_compared):
        log_likelihood = matches * np.log(match_rate) + (
            n_compared - matches
        ) * np.log1p(-match_rate)
        posterior = np.exp(log_likelihood - log_likelihood.max())
        if (
            posterior[similarity >= threshold].sum()
            >= miss_probability * posterior.sum()
        ):
            return matches
    return n_compared


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per id with ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the component) and
    ``kept``. Null texts and texts without words never match. Rows that share an id are deduplicated to the text with
    the lowest hash and counted in ``n_rows``. Rows with a null id are excluded.
    """
    groups = group_documents(documents, minhash or MinHash())
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "kept", "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash | None = None
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Rows with a null id or no words are retained."""
    return deduplicate_by_group(documents, group_near_duplicates(documents, minhash))
