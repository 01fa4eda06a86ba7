"""Fingerprints for edit distance (Chakraborty, Goldenberg and Koucky, "Streaming algorithms for embedding and
computing edit distance in the low distance regime", 2016).

A random walk scans a text from left to right. At each step it emits the current character, and a random bit that
depends only on the step and that character decides whether it advances. All texts share the random bits, so two walks
misaligned by an edit drift until they realign and then stay aligned: a small edit distance maps to a small Hamming
distance. A fingerprint samples the output of several walks. LSH banding of the fingerprints generates candidate pairs,
which are verified with the exact edit distance.

Banding finds duplicates with few edits. Many scattered edits keep the walks from realigning, so the n-gram prefilter
in ``gram_sieve`` supplies the remaining candidates. Its recall does not depend on the number or positions of the edits.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from barloom.errors import require
from barloom.llm.arrays import (
    MIB,
    matrix_to_binary_array,
    to_code_points,
    mix64,
    lengths_to_offsets,
    random_uint64,
    make_text_udf,
)
from barloom.llm.banding import group_documents
from barloom.llm.gram_sieve import NgramPrefilter, IndexedText

_END_SYMBOL = 0
_CONTEXT_LENGTH = 3
_STEPS_PER_BATCH = 256
_MAX_WALK_LENGTH = 1 << 34
_INITIAL_DISTANCE_LIMIT = 1024
_COLUMNS_PER_BATCH = 128


@dataclass(frozen=True)
class EditEmbedding:
    """Embeds texts as fingerprints of ``walks * samples`` bytes.

    Two texts match if their edit distance is at most ``max_share`` of the longer text's length. When grouping a corpus,
    the worst-case false negative rate for a pair exactly at that limit is about ``miss_probability``.
    """

    walks: int = 4
    samples: int = 32
    band_width: int = 8
    max_share: float = 0.1
    miss_probability: float = 1e-6

    def __post_init__(self):
        require(
            min(self.walks, self.samples, self.band_width) >= 1,
            "walks, samples and band width must be positive",
        )
        require(
            self.samples % self.band_width == 0,
            "the samples of a walk must fill whole bands",
        )

    @property
    def bands(self) -> int:
        """The number of bands in a fingerprint."""
        return self.walks * self.samples // self.band_width

    def fingerprint(self, text: Column | str) -> Column:
        """Return the binary fingerprint of the whole text, or all zeros for a null or empty text."""
        return make_text_udf(
            lambda texts: matrix_to_binary_array(self.embed(texts)), "binary", 32 * MIB
        )(text)

    def compare(
        self, left: Column, right: Column, left_text: Column, right_text: Column
    ) -> Column:
        """Compare two fingerprints and their texts, returning a struct column.

        ``likeness`` is the fraction of equal samples, from 0 to 1. ``edit_distance`` is null unless the texts match.
        """
        texts = [coalesce(text, lit("")) for text in (left_text, right_text)]
        lengths = [length(text) for text in texts]
        has_similar_length = F.abs(
            lengths[0] - lengths[1]
        ) <= self.max_share * greatest(*lengths)

        @arrow_udf("likeness double, edit_distance int")
        def compare_pairs(
            left: pa.Array, right: pa.Array, left_text: pa.Array, right_text: pa.Array
        ) -> pa.Array:
            samples = [
                np.frombuffer(b"".join(side.to_pylist()), np.uint8)
                for side in (left, right)
            ]
            similarity = np.equal(*samples).reshape(len(left), -1).mean(axis=1)
            pairs = ((a.as_py(), b.as_py()) for a, b in zip(left_text, right_text))
            distances = pa.array(
                [None if a is None else self.distance(a, b) for a, b in pairs], "int32"
            )
            return pa.StructArray.from_arrays(
                [similarity, distances], ["likeness", "edit_distance"]
            )

        return compare_pairs(
            left, right, *[when(has_similar_length, text) for text in texts]
        )

    def distance(self, left: str, right: str) -> int | None:
        """Return the edit distance, or None if it exceeds the limit for a match."""
        return edit_distance(left, right, self._limit(left, right))

    def sketch(self, text: Column) -> Column:
        """Return a struct with the text's digest, fingerprint and length."""
        digest = unhex(sha2(text, 256))
        size = length(text).cast("long")
        return struct(
            digest.alias("content"),
            self.fingerprint(text).alias("signature"),
            size.alias("size"),
        )

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Accept every pair that shares a band, since one edit can permanently misalign the other walks."""
        return np.ones(len(left), bool)

    def prepare(self, text: str) -> IndexedText:
        """Wrap the text with an index of its n-grams."""
        return IndexedText(text)

    def confirm(self, left: IndexedText, right: IndexedText) -> bool:
        """Return whether the texts are within the edit distance limit."""
        limit = self._limit(left.text, right.text)
        return (
            left.may_be_within(right, limit)
            and edit_distance(left.text, right.text, limit) is not None
        )

    def _limit(self, left: str, right: str) -> int:
        return int(self.max_share * max(len(left), len(right)))

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Compute one fingerprint per row. Each step is vectorised across all walks and texts."""
        symbols, starts = _symbols(texts)
        fingerprints = np.zeros((self.walks, self.samples, len(texts)), np.uint8)
        active = np.arange(len(texts))
        pos = np.tile(starts, (self.walks, 1))
        walk_offsets = np.arange(self.walks)[:, None] * 256
        schedule = self._schedule()
        step = 0
        while len(active):
            for advance_bits in self._coins(step):
                current_symbols = symbols.take(pos)
                for walk, sample, mask in schedule.get(step, ()):
                    in_text = current_symbols[walk] != _END_SYMBOL
                    fingerprints[walk, sample, active[in_text]] = (
                        _hash_context(symbols, pos[walk, in_text]) ^ mask
                    )
                pos += advance_bits.take(walk_offsets + current_symbols)
                step += 1
            unfinished = (symbols.take(pos) != _END_SYMBOL).any(axis=0)
            active = active[unfinished]
            pos = np.ascontiguousarray(pos[:, unfinished])
        return fingerprints.reshape(self.walks * self.samples, len(texts)).T

    def _coins(self, step: int) -> np.ndarray:
        """Return random bits for the next batch of steps that decide whether each walk advances past each symbol."""
        words_per_step = self.walks * 256 // 64
        words = random_uint64(
            "coins", _STEPS_PER_BATCH * words_per_step, step * words_per_step
        )
        advance_bits = np.unpackbits(words.astype("<u8").view(np.uint8)).reshape(
            _STEPS_PER_BATCH, self.walks, 256
        )
        advance_bits[:, :, _END_SYMBOL] = 0
        return advance_bits

    def _schedule(self) -> dict[int, list[tuple[int, int, int]]]:
        """Map each step to the samples it replaces, each with an XOR mask that distinguishes the steps.

        This is reservoir sampling with shared randomness. A sample is uniform over a whole walk of any length, and
        walks of similar length mostly sample the same steps.
        """
        schedule = defaultdict(list)
        for walk, sample in np.ndindex(self.walks, self.samples):
            step = 0
            for word in random_uint64(f"sample {walk} {sample}", 64).tolist():
                if step < _MAX_WALK_LENGTH:
                    schedule[step].append((walk, sample, word & 0xFF))
                    step = ((step + 1) << 64) // (word + 1)
        return schedule


def _hash_context(symbols: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Hash the character at each position, together with the next few in its text, to one byte.

    Two walks on the same character use the same random bit and tend to stay on it together. If only that character
    were hashed, unrelated texts would agree in a sixth of their samples.
    """
    context = np.zeros(len(pos), np.uint64)
    for _ in range(_CONTEXT_LENGTH):
        current_symbols = symbols.take(pos)
        context = context << np.uint64(8) | current_symbols
        pos = pos + (current_symbols != _END_SYMBOL)
    return mix64(context).astype(np.uint8)


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts encoded as symbols 1 to 255, with an end marker after each text, and their start offsets."""
    encoded = [
        (to_code_points(text.as_py() + "\0") % 255 + 1).astype(np.uint8)
        for text in texts
    ]
    symbols = np.concatenate(encoded)
    offsets = lengths_to_offsets([len(text) for text in encoded])
    symbols[offsets[1:] - 1] = _END_SYMBOL
    return symbols, offsets[:-1]


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``.

    Lower limits are tried first, so similar texts are cheap to compare.
    """
    left, right = sorted((left, right), key=len)
    length_diff = len(right) - len(left)
    if length_diff > limit:
        return None
    prefix_length = _extend_diagonal(left, right, 0, 0)
    left = left[prefix_length:]
    right = right[prefix_length:]
    if not left:
        return length_diff
    current_limit = min(limit, math.isqrt(len(right)) // 8)
    distance = (
        _diagonal_edit_distance(left, right, current_limit)
        if length_diff <= current_limit
        else None
    )
    while distance is None and current_limit < limit:
        current_limit = min(
            limit, max(2 * current_limit, 2 * length_diff, _INITIAL_DISTANCE_LIMIT)
        )
        distance = _bit_vector_edit_distance(left, right, current_limit)
    return distance


def _bit_vector_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the edit distance with Myers' bit-vector algorithm (1999), within the band of rows allowed by ``limit``.

    ``right`` must be at least as long as ``left``. A column of the DP matrix is stored as its value in row ``top`` and
    two bit vectors, ``vp`` and ``vn``, marking the rows below where it increases or decreases by one. Values never
    decrease along a diagonal, so the search stops once the final cell's diagonal exceeds the limit.
    """
    code_points = to_code_points(left)
    length_diff = len(right) - len(left)
    margin = (limit - length_diff) // 2
    distance = length_diff
    top = bottom = top_value = vp = vn = 0

    def get_cell_value(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_value + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(right), _COLUMNS_PER_BATCH):
        columns = right[start : start + _COLUMNS_PER_BATCH]
        target_row = start + len(columns) - length_diff
        new_top = max(0, start - length_diff - margin)
        new_bottom = min(len(left), start + len(columns) + margin)
        vp |= ((1 << (new_bottom - bottom)) - 1) << (bottom - top)
        top_value, vp, vn = (
            get_cell_value(new_top) + len(columns),
            vp >> (new_top - top),
            vn >> (new_top - top),
        )
        top, bottom = new_top, new_bottom
        mask = (1 << (bottom - top)) - 1
        peq = _build_position_bitmasks("".join(set(columns)), code_points[top:bottom])
        for character in columns:
            xv = peq[character] | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp = (vn | (mask ^ (d0 | vp))) << 1 | 1
            vp, vn = (vp & d0) << 1 | (mask ^ (hp | d0)), hp & d0
        vp, vn = vp & mask, vn & mask
        if target_row >= top and (distance := get_cell_value(target_row)) > limit:
            return None
    return distance


def _build_position_bitmasks(
    characters: str, code_points: np.ndarray
) -> dict[str, int]:
    """Map each character to a bitmask of its positions in ``code_points``."""
    packed = np.packbits(
        to_code_points(characters)[:, None] == code_points, axis=1, bitorder="little"
    )
    return {
        character: int.from_bytes(bits.tobytes(), "little")
        for character, bits in zip(characters, packed)
    }


def _diagonal_edit_distance(left: str, right: str, limit: int) -> int | None:
    """Compute the edit distance from the furthest-reaching point on each diagonal, in O(limit^2) steps."""
    target_diagonal = len(right) - len(left)
    furthest = {0: -1}
    for edits in range(limit + 1):
        prev, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            row = max(
                prev.get(diagonal, -2) + 1,
                prev.get(diagonal + 1, -2) + 1,
                prev.get(diagonal - 1, -1),
            )
            furthest[diagonal] = _extend_diagonal(
                left, right, min(row, len(left), len(right) - diagonal), diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def _extend_diagonal(left: str, right: str, row: int, diagonal: int) -> int:
    """Advance along a diagonal while the texts match, using galloping search, and return the row reached."""
    end = min(len(left), len(right) - diagonal)
    stride = 1
    while stride := min(stride, end - row):
        if right.startswith(left[row : row + stride], row + diagonal):
            row, stride = row + stride, stride * 2
        else:
            stride //= 2
    return row


def group_by_edit_distance(
    documents: DataFrame, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Group documents into connected components by edit distance.

    Returns one row per id with ``doc_id``, ``n_chars``, ``component_id`` (the lowest id in the component) and ``kept``.
    Null and empty texts are treated as equal. Rows that share an id are deduplicated to the text with the lowest hash
    and counted in ``n_rows``. Rows with a null id are excluded.
    """
    groups = group_documents(
        documents,
        embedding,
        sieve=NgramPrefilter(embedding.max_share, embedding.miss_probability),
    )
    return groups.selectExpr(
        "doc_id", "size AS n_chars", "component_id", "kept", "n_rows"
    )
