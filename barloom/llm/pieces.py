"""Split texts on spaces so that word-level processing runs once per distinct piece instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import to_binary_array, flatten_bytes, call_and_release_memory

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def starts_word(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a mask of the byte pairs where a space is followed by a byte that cannot start whitespace."""
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[list(_WHITESPACE_LEAD_BYTES)] = False
    return (first == ord(" ")) & is_non_whitespace[second]


def by_distinct_pieces(
    texts: pa.Array, numbers_of: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each distinct piece once and return the flattened values in text order, with per-text offsets.

    Texts are split before every single space that starts a word. ``numbers_of`` receives the distinct pieces as bytes.
    """
    data, offsets = flatten_bytes(texts)
    splits = call_and_release_memory(_find_split_offsets, data, offsets)
    pieces = call_and_release_memory(to_binary_array(data, splits).dictionary_encode)
    encoded = call_and_release_memory(numbers_of, pieces.dictionary).take(
        pieces.indices
    )
    return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
        np.searchsorted(splits, offsets)
    ].astype(np.int64)


def _find_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[1:-1] == ord(" ")).astype(np.int32) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = starts_word(data[spaces], data[spaces + 1]) & (
        data[spaces - 1] != ord(" ")
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)
