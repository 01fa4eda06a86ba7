"""Varint (LEB128) encoding for lists of non-negative integers, which reduces shuffle size when values are small."""

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import to_binary_array, flatten_bytes

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode each list, delimited by ``offsets``, as one binary value."""
    remaining = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    byte_widths = np.ones(len(remaining), np.uint8)
    for shift in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_widths += remaining >= 1 << shift
    byte_offsets = np.zeros(len(byte_widths) + 1, np.int32)
    np.cumsum(byte_widths, dtype=np.int32, out=byte_offsets[1:])
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining >= _CONTINUATION_BIT
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into the original values and offsets."""
    data, byte_offsets = flatten_bytes(packed)
    last_byte_indices = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[last_byte_indices].astype(np.uint64)
    byte_widths = np.diff(last_byte_indices, prepend=-1).astype(np.uint8)
    for offset_from_end in range(1, int(byte_widths.max(initial=0))):
        has_more = byte_widths > offset_from_end
        values[has_more] = (
            values[has_more] << np.uint64(7)
            | data[last_byte_indices[has_more] - offset_from_end] & 0x7F
        )
    return values, np.searchsorted(last_byte_indices, byte_offsets)


def pack_ascending(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Delta-encode and pack lists, which must be non-empty and sorted in ascending order."""
    deltas = np.diff(values, prepend=values[:1])
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack(deltas, offsets)


def unpack_ascending(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_ascending`` into the original values and offsets."""
    deltas, offsets = unpack(packed)
    prefix_sums = np.cumsum(deltas)
    return (
        prefix_sums
        - np.repeat(prefix_sums[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
