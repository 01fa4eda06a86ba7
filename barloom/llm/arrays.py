"""NumPy and Arrow helpers for code inside tasks.

A list of lists is held flat, with *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

MIB = 1 << 20
Result = TypeVar("Result")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """The offsets of consecutive lists with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every list; 0 for an empty one."""
    sums = np.zeros(
        len(offsets) - 1, values.dtype if values.itemsize == 8 else np.int64
    )
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of an Arrow list array into its flattened values."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Flat values and offsets as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Flat bytes and offsets as an Arrow binary array."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Every row of a byte matrix as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one. The constants are those of the SplitMix64 generator."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def random_uint64(stream: str, count: int, start: int = 0) -> np.ndarray:
    """64-bit values from a named random sequence that is the same on every machine and in every library version."""
    return mix64(
        np.arange(start, start + count, dtype=np.uint64)
        + np.uint64(xxhash.xxh3_64_intdigest(stream.encode()))
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices of at most ``limit`` in total size. A larger item gets a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Whole texts in portions of about ``limit`` bytes, with nulls made empty."""
    texts = texts.fill_null("")
    return (
        texts[part]
        for part in iter_chunk_slices(pc.binary_length(texts).to_numpy(), limit)
    )


def map_texts(
    function: Callable[[str], object], texts: pa.Array, result: pa.DataType
) -> pa.Array:
    """A Python function over strings or UTF-8 bytes. Few of its results are Python objects at any one time."""
    parts = (
        texts[first : first + 512].cast(pa.string()).to_pylist()
        for first in range(0, len(texts) + 1, 512)
    )
    return pa.concat_arrays([pa.array(map(function, part), result) for part in parts])


def release_memory() -> None:
    """Give freed memory back to the system. A worker outlives its task and would otherwise keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def call_and_release_memory(
    function: Callable[..., Result], *arguments: object
) -> Result:
    """Call the function, and release the memory that it has worked in."""
    result = function(*arguments)
    release_memory()
    return result


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result: str, portion_bytes: int
) -> Callable[..., Column]:
    """Turn a function of an array of texts into a column function. It sees bounded portions and no nulls."""

    @arrow_udf(result)
    def over_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                call_and_release_memory(compute, portion)
                for portion in iter_text_chunks(texts, portion_bytes)
            ]
        )

    return over_texts


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(rows: DataFrame, result: Column, fields: str) -> DataFrame:
    """Add the ``fields`` (DDL) of a struct as columns, replacing any columns of the same names."""
    return rows.withColumns(
        {name: result[name] for name in StructType.fromDDL(fields).names}
    )
