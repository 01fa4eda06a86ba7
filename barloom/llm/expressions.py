"""Column expression helpers for arrays and regex matches. They run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_STRIDE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def exclusive_prefix_sums(values: Column) -> Column:
    """Return the sum of the preceding values for each element of a non-empty integer array.

    Appending to an array copies it, so the sums are computed in chunks to keep long arrays cheap.
    """

    def append_running_sum(sums: Column, item: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + item)

    def exclusive_scan(items: Column, initial: Column) -> Column:
        return F.slice(
            aggregate(items, array(initial), append_running_sum), 1, size(items)
        )

    def scan_in_chunks(items: Column) -> Column:
        chunk_starts = sequence(lit(1), size(items), lit(_STRIDE))
        chunks = transform(chunk_starts, lambda start: F.slice(items, start, _STRIDE))
        initial_sums = exclusive_scan(
            transform(chunks, lambda chunk: total(chunk).cast("int")), lit(0)
        )
        return flatten(zip_with(chunks, initial_sums, exclusive_scan))

    return let(values, scan_in_chunks)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``value`` and ``start`` (0-based, in code points).

    The pattern must not match the empty string. Offsets are the cumulative lengths of the preceding matches and gaps.
    """

    def locate_matches(matches: Column) -> Column:
        gap_lengths = transform(
            F.slice(split(text, pattern), 1, size(matches)), lambda gap: length(gap)
        )

        def add_start_offsets(gap_lengths: Column) -> Column:
            gap_starts = exclusive_prefix_sums(
                zip_with(
                    gap_lengths,
                    matches,
                    lambda gap_length, value: gap_length + length(value),
                )
            )
            starts = zip_with(
                gap_starts,
                gap_lengths,
                lambda gap_start, gap_length: gap_start + gap_length,
            )
            return zip_with(
                matches,
                starts,
                lambda value, start: struct(value.alias("value"), start.alias("start")),
            )

        return when(size(matches) > 0, let(gap_lengths, add_start_offsets)).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
