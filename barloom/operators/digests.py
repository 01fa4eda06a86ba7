"""Content hashes for comparing groups of rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.operators.keys import union_all
from barloom.operators.ordered import OrderedGroups, position, split_large_groups
from barloom.operators.tasks import register_pickle_by_value
from barloom.schemas import LONG, TEXT, schema

register_pickle_by_value(__name__)

_LINES_PER_CHUNK = 1000


def unordered_digest(columns: Sequence[str], condition: Column) -> Column:
    """Build an order-independent digest: two sums of hashes over the rows matching ``condition``, as a string."""
    hashes = [
        xxhash64(lit(seed), *columns).cast("decimal(20,0)")
        for seed in ("first", "second")
    ]
    return concat_ws(":", *[F.sum(when(condition, row_hash)) for row_hash in hashes])


def sha256_of_lines(
    df: DataFrame,
    group: Sequence[str],
    line_col: str,
    order: Sequence[str],
    hash_col: str,
) -> DataFrame:
    """Return each group's ``line_count`` and, in ``hash_col``, the SHA-256 of its sorted, newline-joined lines.

    Groups that fit in one task are concatenated and hashed in the JVM. SHA-256 cannot be parallelized, so larger groups
    are streamed through a single hasher. Only that step is serial: sorting by ``order`` and chunking are distributed.
    """
    small_df, large_df = split_large_groups(
        df.select(*dict.fromkeys([*group, *order, line_col])), group
    )
    text = array_join(
        sort_array(collect_list(struct(*dict.fromkeys([*order, line_col]))))[line_col],
        "\n",
    )
    small_hashes_df = small_df.groupBy(*group).agg(
        count("*").alias("line_count"), sha2(text, 256).alias(hash_col)
    )
    if large_df is None:
        return small_hashes_df
    chunks_df = _chunk_lines(
        OrderedGroups.in_slices(large_df, group, order, has_copies=True), line_col
    )
    sorted_df = chunks_df.repartition(*group).sortWithinPartitions(*group, "passage_no")
    output_schema = schema(df.select(*group).schema, line_count=LONG).add(
        hash_col, TEXT
    )
    arrow_schema = to_arrow_schema(output_schema)
    large_hashes_df = sorted_df.select(
        col("passage").cast("binary"), "line_count", *group
    ).mapInArrow(
        lambda batches: _to_record_batches(_hash_groups(batches), arrow_schema),
        output_schema,
    )
    return union_all(small_hashes_df, large_hashes_df)


def _chunk_lines(groups: OrderedGroups, line_col: str) -> DataFrame:
    numbered_df = groups.with_totals(position=position()).rows
    sorted_lines = sort_array(collect_list(struct("position", line_col)))[line_col]
    return numbered_df.groupBy(
        *groups.group, floor(col("position") / _LINES_PER_CHUNK).alias("passage_no")
    ).agg(
        array_join(sorted_lines, "\n").alias("passage"), count("*").alias("line_count")
    )


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, pa.Scalar]]:
    """Return (key, line count, joined text) for each group in a batch of text chunk, line count and key columns."""
    chunks, line_counts, *keys = batch.columns
    key_codes = [
        pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        for column in keys
    ]
    offsets = np.flatnonzero(np.diff(key_codes, prepend=-1).any(axis=0))
    texts = pc.binary_join(
        pa.ListArray.from_arrays([*offsets, len(batch)], chunks),
        pa.scalar(b"\n", chunks.type),
    )
    key_values = zip(*[column.take(offsets).to_pylist() for column in keys])
    return zip(
        key_values, np.add.reduceat(line_counts.to_numpy(), offsets).tolist(), texts
    )


def _hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    chunks = (chunk for batch in batches for chunk in _pieces(batch))
    for key, group_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        hasher, total_lines = hashlib.sha256(), 0
        for _, line_count, text in group_chunks:
            hasher.update(b"\n" if total_lines else b"")
            hasher.update(text.as_buffer())
            total_lines += line_count
        yield *key, total_lines, hasher.hexdigest()


def _to_record_batches(
    records: Iterator[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_records := list(islice(records, 10_000)):
        yield pa.record_batch(list(zip(*batch_records)), schema=arrow_schema)
