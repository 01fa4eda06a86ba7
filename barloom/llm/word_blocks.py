"""A dictionary-encoded corpus, for operators that need a corpus-wide value for each word or n-gram.

Exploding to one row per occurrence would be several times the size of the text, and frequent words would cause data
skew. Occurrences are therefore pre-aggregated in *blocks* of a few megabytes of documents. Each block stores a
dictionary of its distinct words and, for every position of every document, the word's *slot* (dictionary index).

Blocks are checkpointed once to the shared directory, bucketed by block id. Only their distinct words or n-grams are
shuffled, to hash-partitioned *shards*, and the results are joined back without shuffling the positions. Even a hot key
that makes up a third of the corpus is sent to its shard only once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from barloom.llm import varints
from barloom.llm.arrays import (
    MIB,
    to_list_array,
    map_texts,
    list_offsets,
    lengths_to_offsets,
    call_and_release_memory,
    run_start_mask,
    iter_text_chunks,
    hash_words,
)
from barloom.llm.pieces import by_distinct_pieces
from barloom.operators.checkpoints import (
    get_shuffle_partitions,
    checkpoint_to_bucketed_table,
)

Splitter = Callable[[str], list[str] | list[bytes]]
"""Splits a text into words. Chunking the text before a single space that starts a word must not change the result."""

_BLOCK_SCHEMA = "n_words long, n_distinct long, doc_ids array<long>, lengths array<int>, slots binary, words array<binary>"
_WORDS_PER_SHARD = 500_000


@dataclass(frozen=True)
class Block:
    """A batch of dictionary-encoded documents. Word ``p`` of document ``d`` is ``words[slots[offsets[d] + p]]``."""

    number: int
    doc_ids: pa.Array
    offsets: np.ndarray
    slots: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, block_row: pa.RecordBatch | pa.Table) -> "Block":
        """Decode a block from a single stored row."""
        row = {name: block_row[name][0] for name in block_row.schema.names}
        slots = varints.unpack(pa.array([row["slots"].as_py()]))[0].astype(np.int32)
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        return cls(
            row["block"].as_py(),
            row["doc_ids"].values,
            offsets,
            slots,
            row["words"].values,
        )


@dataclass(frozen=True)
class WordBlocks:
    """The checkpointed blocks of a corpus, with its total word count and the sum of the blocks' dictionary sizes."""

    rows: DataFrame
    n_words: int
    n_listed: int

    @classmethod
    def build(
        cls, documents: DataFrame, split: Splitter, block_bytes: int
    ) -> "WordBlocks":
        """Split each text once and checkpoint the blocks. All rows are kept, including null and duplicate ids."""
        texts = documents.select(col("doc_id").cast("long"), "text")
        blocks = texts.mapInArrow(
            lambda batches: _build_blocks(batches, split, block_bytes), _BLOCK_SCHEMA
        )
        bucketed_df = checkpoint_to_bucketed_table(
            blocks.withColumn("block", monotonically_increasing_id()), "block"
        )
        n_words, n_dictionary_entries = bucketed_df.agg(
            F.sum("n_words"), F.sum("n_distinct")
        ).first()
        return cls(bucketed_df, n_words or 0, n_dictionary_entries or 0)

    def flat_map(
        self, func: Callable[[Block], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return all resulting rows."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                call_and_release_memory(func, Block.of(row))
                for batch in batches
                for row in pa.table(batch).to_batches(1)
            )

        return self.rows.mapInArrow(map_blocks, schema)

    def join_back(
        self,
        shard_results: DataFrame,
        assemble: Callable[[Block, pa.Array], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join (block, shard, reply) rows to their blocks. ``assemble`` receives a block and its results in shard order."""

        def assemble_block(block_row: pa.Table, block_results: pa.Table) -> pa.Table:
            return call_and_release_memory(
                assemble,
                Block.of(block_row),
                block_results.sort_by("shard")["reply"].combine_chunks(),
            )

        return (
            self.rows.groupBy("block")
            .cogroup(shard_results.groupBy("block"))
            .applyInArrow(assemble_block, schema)
        )

    def with_word_values(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: str,
        assemble: Callable[[Block, pa.Array], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``compute`` on each distinct corpus word once, then ``assemble`` on each block and its values by slot."""
        n_shards = max(
            get_shuffle_partitions(self.rows.sparkSession),
            self.n_listed // _WORDS_PER_SHARD,
        )

        def sort_by_shard(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            shard_ids = (hash_words(words.to_pylist()) % np.uint64(n_shards)).astype(
                np.min_scalar_type(n_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            return order, shard_ids[order]

        def partition_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
                    order, shard_ids = sort_by_shard(words.values)
                    routing_keys, offsets = route_to_shards(block_id, shard_ids)
                    yield routing_keys.append_column(
                        "words", to_list_array(words.values.take(order), offsets)
                    )

        def compute_shard_values(requests: pa.Table) -> pa.Table:
            words = requests["words"].combine_chunks()
            encoded = words.flatten().dictionary_encode()
            values = call_and_release_memory(compute, encoded.dictionary).take(
                encoded.indices
            )
            return requests.drop_columns("words").append_column(
                "reply", to_list_array(values, words.offsets.to_numpy())
            )

        def assemble_in_slot_order(block: Block, block_results: pa.Array) -> pa.Table:
            return assemble(
                block,
                block_results.flatten().take(
                    _invert_permutation(sort_by_shard(block.words)[0])
                ),
            )

        shard_requests = self.rows.select("block", "words").mapInArrow(
            partition_words, "block long, shard long, words array<binary>"
        )
        shard_results = shard_requests.groupBy("shard").applyInArrow(
            compute_shard_values, f"block long, shard long, reply array<{value_type}>"
        )
        return self.join_back(shard_results, assemble_in_slot_order, schema)


def route_to_shards(
    block_id: int, shard_ids: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one (block, shard) row per shard and the offsets of each shard's keys. ``shard_ids`` must be sorted."""
    shard_starts = np.flatnonzero(run_start_mask(shard_ids))
    routing_keys = pa.record_batch(
        {
            "block": np.full(len(shard_starts), block_id),
            "shard": shard_ids[shard_starts].astype(np.int64),
        }
    )
    return routing_keys, np.append(shard_starts, len(shard_ids))


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse


def _build_blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        row_offset = 0
        for chunk in iter_text_chunks(batch["text"], min(MIB, block_bytes)):
            doc_ids.append(batch["doc_id"].slice(row_offset, len(chunk)))
            texts.append(chunk)
            row_offset = row_offset + len(chunk)
            buffered_bytes = buffered_bytes + chunk.nbytes
            if buffered_bytes >= block_bytes:
                yield call_and_release_memory(
                    _encode_block,
                    pa.concat_arrays(doc_ids),
                    pa.concat_arrays(texts),
                    split,
                )
                doc_ids, texts, buffered_bytes = [], [], 0
    if doc_ids:
        yield call_and_release_memory(
            _encode_block, pa.concat_arrays(doc_ids), pa.concat_arrays(texts), split
        )


def _encode_block(
    doc_ids: pa.Array, texts: pa.Array, split: Splitter
) -> pa.RecordBatch:
    """Dictionary-encode documents as one block row.

    Frequent words get the lowest slots, which fit in a single byte. Ties are sorted by word to improve compression.
    """
    words = None

    def encode_words(pieces: pa.Array) -> pa.ListArray:
        nonlocal words
        word_lists = map_texts(split, pieces, pa.list_(pa.binary()))
        encoded = word_lists.flatten().dictionary_encode()
        words = encoded.dictionary
        return to_list_array(encoded.indices, list_offsets(word_lists))

    word_ids, offsets = call_and_release_memory(by_distinct_pieces, texts, encode_words)
    word_counts = pa.table({"uses": np.bincount(word_ids), "word": words})
    order = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    return pa.record_batch(
        {
            "n_words": [len(word_ids)],
            "n_distinct": [len(words)],
            "doc_ids": to_list_array(doc_ids, [0, len(doc_ids)]),
            "lengths": to_list_array(
                np.diff(offsets).astype(np.int32), [0, len(doc_ids)]
            ),
            "slots": varints.pack(
                _invert_permutation(order)[word_ids], [0, len(word_ids)]
            ),
            "words": to_list_array(words.take(order), [0, len(words)]),
        }
    )
