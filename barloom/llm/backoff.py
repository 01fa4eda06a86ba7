"""Stupid-backoff language-model scores (Brants et al., "Large Language Models in Machine Translation", 2007).

No model is persisted. Documents are exploded into n-grams, which are aggregated into hash-partitioned count tables.
Each partition is joined to the n-grams that hash to it, and the word log scores are summed per document. N-grams are
not pruned. All n-grams sent from one block to one partition are shuffled as a single packed row, at about six bytes
per n-gram.

An n-gram is identified by its partition and 48 additional hash bits, up to 64 bits in total. As a result, about one
lookup in 10^8 is affected by a hash collision.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from barloom.errors import require
from barloom.llm import varints
from barloom.llm.arrays import (
    MIB,
    list_sums,
    mix64,
    list_parent_indices,
    run_start_mask,
    hash_words,
)
from barloom.llm.word_blocks import Block, WordBlocks, route_to_shards
from barloom.operators.checkpoints import get_shuffle_partitions

_NGRAMS_SCHEMA = "block long, shard long, ngrams binary, counts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_backoffs long, n_unknown long, log_score double"
)
_NGRAMS_PER_SHARD = 2_000_000
_KEY_BITS = 48


@dataclass(frozen=True)
class StupidBackoff:
    """Model parameters. A word's score is count(n-gram) / count(context), times ``discount`` for each backoff step.

    With no context, the unigram score is max(word count, 1) / (total words + 1).
    """

    order: int = 3
    discount: float = 0.4

    def __post_init__(self):
        require(
            self.order >= 1 and 0 < self.discount <= 1,
            "the order must be positive and the discount in (0, 1]",
        )


def score_documents(
    documents_df: DataFrame,
    corpus_df: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
    block_bytes: int = 6 * MIB,
) -> DataFrame:
    """Score each row using n-gram counts from ``corpus_df``, or from all *other* rows (leave-one-out) if it is None.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns ``doc_id``, ``n_words``, ``n_backoffs``,
    ``n_unknown`` (out-of-vocabulary words), ``log_score`` (base 10) and ``perplexity``. Null or empty text scores 0
    and has null perplexity. Duplicate rows and rows with a null id are treated as ordinary documents, so duplicates
    contribute to each other's counts.
    """
    document_blocks = WordBlocks.build(documents_df, _split_words, block_bytes)
    corpus_blocks = (
        document_blocks
        if corpus_df is None
        else WordBlocks.build(corpus_df, _split_words, block_bytes)
    )
    n_ngrams = model.order * (
        document_blocks.n_words + (0 if corpus_df is None else corpus_blocks.n_words)
    )
    min_shards = max(
        get_shuffle_partitions(documents_df.sparkSession), n_ngrams / _NGRAMS_PER_SHARD
    )
    scorer = _Scorer(
        model,
        math.ceil(math.log2(min_shards)),
        corpus_blocks.n_words,
        leave_out_own=corpus_df is None,
    )

    # Rows with null counts are lookups only; rows with a null block only contribute counts.
    ngrams_df = document_blocks.flat_map(scorer.explode, _NGRAMS_SCHEMA)
    if corpus_df is not None:
        corpus_ngrams_df = corpus_blocks.flat_map(
            scorer.explode, _NGRAMS_SCHEMA
        ).withColumn("block", lit(None))
        ngrams_df = ngrams_df.withColumn("counts", lit(None)).unionByName(
            corpus_ngrams_df
        )
    counts_df = ngrams_df.groupBy("shard").applyInArrow(
        _count_and_join, "block long, shard long, reply binary"
    )
    scores_df = document_blocks.join_back(
        counts_df, scorer.sum_per_document, _SCORES_SCHEMA
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log_score", "n_words"))
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Aggregate the counts in one hash partition and join them to the n-grams requested by each block."""
    ngrams, offsets = varints.unpack_ascending(partition["ngrams"].combine_chunks())
    ngram_indices = np.unique(ngrams, return_inverse=True)[1]
    has_count = np.repeat(partition["counts"].is_valid().to_numpy(), np.diff(offsets))
    block_counts, _ = varints.unpack(partition["counts"].drop_null().combine_chunks())
    count_table = np.bincount(ngram_indices[has_count], block_counts, len(ngrams))
    lookup_results = partition.select(["block", "shard"]).append_column(
        "reply", varints.pack(count_table[ngram_indices], offsets)
    )
    return lookup_results.filter(partition["block"].is_valid())


@dataclass(frozen=True)
class _Scorer:
    model: StupidBackoff
    shard_bits: int
    corpus_words: int
    leave_out_own: bool

    @property
    def _dropped_bits(self) -> int:
        return max(0, 64 - self.shard_bits - _KEY_BITS)

    def explode(self, block: Block) -> pa.RecordBatch:
        """Return the block's distinct n-grams of every order and their counts, packed into one row per hash partition."""
        keys = np.concatenate(self._keys(block, _word_positions(block)))
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
        batch, offsets = route_to_shards(
            block.number, keys >> np.uint64(64 - self._dropped_bits - self.shard_bits)
        )
        batch = batch.append_column("ngrams", varints.pack_ascending(keys, offsets))
        return batch.append_column("counts", varints.pack(counts, offsets))

    def sum_per_document(self, block: Block, packed_counts: pa.Array) -> pa.Table:
        """Score each word using the longest observed n-gram ending at it, and sum the log scores per document."""
        positions = _word_positions(block)
        doc_lengths = np.diff(block.offsets)
        counts = self._counts(
            block, positions, varints.unpack(packed_counts)[0].view(np.int64)
        )
        relative_freqs = np.maximum(counts[0], 1) / np.repeat(
            self.corpus_words + 1 - doc_lengths * self.leave_out_own, doc_lengths
        )
        context_sizes = np.zeros(len(relative_freqs), np.int32)
        for size in range(1, self.model.order):
            matches = (
                np.flatnonzero((counts[size][1:] > 0) & (counts[size - 1][:-1] > 0)) + 1
            )
            relative_freqs[matches], context_sizes[matches] = (
                counts[size][matches] / counts[size - 1][matches - 1],
                size,
            )
        backoffs = np.minimum(positions, self.model.order - 1) - context_sizes
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_words": doc_lengths,
                "n_backoffs": list_sums(backoffs, block.offsets),
                "n_unknown": list_sums(counts[0] == 0, block.offsets),
                "log_score": list_sums(
                    np.log10(relative_freqs)
                    + backoffs * math.log10(self.model.discount),
                    block.offsets,
                ),
            }
        )

    def _keys(self, block: Block, positions: np.ndarray) -> list[np.ndarray]:
        """Return, for each order, the hash key of the n-gram ending at each position that has enough context."""
        word_hashes = hash_words(block.words.to_pylist())[block.slots]
        ngram_hashes, keys_by_order = word_hashes, []
        for size in range(self.model.order):
            ngram_hashes = (
                mix64(np.roll(ngram_hashes, 1)) ^ word_hashes if size else word_hashes
            )
            keys_by_order.append(
                ngram_hashes[positions >= size] >> np.uint64(self._dropped_bits)
            )
        return keys_by_order

    def _counts(
        self, block: Block, positions: np.ndarray, corpus_counts: np.ndarray
    ) -> np.ndarray:
        """Return counts by order and position, given ``corpus_counts`` for the block's distinct n-grams in key order."""
        keys_by_order = self._keys(block, positions)
        doc_indices = list_parent_indices(block.offsets)
        lookup_keys = np.concatenate(keys_by_order)
        lookup_keys.sort()
        lookup_keys = lookup_keys[run_start_mask(lookup_keys)]
        counts = np.zeros((self.model.order, len(block.slots)), np.int64)
        for size, keys in enumerate(keys_by_order):
            unique_keys, key_indices = np.unique(keys, return_inverse=True)
            ngram_counts = corpus_counts[np.searchsorted(lookup_keys, unique_keys)][
                key_indices
            ]
            has_context = positions >= size
            if self.leave_out_own:
                _, pair_indices, in_doc_counts = np.unique(
                    key_indices << 32 | doc_indices[has_context],
                    return_inverse=True,
                    return_counts=True,
                )
                ngram_counts -= in_doc_counts[pair_indices]
            counts[size, has_context] = ngram_counts
        return counts


def _word_positions(block: Block) -> np.ndarray:
    return (
        np.arange(len(block.slots))
        - np.repeat(block.offsets[:-1], np.diff(block.offsets))
    ).astype(np.int32)
