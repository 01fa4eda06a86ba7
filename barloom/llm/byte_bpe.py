"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are exploded into pre-tokens with their positions. BPE merges run once per distinct pre-token in the corpus, the
token ids are joined back, and documents are reassembled by position. Decoding joins the ids to a table of token bytes.
"""

import base64
import sys
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from barloom.errors import require
from barloom.llm.arrays import (
    MIB,
    to_binary_array,
    to_list_array,
    map_texts,
    flatten_bytes,
    list_offsets,
    list_sums,
    iter_chunk_slices,
)
from barloom.llm.word_blocks import Block, Splitter, WordBlocks

# Pre-tokenization pattern of the 50k byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 32 * MIB


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary that maps each token's bytes to its rank, which is also its id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        require(
            all(bytes([byte]) in self.ranks for byte in range(256)),
            "every single byte needs a rank",
        )
        estimated_bytes = sum(len(token) + 16 for token in self.ranks)
        require(
            estimated_bytes <= MAX_VOCABULARY_BYTES,
            "the vocabulary is too large to send to every task",
        )

    @classmethod
    def load(cls, path: Path | str) -> "ByteBpe":
        """Read a rank file: one line per token, with its base64-encoded bytes and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def token_table(self) -> pa.Table:
        """The vocabulary as an Arrow table of ``token_id`` and ``token_bytes``."""
        return pa.table(
            {
                "token_id": pa.array(self.ranks.values(), pa.int32()),
                "token_bytes": list(self.ranks),
            }
        )


def encode(
    documents: DataFrame,
    vocabulary: ByteBpe,
    with_decoded: bool = False,
    block_bytes: int = 24 * MIB,
) -> DataFrame:
    """Tokenize every row and return ``doc_id`` and ``token_ids``, without special tokens.

    Null or empty text produces no token ids. Duplicate rows and rows with a null id are encoded like any other.
    ``with_decoded`` adds a ``decoded`` column, equivalent to calling ``decode`` but without a second Python round trip.
    """
    token_table = vocabulary.token_table
    id_dtype = np.min_scalar_type(max(vocabulary.ranks.values()))

    def encode_words(words: pa.Array) -> pa.Array:
        ranks = dict(
            zip(
                token_table["token_bytes"].to_pylist(),
                token_table["token_id"].to_pylist(),
            )
        )
        word_encoder = tiktoken.Encoding(
            "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        ids = map_texts(word_encoder.encode_ordinary, words, pa.list_(pa.int32()))
        return to_binary_array(
            ids.flatten().to_numpy().astype(id_dtype),
            list_offsets(ids) * id_dtype.itemsize,
        )

    def reassemble_documents(block: Block, encoded_words: pa.Array) -> pa.Table:
        chunks = []
        for chunk_slice in iter_chunk_slices(np.diff(block.offsets), MIB // 4):
            word_offsets = block.offsets[chunk_slice.start : chunk_slice.stop + 1]
            data, byte_offsets = flatten_bytes(
                encoded_words.take(block.slots[word_offsets[0] : word_offsets[-1]])
            )
            ids = data.view(id_dtype).astype(np.int32)
            chunks.append(
                to_list_array(
                    ids,
                    byte_offsets[word_offsets - word_offsets[0]] // id_dtype.itemsize,
                )
            )
        decoded = (
            {
                "decoded": pa.chunked_array(
                    [_decode_token_bytes(chunk, token_table) for chunk in chunks]
                )
            }
            if with_decoded
            else {}
        )
        return pa.table(
            {"doc_id": block.doc_ids, "token_ids": pa.chunked_array(chunks), **decoded}
        )

    blocks = WordBlocks.build(documents, pre_tokenizer(), block_bytes)
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return blocks.with_word_values(encode_words, "binary", reassemble_documents, schema)


def decode(token_ids: Column | str, vocabulary: ByteBpe) -> Column:
    """Decode an array of token ids to bytes.

    An empty or null array decodes to empty bytes; a null or unknown id makes the result null. The token table is
    bounded in size, so every task gets a copy and looks up ids locally, avoiding a shuffle.
    """
    token_table = vocabulary.token_table

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        chunk_slices = iter_chunk_slices(np.diff(list_offsets(id_lists)), MIB // 4)
        return pa.concat_arrays(
            [
                _decode_token_bytes(id_lists[chunk_slice], token_table)
                for chunk_slice in chunk_slices
            ]
        )

    return decode_batch(token_ids)


def _decode_token_bytes(token_ids: pa.ListArray, token_table: pa.Table) -> pa.Array:
    row_indices = pc.index_in(token_ids.flatten(), token_table["token_id"])
    token_offsets = list_offsets(token_ids)
    data, byte_offsets = flatten_bytes(
        token_table["token_bytes"].combine_chunks().take(row_indices.fill_null(0))
    )
    unmatched_counts = list_sums(
        row_indices.is_null().to_numpy(zero_copy_only=False), token_offsets
    )
    return pc.if_else(
        unmatched_counts == 0, to_binary_array(data, byte_offsets[token_offsets]), None
    )


def pre_tokenizer() -> Splitter:
    """Return a function that splits text into pre-tokens the same way as tiktoken.

    The Unicode tables in tiktoken may be older than those in ``regex``. Characters that only ``regex`` classifies as
    letters or numbers are therefore matched as a placeholder symbol.
    """
    split_regex, placeholders = regex.compile(SPLIT_PATTERN), dict.fromkeys(
        _find_unsupported_code_points(), "#"
    )
    maybe_unsupported = regex.compile(
        rf"[^\x00-\U{min(placeholders, default=sys.maxunicode) - 1:08x}]"
    )

    def split(text: str) -> list[str]:
        if not maybe_unsupported.search(text, concurrent=False):
            return split_regex.findall(text, concurrent=False)
        lengths = map(
            len, split_regex.findall(text.translate(placeholders), concurrent=False)
        )
        return [
            text[start:stop] for start, stop in pairwise(accumulate(lengths, initial=0))
        ]

    return split


def _find_unsupported_code_points() -> set[int]:
    alnum_pattern = r"[\p{L}\p{N}]"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(alnum_pattern + "+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe_encoder = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return set(
        map(
            ord,
            set(alnum_chars)
            - set(bytes(probe_encoder.encode_ordinary(alnum_chars)).decode()),
        )
    )
