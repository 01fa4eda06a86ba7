"""Count tokens under a unigram language model without materialising them.

The distinct pre-tokens of the corpus are inserted into tries. Each node caches the Viterbi score of its prefix (the
cost of its best segmentation), so shared prefixes are scored only once. A word's token count is stored at its terminal
node, joined back to its occurrences and summed per document.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace, when

from barloom.llm.arrays import MIB, map_texts, list_sums
from barloom.llm.word_blocks import Block, WordBlocks

# Matches words with their leading spaces, and line breaks. Pieces never cross pre-token boundaries.
_PRE_TOKEN_PATTERN = re.compile(r" *[^ \n]+|\n| +")
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_COST_UNITS_PER_NAT = 10**9
_COUNT_BITS = 32


@dataclass(frozen=True)
class UnigramModel:
    """Log-probabilities of the vocabulary pieces. Out-of-vocabulary characters fall back to one token per UTF-8 byte."""

    log_probabilities: Mapping[str, float]

    @classmethod
    def load(cls, path: Path | str) -> "UnigramModel":
        """Load a SentencePiece model. If its scores are BPE merge ranks, derive probabilities using Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(_WORD_START, " "): model.get_score(
                piece_id
            )
            for piece_id in ids
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls(scores)

    @property
    def unknown_log_probability(self) -> float:
        """Log-probability of an unknown character: ten nats below the rarest piece, as in SentencePiece."""
        return min(self.log_probabilities.values(), default=0.0) - 10


class PrefixTrie:
    """Trie of words that caches the Viterbi score of each prefix.

    A score packs the cost into the high bits of an integer and the token count into the low bits. This keeps sums
    exact and breaks ties between equally likely segmentations in favour of fewer tokens.
    """

    def __init__(self, model: UnigramModel):
        pieces = model.log_probabilities
        # Suffixes that are not pieces map to 0. The backward scan stops once a substring is not a suffix of any piece.
        self._endings = {
            piece[start:]: 0 for piece in pieces for start in range(1, len(piece))
        }
        self._endings |= {
            piece: self._cost(log_probability) + 1
            for piece, log_probability in pieces.items()
        }
        self._unknown = self._cost(model.unknown_log_probability)
        self._children: dict[int, int] = {}
        self._scores = [0]

    def __len__(self) -> int:
        """Return the number of cached prefixes."""
        return len(self._children)

    def insert(self, word: str) -> int:
        """Insert the word, scoring any new prefixes, and return its token count."""
        children = self._children
        scores = self._scores
        node = 0
        prefix_scores = [0]
        for character in word:
            node = children.setdefault(node << 21 | ord(character), len(scores))
            if node == len(scores):
                scores.append(self._forward(word, prefix_scores))
            prefix_scores.append(scores[node])
        return scores[node] % (1 << _COUNT_BITS)

    def _forward(self, word: str, prefix_scores: list[int]) -> int:
        """Return the best score of the next prefix, given the scores of all shorter prefixes."""
        end = len(prefix_scores)
        suffix_scores = self._endings
        best = prefix_scores[-1] + (
            suffix_scores.get(word[end - 1])
            or self._unknown + len(word[end - 1].encode())
        )
        for start in range(end - 2, -1, -1):
            score = suffix_scores.get(word[start:end])
            if score is None:
                break
            if score and prefix_scores[start] + score < best:
                best = prefix_scores[start] + score
        return best

    @staticmethod
    def _cost(log_probability: float) -> int:
        return round(-log_probability * _COST_UNITS_PER_NAT) << _COUNT_BITS


def count_tokens(
    documents: DataFrame, model: UnigramModel, block_bytes: int = 24 * MIB
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` (the length of the most likely segmentation) for each row.

    As in SentencePiece, a space is prepended to each text. Null or empty text has 0 tokens. Duplicate rows and rows
    with a null id are counted like any other.
    """

    def count_word_tokens(words: pa.Array) -> pa.Array:
        return map_texts(PrefixTrie(model).insert, words, pa.int32())

    def sum_by_document(block: Block, counts: pa.Array) -> pa.Table:
        n_tokens = list_sums(counts.to_numpy()[block.slots], block.offsets)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_pre_tokens": np.diff(block.offsets),
                "n_tokens": n_tokens,
            }
        )

    prefixed_text = when(
        col("text") != "", concat(lit(" "), replace("text", lit(_WORD_START), lit(" ")))
    )
    blocks = WordBlocks.build(
        documents.withColumn("text", prefixed_text),
        _PRE_TOKEN_PATTERN.findall,
        block_bytes,
    )
    return blocks.with_word_values(
        count_word_tokens,
        "int",
        sum_by_document,
        "doc_id long, n_pre_tokens long, n_tokens long",
    )
