"""Token ids from a ``tokenizer.json`` file, with each distinct word of a batch encoded once."""

import json
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barloom.llm.arrays import to_list_array, flatten_bytes, lengths_to_offsets
from barloom.llm.pieces import by_distinct_pieces, starts_word

_WORDS_PER_CALL = 256
_CALLS_PER_BATCH = 128


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizer.json`` file, and the id that ends every document."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: Path | str, end_id: int) -> "TokenizerFile":
        """Read the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


class TokenEncoder:
    """Gives the ids that the tokenizers library gives for whole texts, without adding special tokens.

    A plain byte-level tokenizer always starts a token at a space that precedes anything but white space. Texts are cut
    there, and each distinct piece is encoded once. Any other tokenizer is given whole texts.
    """

    def __init__(self, file: TokenizerFile):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._end_id = file.end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(file.end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._splits_at_spaces = _is_plain_byte_level(json.loads(file.definition))
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts without nulls, each followed by the end id, and their offsets."""
        if self._splits_at_spaces:
            ids, offsets = by_distinct_pieces(texts, self._distinct_pieces)
        else:
            ids, offsets = self._whole(texts.to_pylist())
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoded.ids, self.id_type)
            for first in range(0, len(texts), _CALLS_PER_BATCH)
            for encoded in self._tokenizer.encode_batch_fast(
                texts[first : first + _CALLS_PER_BATCH], False, False
            )
        ]
        return np.concatenate([np.zeros(0, self.id_type), *ids]), lengths_to_offsets(
            [len(found) for found in ids]
        )

    def _distinct_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Pieces that start a word are encoded many to a call, and told apart again by the bytes of their tokens."""
        data, offsets = flatten_bytes(pieces)
        firsts, lasts = offsets[:-1], offsets[1:] - 1
        starts_call = np.append(
            ~starts_word(data[firsts], data[np.minimum(firsts + 1, lasts)]), True
        )
        starts_call[::_WORDS_PER_CALL] = True
        ids, _ = self._whole(
            [
                data[start:stop].tobytes().decode()
                for start, stop in pairwise(offsets[starts_call])
            ]
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _is_plain_byte_level(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and (
            splitter.get("type"),
            splitter.get("add_prefix_space"),
            splitter.get("use_regex", True),
        )
        == ("ByteLevel", False, True)
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", ())
        )
    )
