"""Language-independent features for the lines of a text."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    to_code_points,
    flatten_bytes,
    list_offsets,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    run_start_mask,
)

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SIGN = _KINDS = range(7)
# Sentence-ending and mid-sentence punctuation.
_TERMINAL_PUNCTUATION = ".!?\N{HORIZONTAL ELLIPSIS}\N{IDEOGRAPHIC FULL STOP}"
_NON_TERMINAL_PUNCTUATION = (
    ",;:'\"()-\N{RIGHT SINGLE QUOTATION MARK}\N{FULLWIDTH COMMA}"
)


@dataclass(frozen=True)
class Lines:
    """Features of the non-blank lines in a batch of texts. Text ``t`` spans rows ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        """Split on line feeds and extract features per line. ``numbers`` are 1-based and account for blank lines."""
        split = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(split.flatten())
        offsets = list_offsets(split)
        lengths = pc.utf8_length(lines).to_numpy()
        line_numbers = np.arange(len(lines)) - offsets[list_parent_indices(offsets)] + 1
        non_blank = lengths > 0
        lines = lines.filter(non_blank)
        lengths = lengths[non_blank]
        features = np.column_stack(
            [*_character_features(lines, lengths), *_word_features(lines, lengths)]
        )
        return cls(
            lengths_to_offsets(list_sums(non_blank, offsets)),
            line_numbers[non_blank],
            lengths,
            features,
        )

    def with_neighbours(self, features: np.ndarray) -> np.ndarray:
        """Append the previous and next lines' features to each line, zero-padded at text boundaries."""
        is_first = run_start_mask(list_parent_indices(self.offsets))[:, None]
        prev_features = np.where(is_first, 0, np.roll(features, 1, axis=0))
        next_features = np.roll(np.where(is_first, 0, features), -1, axis=0)
        return np.column_stack([features, prev_features, next_features])


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _TERMINAL_PUNCTUATION + _NON_TERMINAL_PUNCTUATION:
        return _STOP if character in _TERMINAL_PUNCTUATION else _PAUSE
    category = unicodedata.category(character)[0]
    return (
        _UPPER
        if character.isupper()
        else {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category, _SIGN)
    )


def _character_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Compute character-level features for each line.

    These are the log length, the ratio of each character class, the ratio of consecutively repeated characters, and
    flags for a leading capital and terminal punctuation.
    """
    code_points = to_code_points(flatten_bytes(lines)[0].tobytes().decode())
    offsets = lengths_to_offsets(lengths)
    class_lookup = np.bincount(code_points).astype(bool).astype(np.uint8)
    class_lookup[class_lookup > 0] = [
        _classify_character(chr(code)) for code in np.flatnonzero(class_lookup)
    ]
    char_classes = class_lookup[code_points]
    counts = np.bincount(
        list_parent_indices(offsets) * len(_KINDS) + char_classes,
        minlength=len(lines) * len(_KINDS),
    )
    return [
        np.log(lengths),
        counts.reshape(len(lines), len(_KINDS)) / lengths[:, None],
        list_sums(
            ~run_start_mask(code_points)
            & ~run_start_mask(list_parent_indices(offsets)),
            offsets,
        )
        / lengths,
        char_classes[offsets[:-1]] == _UPPER,
        char_classes[offsets[1:] - 1] == _STOP,
    ]


def _word_features(lines: pa.Array, lengths: np.ndarray) -> list[np.ndarray]:
    """Compute log characters per word and the ratios of letterless, consecutively repeated and distinct words."""
    split = pc.utf8_split_whitespace(lines)
    words = split.flatten().dictionary_encode()
    offsets = list_offsets(split)
    word_ids = words.indices.to_numpy()
    n_words = np.diff(offsets)
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    line_word_keys = list_parent_indices(offsets).astype(np.int64) << 32 | word_ids
    flags = (
        ~has_letter[word_ids],
        ~run_start_mask(line_word_keys),
        run_start_mask(np.sort(line_word_keys)),
    )
    return [
        np.log(lengths / n_words),
        *(list_sums(flag, offsets) / n_words for flag in flags),
    ]
