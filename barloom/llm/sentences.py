"""Split texts into sentences of normalised words and derive sentence labels from document-level labels."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import (
    MIB,
    list_offsets,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    release_memory,
    run_start_mask,
    iter_text_chunks,
)

MAX_WORD_LENGTH = 20
_SENTENCE_END_PATTERN = r"[.!?]\s+|\n"
_STEM_LENGTHS = range(3, 13)
_MIN_RATE_RATIO = 8
_SIGNIFICANCE_THRESHOLD = 10.0
_MIN_EXCLUSIVE_SHARE = 0.2
_MAX_CANDIDATE_STEMS = 20_000


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[slots[i]]``, from text ``text_of[i]``."""

    vocabulary: pa.Array
    slots: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on whitespace, lowercase and strip non-letters to undo obfuscation with punctuation or digits.

        Runs of spaced-out letters are also emitted as one word. Overlong words are split into overlapping windows.
        """
        tokens = pc.utf8_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+", ""
        ).dictionary_encode()
        word_ids = normalised.indices.to_numpy()[encoded.indices.to_numpy()]
        return (
            cls(
                normalised.dictionary,
                word_ids,
                list_parent_indices(list_offsets(tokens)),
            )
            ._with_spelled_words()
            ._in_windows()
        )

    def _lengths(self) -> np.ndarray:
        return pc.utf8_length(self.vocabulary).to_numpy()[self.slots]

    def _with_spelled_words(self) -> "Words":
        letter_indices = np.flatnonzero(self._lengths() == 1)
        is_run_start = run_start_mask(
            letter_indices - np.arange(len(letter_indices))
        ) | run_start_mask(self.text_of[letter_indices])
        bounds = np.append(np.flatnonzero(is_run_start), len(letter_indices)).tolist()
        runs = [
            letter_indices[start:stop]
            for start, stop in pairwise(bounds)
            if stop - start >= 4
        ]
        joined_words = [
            "".join(self.vocabulary.take(self.slots[run]).to_pylist()) for run in runs
        ]
        return self._inserted([run[0] for run in runs], joined_words)

    def _in_windows(self) -> "Words":
        positions = []
        windows = []
        stride = MAX_WORD_LENGTH // 2
        for position in np.flatnonzero(self._lengths() > MAX_WORD_LENGTH):
            word = self.vocabulary[self.slots[position]].as_py()
            for start in range(0, len(word) - stride, stride):
                positions.append(position)
                windows.append(word[start : start + MAX_WORD_LENGTH])
        short_words = pc.if_else(
            pc.greater(pc.utf8_length(self.vocabulary), MAX_WORD_LENGTH),
            "",
            self.vocabulary,
        )
        words = Words(short_words, self.slots, self.text_of)._inserted(
            positions, windows
        )
        has_letters = words._lengths() > 0
        return Words(
            words.vocabulary, words.slots[has_letters], words.text_of[has_letters]
        )

    def _inserted(self, positions: list[int], words: list[str]) -> "Words":
        if not words:
            return self
        merged = pa.concat_arrays(
            [self.vocabulary, pa.array(words, self.vocabulary.type)]
        ).dictionary_encode()
        word_ids = np.insert(
            self.slots, positions, np.arange(len(self.vocabulary), len(merged))
        )
        text_ids = np.insert(self.text_of, positions, self.text_of[positions])
        return Words(merged.dictionary, merged.indices.to_numpy()[word_ids], text_ids)


@dataclass(frozen=True)
class LabelledSentences:
    """Per-word counts of the sentences that the word makes toxic and of the clean sentences that contain it."""

    vocabulary: pa.Array
    toxic: np.ndarray
    clean: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_toxic: np.ndarray) -> "LabelledSentences":
        """Derive sentence labels from labelled texts, which may be single sentences or long documents.

        Every sentence of a clean text is clean. Most sentences of a toxic text are harmless too, so only those with a
        word that explains the text's label are marked toxic. The rest stay unlabelled.
        """
        vocabulary, word_ids, text_ids, sentence_counts = (
            _count_sentences_by_word_and_text(texts)
        )
        release_memory()
        is_toxic_word = _flag_toxic_words(vocabulary, word_ids, text_ids, is_toxic)
        in_toxic_text = is_toxic[text_ids]
        toxic_counts, clean_counts = (
            np.bincount(word_ids[mask], sentence_counts[mask], len(vocabulary))
            for mask in (in_toxic_text, ~in_toxic_text)
        )
        return cls(vocabulary, toxic_counts * is_toxic_word, clean_counts)


def _count_sentences_by_word_and_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the word id, text id and sentence count of each distinct (word, text) pair."""
    word_chunks = []
    text_id_chunks = [np.zeros(0, np.int32)]
    counts = [np.zeros(0, np.int32)]
    text_offset = 0
    for chunk in iter_text_chunks(texts, MIB):
        sentences = pc.split_pattern_regex(chunk, _SENTENCE_END_PATTERN)
        words = Words.of(sentences.flatten())
        word_ids, sentence_ids = _distinct_pairs(words.slots, words.text_of)
        text_ids = list_parent_indices(list_offsets(sentences))[sentence_ids]
        group_starts = np.flatnonzero(
            run_start_mask(word_ids) | run_start_mask(text_ids)
        )
        word_chunks.append(
            pa.DictionaryArray.from_arrays(word_ids[group_starts], words.vocabulary)
        )
        text_id_chunks.append(text_ids[group_starts] + text_offset)
        counts.append(np.diff(group_starts, append=len(word_ids)).astype(np.int32))
        text_offset += len(chunk)
    merged = pa.chunked_array(
        word_chunks, pa.dictionary(pa.int32(), texts.type)
    ).combine_chunks()
    return (
        merged.dictionary,
        merged.indices.to_numpy(),
        np.concatenate(text_id_chunks),
        np.concatenate(counts),
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[run_start_mask(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _flag_toxic_words(
    vocabulary: pa.Array,
    word_ids: np.ndarray,
    text_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return a mask of the vocabulary words whose stem explains toxic labels, given the (word, text) occurrences.

    Stems are selected greedily in descending order of significance. A stem is accepted if most of its toxic texts are
    still unexplained, or if it is significant and does not merely co-occur with a single stronger stem. This excludes
    the ordinary words of a heavily duplicated toxic text.
    """
    order = pc.sort_indices(vocabulary).to_numpy().astype(np.int64)
    ranks = np.argsort(order).astype(np.int32)[word_ids]
    in_toxic_text = is_toxic[text_ids]
    toxic_ranks, toxic_text_ids = _distinct_pairs(
        ranks[in_toxic_text], text_ids[in_toxic_text]
    )
    toxic_counts, clean_counts = (
        np.bincount(subset, minlength=len(order))
        for subset in (toxic_ranks, ranks[~in_toxic_text])
    )
    text_offsets = lengths_to_offsets(toxic_counts)
    is_toxic_word = np.zeros(len(order), bool)
    coverage = np.zeros((0, len(is_toxic)), bool)
    for llr, start, stop in _find_candidate_stems(
        vocabulary.take(order), toxic_counts, clean_counts
    ):
        if is_toxic_word[order[start:stop]].any():
            continue
        stem_text_ids = toxic_text_ids[text_offsets[start] : text_offsets[stop]]
        overlap = coverage[:, stem_text_ids]
        exclusive_share = 1 - overlap.mean(axis=1).max(initial=0)
        unexplained_share = 1 - overlap.any(axis=0).mean()
        if unexplained_share > 0.5 or (
            llr >= _SIGNIFICANCE_THRESHOLD and exclusive_share >= _MIN_EXCLUSIVE_SHARE
        ):
            is_toxic_word[order[start:stop]] = True
            coverage = np.vstack(
                [coverage, np.bincount(stem_text_ids, minlength=len(is_toxic)) > 0]
            )
    return is_toxic_word


def _find_candidate_stems(
    sorted_words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return the log-likelihood ratio and word index range of prefixes that are far more common in toxic texts."""
    if not toxic_counts.any() or not clean_counts.any():
        return []
    prior = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    stems = set()
    for length in (*_STEM_LENGTHS, MAX_WORD_LENGTH):
        prefixes = pc.run_end_encode(pc.utf8_slice_codeunits(sorted_words, 0, length))
        bounds = np.append(0, prefixes.run_ends)
        n_toxic = list_sums(toxic_counts, bounds)
        n_clean = list_sums(clean_counts, bounds)
        candidates = np.flatnonzero(
            (n_toxic > 0) & (n_toxic / prior >= _MIN_RATE_RATIO * n_clean / (1 - prior))
        )
        n_toxic = n_toxic[candidates]
        n_clean = n_clean[candidates]
        total = n_toxic + n_clean
        llr = n_toxic * np.log(n_toxic / total / prior) + n_clean * np.log(
            np.maximum(n_clean, 1) / total / (1 - prior)
        )
        best = np.argsort(-llr, kind="stable")[:_MAX_CANDIDATE_STEMS]
        stems.update(
            zip(
                llr[best].tolist(),
                bounds[candidates[best]].tolist(),
                bounds[candidates[best] + 1].tolist(),
            )
        )
    return sorted(stems, reverse=True)[:_MAX_CANDIDATE_STEMS]
