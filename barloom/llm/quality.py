"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad from its own features and those of its neighbours. The forward-backward marginals,
weighted by line length, give the fraction of a document that is good. A calibration model converts that fraction into
the probability of a good label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barloom.llm.arrays import (
    MIB,
    to_list_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    to_struct_array,
    make_text_udf,
    iter_text_chunks,
    with_struct_fields,
)
from barloom.llm.chain_crf import ChainCrf, SequenceBatch
from barloom.llm.line_features import Lines
from barloom.llm.training import (
    LabelledTexts,
    Logistic,
    SampleLimit,
    sample_labelled_texts,
)

DEFAULT_THRESHOLD = 0.3
_SCORES_SCHEMA = "quality double, good_share double, n_lines int, bad_lines array<int>"
_CHUNK_BYTES = 2 * MIB


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF with its feature standardisation parameters and a calibration model for ``good_share``."""

    centre: np.ndarray
    spread: np.ndarray
    field: ChainCrf
    calibration: Logistic

    @classmethod
    def fit(cls, sample: LabelledTexts, ridge: float = 1.0) -> "QualityModel":
        """Fit the model from document-level labels.

        All lines of a good document are labelled good. A bad document may also contain good lines, so its lines are
        labelled bad only if a per-line classifier, trained on the document labels, also predicts them to be bad.
        """
        lines = _extract_line_features(sample.texts)
        n_lines = max(len(lines.features), 1)
        mean = lines.features.sum(axis=0) / n_lines
        std = np.sqrt(((lines.features - mean) ** 2).sum(axis=0) / n_lines) + 0.01
        features = (lines.features - mean) / std
        text_indices = list_parent_indices(lines.offsets)
        inherited_labels = sample.labels[text_indices]
        line_probs = Logistic.fit(
            features, inherited_labels, sample.weights[text_indices], ridge
        ).probability(features)

        features = lines.with_neighbours(features)
        sequences = SequenceBatch(lines.offsets)
        crf = ChainCrf.fit(
            features, inherited_labels | (line_probs > 0.5), sequences, ridge
        )
        good_ratios = _good_text_ratios(lines, crf.marginals(features, sequences))
        return cls(
            mean,
            std,
            crf,
            Logistic.fit(
                good_ratios[:, None], sample.labels, sample.weights, ridge / 100
            ),
        )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct with the columns that ``score_quality`` adds."""
        return make_text_udf(self.assess, _SCORES_SCHEMA, _CHUNK_BYTES)(text)

    def assess(self, texts: pa.Array) -> pa.Array:
        """Score a batch of texts, returning one struct per text."""
        lines = Lines.of(texts)
        features = lines.with_neighbours((lines.features - self.centre) / self.spread)
        good_probs = self.field.marginals(features, SequenceBatch(lines.offsets))
        good_ratios = _good_text_ratios(lines, good_probs)
        is_bad = good_probs < 0.5
        return to_struct_array(
            quality=self.calibration.probability(good_ratios[:, None]),
            good_share=good_ratios,
            n_lines=np.diff(lines.offsets).astype(np.int32),
            bad_lines=to_list_array(
                lines.numbers[is_bad].astype(np.int32),
                lengths_to_offsets(list_sums(is_bad, lines.offsets)),
            ),
        )


def train_quality(
    documents: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> QualityModel:
    """Train on a bounded sample of the documents that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1.

    If no documents are labelled, the model scores every document 0.5.
    """
    return QualityModel.fit(
        sample_labelled_texts(documents, labels, "quality", sample_limit)
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add the columns ``quality`` (0 to 1), ``good_share``, ``n_lines`` and ``bad_lines`` (line numbers).

    Blank lines are skipped. A null or blank text has no lines and a ``good_share`` of 0. Existing columns with the same
    names are replaced.
    """
    return with_struct_fields(documents, model.verdict("text"), _SCORES_SCHEMA)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows whose quality score is at least ``threshold``, leaving their columns unchanged."""
    return documents.filter(model.verdict("text")["quality"] >= threshold)


def _good_text_ratios(lines: Lines, good_probs: np.ndarray) -> np.ndarray:
    return list_sums(good_probs * lines.lengths, lines.offsets) / np.maximum(
        list_sums(lines.lengths, lines.offsets), 1
    )


def _extract_line_features(texts: pa.Array) -> Lines:
    """Extract line features in chunks to limit peak memory usage."""
    parts = [Lines.of(chunk) for chunk in iter_text_chunks(texts, _CHUNK_BYTES)] or [
        Lines.of(texts)
    ]
    columns = zip(
        *[
            (np.diff(part.offsets), part.numbers, part.lengths, part.features)
            for part in parts
        ]
    )
    line_counts, line_numbers, lengths, features = map(np.concatenate, columns)
    return Lines(lengths_to_offsets(line_counts), line_numbers, lengths, features)
