"""Toxicity classification using a subsequence string-kernel SVM with Nystrom landmarks.

A sentence's toxicity is that of its most toxic word, so the SVM is trained on the words of labelled sentences: the
offending word of a toxic sentence must lie above the margin, and every word of a clean sentence below it. The kernel
generalises to other suffixes and to spellings with gaps or inserted letters. A document is scored on its top-k most
toxic words, regardless of position, so that long documents do not dilute the score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barloom.llm.arrays import (
    MIB,
    call_and_release_memory,
    run_start_mask,
    make_text_udf,
    iter_text_chunks,
)
from barloom.llm.sentences import LabelledSentences, Words
from barloom.llm.subsequence_kernel import KernelSvm, Landmarks, SubsequenceKernel
from barloom.llm.training import (
    LabelledTexts,
    Logistic,
    SampleLimit,
    sample_labelled_texts,
)

THRESHOLD = 0.7
_TOP_K_WORDS = 3
_MINING_PASSES = 4
_HARD_NEGATIVES_PER_PASS = 1500


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters: the kernel, landmark count, margin violation cost and sample size limit."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 4.0
    sample: SampleLimit = SampleLimit()


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and a calibration model that maps a text's top-k word margins to a probability."""

    svm: KernelSvm
    calibration: Logistic

    @classmethod
    def fit(
        cls, sample: LabelledTexts, settings: ToxicitySettings = ToxicitySettings()
    ) -> "ToxicityModel":
        """Fit the model. Every fourth clean text is held out from the SVM so that calibration sees its false positives."""
        holdout_mask = ~sample.labels & (np.cumsum(~sample.labels) % 4 == 0)
        svm = _fit_svm(
            LabelledSentences.of(
                sample.texts.filter(~holdout_mask), sample.labels[~holdout_mask]
            ),
            settings,
        )
        calibration_mask = (
            sample.labels | holdout_mask
            if holdout_mask.any()
            else np.ones(len(holdout_mask), bool)
        )
        weights = (sample.weights * np.where(holdout_mask, 4, 1))[calibration_mask]
        chunks = list(
            iter_text_chunks(sample.texts.filter(calibration_mask), 4 * MIB)
        ) or [sample.texts]
        margins = np.vstack([compute_top_margins(svm, chunk) for chunk in chunks])
        return cls(
            svm,
            Logistic.fit(margins, sample.labels[calibration_mask], weights, ridge=0.1),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null texts and texts without letters score as clean."""
        return make_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), "double", 12 * MIB
        )(text)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text."""
        return self.calibration.probability(compute_top_margins(self.svm, texts))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on a bounded sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    If no documents are labelled, the model always predicts 0.5.
    """
    return call_and_release_memory(
        ToxicityModel.fit,
        sample_labelled_texts(documents, labels, "toxic", settings.sample),
        settings,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score column, replacing any existing column of that name."""
    return documents.withColumn("toxicity", model.score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving their columns unchanged."""
    return documents.filter(model.score("text") < threshold)


def compute_top_margins(svm: KernelSvm, texts: pa.Array) -> np.ndarray:
    """Return each text's top-k word decision values, clipped to [-1, 1]. Consecutive repeats of a word count once."""
    words = Words.of(texts)
    margins = np.minimum(svm.margins(words.vocabulary), 1)
    is_candidate = (margins > -1)[words.slots] & (
        run_start_mask(words.slots) | run_start_mask(words.text_of)
    )
    candidate_margins = margins[words.slots[is_candidate]]
    text_indices = words.text_of[is_candidate]
    candidate_margins = candidate_margins[
        np.lexsort((-candidate_margins, text_indices))
    ]
    ranks = np.arange(len(candidate_margins)) - np.searchsorted(
        text_indices, text_indices
    )
    top_margins = np.full((len(texts), _TOP_K_WORDS), -1.0)
    is_top_k = ranks < _TOP_K_WORDS
    top_margins[text_indices[is_top_k], ranks[is_top_k]] = candidate_margins[is_top_k]
    return top_margins


def _fit_svm(sentences: LabelledSentences, settings: ToxicitySettings) -> KernelSvm:
    """Train the SVM with hard negative mining: each pass adds the clean words that most violate the margin.

    The landmarks are the most frequent toxic words and the clean words closest to the decision boundary.
    """
    words = sentences.vocabulary
    toxic_counts = sentences.toxic
    clean_counts = sentences.clean
    positives = _top_k_indices(toxic_counts, 0, 4 * settings.landmarks)
    negatives = _top_k_indices(clean_counts, 0, _HARD_NEGATIVES_PER_PASS)
    for passes_left in reversed(range(_MINING_PASSES)):
        landmark_indices = np.concatenate(
            [positives[: settings.landmarks // 2], negatives]
        )[: settings.landmarks]
        signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = settings.cost * np.sqrt(
            np.concatenate([toxic_counts[positives], clean_counts[negatives]])
        )
        landmarks = Landmarks(settings.kernel, words.take(landmark_indices).to_pylist())
        svm = KernelSvm.fit(
            landmarks, words.take(np.concatenate([positives, negatives])), signs, costs
        )
        if passes_left:
            margins = svm.margins(words)
            candidate_margins = np.where(clean_counts > 0, margins, -1)
            candidate_margins[negatives] = -1
            negatives = np.concatenate(
                [
                    negatives,
                    _top_k_indices(candidate_margins, -1, _HARD_NEGATIVES_PER_PASS),
                ]
            )
            negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    return svm


def _top_k_indices(values: np.ndarray, threshold: float, k: int) -> np.ndarray:
    eligible = np.flatnonzero(values > threshold)
    return eligible[np.argsort(-values[eligible], kind="stable")[:k]]
