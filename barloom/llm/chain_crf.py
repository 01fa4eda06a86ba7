"""A linear-chain conditional random field (CRF) with binary labels (Lafferty, McCallum and Pereira, 2001).

A label sequence scores ``features @ weights + bias`` for every item labelled 1, plus ``coupling`` for every adjacent
pair with the same label. With binary labels, a forward or backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from barloom.llm.training import minimise, sigmoid


class SequenceBatch:
    """Concatenated sequences, indexed so that one vectorised NumPy step advances all of them by one item."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
        )
        self.steps = [
            offsets[longest_first[:count]] + step
            for step, count in enumerate(active_counts, 1)
        ]
        self.followers = np.concatenate([np.zeros(0, np.int64), *self.steps])
        self.lasts = offsets[1:][lengths > 0] - 1

    def messages(
        self, unary_scores: np.ndarray, coupling: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds. Both include the item's own unary score."""

        def propagate(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(
                log_odds, coupling
            )

        forward = unary_scores.copy()
        backward = unary_scores.copy()
        for indices in self.steps:
            forward[indices] += propagate(forward[indices - 1])
        for indices in reversed(self.steps):
            backward[indices - 1] += propagate(backward[indices])
        return forward, backward


@dataclass(frozen=True)
class ChainCrf:
    """The parameters of a linear-chain CRF."""

    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        sequences: SequenceBatch,
        ridge: float,
    ) -> "ChainCrf":
        """Maximise the conditional likelihood of the labels with an L2 penalty of strength ``ridge``."""

        def regularised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls(params[:-2], *params[-2:]).loss(
                features, labels, sequences
            )
            return loss + ridge * params @ params / 2, gradient + ridge * params

        solution = minimise(regularised_loss, features.shape[1] + 2)
        return cls(solution[:-2], *solution[-2:])

    def marginals(self, features: np.ndarray, sequences: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of label 1 for every item, given its whole sequence."""
        unary_scores = features @ self.weights + self.bias
        forward, backward = sequences.messages(unary_scores, self.coupling)
        return sigmoid(forward + backward - unary_scores)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, sequences: SequenceBatch
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, bias and coupling."""
        unary_scores = features @ self.weights + self.bias
        coupling = self.coupling
        forward, backward = sequences.messages(unary_scores, coupling)
        left = forward[sequences.followers - 1]
        right = backward[sequences.followers]
        log_partition = (
            np.logaddexp(left, coupling).sum()
            + np.logaddexp(forward[sequences.lasts], 0).sum()
        )
        observed_agreements = np.count_nonzero(
            labels[sequences.followers - 1] == labels[sequences.followers]
        )
        expected_agreements = sigmoid(
            coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()
        residuals = sigmoid(forward + backward - unary_scores) - labels
        gradient = np.append(
            residuals @ features,
            [residuals.sum(), expected_agreements - observed_agreements],
        )
        return (
            log_partition - unary_scores[labels].sum() - coupling * observed_agreements,
            gradient,
        )
