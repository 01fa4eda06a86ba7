"""The gap-weighted subsequence kernel on words (Lodhi et al., "Text Classification using String Kernels", 2002) and a
support vector machine over its Nystrom approximation (Williams and Seeger, 2001).

Two words are similar if they share subsequences of letters, contiguous or not. Each skipped letter multiplies an
occurrence's weight by the decay factor, so an inserted letter weakens a match without breaking it.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.errors import require
from barloom.llm.arrays import to_code_points, flatten_bytes, lengths_to_offsets
from barloom.llm.training import minimise

_BOUNDARY = " "
_OCCURRENCES_PER_BATCH = 1 << 17
_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SubsequenceKernel:
    """String kernel over subsequences of ``length`` symbols. Word boundaries count as symbols."""

    length: int = 3
    decay: float = 0.5

    def __post_init__(self):
        require(
            self.length >= 1 and 0 < self.decay <= 1,
            "the length must be positive and the decay in (0, 1]",
        )

    def features(self, word: str) -> dict[str, float]:
        """Return the word's subsequences with their L2-normalised weights."""
        padded = _BOUNDARY + word + _BOUNDARY
        weights = defaultdict(float)
        for positions in combinations(range(len(padded)), self.length):
            weights["".join(padded[i] for i in positions)] += self.gap_weights(
                positions[0], positions[-1]
            )
        norm = math.hypot(*weights.values())
        return {subsequence: weight / norm for subsequence, weight in weights.items()}

    def gap_weights(
        self, first: int | np.ndarray, last: int | np.ndarray
    ) -> float | np.ndarray:
        """Return the weight of an occurrence spanning positions ``first`` to ``last``, inclusive."""
        return self.decay ** (last - first + 1 - self.length)

    def norms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute ``sqrt(K(x, x))`` for each column ``x`` of ``symbols`` by dynamic programming."""
        gaps = np.subtract.outer(np.arange(len(symbols)), np.arange(len(symbols))) - 1
        decay_matrix = np.where(gaps >= 0, self.decay ** np.abs(gaps), 0).astype(
            np.float32
        )
        words = np.ascontiguousarray(symbols.T)
        dp_table = matches = (words[:, :, None] == words[:, None, :]).astype(np.float32)
        for _ in range(1, self.length):
            dp_table = matches * (decay_matrix @ dp_table @ decay_matrix.T)
        return np.sqrt(dp_table.sum(axis=(1, 2)))


class Landmarks:
    """Nystrom landmark words, with a trie of their subsequences for vectorised matching against other words."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        features = [kernel.features(word) for word in words]
        subsequences = sorted(
            {subsequence for weights in features for subsequence in weights}
        )
        alphabet = "".join(sorted({_BOUNDARY, *"".join(words)}))
        self._alphabet = to_code_points(alphabet)

        # Node 0 and symbol 0 are sentinels for prefixes and characters that occur in no landmark.
        self._levels, nodes = [], {"": 1}
        for depth in range(1, kernel.length + 1):
            level = np.zeros((len(nodes) + 1, len(alphabet) + 1), np.int32)
            child_nodes = {
                prefix: node
                for node, prefix in enumerate(
                    sorted({seq[:depth] for seq in subsequences}), 1
                )
            }
            for prefix, node in child_nodes.items():
                level[nodes[prefix[:-1]], alphabet.index(prefix[-1]) + 1] = node
            self._levels.append(level)
            nodes = child_nodes
        self._width = len(nodes) + 1
        self._features = [
            ([nodes[seq] for seq in weights], np.array(list(weights.values())))
            for weights in features
        ]

    def similarities(self, words: pa.Array) -> np.ndarray:
        """Return the normalised kernel matrix between ``words`` and the landmarks."""
        landmarks = np.zeros((self._width, len(self.words)), np.float32)
        for column, (nodes, weights) in enumerate(self._features):
            landmarks[nodes, column] = weights
        result = np.zeros((len(words), len(self.words)), np.float32)
        for rows, symbols in self._by_length(
            words, _CELLS_PER_BATCH // self._width + 1
        ):
            nodes, weights = self._occurrences(symbols)
            flat_indices = (nodes + np.arange(len(rows)) * self._width).ravel()
            features = np.bincount(
                flat_indices, np.repeat(weights, len(rows)), len(rows) * self._width
            ).astype(np.float32)
            result[rows] = (
                features.reshape(len(rows), -1)
                @ landmarks
                / self.kernel.norms(symbols)[:, None]
            )
        return result

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to primal weights, one per subsequence."""
        primal_weights = np.zeros(self._width, np.float32)
        for coefficient, (nodes, weights) in zip(coefficients, self._features):
            primal_weights[nodes] += coefficient * weights
        return primal_weights

    def expansion(self, words: pa.Array, primal_weights: np.ndarray) -> np.ndarray:
        """Compute ``similarities(words) @ coefficients`` at a cost independent of the number of landmarks."""
        result = np.zeros(len(words))
        for rows, symbols in self._by_length(words, _OCCURRENCES_PER_BATCH):
            nodes, weights = self._occurrences(symbols)
            result[rows] = (
                weights @ primal_weights.take(nodes) / self.kernel.norms(symbols)
            )
        return result

    def _by_length(
        self, words: pa.Array, max_batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length words as row indices and padded code points, one word per column."""
        code_points = to_code_points(flatten_bytes(words)[0].tobytes().decode())
        lengths = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        for length in np.flatnonzero(np.bincount(lengths)):
            if n_occurrences := math.comb(length + 2, self.kernel.length):
                bucket_rows = np.flatnonzero(lengths == length)
                batch_size = min(
                    max_batch_size, _OCCURRENCES_PER_BATCH // n_occurrences + 1
                )
                for rows in np.split(
                    bucket_rows, range(batch_size, len(bucket_rows), batch_size)
                ):
                    symbols = np.full(
                        (length + 2, len(rows)), ord(_BOUNDARY), np.uint32
                    )
                    symbols[1:-1] = code_points[
                        offsets[rows] + np.arange(length)[:, None]
                    ]
                    yield rows, symbols

    def _occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's trie node and the gap weight for every combination of positions."""
        indices = np.minimum(
            np.searchsorted(self._alphabet, symbols), len(self._alphabet) - 1
        )
        codes = np.where(self._alphabet[indices] == symbols, indices + 1, 0)
        first = last = np.arange(len(codes))
        nodes = self._levels[0][1].take(codes)
        for level in self._levels[1:]:
            parent, last = np.nonzero(last[:, None] < np.arange(len(codes)))
            first = first[parent]
            nodes = level.take((nodes * np.int64(level.shape[1]))[parent] + codes[last])
        return nodes, self.kernel.gap_weights(first, last).astype(np.float32)


@dataclass(frozen=True)
class KernelSvm:
    """Kernel SVM whose decision function lies in the span of the landmarks."""

    landmarks: Landmarks
    folded: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        words: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ) -> "KernelSvm":
        """Minimise the squared hinge loss over the Nystrom features of ``words``, with ``labels`` of -1 or 1."""
        gram_matrix = landmarks.similarities(
            pa.array(landmarks.words, pa.string())
        ).astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = landmarks.similarities(words) @ whitening

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            coef, bias = params[:-1], params[-1]
            slack = np.maximum(0, 1 - labels * (features @ coef + bias))
            score_grad = -2 * sample_weights * slack * labels
            return coef @ coef / 2 + sample_weights @ slack**2, np.append(
                coef + score_grad @ features, score_grad.sum()
            )

        solution = minimise(loss_and_gradient, features.shape[1] + 1)
        return cls(landmarks, landmarks.fold(whitening @ solution[:-1]), solution[-1])

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return the decision function value for each word. The margin boundaries are at -1 and 1."""
        return self.landmarks.expansion(words, self.folded) + self.bias
