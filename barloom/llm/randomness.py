"""Randomness tests for short strings, implemented as column expressions.

Each string is assigned the narrowest encoding that covers its characters. Three tests then measure its deviation from
i.i.d. uniform draws from that alphabet. Each returns a z-score, where higher means less random:

- chi-squared: uniformity of the symbol frequencies.
- runs: number of transitions between digits, uppercase letters, lowercase letters and special characters.
- serial correlation: dependence between adjacent symbols.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    exp,
    length,
    lit,
    position,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

from barloom.llm.expressions import let, total

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# Alphabets of common encodings, narrowest first, split into the character classes used by the runs test.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "hex_upper": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base32_lower": (_LOWER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "base36_upper": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64_url": (_UPPER, _LOWER, _DIGITS, "-_"),
}
TESTS = ("uniformity", "runs", "serial")
_WORD_OR_NUMBER_PATTERN = r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"


def infer_encoding(token: Column) -> Column:
    """Return a struct describing the token's encoding, or null for a plain word, a number or an unknown encoding."""
    encoding = when(token.rlike(_WORD_OR_NUMBER_PATTERN), None)
    for name, char_classes in ENCODINGS.items():
        alphabet = "".join(char_classes)
        class_probs = [len(chars) / len(alphabet) for chars in char_classes]
        fields = {
            "name": name,
            "alphabet": alphabet,
            "classes": "".join(
                str(class_id) * len(chars)
                for class_id, chars in enumerate(char_classes)
            ),
            "same_twice": sum(prob**2 for prob in class_probs),
            "same_thrice": sum(prob**3 for prob in class_probs),
        }
        encoding_struct = struct(
            *[lit(value).alias(field) for field, value in fields.items()]
        )
        encoding = encoding.when(translate(token, alphabet, "") == "", encoding_struct)
    return encoding


def run_randomness_tests(token: Column) -> Column:
    """Return a token's ``encoding`` and ``uniformity``, ``runs`` and ``serial`` z-scores; null if no encoding fits."""

    def score_token(encoding: Column) -> Column:
        def compute_scores(symbols: Column) -> Column:
            return struct(
                encoding["name"].alias("encoding"),
                _uniformity_score(symbols, length(encoding["alphabet"])).alias(
                    "uniformity"
                ),
                _runs_score(symbols, encoding).alias("runs"),
                _serial_correlation_score(symbols).alias("serial"),
            )

        symbols = transform(
            split(token, ""), lambda char: position(char, encoding["alphabet"])
        )
        return when(encoding.isNotNull(), let(symbols, compute_scores))

    return let(infer_encoding(token), score_token)


def combine_z_scores(scores: Column) -> Column:
    """Combine the three z-scores with Stouffer's method. The result is standard normal for a random string."""
    return sum(scores[test] for test in TESTS) / math.sqrt(len(TESTS))


def normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.25% in the tails (Borjesson and Sundberg, 1979)."""

    def approximate_cdf(z: Column) -> Column:
        tail = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z < 0, tail).otherwise(1 - tail)

    return let(score, approximate_cdf)


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transform."""
    return (cbrt(chi_squared / dof) - 1 + 2 / (9 * dof)) / sqrt(2 / (9 * dof))


def _uniformity_score(symbols: Column, alphabet_size: Column) -> Column:
    expected = size(symbols) / alphabet_size
    counts = transform(
        sequence(lit(1), alphabet_size),
        lambda symbol: size(F.filter(symbols, lambda s: s == symbol)),
    )
    return _chi_squared_to_z_score(
        total(transform(counts, lambda count: (count - expected) ** 2 / expected)),
        alphabet_size - 1,
    )


def _sum_adjacent_pairs(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    return total(
        zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)
    )


def _runs_score(symbols: Column, encoding: Column) -> Column:
    """Return the runs test z-score, high for too few runs. The variance accounts for overlapping adjacent pairs."""
    char_classes = transform(
        symbols, lambda symbol: substring(encoding["classes"], symbol, 1)
    )
    n_transitions = _sum_adjacent_pairs(
        char_classes, lambda left, right: (left != right).cast("int")
    )
    n_pairs = size(symbols) - 1
    p_pair = encoding["same_twice"]
    p_triple = encoding["same_thrice"]
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair * p_pair
    )
    return (n_pairs * (1 - p_pair) - n_transitions) / sqrt(variance)


def _serial_correlation_score(symbols: Column) -> Column:
    """Return the lag-1 autocorrelation z-score, high for either sign. A constant string counts as fully correlated."""
    count = size(symbols)

    def autocorrelation(centred: Column) -> Column:
        sum_squares = total(transform(centred, lambda value: value * value))
        return coalesce(
            try_divide(
                _sum_adjacent_pairs(centred, lambda left, right: left * right),
                sum_squares,
            ),
            lit(1.0),
        )

    centred = let(
        total(symbols) / count,
        lambda mean: transform(symbols, lambda symbol: symbol - mean),
    )
    return _chi_squared_to_z_score(
        (let(centred, autocorrelation) + 1 / count) ** 2 * count, lit(1)
    )
