"""Secret detection and redaction using only built-in DataFrame functions.

Three regexes match known secret formats. In addition, every long token is tested for randomness. The null hypothesis
is that the token is ordinary text, such as an identifier or a path, whose deviation from randomness grows with the
square root of its length. Short tokens therefore face a stricter test than long ones. The Benjamini-Hochberg procedure
then sets a corpus-wide threshold for each length bucket.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    desc,
    exists,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    regexp_extract,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from barloom.errors import require
from barloom.llm.expressions import let, find_regex_matches
from barloom.llm.randomness import (
    TESTS,
    run_randomness_tests,
    combine_z_scores,
    normal_cdf,
)
from barloom.operators.columns import alias_columns

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
# Patterns for a credential assignment (value in group 2), a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
# No encoding mixes standard (+/) and URL-safe (_-) base64 characters.
_MIXED_BASE64_PATTERN = "^(?=.*[+/]).*[_-]"

# P-values are rounded up to discrete levels, so Benjamini-Hochberg needs only a small histogram of the corpus.
_LEVELS_PER_HALVING = 16
_MAX_LEVEL = 64 * _LEVELS_PER_HALVING
# Two buckets per doubling of the token length.
_NUM_LENGTH_BUCKETS = 64


@dataclass(frozen=True)
class SecretPolicy:
    """Settings for the randomness tests, which apply to tokens of at least ``shortest_token`` characters.

    Ordinary text is assumed to have an expected z-score of at least ``text_effect`` times the square root of its
    length. Under that assumption, at most ``false_discovery_rate`` of the tokens reported as random are expected to be
    false positives. A token with any absolute z-score above ``gross_score`` is never reported, regardless of length.
    """

    shortest_token: int = 20
    false_discovery_rate: float = 0.05
    text_effect: float = 0.6
    gross_score: float = 4.5

    def __post_init__(self):
        require(
            self.shortest_token >= 3,
            "the tests need tokens of three characters or more",
        )
        require(
            0 < self.false_discovery_rate < 1,
            "the false discovery rate must lie in (0, 1)",
        )

    def tested_tokens(self, text: Column) -> Column:
        """Return ``start``, ``end``, ``length_class`` and p-value ``level`` for each token with a known encoding."""
        return flatten(self.tested_runs(text))

    def tested_runs(self, text: Column) -> Column:
        """Return the scored tokens for each run of alphanumeric and ``+/_-`` characters.

        A run is a single token unless it mixes standard and URL-safe base64 characters, as many paths do. Mixed runs
        are split three ways to isolate embedded keys: on ``_-``, on ``+/``, and on both.
        """

        def find_runs(source: Column, extra_chars: str) -> Column:
            return find_regex_matches(
                source,
                f"(?<![A-Za-z0-9{extra_chars}])[A-Za-z0-9{extra_chars}]{{{self.shortest_token},}}",
            )

        def tokenize(run: Column) -> Column:
            def add_run_offset(part: Column) -> Column:
                return part.withField("start", run["start"] + part["start"])

            parts = array_distinct(
                concat(*[find_runs(run["value"], chars) for chars in ("+/", "_-", "")])
            )
            return when(
                run["value"].rlike(_MIXED_BASE64_PATTERN),
                transform(parts, add_run_offset),
            ).otherwise(array(run))

        def score_token(token: Column) -> Column:
            length = F.length(token["value"])

            def to_p_value_level(scores: Column) -> Column:
                is_outlier = (
                    greatest(*[F.abs(scores[test]) for test in TESTS])
                    > self.gross_score
                )
                p_value = normal_cdf(
                    combine_z_scores(scores) - self.text_effect * sqrt(length)
                )
                level = least(
                    floor(-_LEVELS_PER_HALVING * log2(p_value)), lit(_MAX_LEVEL)
                )
                return when(is_outlier, 0).when(~is_outlier, level).cast("int")

            return struct(
                token["start"].alias("start"),
                (token["start"] + length).alias("end"),
                floor(2 * log2(length + 0.5)).cast("int").alias("length_class"),
                let(run_randomness_tests(token["value"]), to_p_value_level).alias(
                    "level"
                ),
            )

        def score_run(run: Column) -> Column:
            return F.filter(
                transform(tokenize(run), score_token),
                lambda token: token["level"].isNotNull(),
            )

        return transform(find_runs(text, "+/_-"), score_run)


def compute_fdr_thresholds(
    documents: DataFrame, policy: SecretPolicy
) -> dict[int, int]:
    """Return the lowest significant level under Benjamini-Hochberg for each length bucket with discoveries."""
    histogram_df = (
        documents.select(inline(policy.tested_tokens(_text_or_empty())))
        .groupBy("length_class", "level")
        .count()
    )
    bucket_window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(bucket_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(bucket_window)
    is_accepted = (
        F.pow(0.5, col("level") / _LEVELS_PER_HALVING)
        <= policy.false_discovery_rate * rank_fraction
    )
    accepted_df = histogram_df.withColumn("is_accepted", is_accepted).filter(
        "is_accepted"
    )
    return dict(accepted_df.groupBy("length_class").agg(F.min("level")).collect())


def find_secret_spans(
    text: Column, policy: SecretPolicy, thresholds: Mapping[int, int]
) -> Column:
    """Return structs of ``kind``, ``start`` and ``end`` (code points, end exclusive), sorted by start, then KINDS order.

    A span covers the full regex match. The secret itself begins at ``value_start``, which follows the key name in an
    assignment. A random token is dropped if a regex matched exactly the same value or another random token contains it.
    """

    def make_span(
        start: Column, kind: str, end: Column, prefix_length: Column | int = 0
    ) -> Column:
        return struct(
            *alias_columns(
                start=start,
                kind=lit(KINDS.index(kind)),
                end=end,
                value_start=start + prefix_length,
            )
        )

    def find_pattern_spans(pattern: str, kind: str) -> Column:
        return transform(
            find_regex_matches(text, pattern),
            lambda match: make_span(match["start"], kind, _match_end(match)),
        )

    def to_assignment_span(match: Column) -> Column:
        prefix_length = F.length(match["value"]) - F.length(
            regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2)
        )
        return make_span(match["start"], "assign", _match_end(match), prefix_length)

    def to_random_spans(spans: Column, start_field: str) -> Column:
        return transform(
            spans, lambda span: make_span(span[start_field], "random", span["end"])
        )

    def drop_nested_tokens(tokens: Column) -> Column:
        def contains(outer: Column, inner: Column) -> Column:
            return (
                (outer["start"] <= inner["start"])
                & (inner["end"] <= outer["end"])
                & (outer != inner)
            )

        return F.filter(
            tokens, lambda token: ~exists(tokens, lambda other: contains(other, token))
        )

    def filter_significant_tokens(run: Column) -> Column:
        min_levels = lit(
            [
                thresholds.get(bucket, _MAX_LEVEL + 1)
                for bucket in range(_NUM_LENGTH_BUCKETS)
            ]
        )
        return let(
            F.filter(
                run, lambda token: token["level"] >= min_levels[token["length_class"]]
            ),
            drop_nested_tokens,
        )

    def add_random_spans(pattern_spans: Column) -> Column:
        significant = flatten(
            transform(policy.tested_runs(text), filter_significant_tokens)
        )
        new_spans = array_except(
            to_random_spans(significant, "start"),
            to_random_spans(pattern_spans, "value_start"),
        )
        return sort_array(concat(pattern_spans, new_spans))

    def resolve_kind_name(span: Column) -> Column:
        offsets = {field: span[field] for field in ("start", "end", "value_start")}
        return struct(*alias_columns(kind=lit(list(KINDS))[span["kind"]], **offsets))

    assignments = transform(
        find_regex_matches(text, _ASSIGNMENT_PATTERN), to_assignment_span
    )
    valid_assignments = F.filter(
        assignments, lambda span: span["end"] - span["value_start"] >= _MIN_VALUE_LENGTH
    )
    pattern_spans = concat(
        valid_assignments,
        find_pattern_spans(_ACCESS_KEY_PATTERN, "access"),
        find_pattern_spans(_HEX_PATTERN, "hex"),
    )
    return transform(let(pattern_spans, add_random_spans), resolve_kind_name)


def find_secrets(
    documents: DataFrame, policy: SecretPolicy = SecretPolicy()
) -> DataFrame:
    """Add or replace the ``secrets`` column, an array of detected spans. Null or empty text gives an empty array."""
    return documents.withColumn(
        "secrets",
        find_secret_spans(
            _text_or_empty(), policy, compute_fdr_thresholds(documents, policy)
        ),
    )


def redact_secrets(
    documents: DataFrame, policy: SecretPolicy = SecretPolicy(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask``, merging overlapping or adjacent spans.

    The key name of an assignment is preserved. Null text stays null.
    """
    secrets = find_secret_spans(
        _text_or_empty(), policy, compute_fdr_thresholds(documents, policy)
    )

    def apply_mask(spans: Column) -> Column:
        return when(
            size(spans) > 0, array_join(_split_around_secrets(col("text"), spans), mask)
        ).otherwise(col("text"))

    # Use a temporary column because a single expression would nest the lambdas too deeply for Spark to resolve.
    # Its name is longer than any existing column name, so it cannot collide.
    temp_col = "_" + max(documents.columns, key=len).replace(".", "_").replace("`", "_")
    return (
        documents.withColumn(temp_col, secrets)
        .withColumn("text", let(col(temp_col), apply_mask))
        .drop(temp_col)
    )


def _split_around_secrets(text: Column, spans: Column) -> Column:
    """Return the text segments around the secret values, whose spans may overlap.

    Starts and ends are sorted independently, so a segment exists wherever the n-th end precedes the next start.
    """
    starts = array_append(sort_array(spans["value_start"]), F.length(text) + 1)
    ends = array_prepend(sort_array(spans["end"]), -1)

    def extract_segment(prev_end: Column, next_start: Column) -> Column:
        segment_start = greatest(prev_end, lit(0))
        return when(
            prev_end < next_start,
            substring(text, segment_start + 1, next_start - segment_start),
        )

    return zip_with(ends, starts, extract_segment)


def _text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _match_end(match: Column) -> Column:
    return match["start"] + F.length(match["value"])
