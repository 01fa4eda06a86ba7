"""Tests for secret detection and redaction. All keys, tokens and passwords are synthetic."""

import base64
import random
import re
import string
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline

from barloom.llm.randomness import run_randomness_tests, normal_cdf
from barloom.llm.secret_scan import (
    PATTERN_KINDS,
    SecretPolicy,
    compute_fdr_thresholds,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows
from tests.support import get_physical_plan

PATTERNS = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
]
NON_SECRET_STRINGS = [
    "internationalisationsstrategie",
    "AbstractSingletonProxyFactoryBean",
    "src/main/resources/application_settings",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "quarterly-report-2024-final-version-2",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "x1x1x1x1x1x1x1x1x1x1x1x1x1x1",
]


def compute_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(PATTERN_KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def test_pattern_spans_match_reference_regex_search(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        ":",
        "=",
        " = '",
        '"',
        " ",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "AB12" * 4, "abc", "0a" * 12]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)] + [
        "token:token:abcdefg",
        "é secret=abcdef " * 700,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    scanned_df = find_secrets(documents(spark, rows, ["secrets", "level"]))
    actual = [
        (row.doc_id, [span[:3] for span in row.secrets if span.kind != "random"])
        for row in scanned_df.collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, compute_reference_spans(text)) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Pandas|ArrowEval|Exchange", get_physical_plan(scanned_df)
    )


def test_assignment_span_includes_name_and_reports_value_offset(spark):
    key = base64.b64encode(random.Random(5).randbytes(45)).decode()
    docs = documents(spark, [(1, f"é token: '{key}'"), (2, f"see {key}")])
    actual = [
        list(map(tuple, row.secrets))
        for row in find_secrets(docs).orderBy("doc_id").collect()
    ]
    assert actual == [[("assign", 2, 70, 10)], [("random", 4, 64, 4)]]


def test_flags_random_tokens_and_ignores_non_secrets(spark):
    rng = random.Random(2)
    encodings = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    keys = [
        encode(rng.randbytes(rng.choice([25, 30, 45]))).decode()
        for encode in encodings
        for _ in range(50)
    ]
    rows = [
        (doc_id, f"see {token} there")
        for doc_id, token in enumerate(NON_SECRET_STRINGS + keys)
    ]
    flagged_ids = {
        row.doc_id
        for row in find_secrets(documents(spark, rows)).collect()
        if row.secrets
    }
    assert min(flagged_ids) >= len(NON_SECRET_STRINGS) and len(
        flagged_ids
    ) >= 0.95 * len(keys)


def test_detects_keys_embedded_in_strings_matching_no_encoding(spark):
    base_key = "".join(
        random.Random(6).choices(string.ascii_letters + string.digits, k=60)
    )
    keys = [
        separator.join(base_key[i : i + 15] for i in range(0, 60, 15))
        for separator in ("", "-", "+")
    ]
    texts = [f"é host/user-keys/v1/{key} end" for key in keys] + NON_SECRET_STRINGS
    docs = documents(spark, list(enumerate(texts)))
    detected = [
        [row.text[span.start : span.end] for span in row.secrets]
        for row in sorted(find_secrets(docs).collect())
    ]
    assert all(
        any(key in value for value in values) for key, values in zip(keys, detected)
    )
    assert len(detected[0]) == 1 and not any(detected[len(keys) :])
    redacted_texts = [row.text for row in sorted(redact_secrets(docs).collect())]
    assert all(
        re.fullmatch(r"é host/user-(keys/v1/)?\[SECRET] end", text)
        for text in redacted_texts[: len(keys)]
    )


def test_fdr_thresholds_match_benjamini_hochberg(spark):
    rng, policy = random.Random(3), SecretPolicy()
    alphabets = [
        string.ascii_letters + string.digits + "e" * bias for bias in range(0, 60, 3)
    ]
    tokens = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in alphabets
        for length in (20, 21, 40, 41, 42)
    ]
    docs = documents(spark, list(enumerate(tokens)))
    scored_tokens = docs.select(inline(policy.tested_tokens(col("text")))).collect()
    expected = {}
    for length_class in {token.length_class for token in scored_tokens}:
        levels = sorted(
            (
                token.level
                for token in scored_tokens
                if token.length_class == length_class
            ),
            reverse=True,
        )
        for rank, level in enumerate(levels, 1):
            if 0.5 ** (level / 16) <= policy.false_discovery_rate * rank / len(levels):
                expected[length_class] = level
    assert len(expected) == 2 and compute_fdr_thresholds(docs, policy) == expected


def test_random_string_scores_are_standard_normal(spark):
    rng = random.Random(4)
    keys = [
        (
            rng.randbytes(20).hex()
            if n % 2
            else base64.b64encode(rng.randbytes(30)).decode()
        )
        for n in range(800)
    ]
    docs = documents(spark, list(enumerate(keys)))
    results = docs.select(inline(array(run_randomness_tests(col("text"))))).collect()
    assert {row.encoding for row in results} == {"hex", "base62", "base64"}
    scores = np.array([row[1:] for row in results])
    assert scores.mean(axis=0) == pytest.approx(0, abs=0.15) and scores.std(
        axis=0
    ) == pytest.approx(1, abs=0.15)
    for z, value in (
        spark.range(-6, 7, 1, 1).select("id", normal_cdf(col("id"))).collect()
    ):
        assert value == pytest.approx(NormalDist().cdf(z), rel=0.005)


def test_redaction_masks_overlapping_secrets_once(spark):
    expected_by_input = {
        f"😀 token = \"{'0a' * 20}\" and password=hunter22": '😀 token = "[SECRET]" and password=[SECRET]',
        f"{'0a' * 12} x": "[SECRET] x",
        f"secret=zz{'0a' * 12}zz{'1b' * 12}zz end": "secret=[SECRET] end",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    redacted_rows = (
        redact_secrets(
            documents(spark, list(enumerate(expected_by_input)), ["secrets"])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in redacted_rows] == [
        (text, "own") for text in expected_by_input.values()
    ]
    assert redact_secrets(documents(spark, [])).collect() == []
