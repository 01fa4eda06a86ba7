import math
from collections import Counter

import pytest

from barloom.llm.backoff import StupidBackoff, score_documents
from tests.llm.corpus import documents, make_edge_case_rows


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def ngrams(text: str | None, order: int) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[i : i + n])
        for n in range(order + 1)
        for i in range(len(words) - max(n, 1) + 1)
    )


def compute_reference_score(text: str | None, counts: Counter, order: int) -> tuple:
    words = split_words(text)
    backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        log_score += math.log10(
            max(counts[ngram], 1) / (counts[ngram[:-1]] + (len(ngram) == 1))
        )
    return (
        len(words),
        backoffs,
        sum(not counts[(word,)] for word in words),
        log_score + backoffs * math.log10(0.4),
    )


def assert_scores(scored_df, rows, get_counts, order):
    text_by_id = dict(rows)
    actual_rows = scored_df.collect()
    assert Counter(row.doc_id for row in actual_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual_rows:
        text = text_by_id[row.doc_id]
        assert row[1:5] == pytest.approx(
            compute_reference_score(text, get_counts(text), order)
        )
        assert row.perplexity == (
            pytest.approx(10 ** (-row.log_score / row.n_words)) if row.n_words else None
        )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_documents_with_leave_one_out_counts(spark, order):
    rows = make_edge_case_rows(long_words=5000)
    total_counts = sum((ngrams(text, order) for _, text in rows), Counter())
    scored_df = score_documents(
        documents(spark, rows, ["block", "n_words"]),
        None,
        StupidBackoff(order),
        block_bytes=700,
    )
    assert_scores(
        scored_df, rows, lambda text: total_counts - ngrams(text, order), order
    )


def test_scores_documents_against_reference_corpus(spark):
    rows = make_edge_case_rows(1, 3000)
    corpus = make_edge_case_rows(2, 6000)
    counts = sum((ngrams(text, 5) for _, text in corpus), Counter())
    scored_df = score_documents(
        documents(spark, rows),
        documents(spark, corpus),
        StupidBackoff(5),
        block_bytes=2000,
    )
    assert_scores(scored_df, rows, lambda text: counts, 5)


def test_handles_empty_tables(spark):
    assert score_documents(documents(spark, [])).collect() == []
    rows = [(1, "a b")]
    assert_scores(
        score_documents(documents(spark, rows), documents(spark, [])),
        rows,
        lambda text: Counter(),
        3,
    )
