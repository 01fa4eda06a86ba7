import random
import re

import pytest

from barloom.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents, normalize_rows, make_edge_case_rows, prose


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_reference_contamination(text: str | None, items: list) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(13, len(item := split_words(item)))
        ngrams = (
            {tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)}
            if item
            else set()
        )
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items: list):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1500])
def test_find_contamination_matches_brute_force_search(spark, automaton_bytes):
    rng = random.Random(1)
    questions = [prose(rng, count) for count in (13, 14, 40, 25)]
    items = [*zip([2, 10, 9, None], questions), (11, questions[0])]
    items += [(3, "Two words"), (4, "ÄRGER"), (5, "?!"), (6, None)]
    texts = [
        questions[0].upper().replace(" ", " -\n"),
        f"{prose(rng, 247)} {questions[0]}",
        f"{prose(rng, 248)} {questions[0]}",
        " ".join(questions[2].split()[3:15]),
        " ".join(questions[2].split()[3:30]) + " x " + questions[1] + questions[3],
        "x" + questions[0],
        "two wordsmiths",
    ]
    rows = [
        *make_edge_case_rows(long_words=3000),
        *enumerate(texts, 1000),
        (1000, texts[0]),
    ]
    docs = documents(spark, rows, ["n_hit", "row", "finding", "digest"])
    rule = ContaminationRule(automaton_bytes=automaton_bytes)
    actual = find_contamination(docs, benchmark(spark, items + items[:1]), rule)
    actual = actual.select(
        "doc_id", "row", "n_words", "n_hit", "item_ids", "contaminated"
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        (i, "own", *compute_reference_contamination(text, items)) for i, text in rows
    )


def test_spans_index_original_text_and_contaminated_documents_are_dropped(spark):
    text = "😀 é… then:  WHAT is\tthe  answer?! More; what is the answer"
    docs = documents(spark, [(1, text), (2, "what is this")], ["spans"])
    benchmark_df = benchmark(spark, [(1, "What is the answer?")])
    spans = find_contamination(docs, benchmark_df).filter("doc_id = 1").first().spans
    assert [text[start:end] for start, end in spans] == [
        "WHAT is\tthe  answer",
        "what is the answer",
    ]
    assert [tuple(row) for row in drop_contaminated(docs, benchmark_df).collect()] == [
        (2, "what is this", "own")
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
        ).count()
        == 2
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
