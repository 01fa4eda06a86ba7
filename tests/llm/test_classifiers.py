import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import queries
from barloom.llm.chain_crf import ChainCrf, SequenceBatch
from barloom.llm.quality import drop_low_quality, score_quality, train_quality
from barloom.llm.subsequence_kernel import Landmarks, SubsequenceKernel
from barloom.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from barloom.llm.training import SampleLimit, sample_labelled_texts
from tests.llm.corpus import documents, make_edge_case_rows, prose

# Mild insults injected into synthetic text to create toxic examples.
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]


def make_labels_df(spark, labels: dict, label_column: str):
    return spark.createDataFrame(
        list(labels.items()), f"doc_id long, {label_column} int"
    ).coalesce(1)


def make_text_with_word(rng: random.Random, n_words: int, word: str) -> str:
    words = prose(rng, n_words).split()
    words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    repetitive_text = " ".join([words[1]] * n_words)
    return rng.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            "!! ".join(words).upper(),
            repetitive_text,
        ]
    )


@pytest.mark.parametrize("length", [1, 2, 3, 4])
def test_kernel_matches_inner_product_of_explicit_features(length):
    kernel = SubsequenceKernel(length, 0.6)
    words = ["idxiot", "ananas", "", "zz", "éé"]
    landmarks = Landmarks(kernel, ["idiot", "banana", "é"])

    def inner_product(left: str, right: str) -> float:
        return sum(
            weight * kernel.features(right).get(key, 0)
            for key, weight in kernel.features(left).items()
        )

    expected = [
        [inner_product(word, landmark) for landmark in landmarks.words]
        for word in words
    ]
    assert landmarks.similarities(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    weights = np.array([1.0, -2.0, 0.5])
    assert landmarks.expansion(
        pa.array(words), landmarks.fold(weights)
    ) == pytest.approx(expected @ weights, abs=1e-5)


def test_toxicity_detects_obfuscated_insults_without_false_positives(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            (
                make_text_with_word(rng, 30, rng.choice(INSULTS))
                if i % 4 == 0
                else prose(rng, 30)
            ),
        )
        for i in range(400)
    ]
    labels_df = make_labels_df(
        spark, {i: int(i % 4 == 0) for i in range(400)} | {3: None, 999: 1}, "toxic"
    )
    model = train_toxicity(
        documents(spark, rows, ["label", "size"]),
        labels_df,
        ToxicitySettings(landmarks=128),
    )

    obfuscated_insults = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stuupid",
        "wor7thless",
        "pathxetic",
        "worthlessly",
    ]
    toxic_rows = [
        (1000 + i, make_text_with_word(rng, 40, word))
        for i, word in enumerate(obfuscated_insults)
    ]
    toxic_rows.append((2000, prose(rng, 30_000) + " idiot"))
    clean_rows = make_edge_case_rows(7)
    docs = documents(spark, toxic_rows + clean_rows, ["toxicity"])
    scores = dict(score_toxicity(docs, model).select("doc_id", "toxicity").collect())
    assert {doc_id for doc_id, score in scores.items() if score >= 0.7} == dict(
        toxic_rows
    ).keys()
    assert drop_toxic(docs, model).filter("toxicity = 'own'").count() == len(clean_rows)


def test_crf_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 2))
    labels = rng.random(8) < 0.5
    offsets = np.array([0, 3, 3, 4, 8])
    transition_indices = np.array([1, 2, 5, 6, 7])
    assignments = np.array(list(product([False, True], repeat=8)))
    same_label_counts = (
        assignments[:, transition_indices] == assignments[:, transition_indices - 1]
    ).sum(axis=1)

    def compute_log_probs(params: np.ndarray) -> np.ndarray:
        scores = (
            assignments @ (features @ params[:2] + params[2])
            + params[3] * same_label_counts
        )
        return scores - np.logaddexp.reduce(scores)

    def compute_loss(params: np.ndarray) -> float:
        return -compute_log_probs(params)[(assignments == labels).all(axis=1)][0]

    params = np.array([0.7, -1.2, 0.3, 0.9])
    crf = ChainCrf(params[:2], *params[2:])
    assert crf.marginals(features, SequenceBatch(offsets)) == pytest.approx(
        np.exp(compute_log_probs(params)) @ assignments
    )
    loss, gradient = crf.loss(features, labels, SequenceBatch(offsets))
    assert loss == pytest.approx(compute_loss(params))
    assert gradient == pytest.approx(
        [
            (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
            for step in np.eye(4) * 1e-6
        ]
    )


def test_quality_flags_bad_lines_and_weights_them_by_length(spark):
    rng = random.Random(2)

    def make_document(is_low_quality: bool) -> str:
        lines = [
            (junk if is_low_quality else prose)(rng, rng.randint(8, 40))
            for _ in range(rng.randint(2, 6))
        ]
        lines.insert(rng.randrange(len(lines) + 1), prose(rng, 8))
        return "\n".join(lines)

    rows = [(i, make_document(i % 3 == 0)) for i in range(300)]
    model = train_quality(
        documents(spark, rows),
        make_labels_df(spark, {i: int(i % 3 > 0) for i in range(300)}, "quality"),
    )
    mixed_quality_rows = [
        (
            1001,
            "\n".join(
                [
                    prose(rng, 400),
                    "",
                    "BUY!! $$$ | NOW!! $$$ | BUY!! $$$ | NOW!!",
                    prose(rng, 300),
                ]
            ),
        ),
        (1002, "\n".join([prose(rng, 9), junk(rng, 300), junk(rng, 300)])),
        (1003, None),
    ]
    docs = documents(
        spark, mixed_quality_rows + make_edge_case_rows(3), ["quality", "n_lines"]
    )
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.quality <= 1 for row in scored_rows
    )
    predictions = {
        row.doc_id: (row.quality >= 0.3, row.n_lines, row.bad_lines)
        for row in scored_rows
    }
    assert [predictions[doc_id] for doc_id, _ in mixed_quality_rows] == [
        (True, 3, [3]),
        (False, 3, [2, 3]),
        (False, 0, []),
    ]
    assert drop_low_quality(docs, model).count() == sum(
        row.quality >= 0.3 for row in scored_rows
    )


def test_scores_default_to_one_half_without_training_data(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    empty_df = documents(spark, [])
    toxicity_model = train_toxicity(empty_df, make_labels_df(spark, {1: 1}, "toxic"))
    quality_model = train_quality(docs, make_labels_df(spark, {}, "quality"))
    scores = (
        score_quality(score_toxicity(docs, toxicity_model), quality_model)
        .select("toxicity", "quality")
        .collect()
    )
    assert [tuple(row) for row in scores] == [(0.5, 0.5)] * 2
    assert (
        score_quality(score_toxicity(empty_df, toxicity_model), quality_model).collect()
        == []
    )


def test_sample_respects_limits_and_weights_preserve_class_balance(spark):
    docs = documents(
        spark, [(i, f"{i:010d}" * (1 if i < 20 else 5)) for i in range(100)]
    )
    labels_df = make_labels_df(spark, {i: int(i < 20) for i in range(100)}, "toxic")
    sample = sample_labelled_texts(
        docs, labels_df, "toxic", SampleLimit(documents=10, text_bytes=200)
    )
    assert (sample.labels.sum(), (~sample.labels).sum()) == (10, 4)
    assert sample.weights[sample.labels].sum() / sample.weights.sum() == pytest.approx(
        0.2
    )


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data_root, query, label):
    sf_dir = str(data_root / "sf0.01")
    scored_df = (
        query(spark, sf_dir)
        .filter("held_out")
        .join(queries.read_table(spark, sf_dir, "labels"), "doc_id")
    )
    assert scored_df.selectExpr(f"avg(int(predicted = {label}))").first()[0] >= 0.95
