import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, min_by, xxhash64

from barloom.llm.banding import group_documents, deduplicate_by_group
from barloom.llm.fingerprints import (
    EditEmbedding,
    edit_distance,
    group_by_edit_distance,
)
from barloom.llm.gram_sieve import NgramPrefilter, IndexedText
from barloom.llm.near_duplicates import MinHash, drop_near_duplicates
from barloom.operators import checkpoints
from tests.llm.corpus import (
    find_connected_components,
    documents,
    normalize_rows,
    make_edge_case_rows,
    prose,
    replace_random_words,
)
from tests.support import LARGE_DATA_SETTINGS
from tests.support import settings as session_settings


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)}
        if words
        else set()
    )


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#", "#" + text[position]])
            + text[position + 1 :]
        )
    return text


def make_near_duplicates_at_threshold(rng: random.Random, text: str) -> list[str]:
    """Return four copies with 10% edited: random edits, periodic substitutions, periodic deletions, prefix removal."""
    evenly_edited = [
        "".join(replacement if i % 10 == 9 else char for i, char in enumerate(text))
        for replacement in ("#", "")
    ]
    return [
        apply_random_edits(rng, text, len(text) // 10),
        *evenly_edited,
        text[len(text) // 10 :],
    ]


def test_minhash_groups_match_all_pairs_comparison(spark):
    """Cover near-duplicates on both sides of the threshold, a transitive chain of matches, and very small tiles."""
    rng = random.Random(1)
    base_text = prose(rng, 120)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 4))
    exactly_on_threshold = ["a b c d e", "a b c d e f", "a b c d e f g h"]
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(2, 7)) for _ in range(90)),
        *chain,
        *exactly_on_threshold,
    ]
    rows = [
        *make_edge_case_rows(long_words=5000),
        *zip(rng.sample(range(1000, 2000), 200), texts + [chain[3].upper()] * 40),
    ]
    shingle_sets = {
        doc_id: shingles(text, 2) for doc_id, text in rows if doc_id is not None
    }
    pairs = combinations(filter(shingle_sets.get, shingle_sets), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = find_connected_components(shingle_sets, edges)

    docs = documents(spark, rows, ["kept", "label", "row", "text_hash"])
    with session_settings(spark, LARGE_DATA_SETTINGS):
        groups = group_documents(docs, MinHash(shingle_words=2), part_rows=6).cache()
        actual = {
            row.doc_id: (row.size, row.component_id, row.kept)
            for row in groups.collect()
        }
        deduplicated_rows = deduplicate_by_group(docs, groups).collect()
    assert actual == {
        doc_id: (len(shingle_sets[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in expected.items()
    }
    expected_rows = {
        (doc_id, text, *["own"] * 4)
        for doc_id, text in rows
        if expected.get(doc_id) == doc_id
    }
    assert normalize_rows(deduplicated_rows) == normalize_rows(expected_rows)


def test_drop_near_duplicates_handles_empty_table(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [], ["source"]).select("source", "text", "doc_id")
    )
    assert deduplicated_df.collect() == [] and deduplicated_df.columns == [
        "source",
        "text",
        "doc_id",
    ]


@pytest.mark.parametrize("common, survivors", [(160, 300), (100, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(common, survivors):
    minhash, rng = MinHash(), np.random.default_rng(0)
    n_exclusive = (200 - common) // 2
    unions = [rng.integers(0, 2**64, 200, np.uint64) for _ in range(300)]
    signatures = np.array(
        [
            minhash.signature(hashes)
            for union in unions
            for hashes in (union[n_exclusive:], union[:-n_exclusive])
        ]
    )
    assert (
        minhash.plausible(signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)).sum()
        == survivors
    )


def test_lower_miss_probability_prunes_less():
    aggressive = MinHash(miss_probability=0.01)
    conservative = MinHash(miss_probability=1e-9)
    assert (
        aggressive.bands < conservative.bands
        and aggressive.least_matches[0] > conservative.least_matches[0]
    )


@given(st.text("abé😀", max_size=12), st.text("abé😀", max_size=12), st.integers(0, 12))
@settings(deadline=None, max_examples=500)
def test_bounded_edit_distance_is_exact(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


@pytest.mark.parametrize("seed", range(30))
def test_edit_distance_of_long_texts_is_exact_at_limit(seed):
    rng = random.Random(seed)
    left = "".join(rng.choices("abé😀 "[: rng.randint(2, 5)], k=rng.randint(300, 500)))
    shift = rng.choice([0, 20, 150])
    right = apply_random_edits(
        rng, left[shift:] + left[: rng.choice([0, shift])], rng.randint(1, 60)
    )
    distance = levenshtein(left, right)
    assert [
        edit_distance(left, right, distance + margin) for margin in (-1, 0, 1, 900)
    ] == [None, *[distance] * 3]


@pytest.mark.parametrize("edits, linked", [(450, True), (3000, True), (3001, False)])
def test_edit_limit_scales_with_text_length(edits, linked):
    # Substitute a character absent from the synthetic text so each substitution costs exactly one edit.
    rng = random.Random(6)
    text = prose(rng, 7000)[:30_000]
    edit_positions = set(rng.sample(range(len(text)), edits))
    edited_text = "".join(
        "#" if i in edit_positions else char for i, char in enumerate(text)
    )
    assert EditEmbedding().distance(text, edited_text) == (edits if linked else None)


@given(st.text(max_size=150), st.text(max_size=9), st.text(max_size=9))
@settings(deadline=None, max_examples=300)
def test_indexed_text_filter_has_no_false_negatives(text, prefix, suffix):
    left = IndexedText(prefix + text)
    right = IndexedText(text + suffix)
    distance = levenshtein(left.text, right.text)
    assert left.may_be_within(right, distance) and right.may_be_within(left, distance)


def test_similarity_decreases_with_edit_count():
    rng, embedding = random.Random(2), EditEmbedding()
    texts = [prose(rng, 300) for _ in range(40)]
    comparison_batches = [
        [apply_random_edits(rng, text, n_edits) for text in texts]
        for n_edits in (0, 1, 10, 100)
    ] + [texts[::-1]]
    base_fingerprints = embedding.embed(pa.array(texts))
    similarities = [
        (base_fingerprints == embedding.embed(pa.array(batch))).mean()
        for batch in comparison_batches
    ]
    assert similarities == sorted(similarities, reverse=True)
    collision_probability = sum(
        (count / len(texts[0])) ** 2 for count in Counter(texts[0]).values()
    )
    assert (
        similarities[0] == 1
        and similarities[1] > 0.9
        and similarities[-1] < 1.5 * collision_probability
    )


def test_fingerprint_covers_full_text_and_is_batch_independent():
    rng, embedding = random.Random(3), EditEmbedding()
    prefix = prose(rng, 3000)
    texts = [prefix + prose(rng, 3000), prefix + prose(rng, 3000), "short"]
    fingerprints = embedding.embed(pa.array(texts))
    assert 0.35 < (fingerprints[0] == fingerprints[1]).mean() < 0.7
    assert fingerprints[2].tolist() == embedding.embed(pa.array(["short"]))[0].tolist()


def test_compare_returns_similarity_and_edit_distance(spark):
    embedding = EditEmbedding()
    text = prose(random.Random(4), 200)
    pairs_df = spark.createDataFrame(
        [(text, text + "!"), (text, "other"), (None, "")], "a string, b string"
    ).coalesce(1)
    comparison = embedding.compare(
        embedding.fingerprint("a"), embedding.fingerprint("b"), col("a"), col("b")
    )
    actual = [
        (round(row[0].likeness), row[0].edit_distance)
        for row in pairs_df.select(comparison).collect()
    ]
    assert actual == [(1, 1), (0, None), (1, 0)]


def test_group_by_edit_distance_groups_only_texts_within_limit(spark):
    rng = random.Random(5)
    texts = [prose(rng, 300) for _ in range(20)]
    rows = make_edge_case_rows(long_words=1000)
    expected = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None} | {
        rows[1][0]: rows[0][0]
    }
    for i, text in enumerate(texts, 100):
        rows += [
            (10 * i, text),
            (10 * i + 1, apply_random_edits(rng, text, 3)),
            (10 * i + 2, text[:-40]),
        ]
        expected |= {10 * i: 10 * i, 10 * i + 1: 10 * i, 10 * i + 2: 10 * i}
        rows.append((10 * i + 3, text[len(text) // 10 + 5 :]))
        expected[10 * i + 3] = 10 * i + 3
    groups = group_by_edit_distance(documents(spark, rows, ["signature", "n_chars"]))
    assert dict(groups.select("doc_id", "component_id").collect()) == expected


def test_near_duplicates_at_limit_are_grouped_regardless_of_lsh_bands(spark):
    rng = random.Random(7)
    embedding = EditEmbedding()
    pairs = []
    for length in (10, 60, 300, 1000, 5000):
        for variant in range(4):
            text = prose(rng, length)[:length]
            pairs.append((text, make_near_duplicates_at_threshold(rng, text)[variant]))
    rows = list(enumerate(text for pair in pairs for text in pair))
    groups = group_by_edit_distance(documents(spark, rows + rows[:3])).select(
        "doc_id", "component_id"
    )
    assert sorted(groups.collect()) == [
        (doc_id, doc_id - doc_id % 2) for doc_id, _ in rows
    ]
    comparison = embedding.compare(
        embedding.fingerprint("a"), embedding.fingerprint("b"), col("a"), col("b")
    )
    distances_df = (
        spark.createDataFrame(pairs, "a string, b string")
        .coalesce(1)
        .select(comparison["edit_distance"])
    )
    assert [row[0] for row in distances_df.collect()] == [
        edit_distance(*pair, 5000) for pair in pairs
    ]


def test_prefiltered_groups_match_all_pairs_comparison(spark):
    """Cover near-duplicates on both sides of the limit, a single ineffective LSH band, and multi-tile buckets."""
    rng = random.Random(8)
    embedding = EditEmbedding(walks=1, band_width=32)
    base_texts = [prose(rng, 100)[:length] for length in range(200, 260, 6)]
    texts = [
        apply_random_edits(rng, base_text, rng.randint(6, 22))
        for base_text in base_texts
        for _ in range(10)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if embedding.distance(texts[a], texts[b]) is not None
    ]
    groups = group_documents(
        documents(spark, list(enumerate(texts))),
        embedding,
        1,
        NgramPrefilter(0.1, 1e-6),
    )
    assert dict(
        groups.select("doc_id", "component_id").collect()
    ) == find_connected_components(range(len(texts)), edges)


def test_checkpoints_do_not_duplicate_documents_per_tile(spark, tmp_path, monkeypatch):
    """Most synthetic variants of the text pass the prefilter without matching. Some rows duplicate a text or an ID."""
    rng = random.Random(9)
    embedding = EditEmbedding(walks=1, band_width=32)
    base_text = prose(rng, 100)[:100]
    texts = [apply_random_edits(rng, base_text, rng.randint(6, 9)) for _ in range(200)]
    docs = documents(
        spark,
        [
            *enumerate([*texts, *texts[:5], "", ""]),
            *((doc_id, base_text) for doc_id in range(3, 9)),
        ],
    )
    text_by_id = dict(
        docs.groupBy("doc_id").agg(min_by("text", xxhash64("text"))).collect()
    )
    edges = [
        (a, b)
        for a, b in combinations(text_by_id, 2)
        if embedding.distance(text_by_id[a], text_by_id[b]) is not None
    ]
    checkpoints.shared_folder(spark)
    monkeypatch.setattr(
        checkpoints, "shared_folder", lambda _: str(tmp_path / "shared folder")
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        groups = group_documents(docs, embedding, 1, NgramPrefilter(0.1, 1e-6))
        assert dict(
            groups.select("doc_id", "component_id").collect()
        ) == find_connected_components(text_by_id, edges)
    checkpoint_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if {"doc_id", "label"} & set(pq.read_schema(file).names)
    ]
    assert (
        len(text_by_id)
        < sum(pq.read_metadata(file).num_rows for file in checkpoint_files)
        <= 3 * len(text_by_id)
    )
