"""Tests for the built-in queries and the corpus pipeline, using the sample tables."""

import hashlib
import random
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.operators.checkpoints import checkpoint_to_parquet
from tests.llm.corpus import documents, make_edge_case_rows, prose, replace_random_words
from tests.llm.test_decontamination import compute_reference_contamination
from tests.llm.test_secret_scan import compute_reference_spans
from tests.llm.test_tokenizing import encoders, library_encoding
from tests.support import assert_same_rows, collect_records, collect_tuples


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_rows(folder: str, table_name: str) -> list[tuple]:
    """Return the table's rows as sorted (id, text) tuples."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return sorted(zip(table[0].to_pylist(), table["text"].to_pylist()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.language_model_scores]
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        expected = (
            connection.sql(getattr(queries_sql, query.__name__.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(collect_records(query(spark, folder)), expected)


def test_byte_bpe_digests_match_reference(spark, folder):
    encoded = [
        (i, text, library_encoding().encode_ordinary(text))
        for i, text in read_rows(folder, "documents")
    ]
    expected = [
        (i, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for i, text, ids in encoded
    ]
    assert collect_tuples(queries.byte_bpe_round_trip(spark, folder)) == expected


def test_token_store_checksums_match_reference(spark, folder):
    _, reference_tokenizer = encoders(queries.BYTE_BPE_TOKENIZER)
    token_ids = {
        i: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for i, text in read_rows(folder, "documents")
    }
    offsets = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (i, offset, len(token_ids[i]), zlib.crc32(np.array(token_ids[i], "<u4")))
        for i, offset in zip(token_ids, offsets)
    ]
    assert collect_tuples(queries.token_store_round_trip(spark, folder)) == expected


def test_secret_digests_match_reference_and_prose_has_no_random_tokens(spark, folder):
    expected = []
    for doc_id, text in read_rows(folder, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in compute_reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized_spans.count, ("assign", "access", "hex")),
                sha256(serialized_spans),
                serialized_spans,
                0,
            )
        )
    assert collect_tuples(queries.secret_spans(spark, folder)) == expected


def test_contamination_digests_match_reference(spark, data_root):
    folder, expected = str(data_root / "sf0.001"), []
    items = read_rows(folder, "benchmark")
    for doc_id, text in read_rows(folder, "documents"):
        n_words, n_hit, matched_ids, contaminated = compute_reference_contamination(
            text, items
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(matched_ids),
                sha256(",".join(matched_ids)),
                contaminated,
            )
        )
    assert (
        collect_tuples(queries.benchmark_contamination(spark, folder).drop("spans"))
        == expected
    )


def test_pipeline_removes_injected_issues_and_keeps_clean_documents(spark, tmp_path):
    """The toxic text and the password are synthetic test data."""
    rng = random.Random(1)
    labelled_rows = [
        (1000 + n, prose(rng, 40) + (" idiot" if n % 4 == 0 else ""))
        for n in range(200)
    ]
    question = prose(rng, 30)
    original = prose(rng, 300)
    injected_rows = [
        (2000, original),
        (2001, original),
        (2002, replace_random_words(rng, original, 2)),
        (2003, f"{prose(rng, 50)} {question}"),
        (2004, "log in with password=hunter22 today"),
    ]
    conflicting_columns = ["row", "kept", "finding", "block", "n_chars"]
    documents(
        spark,
        labelled_rows + injected_rows + make_edge_case_rows(),
        conflicting_columns,
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(text.endswith("idiot"))) for doc_id, text in labelled_rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    expected = {
        doc_id: text or ""
        for doc_id, text in labelled_rows + make_edge_case_rows()
        if "idiot" not in (text or "")
    }
    expected |= {2000: original, 2004: "log in with password=[SECRET] today"}
    expected = {doc_id: text for doc_id, text in expected.items() if text != "ONE"}
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(
        row.token_ids == library_encoding().encode_ordinary(row.text) for row in actual
    )


def test_stages_preserve_schema_of_empty_table(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = empty_df = queries.read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == empty_df.dtypes
        docs = checkpoint_to_parquet(stage(spark, docs, folder))
    assert docs.isEmpty()
