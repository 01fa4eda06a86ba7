"""Corpus preprocessing: drop toxic, near-duplicate and benchmark-contaminated documents, redact secrets and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the Parquet tables ``documents``,
``labels`` and ``benchmark``. All stages but the last preserve the input columns. Null or empty text passes through
every stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barloom.llm import byte_bpe
from barloom.llm.decontamination import drop_contaminated
from barloom.llm.near_duplicates import drop_near_duplicates
from barloom.llm.queries import BYTE_BPE_RANKS, read_table, train_toxicity_model
from barloom.llm.secret_scan import redact_secrets
from barloom.llm.toxicity import drop_toxic
from barloom.llm.vocabularies import vocabulary_path
from barloom.operators.checkpoints import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` if present."""
    redacted_df = redact_secrets(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded ``text``."""
    vocabulary = byte_bpe.ByteBpe.load(vocabulary_path(BYTE_BPE_RANKS))
    encoded_df = byte_bpe.encode(docs, vocabulary, with_decoded=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "string(decoded) AS text",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
