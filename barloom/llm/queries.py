"""Predefined queries that run the corpus operators on a directory of Parquet tables. Each takes (spark, data_dir).

The directory must contain ``documents``, plus ``labels`` and ``benchmark`` for the queries that use them. Large
outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from barloom.llm import backoff, byte_bpe, quality, toxicity
from barloom.llm.decontamination import find_contamination
from barloom.llm.fingerprints import group_by_edit_distance
from barloom.llm.near_duplicates import MinHash, group_near_duplicates
from barloom.llm.secret_scan import KINDS, PATTERN_KINDS, find_secrets
from barloom.llm.token_counts import UnigramModel, count_tokens
from barloom.llm.token_encoder import TokenizerFile
from barloom.llm.token_store import TokenStore
from barloom.llm.vocabularies import vocabulary_path
from barloom.operators.checkpoints import new_checkpoint_path

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out one third of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are within a small edit distance of each other, using their fingerprints."""
    return group_by_edit_distance(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    ).drop("n_rows")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        *_prediction_columns(_in_fold(1, of=3), col("toxicity"), toxicity.THRESHOLD),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram score and perplexity, using leave-one-out counts from all other documents."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.ByteBpe.load(vocabulary_path(BYTE_BPE_RANKS))
    encoded = byte_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary, with_decoded=True
    )
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the 32k-piece vocabulary."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        UnigramModel.load(vocabulary_path(PIECE_MODEL)),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of the pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    *pattern_counts, random_count = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *pattern_counts,
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        random_count,
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document written to a token store in the shared folder, and read back through its index."""
    tokenizer = TokenizerFile.load(vocabulary_path(BYTE_BPE_TOKENIZER), END_OF_DOCUMENT)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        new_checkpoint_path(spark, "tokens"),
        tokenizer,
    )
    return (
        store.read(store.keys(spark), raw=True)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its bad lines and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = quality.train_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predictions = _prediction_columns(
        held_out, col("quality"), quality.DEFAULT_THRESHOLD
    )
    return quality.score_quality(documents, model).select(
        "doc_id", *predictions, "good_share", "n_lines", "bad_lines"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word and item counts, a contamination flag and the spans."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
        "spans",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _prediction_columns(
    held_out: Column, score: Column, threshold: float
) -> list[Column]:
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
