"""Cluster near-duplicate documents by LSH banding of byte signatures, without materialising all pairs in a bucket.

Documents whose signatures match across a whole band share a *bucket*. Only the connected components are needed, so
most pairs can be skipped:

1. Documents with identical content are deduplicated into a single node up front.
2. Every member of a bucket is compared with the pivot, its lowest id. This connects most duplicates in linear time.
3. If a bucket still spans several components, the members outside the largest one are compared with all others.

After these steps, every pair that shares a band has been compared or is transitively connected. Comparisons run in
*tiles* of bounded size, so a skewed bucket is spread over many tasks, and candidates are filtered by signature before
any text is shuffled.

When banding cannot guarantee full recall, a *prefilter* then screens the pairs that are still unconnected. Its buckets
grow with the corpus, and so does the number of tiles per document. Bucket parts are therefore written once to shared
storage, and a tile holds only the paths of the two files that its task reads.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import Any, Protocol
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from barloom.llm.arrays import MIB, call_and_release_memory
from barloom.operators.checkpoints import (
    checkpoint_and_measure,
    new_checkpoint_path,
    prepare_lookup_table,
    get_shuffle_partitions,
    checkpoint_to_parquet,
)
from barloom.operators.components import find_connected_components
from barloom.operators.keys import first_per_key, join_by_key
from barloom.sources.folders import open_file

SKETCH_SCHEMA = "content binary, signature binary, size long"
"""Documents with equal ``content`` count as exact duplicates. A document with a null ``signature`` is never matched."""

_TILE_KEY = ("bucket", "band", "left_part", "right_part")
_PART_BYTES = 4 * MIB
_PREFILTER_PART_FACTOR = 16
_PREFILTER_PART_BYTES = 16 * MIB
_PREFILTER_TASKS_PER_PARTITION = 4


class Matcher(Protocol):
    """Interface for deciding whether two documents are similar."""

    bands: int
    band_width: int

    def sketch(self, text: Column) -> Column:
        """Return a struct column matching ``SKETCH_SCHEMA``."""

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs of ``signatures`` rows that are candidates for exact comparison."""

    def prepare(self, text: str) -> Any:
        """Preprocess a text for ``confirm``."""

    def confirm(self, left: Any, right: Any) -> bool:
        """Return whether two prepared texts pass the exact similarity check."""


class Prefilter(Protocol):
    """A candidate filter that is cheap enough to run on all pairs in large buckets."""

    def bucket(self, size: Column) -> Column:
        """Return the length bucket of a non-empty text. The buckets of similar texts differ by at most 1."""

    def sketch(self, text: str, bucket: int) -> bytes:
        """Return the sketch that ``partners`` expects, for the text's own bucket or the next one."""

    def partners(
        self,
        bucket: int,
        sketches: Sequence[bytes],
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members of ``left``, each with its candidates in ``right`` for exact comparison."""


def group_documents(
    documents: DataFrame,
    matcher: Matcher,
    part_rows: int = 256,
    sieve: Prefilter | None = None,
) -> DataFrame:
    """Group similar documents into connected components.

    Returns one row per id: ``doc_id``, ``size``, ``n_rows``, ``component_id`` (the lowest connected id) and ``kept``.
    Rows that share an id count as one document, using the text with the lowest hash. Rows with a null id are dropped.
    A tile has two parts of about ``part_rows`` documents each; this setting does not affect the result.
    """
    rows = documents.where(col("doc_id").isNotNull())
    rows = rows.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        _text_hash(),
    )
    sketched = rows.withColumns(
        {"n_bytes": octet_length("text"), "sketch": matcher.sketch(col("text"))}
    )
    sketched = sketched.select("doc_id", "text_hash", "n_bytes", "sketch.*")
    sketches = checkpoint_to_parquet(
        first_per_key(sketched, ["doc_id"], ["text_hash"], n_rows=count("*"))
    )
    nodes = checkpoint_to_parquet(
        first_per_key(sketches.where("signature IS NOT NULL"), ["content"], ["doc_id"])
    )

    non_pivots = checkpoint_to_parquet(_get_non_pivot_members(nodes, matcher))
    candidate_ids = non_pivots.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    ).distinct()
    candidates = checkpoint_to_parquet(
        nodes.join(candidate_ids, "doc_id").select(
            "doc_id", "text_hash", "n_bytes", "signature"
        )
    )
    candidate_keys = prepare_lookup_table(candidates.select("doc_id", "text_hash"))
    texts = (
        rows.join(candidate_keys, ["doc_id", "text_hash"], "left_semi")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    texts = checkpoint_to_parquet(texts)

    def find_components(members: DataFrame) -> DataFrame:
        tiles = _build_tiles(
            checkpoint_to_parquet(members.join(candidates.drop("text_hash"), "doc_id")),
            part_rows,
        )
        return find_connected_components(
            checkpoint_to_parquet(_find_edges(tiles, texts, matcher))
        )

    pivot_roots = find_components(_build_pivot_buckets(non_pivots))
    remaining_roots = find_components(
        _get_unresolved_buckets(
            _relabel_components(
                non_pivots.withColumn("label", col("doc_id")), pivot_roots
            )
        )
    )

    components = nodes.select("content", col("doc_id").alias("label"))
    components = _relabel_components(
        _relabel_components(components, pivot_roots), remaining_roots
    )
    if sieve is not None:
        labelled_texts = _get_labelled_texts(
            rows, sketches, nodes.join(components, "content")
        )
        edges = _find_prefiltered_edges(
            labelled_texts, matcher, sieve, part_rows * _PREFILTER_PART_FACTOR
        )
        components = _relabel_components(
            components, find_connected_components(checkpoint_to_parquet(edges))
        )
    labelled = join_by_key(sketches, components, ["content"])
    labelled = labelled.select(
        "doc_id", "size", "n_rows", coalesce("label", "doc_id").alias("component_id")
    )
    return labelled.withColumn("kept", col("doc_id") == col("component_id"))


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` per id marked ``kept`` in ``groups``. Rows with a null id are retained."""
    duplicates = groups.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    duplicates = checkpoint_and_measure(duplicates, repeated=count_if("kept"))
    unique_rows = documents.join(duplicates.lookup, "doc_id", "left_anti").select(
        documents["*"]
    )
    if not duplicates.measures["repeated"]:
        return unique_rows
    repeated_rows = documents.select("doc_id", _text_hash(), struct("*").alias("row"))
    repeated_rows = repeated_rows.join(
        duplicates.lookup.where("kept"), "doc_id", "left_semi"
    )
    return unique_rows.union(
        first_per_key(
            repeated_rows, ["doc_id"], ["text_hash", col("row").cast("string")]
        ).select("row.*")
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _get_non_pivot_members(nodes: DataFrame, matcher: Matcher) -> DataFrame:
    """Return ``bucket``, ``band``, ``doc_id`` and ``pivot`` for every bucket member except the pivot."""
    bands = nodes.select(
        "doc_id", "signature", explode(lit(list(range(matcher.bands)))).alias("band")
    )
    band_bytes = substring(
        "signature", col("band") * matcher.band_width + 1, matcher.band_width
    )
    members = bands.select(
        xxhash64("band", band_bytes).alias("bucket"), "band", "doc_id"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = buckets.where("members > 1").drop("members")
    return join_by_key(members, shared_buckets, ["bucket"], "inner").where(
        "doc_id != pivot"
    )


def _build_pivot_buckets(non_pivots: DataFrame) -> DataFrame:
    """Build one bucket per pivot, holding its candidates from all bands, with the pivot as the only probe."""
    members = non_pivots.select(
        col("pivot").alias("bucket"), explode(array("doc_id", "pivot")).alias("doc_id")
    )
    return members.distinct().selectExpr(
        "*", "0 AS band", "doc_id AS label", "doc_id = bucket AS is_probe"
    )


def _get_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple labels, marking those outside the most frequent label as probes."""
    label_counts = members.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = label_counts.agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        count("*").alias("labels"),
    )
    members = join_by_key(
        members, bucket_stats.where("labels > 1"), ["bucket"], "inner"
    )
    return members.selectExpr(
        "bucket", "doc_id", "band", "label", "label != largest AS is_probe"
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_by_key(df, roots.withColumnRenamed("node", "label"), ["label"])
    return joined.withColumn("label", coalesce("root", "label")).drop("root")


def _build_tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """Split each bucket into parts, probes first, and pair each probe part with itself and every later part."""

    def count_parts(condition: Column) -> Column:
        n_rows = count_if(condition)
        n_bytes = F.sum(when(condition, col("n_bytes")))
        return least(n_rows, ceil(greatest(n_rows / part_rows, n_bytes / _PART_BYTES)))

    is_probe = col("is_probe")
    probe_parts = col("probe_parts")
    other_parts = col("other_parts")
    part_counts = members.groupBy("bucket").agg(
        count_parts(is_probe).alias("probe_parts"),
        count_parts(~is_probe).alias("other_parts"),
    )
    id_hash = xxhash64("doc_id")
    part = when(is_probe, pmod(id_hash, probe_parts)).otherwise(
        probe_parts + pmod(id_hash, other_parts)
    )
    partner_parts = sequence(
        lit(0), probe_parts + when(is_probe, other_parts).otherwise(0) - 1
    )
    paired = (
        join_by_key(members, part_counts, ["bucket"])
        .withColumn("part", part)
        .withColumn("partner", explode(partner_parts))
    )
    return paired.withColumns(
        {
            "left_part": least("part", "partner"),
            "right_part": greatest("part", "partner"),
        }
    )


def _find_edges(tiles: DataFrame, texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return verified edges between labels, each from ``node`` to a lower ``root``."""
    with_sides = tiles.selectExpr(
        "*", "part = left_part AS is_left", "part = right_part AS is_right"
    )
    candidates = _apply_per_tile(
        with_sides,
        ["doc_id", "label", "band", "signature", "is_left", "is_right"],
        lambda members: _screen_candidates(members, matcher),
        "doc_id long, label long, partners array<long>",
    )
    with_texts = join_by_key(candidates, texts, ["doc_id"])
    columns = ["doc_id", "label", "partners", "text"]
    edges = _apply_per_tile(
        with_texts,
        columns,
        lambda members: _verify_candidates(members, matcher),
        "node long, root long",
    )
    return edges.select("node", "root")


def _get_labelled_texts(
    rows: DataFrame, sketches: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for node rows. Only duplicates and relabelled nodes need a lookup."""
    overrides = sketches.select("doc_id", "n_rows").join(
        nodes.select("doc_id", "text_hash", "label"), "doc_id", "left"
    )
    overrides = overrides.where("n_rows > 1 OR label IS DISTINCT FROM doc_id")
    overrides = prepare_lookup_table(
        overrides.selectExpr("doc_id AS touched_id", "text_hash AS node_hash", "label")
    )
    joined = rows.join(overrides, col("doc_id") == col("touched_id"), "left")
    node_rows = joined.where("touched_id IS NULL OR text_hash = node_hash")
    return node_rows.selectExpr("doc_id", "coalesce(label, doc_id) AS label", "text")


def _find_prefiltered_edges(
    texts: DataFrame, matcher: Matcher, sieve: Prefilter, part_rows: int
) -> DataFrame:
    """Return verified edges between the labels of pairs that pass the prefilter.

    Each part is paired with itself, the later parts of its bucket and all parts of the previous bucket.
    """
    parts = _write_parts(texts, sieve, part_rows)
    other_parts = parts.selectExpr(
        "bucket AS home",
        "path AS other_path",
        "explode(array(bucket, bucket + 1)) AS bucket",
    )
    tiles = parts.join(other_parts, "bucket").where(
        "home < bucket OR path <= other_path"
    )
    tiles = checkpoint_and_measure(tiles, count=count("*"))
    n_tasks = min(
        tiles.measures["count"],
        _PREFILTER_TASKS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
    )
    edge_schema = StructType.fromDDL("node long, root long")
    edge_type = to_arrow_type(edge_schema)

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_pylist()):
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    call_and_release_memory(
                        list, _prefilter_and_verify_tile(tile, matcher, sieve)
                    ),
                    edge_type,
                )
            )

    return tiles.rows.repartition(n_tasks or 1).mapInArrow(process_tiles, edge_schema)


def _write_parts(texts: DataFrame, sieve: Prefilter, part_rows: int) -> DataFrame:
    """Write each text once, with its sketches, to size-bounded files. Return each file's ``bucket`` and ``path``."""

    @arrow_udf("binary")
    def compute_sketches(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        sketches = map(
            sieve.sketch, (text.as_py() for text in texts), buckets.to_pylist()
        )
        return call_and_release_memory(pa.array, sketches, pa.binary())

    spark = texts.sparkSession
    output_dir = new_checkpoint_path(texts.sparkSession, "parts")
    members = texts.where("text != ''").withColumn("size", length("text").cast("long"))
    members = members.withColumn("bucket", sieve.bucket(col("size")))
    parts_by_bytes = F.sum(octet_length("text")) / _PREFILTER_PART_BYTES
    n_parts = ceil(greatest(count("*") / part_rows, parts_by_bytes))
    part_counts = members.groupBy("bucket").agg(
        n_parts.alias("parts"), parts_by_bytes.alias("by_bytes")
    )
    part_counts = checkpoint_and_measure(part_counts, tasks=ceil(F.sum("by_bytes")))
    partitioned = (
        members.join(broadcast(part_counts.rows), "bucket")
        .select(
            "bucket",
            pmod(xxhash64("doc_id"), "parts").alias("part"),
            "doc_id",
            "label",
            "size",
            "text",
        )
        .repartition(
            max(part_counts.measures["tasks"] or 0, get_shuffle_partitions(spark)),
            "bucket",
            "part",
        )
        .dropDuplicates(["bucket", "part", "doc_id"])
        .withColumns(
            {
                "own_sketch": compute_sketches("text", "bucket"),
                "next_sketch": compute_sketches("text", col("bucket") + 1),
            }
        )
        .drop("doc_id")
    )
    partitioned.write.partitionBy("bucket", "part").parquet(
        output_dir, compression="zstd"
    )
    files = (
        spark.read.schema(partitioned.schema)
        .parquet(output_dir)
        .selectExpr("bucket", "_metadata.file_path AS path")
    )
    return checkpoint_to_parquet(files.distinct())


def _prefilter_and_verify_tile(
    tile: dict, matcher: Matcher, sieve: Prefilter
) -> Iterator[tuple]:
    """Read a tile's parts and verify the unconnected pairs that pass the prefilter."""
    parts = [_read_part(tile["path"], "own_sketch")]
    if tile["other_path"] != tile["path"]:
        parts.append(
            _read_part(
                tile["other_path"],
                "own_sketch" if tile["home"] == tile["bucket"] else "next_sketch",
            )
        )
    labels, sizes, texts, sketches = pa.concat_tables(parts).columns
    labels, indices = labels.to_numpy(), np.arange(len(labels))
    side_indices = indices[: len(parts[0])], indices[-len(parts[-1]) :]
    pairs = (
        (
            member,
            candidates[
                (candidates > member) & (labels[candidates] != labels[member])
            ].tolist(),
        )
        for member, candidates in sieve.partners(
            tile["bucket"], sketches.to_pylist(), sizes.to_numpy(), *side_indices
        )
    )
    yield from _verify_pairs(
        pairs,
        dict(enumerate(labels.tolist())),
        lambda member: texts[member].as_py(),
        matcher,
    )


def _read_part(path: str, sketch_column: str) -> pa.Table:
    with open_file(unquote(path)) as file:
        part = pq.ParquetFile(file).read(
            ["label", "size", "text", sketch_column], use_threads=False
        )
    return part.rename_columns(["label", "size", "text", "sketch"])


def _apply_per_tile(
    df: DataFrame,
    columns: list[str],
    func: Callable[[dict], Iterator[tuple]],
    result_schema: str,
) -> DataFrame:
    result_type = ArrayType(StructType.fromDDL(result_schema))
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def process_tiles(tiles: pa.Array) -> pa.Array:
        members = (
            {name: tile.values.field(name).to_pylist() for name in columns}
            for tile in tiles
        )
        return call_and_release_memory(
            pa.array, (list(func(tile)) for tile in members), arrow_type
        )

    tiles = (
        df.groupBy(*_TILE_KEY)
        .agg(collect_list(struct(*columns)).alias("members"))
        .where("size(members) > 1")
    )
    return tiles.select(
        *_TILE_KEY, inline(process_tiles.asNondeterministic()("members"))
    )


def _screen_candidates(members: dict[str, list], matcher: Matcher) -> Iterator[tuple]:
    """Yield the members of candidate pairs. Each pair is checked only in the first band that it shares."""
    doc_ids = np.array(members["doc_id"])
    labels = np.array(members["label"])
    signatures = np.frombuffer(b"".join(members["signature"]), np.uint8).reshape(
        len(doc_ids), -1
    )
    is_unresolved = np.outer(members["is_left"], members["is_right"]) & (
        labels[:, None] != labels
    )
    left, right = np.nonzero(np.triu(is_unresolved | is_unresolved.T))
    earlier_bands = (
        signatures[:, : members["band"][0] * matcher.band_width]
        .copy()
        .view(f"S{matcher.band_width}")
    )
    is_new = ~(earlier_bands[left] == earlier_bands[right]).any(axis=1)
    left, right = left[is_new], right[is_new]
    is_candidate = matcher.plausible(signatures, left, right)
    left = left[is_candidate]
    right = right[is_candidate]
    for member in {*left.tolist(), *right.tolist()}:
        yield doc_ids[member], labels[member], doc_ids[right[left == member]]


def _verify_candidates(members: dict[str, list], matcher: Matcher) -> Iterator[tuple]:
    labels = dict(zip(members["doc_id"], members["label"]))
    texts = dict(zip(members["doc_id"], members["text"]))
    return _verify_pairs(
        zip(members["doc_id"], members["partners"]), labels, texts.__getitem__, matcher
    )


def _verify_pairs(
    pairs: Iterable[tuple[int, list[int]]],
    labels: dict[int, int],
    get_text: Callable[[int], str],
    matcher: Matcher,
) -> Iterator[tuple]:
    """Verify a tile's pairs, using union-find to skip those already connected by its earlier edges."""
    get_prepared = cache(lambda member: matcher.prepare(get_text(member)))
    parent = {node: node for node in labels.values()}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for member, candidates in pairs:
        for candidate in candidates:
            low, high = sorted(
                (find_root(labels[member]), find_root(labels[candidate]))
            )
            if low != high and matcher.confirm(
                get_prepared(member), get_prepared(candidate)
            ):
                parent[high] = low
                yield high, low
