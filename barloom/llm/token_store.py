"""On-disk token id storage with constant-time lookup by document id.

A store is a directory with the following layout. All numbers are little-endian.

- ``shard-*.ids``: raw token ids, 16 or 32 bits each. Concatenated in manifest order, the shards contain all documents
  sorted by document id, each followed by the end-of-text token.
- ``index-*.mph``: one index partition, covering the documents whose fingerprint modulo the partition count equals its
  partition id. It contains a minimal perfect hash function followed by one slot per document: fingerprint, offset,
  shard and length. The fingerprint is the XXH64 of the document id and is collision-free, so lookups of unknown ids
  never return false positives.
- ``documents/``: the stored document ids and their locations, as Parquet.
- ``manifest.json``: the list of committed files. It is written last.

Each task attempt writes to a unique file name, and only the names that Spark commits are added to the manifest. A
failed or retried task can therefore leave an orphaned file, but cannot corrupt the store.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from barloom.errors import require
from barloom.llm.arrays import (
    MIB,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    run_start_mask,
)
from barloom.llm.perfect_hash import PerfectHash
from barloom.llm.token_encoder import TokenEncoder, TokenizerFile
from barloom.sources.folders import Folder, create_file, open_file

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
_WRITE_RESULT_SCHEMA = f"{_LOCATION_SCHEMA}, file string"
_SPARK_HASH_SEED = 42
_CHUNK_BYTES = 20 * MIB


@dataclass(frozen=True)
class TokenStore:
    """A committed token store. ``shards`` and ``parts`` map shard and partition ids (as strings) to manifest entries."""

    folder: str
    id_type: str
    n_parts: int
    shards: dict[str, dict]
    parts: dict[str, dict]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer: TokenizerFile,
        keys_per_part: int = 100_000,
    ) -> "TokenStore":
        """Tokenize the documents and write them to a new directory, which must be accessible to all executors.

        A null or empty text is stored as just the end-of-text token. Rows are deduplicated by ``doc_id``, keeping the
        text that sorts first. Rows with a null id are dropped.
        """
        folder = Folder(documents.sparkSession, folder).location
        valid_df = documents.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
        sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
        write_results = sorted_df.mapInArrow(
            lambda batches: _write_shard(batches, folder, tokenizer),
            _WRITE_RESULT_SCHEMA,
        )
        write_results.write.parquet(f"{folder}/documents")
        locations = documents.sparkSession.read.schema(write_results.schema).parquet(
            f"{folder}/documents"
        )

        shard_stats = locations.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("ids"), count("*").alias("documents")
        )
        shard_stats = sorted(shard_stats.collect())
        shard_starts = accumulate((row.ids for row in shard_stats), initial=0)
        n_parts = sum(row.documents for row in shard_stats) // keys_per_part + 1
        grouped = (
            locations.drop("file").withColumns(_index_keys(n_parts)).groupBy("part")
        )
        index_parts = grouped.applyInArrow(
            lambda group: _write_index_part(group, folder),
            "part long, file string, slots_at long",
        )
        manifest = {
            "id_type": TokenEncoder(tokenizer).id_type.str,
            "n_parts": n_parts,
            "shards": {
                str(row.shard): {"file": row.file, "start": start}
                for row, start in zip(shard_stats, shard_starts)
            },
            "parts": {
                str(row.part): {"file": row.file, "slots_at": row.slots_at}
                for row in index_parts.collect()
            },
        }
        with create_file(f"{folder}/manifest.json") as file:
            file.write(json.dumps(manifest, indent=1).encode())
        return cls.open(folder)

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store at ``folder``, which must be an absolute path."""
        with open_file(f"{folder}/manifest.json") as file:
            return cls(folder, **json.loads(file.read()))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return spark.read.schema("doc_id long").parquet(f"{self.folder}/documents")

    def read(self, keys: DataFrame, raw: bool = False) -> DataFrame:
        """Look up the distinct ``doc_id`` values of ``keys`` in the index and read the matching documents.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``: an array or, if
        ``raw``, unsigned 32-bit little-endian bytes. Null and unknown ids are skipped.
        """
        lookup_keys = (
            keys.filter(col("doc_id").isNotNull())
            .select(col("doc_id").cast("long"))
            .distinct()
        )
        lookup_keys = (
            lookup_keys.withColumns(_index_keys(self.n_parts))
            .repartition("part")
            .sortWithinPartitions("part")
        )
        locations = (
            lookup_keys.mapInArrow(self._locate, _LOCATION_SCHEMA)
            .repartition("shard")
            .sortWithinPartitions("shard", "offset")
        )
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if raw else 'array<int>'}"
        return locations.mapInArrow(lambda batches: self._fetch(batches, raw), schema)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, part_batches in _group_sorted_batches(batches, "part"):
            with TokenReader(self) as reader:
                for batch in part_batches:
                    is_stored, slots = reader.slots(
                        part_id, batch["fingerprint"].to_numpy()
                    )
                    locations = {
                        name: slots[name].copy()
                        for name in ("shard", "offset", "n_tokens")
                    }
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"].filter(is_stored), **locations}
                    )

    def _fetch(
        self, batches: Iterator[pa.RecordBatch], raw: bool
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in _group_sorted_batches(batches, "shard"):
            with TokenReader(self) as reader:
                for locations in (
                    batch[chunk]
                    for batch in shard_batches
                    for chunk in iter_chunk_slices(batch["n_tokens"].to_numpy(), MIB)
                ):
                    offsets, lengths = locations["offset"].to_numpy(), locations[
                        "n_tokens"
                    ].to_numpy().astype(np.int64)
                    flat_ids = np.concatenate(
                        [
                            reader.ids_at(shard_id, *span)
                            for span in zip(offsets, lengths)
                        ],
                        dtype="<i4",
                    )
                    token_ids = (
                        to_binary_array(flat_ids, 4 * lengths_to_offsets(lengths))
                        if raw
                        else to_list_array(flat_ids, lengths_to_offsets(lengths))
                    )
                    columns = [
                        locations["doc_id"],
                        offsets + self.shards[str(shard_id)]["start"],
                        lengths,
                        token_ids,
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                    )


class TokenReader(ExitStack):
    """Key-based lookups without Spark, e.g. for a training data loader. Files stay open until the ``with`` block exits."""

    def __init__(self, store: TokenStore):
        super().__init__()
        self._store = store
        self._files: dict[str, pa.NativeFile] = {}
        self._hashes: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Costs one index read and one shard read."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        fingerprint = int.from_bytes(digest, "big", signed=True)
        _, slots = self.slots(
            fingerprint % self._store.n_parts, np.array([fingerprint])
        )
        return (
            self.ids_at(*slots[["shard", "offset", "n_tokens"]][0].tolist())
            if len(slots)
            else None
        )

    def slots(
        self, part_id: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in one index partition and return a membership mask and the matching slots."""
        if not (manifest_entry := self._store.parts.get(str(part_id))):
            return np.zeros(len(fingerprints), bool), np.zeros(0, _SLOT_DTYPE)
        if part_id not in self._hashes:
            self._hashes[part_id] = PerfectHash.from_bytes(
                self._read(manifest_entry["file"], 0, manifest_entry["slots_at"])
            )
        slot_indices = self._hashes[part_id](fingerprints.view(np.uint64))
        first_slot = max(slot_indices.min(), 0)
        last_slot = max(slot_indices.max(), 0)
        start = manifest_entry["slots_at"] + first_slot * _SLOT_DTYPE.itemsize
        data = self._read(
            manifest_entry["file"],
            start,
            (last_slot - first_slot + 1) * _SLOT_DTYPE.itemsize,
        )
        slots = np.frombuffer(data, _SLOT_DTYPE)[
            np.maximum(slot_indices, first_slot) - first_slot
        ]
        is_stored = slots["fingerprint"] == fingerprints
        return is_stored, slots[is_stored]

    def ids_at(self, shard_id: int, offset: int, n_tokens: int) -> np.ndarray:
        """Read the token ids at a location returned by the index."""
        bytes_per_token = np.dtype(self._store.id_type).itemsize
        data = self._read(
            self._store.shards[str(shard_id)]["file"],
            offset * bytes_per_token,
            n_tokens * bytes_per_token,
        )
        return np.frombuffer(data, self._store.id_type)

    def _read(self, file_name: str, start: int, size: int) -> bytes:
        if file_name not in self._files:
            self._files[file_name] = self.enter_context(
                open_file(f"{self._store.folder}/{file_name}")
            )
        data = self._files[file_name].read_at(size, start)
        require(len(data) == size, f"{file_name} is cut short")
        return data


def _index_keys(n_parts: int) -> dict[str, Column]:
    return {
        "fingerprint": xxhash64("doc_id"),
        "part": pmod(xxhash64("doc_id"), n_parts),
    }


def _group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches that are already sorted by ``key`` into one batch iterator per key value."""

    def split_by_key(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        run_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        return [
            batch[start:stop]
            for start, stop in zip(run_starts, [*run_starts[1:], len(batch)])
        ]

    return groupby(
        (run for batch in batches for run in split_by_key(batch)),
        lambda run: run[key][0].as_py(),
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer: TokenizerFile
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    encoder = TokenEncoder(tokenizer)
    tokens_written = 0
    previous_id = None
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.ids"
    with create_file(f"{folder}/{file_name}") as file:
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_numpy(), batch["text"].fill_null("")
            is_new = run_start_mask(doc_ids) & (doc_ids != previous_id)
            previous_id, doc_ids, texts = (
                doc_ids[-1],
                doc_ids[is_new],
                texts.filter(is_new),
            )
            for chunk in iter_chunk_slices(
                pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
            ):
                token_ids, offsets = encoder.encode(texts[chunk])
                file.write(token_ids)
                n_docs = len(offsets) - 1
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[chunk],
                        "shard": np.full(n_docs, shard_id, np.int32),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets).astype(np.int32),
                        "file": pa.repeat(file_name, n_docs),
                    }
                )
                tokens_written += len(token_ids)


def _write_index_part(locations: pa.Table, folder: str) -> pa.Table:
    keys = locations["fingerprint"].to_numpy().view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), _SLOT_DTYPE)
    part_id = locations["part"][0].as_py()
    slot_indices = perfect_hash(keys)
    for field in _SLOT_DTYPE.names:
        slots[field][slot_indices] = locations[field].to_numpy()
    file_name = f"index-{part_id:06d}-{uuid.uuid4().hex}.mph"
    header = perfect_hash.to_bytes()
    with create_file(f"{folder}/{file_name}") as file:
        file.write(header + slots.tobytes())
    return pa.table({"part": [part_id], "file": [file_name], "slots_at": [len(header)]})
