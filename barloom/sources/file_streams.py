"""Executor-side helpers to list raw files, then hash, decompress and parse each in one pass with constant memory."""

import csv
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

from barloom.operators.tasks import register_pickle_by_value
from barloom.sources.folders import resolve_file_system, open_file

register_pickle_by_value(__name__)

ENTRY_SCHEMA = pa.schema(
    {"location": "string", "is_folder": "bool", "size": "int64", "modified_us": "int64"}
)
_CSV_NAME = re.compile(r"\.csv(\.gz)?\Z", re.IGNORECASE)
_RECORDS_PER_BATCH = 20_000
_BUFFER_BYTES = 1 << 20
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def list_root_entries(pattern: str) -> pa.RecordBatch:
    """List the file at ``pattern``, or the matching direct children of its deepest directory without a wildcard."""
    base_path = pattern
    while (
        info := _get_file_info(base_path)
    ).type == fs.FileType.NotFound and re.search(r"[*?\[]", base_path):
        base_path = base_path.rpartition("/")[0]
    if info.type == fs.FileType.Directory:
        return _list_entries(base_path, pattern, recursive=False)
    return _to_entry_batch(
        [(pattern, info)] if info.is_file and base_path == pattern else []
    )


def list_files_recursively(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Yield the file entries in ``batches``, recursively expanding directories into their matching files."""
    for batch in batches:
        folders = batch.filter(batch["is_folder"])["location"].to_pylist()
        for entries in chain(
            [batch],
            (_list_entries(folder, pattern, recursive=True) for folder in folders),
        ):
            yield entries.filter(pc.invert(entries["is_folder"]))


def _get_file_info(location: str) -> fs.FileInfo:
    file_system, path = resolve_file_system(location)
    return file_system.get_file_info(path)


def _list_entries(folder: str, pattern: str, recursive: bool) -> pa.RecordBatch:
    def matches_pattern(location: str, info: fs.FileInfo) -> bool:
        path_parts = location.split("/")
        pattern_parts = pattern.split("/")
        is_deep_enough = len(path_parts) >= len(pattern_parts) or not info.is_file
        return is_deep_enough and all(
            part == pattern_part or fnmatchcase(part, pattern_part)
            for part, pattern_part in zip(path_parts, pattern_parts)
        )

    file_system, path = resolve_file_system(folder)
    file_infos = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
    entries = [(folder + info.path.removeprefix(path), info) for info in file_infos]
    return _to_entry_batch([entry for entry in entries if matches_pattern(*entry)])


def _to_entry_batch(entries: Iterable[tuple[str, fs.FileInfo]]) -> pa.RecordBatch:
    rows = [
        (location, not info.is_file, info.size, (info.mtime_ns or 0) // 1000)
        for location, info in entries
    ]
    return pa.RecordBatch.from_pylist(
        [dict(zip(ENTRY_SCHEMA.names, row)) for row in rows], ENTRY_SCHEMA
    )


def build_record_schema(column_count: int) -> pa.Schema:
    """Build the Arrow schema for parsed records.

    Data records have ``column_count`` cells plus ``surplus_cells``. The record for line 1 holds the file metadata.
    """
    cell_fields = {f"cell_{index}": "string" for index in range(column_count)}
    metadata_fields = {
        "header_line": "string",
        "source_hash": "string",
        "row_count": "int64",
        "problem": "string",
    }
    return pa.schema(
        {
            "location": "string",
            "line_number": "int64",
            **cell_fields,
            "surplus_cells": "string",
            **metadata_fields,
        }
    )


def read_records(
    location: str, column_names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of a file's records projected to ``column_names``, followed by its metadata record (line 1).

    Corruption is only detected when it is reached, so a file may be marked UNREADABLE after some records were yielded.
    """
    record_schema = build_record_schema(len(column_names))
    extension_match = _CSV_NAME.search(location)
    metadata = {
        "location": location,
        "line_number": 1,
        "row_count": 0,
        "problem": None if extension_match else "NOT_CSV",
    }
    csv.field_size_limit(2**31 - 1)
    with open_file(location) as file:
        hashing_reader = _HashingReader(file)
        try:
            if extension_match:
                byte_stream = (
                    gzip.GzipFile(fileobj=hashing_reader)
                    if extension_match[1]
                    else io.BufferedReader(hashing_reader, _BUFFER_BYTES)
                )
                text_stream = io.TextIOWrapper(
                    byte_stream, "utf-8", "replace", newline=""
                )
                first_line = text_stream.readline()
                metadata["header_line"] = first_line.rstrip("\r\n")
                records = csv.reader(
                    chain([first_line.removeprefix(_BYTE_ORDER_MARK)], text_stream),
                    strict=True,
                )
                for arrays in _batch_records_by_header(records, column_names):
                    row_count = len(arrays[0])
                    metadata["row_count"] += row_count
                    null_metadata = [
                        pa.nulls(row_count, field.type)
                        for field in islice(record_schema, len(arrays) + 1, None)
                    ]
                    yield pa.record_batch(
                        [pa.repeat(location, row_count), *arrays, *null_metadata],
                        record_schema,
                    )
                metadata["problem"] = None if metadata["row_count"] else "EMPTY"
        except (gzip.BadGzipFile, EOFError, zlib.error, csv.Error):
            metadata |= {"row_count": 0, "problem": "UNREADABLE"}
        yield pa.RecordBatch.from_pylist(
            [metadata | {"source_hash": hashing_reader.digest_of_whole()}],
            record_schema,
        )


def _batch_records_by_header(
    records: Iterator[list[str]], column_names: Sequence[str]
) -> Iterator[list[pa.Array]]:
    """Yield batches of arrays: line numbers, one array per requested column, and surplus cells.

    Blank lines count towards line numbers but produce no rows.
    """
    header = [name.strip(" ").lower().replace(" ", "_") for name in next(records, [])]
    first_line_number = 2
    while batch := list(islice(records, _RECORDS_PER_BATCH)):
        lines = pa.array(batch, pa.list_(pa.string()))
        non_blank_indices = np.flatnonzero(lines.value_lengths())
        offsets, field_counts = (
            lines.offsets.to_numpy()[non_blank_indices],
            lines.value_lengths().to_numpy()[non_blank_indices],
        )
        column_indices = [
            header.index(name) if name in header else field_counts.max(initial=0)
            for name in column_names
        ]
        columns = [
            lines.values.take(pa.array(offsets + index, mask=index >= field_counts))
            for index in column_indices
        ]
        surplus_cells = [
            ",".join(line[len(header) :]) if len(line) > len(header) else None
            for line in batch
            if line
        ]
        yield [
            pa.array(first_line_number + non_blank_indices),
            *(pc.if_else(pc.equal(column, ""), None, column) for column in columns),
            pa.array(surplus_cells, pa.string()),
        ]
        first_line_number += len(batch)


class _HashingReader(io.RawIOBase):
    """A file wrapper that computes a SHA-256 digest as bytes are read."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._digest = file, hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._file.read(len(buffer))
        self._digest.update(data)
        buffer[: len(data)] = data
        return len(data)

    def digest_of_whole(self) -> str:
        while data := self._file.read(_BUFFER_BYTES):
            self._digest.update(data)
        return self._digest.hexdigest()
