"""Tables written with Spark's built-in writers, so that any Spark job can read them.

Writes either append rows or overwrite whole partitions. Spark stages the new files and commits them once all tasks have
succeeded, so a failed write leaves the table unchanged. Upserts are copy-on-write: they append if all keys are new, and
otherwise rewrite the affected partitions.

With plain files the commit itself is not atomic, and writes are only serialized within a single process. For stronger
guarantees, use catalog tables with a transactional provider.
"""

import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from barloom.errors import AlreadyRecordedError, require
from barloom.operators.checkpoints import (
    checkpoint_and_measure,
    prepare_lookup_table,
    get_shuffle_partitions,
)
from barloom.operators.columns import enforce_schema, alias_columns
from barloom.operators.keys import join_by_key, find_duplicate_keys, union_all
from barloom.schemas import TEXT, columns_of_type, schema
from barloom.session import overriding
from barloom.sources.datasets import create_local_df
from barloom.sources.folders import Folder

_FILE_PROVIDERS = ("parquet", "orc")
_WRITE_LOCKS: dict[str, threading.RLock] = defaultdict(threading.RLock)
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_TASKS_PER_CORE = 2
# On local file systems Hadoop writes a checksum sidecar for each file. Parquet page checksums avoid the extra file.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_PAGE_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and keys.

    ``upsert_keys``: incoming rows replace all existing rows that match on any of these keys.
    ``record_id``: the columns that uniquely identify a record in an append-only ledger.
    ``derived``: partition columns computed from other columns, as SQL expressions that return strings.
    ``has_small_files``: whether there are so many partitions that creating files costs more than writing the data.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    upsert_keys: Sequence[Sequence[str]] = ()
    record_id: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    has_small_files: bool = False

    @property
    def key_settles_partition(self) -> bool:
        """Whether each upsert key determines a single partition. Derived columns must depend only on the key."""
        return all(
            {*self.partition_by} <= {*key, *self.derived} for key in self.upsert_keys
        )

    @property
    def stored_schema(self) -> StructType:
        """The full schema in Spark's storage order, with partition columns last."""
        full_schema = schema(self.schema, **columns_of_type(TEXT, self.derived))
        data_columns = [
            name for name in full_schema.names if name not in self.partition_by
        ]
        return StructType(
            [full_schema[name] for name in (*data_columns, *self.partition_by)]
        )


class Table:
    """A path-based Parquet table. Writes return the row count as ``rows``, plus any aggregates passed by keyword."""

    provider = "parquet"

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self._lock = _WRITE_LOCKS[self.path]

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        Folder(self.spark, self.path).create()

    def read(self) -> DataFrame:
        """Return the current rows. Call again after a replace or upsert."""
        if not self._was_written():
            return create_local_df(self.spark, [], self.layout.schema)
        df = self._load().selectExpr(*self.layout.schema.names)
        if not self.layout.has_small_files:
            return df
        # Spark assigns even tiny files an open cost of several megabytes, and would launch a task for every few files.
        return df.coalesce(
            max(get_shuffle_partitions(self.spark), self._tasks_for_all_cores())
        )

    def append(self, rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
        """Append rows to a table that has no upsert keys."""
        require(not self.layout.upsert_keys, f"{self.path} has upsert keys")
        return self._write(rows, False, aggregates)

    def replace(self, rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
        """Overwrite the whole table with ``rows``. Empty input leaves the table unchanged."""
        with self._lock:
            if not self._was_written():
                return self._write(rows, False, aggregates)
            metrics = self._write(
                rows, True, {**aggregates, "partitions": self._partitions()}
            )
            written_partitions = set(metrics.pop("partitions"))
            for partition in (
                self._partitions_besides(written_partitions)
                if written_partitions
                else ()
            ):
                self._empty(partition)
            return metrics

    def upsert(
        self, rows: DataFrame, replacing: DataFrame | None = None, **aggregates: Column
    ) -> dict[str, Any]:
        """Insert rows, replacing existing rows with the same key. The operation is idempotent.

        If ``replacing`` is given, its keys select the rows to replace, so a key can be deleted without a replacement.
        """
        require(bool(self.layout.upsert_keys), f"{self.path} has no upsert key")
        with self._lock:
            if not self._was_written():
                return self._write(rows, False, aggregates)
            metric_exprs = {
                "rows": count("*"),
                "partitions": self._partitions(),
                **aggregates,
            }
            incoming = checkpoint_and_measure(self._as_stored(rows), **metric_exprs)
            keys_df = (
                incoming.lookup
                if replacing is None
                else prepare_lookup_table(replacing)
            )
            incoming_partitions = set(incoming.measures.pop("partitions"))
            if matched_partitions := self._partitions_with(keys_df):
                self._merge(
                    incoming.rows, keys_df, matched_partitions | incoming_partitions
                )
            elif incoming_partitions:
                self._write(self.by_partition(incoming.rows), False, {})
            return incoming.measures

    def unrecorded(self, records: DataFrame) -> DataFrame:
        """Return the records whose ID is not yet in the ledger."""
        return records.join(self.read(), list(self.layout.record_id), "left_anti")

    def refuse_recorded(self, records: DataFrame) -> None:
        """Raise if any record ID is duplicated in the input or already exists in the ledger."""
        id_columns = list(self.layout.record_id)
        existing_ids_df = records.join(self.read(), id_columns, "left_semi").select(
            *id_columns
        )
        duplicate = existing_ids_df.union(
            find_duplicate_keys(records, id_columns).select(*id_columns)
        ).first()
        if duplicate is not None:
            raise AlreadyRecordedError(
                f"{duplicate.asDict()} would be recorded twice in {self.path}"
            )

    def append_once(self, records: DataFrame) -> dict[str, Any]:
        """Append records to a ledger, rejecting the whole batch if any ID is a duplicate."""
        with self._lock:
            self.refuse_recorded(records)
            return self.append(records)

    def append_unrecorded(self, records: DataFrame) -> dict[str, Any]:
        """Append only the records whose ID is not yet in the ledger."""
        with self._lock:
            return self.append(self.unrecorded(records))

    def by_partition(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for writing, so small partitions get one file and large ones are split across tasks."""
        return self._with_derived(rows).hint("rebalance", *self.layout.partition_by)

    def _partitions_with(self, keys_df: DataFrame) -> set[tuple]:
        """Return the partitions containing any of the keys, pruning the scan if keys determine their partition."""
        existing_df = self._load()
        if self.layout.key_settles_partition:
            if not (
                candidate_partitions := self._partitions_of(self._with_derived(keys_df))
            ):
                return set()
            existing_df = existing_df.filter(self._covering(candidate_partitions))
        matches = [
            join_by_key(existing_df, keys_df.select(*key), key, "left_semi")
            for key in self.layout.upsert_keys
        ]
        return self._partitions_of(union_all(*matches))

    def _partitions_besides(self, excluded: set[tuple]) -> set[tuple]:
        """Return all other non-empty partitions. With a single partition column, the excluded ones are not scanned."""
        existing_df = self._load()
        if len(self.layout.partition_by) == 1:
            existing_df = existing_df.filter(
                ~coalesce(self._covering(excluded), lit(False))
            )
        return self._partitions_of(existing_df) - excluded

    def _merge(
        self, rows: DataFrame, keys_df: DataFrame, partitions: set[tuple]
    ) -> None:
        """Rewrite the partitions, dropping existing rows that match any of the keys and adding the new rows."""
        retained_df = self._load().filter(self._covering(partitions))
        for key in self.layout.upsert_keys:
            retained_df = join_by_key(
                retained_df, keys_df.select(*key), key, "left_anti"
            )
        metrics = self._write(
            self.by_partition(retained_df.unionByName(rows)),
            True,
            {"partitions": self._partitions()},
        )
        for partition in partitions - set(metrics["partitions"]):
            self._empty(partition)

    def _write(
        self, rows: DataFrame, overwrite: bool, aggregates: dict[str, Column]
    ) -> dict[str, Any]:
        require(
            bool(self.layout.partition_by) or not overwrite,
            f"{self.path} has no partitions to overwrite",
        )
        observation = Observation()
        observed_df = self._with_derived(rows).observe(
            observation, *alias_columns(rows=count(lit(1)), **aggregates)
        )
        output_df = self._as_stored(observed_df)
        with self._lock:
            self._save(output_df, overwrite)
        return observation.get

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            name: expr(sql)
            for name, sql in self.layout.derived.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        stored_schema = self.layout.stored_schema
        return enforce_schema(
            self._with_derived(rows).selectExpr(*stored_schema.names),
            stored_schema,
            what=self.path,
        )

    def _partition_values(self) -> list[Column]:
        """Return the partition columns with empty strings converted to null, matching how Spark stores them."""
        return [
            when(col(name).cast("string") != "", col(name)).alias(name)
            for name in self.layout.partition_by
        ]

    def _partitions(self) -> Column:
        return collect_set(struct(*self._partition_values()))

    def _partitions_of(self, rows: DataFrame) -> set[tuple]:
        return set(
            rows.select(*self.layout.partition_by)
            .distinct()
            .select(*self._partition_values())
            .collect()
        )

    def _covering(self, partitions: set[tuple]) -> Column:
        """Build a partition pruning predicate. It matches whole partitions: the given ones and possibly others."""
        condition = lit(True)
        for name, values in zip(self.layout.partition_by, map(set, zip(*partitions))):
            condition &= col(name).isin(*values - {None}) | (
                isnull(name) & lit(None in values)
            )
        return condition

    def _tasks_for_all_cores(self) -> int:
        return _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism

    def _was_written(self) -> bool:
        return Folder(self.spark, f"{self.path}/[^_.]*").exists()

    def _load(self) -> DataFrame:
        """Load the table, capping listing parallelism so that Spark does not launch one task per directory."""
        reader = self.spark.read.options(
            **_PAGE_CHECKSUM_OPTIONS if self.layout.has_small_files else {}
        )
        with overriding(
            self.spark, _LISTING_TASKS_SETTING, self._tasks_for_all_cores()
        ):
            return reader.schema(self.layout.stored_schema).parquet(self.path)

    def _save(self, rows: DataFrame, overwrite: bool) -> None:
        writer = rows.write.mode("overwrite" if overwrite else "append").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer = writer.options(
            **_RAW_LOCAL_FS_OPTIONS if self.layout.has_small_files else {}
        )
        writer.partitionBy(*self.layout.partition_by).parquet(self.path)

    def _empty(self, partition: tuple) -> None:
        """Truncate a partition for which a write produced no rows."""
        partition_df = self._load().filter(self._covering({partition}))
        path_parts = unquote(
            partition_df.select("_metadata.file_path").first()[0]
        ).split("/")
        partition_path = "/".join([self.path, *path_parts[-1 - len(partition) : -1]])
        partition_df.drop(*self.layout.partition_by).limit(0).write.save(
            partition_path, self.provider, "overwrite"
        )


class CatalogTable(Table):
    """A table registered in the session catalog as ``name``, with its data files at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        name: str,
        provider: str = "parquet",
    ):
        super().__init__(spark, path, layout)
        self.name, self.provider = name, provider

    def create(self) -> None:
        """Register the table if it is not in the catalog. Existing files at its path become part of the table."""
        with self._lock:
            if self.spark.catalog.tableExists(self.name):
                return
            super().create()
            partition_clause = (
                f"PARTITIONED BY ({', '.join(self.layout.partition_by)})"
                if self.layout.partition_by
                else ""
            )
            location = (
                Folder(self.spark, self.path)
                .location.replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            database = self.name.rpartition(".")[0]
            root = location.rpartition("/")[0]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'"
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.layout.stored_schema.toDDL()}) USING {self.provider}"
                f" OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} LOCATION '{location}'"
            )
            if partition_clause and self.provider in _FILE_PROVIDERS:
                self.spark.catalog.recoverPartitions(self.name)

    def _was_written(self) -> bool:
        self.create()
        return True

    def _load(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _save(self, rows: DataFrame, overwrite: bool) -> None:
        self.create()
        if overwrite and self.provider not in _FILE_PROVIDERS:
            rows.writeTo(self.name).overwritePartitions()
        else:
            rows.write.insertInto(self.name, overwrite)

    def _empty(self, partition: tuple) -> None:
        if self.provider in _FILE_PROVIDERS:
            super()._empty(partition)
            self.spark.catalog.refreshTable(self.name)
        else:
            self._load().limit(0).writeTo(self.name).overwrite(
                self._covering({partition})
            )


def compact_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance sparse output, such as rejected rows, to avoid writing one small file per task."""
    return rows.hint("rebalance")
