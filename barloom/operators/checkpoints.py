"""Materialise intermediate results in the cluster's shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from barloom.errors import require
from barloom.functions.rules import quoted
from barloom.operators.columns import alias_columns

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.barloom.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the SparkContext if needed.

    The directory must be configured except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        is_local = spark.sparkContext.master.partition("[")[0] == "local"
        require(
            is_local,
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share",
        )
        checkpoint_dir = tempfile.mkdtemp(prefix="barloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back, for iterative self-joins.

    A regular checkpoint inherits its plan's size estimate. Each self-join squares that estimate until planning stalls.
    """
    path = new_checkpoint_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_to_bucketed_table(rows: DataFrame, key: str) -> DataFrame:
    """Truncate lineage through a bucketed Parquet table, so that later joins on ``key`` do not shuffle this side."""
    spark = rows.sparkSession
    table_name = f"barloom_buckets_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = rows.write.bucketBy(num_buckets, key).options(
        path=new_checkpoint_path(spark, "buckets"), compression="zstd"
    )
    writer.saveAsTable(table_name, "parquet")
    bucketed = spark.table(table_name)
    # Dropping an external table leaves its files in place, and the resolved plan retains the bucketing metadata.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame with the metrics and size estimate collected while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the lookup side of a join, with a broadcast hint if it is within the broadcast limit."""
        return broadcast(self.rows) if self.is_small else self.rows


def checkpoint_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> MeasuredCheckpoint:
    """Checkpoint the DataFrame, computing its estimated size and any ``aggregates`` in the same pass."""
    size_bytes = F.sum(
        sum(map(_estimate_variable_bytes, rows.schema), lit(16 * len(rows.columns)))
    )
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *alias_columns(_bytes=size_bytes, **aggregates))
    )
    metrics = observation.get
    return MeasuredCheckpoint(
        checkpointed,
        {name: metrics[name] for name in aggregates},
        metrics["_bytes"] or 0,
    )


def _estimate_variable_bytes(field: StructField) -> Column | int:
    """Estimate the size in bytes of a value's variable-length data."""
    value = col(quoted(field.name))
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = value.cast("string")
    elif not isinstance(field.dataType, StringType | BinaryType):
        return 0
    return coalesce(octet_length(value), lit(0)).cast("long")


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits, to avoid shuffling the larger side."""
    return checkpoint_and_measure(rows).lookup
