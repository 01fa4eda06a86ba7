"""Streaming sinks that write to a warehouse and resume from their checkpoints on restart.

No stream uses a watermark, so late data is never dropped. State therefore grows without bound and should be stored
in RocksDB, which ``barloom.session`` configures.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SinkConfig:
    """The target warehouse and trigger ``interval``. Without an interval, queries process available files and stop."""

    warehouse: Warehouse
    interval: str | None = None

    def append(
        self, name: str, stream_df: DataFrame, *partition_by: str
    ) -> StreamingQuery:
        """Append rows to the Parquet directory ``name``. Spark's file sink commits each micro-batch exactly once."""
        return (
            self._writer(name, stream_df)
            .format("parquet")
            .partitionBy(*partition_by)
            .start(self.warehouse.path(name))
        )

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Upsert each micro-batch's changed rows into the table ``name``. Replaying a batch is idempotent."""
        table = self.warehouse.table(name)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.upsert(table.by_partition(transform(batch_df)))

        return (
            self._writer(name, updates_df)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.warehouse.path("stream_checkpoints", name)
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


@dataclass(frozen=True)
class LiveTable:
    """Active streaming queries and a function that reads their output table."""

    streams: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, the others are stopped."""
        try:
            while not all(
                [query.awaitTermination(timeout=5) for query in self.streams]
            ):
                pass
        finally:
            for query in self.streams:
                query.stop()
        return self.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream, no matter how far apart they arrive.

    Spark's streaming deduplication has no map-side step and would shuffle every copy of a row to one task, so each
    Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
