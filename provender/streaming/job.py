"""Shared streaming job components: file source, micro-batch writes and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from provender.sources.saved import DEFAULT_COMPACT_AFTER, KeyedTable
from provender.toolkit.filesystem import join
from provender.toolkit.workspace import checkpoint


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream as they arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one directory.

    On restart, Spark replays the unfinished batch with the same batch ID, and tables that already
    committed it skip the write. This gives exactly-once results. No job sets a Spark watermark, so
    late-arriving rows are never dropped.
    """

    # Whether ``_transform`` is a streaming aggregation, so each batch holds the updated aggregates.
    stateful = True
    # Tables are compacted every this many batches, with larger compactions at each higher power.
    compact_after = DEFAULT_COMPACT_AFTER

    def __init__(self, folder: str):
        self._progress_dir = join(folder, "progress")

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self._progress_dir)
            .trigger(**trigger)
            .foreachBatch(self._take_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams).awaitTermination()

    def finish(self) -> None:
        """Signal the end of input. Call this only while the query is stopped."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    @abstractmethod
    def _transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    @abstractmethod
    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from ``_transform`` to the output tables."""

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a stateful batch updates the state store, so materialize it exactly once.
        self._save(checkpoint(batch_df) if self.stateful else batch_df, batch_id)


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch's changed rows into one keyed result table."""

    schema: StructType
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._table = KeyedTable(
            spark, join(folder, "table"), self.schema, self.keys, self.compact_after
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)
