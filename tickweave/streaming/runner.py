"""Helpers for streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws
from pyspark.sql.streaming import StreamingQuery

from tickweave.folders import Location
from tickweave.functions.clock import HOUR, MINUTE, period_label, period_start
from tickweave.sinks.merge_table import MergeTable

BatchHandler = Callable[[DataFrame, int], None]

BATCH_SESSION_OPTIONS = {
    # Batch sizes vary widely, so let adaptive query execution choose the partition count for cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM does not JIT-compile larger methods, such as the generated trade decoder. Those stages skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


@dataclass(frozen=True)
class CheckpointConfig:
    """A stream's checkpoint location (offsets and state) and trigger interval.

    With a ``trigger_interval`` such as ``5 seconds``, the stream runs until stopped. Without one, it processes
    all available input and terminates.
    """

    folder: Location
    trigger_interval: str | None = None

    @property
    def has_started(self) -> bool:
        return bool((self.folder / "query" / "offsets").names())

    def start_batches(
        self, stream_df: DataFrame, batch_handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` per micro-batch. On restart, a failed batch is replayed with the same ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Each streaming query has its own session, so this does not affect the caller's configuration.
            for name, value in BATCH_SESSION_OPTIONS.items():
                batch_df.sparkSession.conf.set(name, value)
            batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", (self.folder / "query").uri
        )
        return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class StreamStorage:
    """The directory for a stream's output table and checkpoint. Neither is valid without the other.

    A stream that updates its table rewrites each time partition affected by a batch. Set ``partition_width`` to a
    whole number of minutes close to the time span of a batch, and do not change it for an existing directory.
    """

    folder: Location
    trigger_interval: str | None = None
    partition_width: timedelta = HOUR

    @property
    def table(self) -> Location:
        return self.folder / "table"

    @property
    def progress(self) -> CheckpointConfig:
        return CheckpointConfig(self.folder / "progress", self.trigger_interval)

    def timed_table(
        self, schema: str, time_col: str, name: str = "table"
    ) -> MergeTable:
        """Return a table in this directory, partitioned by ``time_col`` into periods of ``partition_width``."""
        return MergeTable(
            self.folder / name,
            schema,
            "period",
            period_label(time_col, self.partition_width),
        )

    def batch_table(
        self, schema: str, name: str = "table", *extra_partition_cols: str
    ) -> MergeTable:
        """Return a table in this directory with added ``minute`` and ``batch_id`` columns, partitioned by period and batch."""
        period = period_label(period_start("minute", MINUTE), self.partition_width)
        partition_key = concat_ws("--", period, "batch_id", *extra_partition_cols)
        return MergeTable(
            self.folder / name,
            f"{schema}, minute bigint, batch_id bigint",
            "period",
            partition_key,
        )

    def part(self, name: str) -> StreamStorage:
        return replace(self, folder=self.folder / name)


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()
