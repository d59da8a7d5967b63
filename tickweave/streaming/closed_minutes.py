"""Finalized, append-only volumes per minute, for consumers that cannot handle updates."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
)

from tickweave import schemas
from tickweave.caching import cached
from tickweave.functions import ColumnOrName, as_column
from tickweave.functions.clock import MINUTE, floor_time, interval
from tickweave.plans.records import filter_valid_volume_trades
from tickweave.settings import SourceSettings
from tickweave.sinks.batches import append_batch
from tickweave.sources.streams import stream_files
from tickweave.streaming.memory import CarriedRows
from tickweave.streaming.ordered import start_in_order
from tickweave.streaming.runner import LiveTable, StreamStorage

log = logging.getLogger(__name__)

CLOSED_MINUTES_SCHEMA = (
    "base string, minute_start timestamp_ntz, trades bigint, volume double"
)


def start_closed_minutes(
    source: SourceSettings,
    storage: StreamStorage,
    watermark_delay: timedelta = 10 * MINUTE,
) -> LiveTable:
    """Append each coin's volume for a minute once a trade at least ``watermark_delay`` past its end is written.

    Each minute is appended once and never updated, so trades written after it closes are dropped;
    ``report_late_trades`` counts them. Lateness depends only on the data, not on batch boundaries.
    State size is bounded by the number of coins traded within the watermark delay.
    """
    open_minutes = CarriedRows(
        storage.progress.folder / "open_minutes",
        f"{CLOSED_MINUTES_SCHEMA}, ts timestamp_ntz",
    )

    def is_open(minutes: DataFrame) -> Column:
        first_open = minutes.agg(
            _first_open_minute(F.max("ts"), watermark_delay)
        ).scalar()
        return coalesce(col("minute_start") >= first_open, lit(True))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = open_minutes.before(batch_id)
        on_time_trades = _drop_late_trades(
            batch.withColumn("minute_start", floor_time("ts", MINUTE)), watermark_delay
        ).filter(is_open(previous_state))
        minutes = previous_state.union(
            on_time_trades.withColumn("trades", lit(1)).select(previous_state.columns)
        )
        aggregations = [
            F.sum("trades").alias("trades"),
            F.sum("volume").alias("volume"),
            F.max("ts").alias("ts"),
        ]
        with cached(
            minutes.groupBy("base", "minute_start").agg(*aggregations)
        ) as minute_totals:
            append_batch(
                minute_totals.filter(~is_open(minute_totals)).drop("ts"),
                storage.table,
                batch_id,
            )
            open_minutes.leave(minute_totals.filter(is_open(minute_totals)), batch_id)

    query = start_in_order(
        _read_trades, source, "written_at", storage.progress, process_batch
    )
    return LiveTable(query, lambda: storage.table.read(CLOSED_MINUTES_SCHEMA))


def _read_trades(spark: SparkSession, source: SourceSettings) -> DataFrame:
    return filter_valid_volume_trades(
        stream_files(spark, source, schemas.TRADES)
    ).select("base", "volume", "ts", "written_at")


def _first_open_minute(
    max_event_time: ColumnOrName, watermark_delay: timedelta
) -> Column:
    return floor_time(as_column(max_event_time) - interval(watermark_delay), MINUTE)


def _drop_late_trades(trades: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Drop trades written after the first trade in ``trades`` that closes their minute."""
    last_closed = (_first_open_minute("ts", watermark_delay) - interval(MINUTE)).alias(
        "minute_start"
    )
    minute_markers = array(
        struct(last_closed, "written_at"),
        struct("minute_start", lit(None).alias("written_at")),
    )
    minutes = (
        trades.select(inline(minute_markers))
        .groupBy("minute_start")
        .agg(F.min("written_at").alias("closed_at"))
    )
    # There is one row per calendar minute, which bounds both the unpartitioned window and the broadcast.
    close_times = minutes.withColumn(
        "closed_at", F.min("closed_at").over(Window.orderBy(desc("minute_start")))
    )
    return trades.join(broadcast(close_times), "minute_start").filter(
        "closed_at IS NULL OR written_at <= closed_at"
    )


def report_late_trades(trades: DataFrame, closed_minutes: DataFrame) -> int:
    """Log and return the number of trades, up to the last closed minute, that were dropped as late."""
    closed_until = closed_minutes.agg(F.max("minute_start") + interval(MINUTE)).scalar()
    expected_trades = (
        filter_valid_volume_trades(trades)
        .filter(col("ts") < closed_until)
        .select(lit(1).alias("trades"))
    )
    dropped_count = (
        expected_trades.union(closed_minutes.select(-col("trades")))
        .agg(F.sum("trades"))
        .first()[0]
        or 0
    )
    log.info("%d trades came too late for their minute.", dropped_count)
    return dropped_count
