"""Live feed ingestion: relay raw messages to their topics and decode the topics into the live tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    length,
    sha2,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tickweave import schemas
from tickweave.caching import cached
from tickweave.concurrency import run_concurrently
from tickweave.feeds.messages import (
    PRICES_TOPIC,
    TRADES_TOPIC,
    deduplicate_messages,
    rejected_messages,
)
from tickweave.feeds.prices import decode_prices, live_price_rows
from tickweave.feeds.trades import decode_trades, live_trade_rows
from tickweave.folders import Location
from tickweave.functions.clock import HOUR, MINUTE, floor_time, interval
from tickweave.schemas import MESSAGE_KEY
from tickweave.settings import FeedSettings
from tickweave.sinks.batches import (
    append_batch,
    holds_batches,
    publish,
    read_unexpired,
    write_batch,
)
from tickweave.sources.streams import stream_topic
from tickweave.streaming.memory import start_new_messages
from tickweave.streaming.runner import BatchHandler, CheckpointConfig

log = logging.getLogger(__name__)

# The live tables include every column of the stored tables, so all reports can read them directly.
LIVE_TRADES_SCHEMA = (
    f"partition_no int, offset_no bigint, {schemas.TRADES}, expires_at timestamp_ntz"
)
LIVE_PRICES_SCHEMA = """
    partition_no int, offset_no bigint, base string, price string, uuid string,
    ts timestamp_ntz, expires_at timestamp_ntz
"""


@dataclass(frozen=True)
class Decoder:
    """The functions and schema used to decode a topic's messages and convert them to table rows.

    ``row_count`` is a SQL expression for the number of rows that a decoded message produces.
    """

    decode: Callable[[DataFrame], DataFrame]
    rows: Callable[[DataFrame, timedelta], DataFrame]
    row_count: str
    schema: str


DECODERS = {
    TRADES_TOPIC: Decoder(
        decode_trades, live_trade_rows, "INT(ts IS NOT NULL)", LIVE_TRADES_SCHEMA
    ),
    PRICES_TOPIC: Decoder(
        decode_prices, live_price_rows, "array_size(entries)", LIVE_PRICES_SCHEMA
    ),
}


def start_ingest(spark: SparkSession, topic: str, feed: FeedSettings) -> StreamingQuery:
    """Decode ``trades`` or ``prices`` into the feed's sink and quarantine rejected messages."""
    decoder = DECODERS[topic]
    ttl = timedelta(seconds=feed.ttl_seconds)
    partition_width = feed.partition_minutes * MINUTE
    quarantine = Location(spark, feed.quarantine or f"{feed.checkpoint}/quarantine")
    rejected_payload = when(isnotnull("rejection"), col("payload"))

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(
            decoder.decode(messages).withColumn("payload", rejected_payload)
        ) as decoded:
            # A single job materializes the cache for both writes and computes the counts for logging.
            message_count, row_count = decoded.agg(
                count("*"), zeroifnull(F.sum(expr(decoder.row_count)))
            ).first()
            writes = [
                partial(
                    write_batch,
                    decoder.rows(decoded, ttl),
                    feed.sink,
                    batch_id,
                    ttl,
                    partition_width,
                ),
                partial(append_batch, rejected_messages(decoded), quarantine, batch_id),
            ]
            run_concurrently(messages.sparkSession, writes)
        log.info(
            "%s batch %d: read %d messages, wrote %d rows.",
            topic,
            batch_id,
            message_count,
            row_count,
        )

    return _start_feed(spark, feed, process_batch)


def start_relay(spark: SparkSession, topic: str, feed: FeedSettings) -> StreamingQuery:
    """Publish every message to the feed's sink, byte for byte. A failed batch is resent on restart."""

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages):
            message_count = messages.count()
            try:
                publish(messages, feed.sink, batch_id)
            except Exception:
                log.error(
                    "%s batch %d: 0 messages delivered, %d failed.",
                    topic,
                    batch_id,
                    message_count,
                )
                raise
        log.info(
            "%s batch %d: %d messages delivered, 0 failed.",
            topic,
            batch_id,
            message_count,
        )

    return _start_feed(spark, feed, publish_batch)


def _start_feed(
    spark: SparkSession, feed: FeedSettings, batch_handler: BatchHandler
) -> StreamingQuery:
    checkpoint = CheckpointConfig(
        Location(spark, feed.checkpoint), feed.trigger_interval
    )
    if not checkpoint.has_started:
        for folder in filter(
            None, [feed.sink.is_folder and feed.sink.path, feed.quarantine]
        ):
            if holds_batches(Location(spark, folder)):
                raise ValueError(
                    f"{folder} holds batches that a new checkpoint would take for its own."
                )
    messages = stream_topic(spark, feed.source)
    if feed.source.is_broker:
        # A broker delivers each offset once; only file sources need deduplication.
        return checkpoint.start_batches(messages, batch_handler)
    return start_new_messages(messages, checkpoint, batch_handler)


def read_live_table(
    spark: SparkSession, topic: str, feed: FeedSettings, now: datetime | None = None
) -> DataFrame:
    """Read the rows that ``start_ingest`` wrote to a file sink, excluding those expired as of ``now`` if given."""
    return read_unexpired(
        Location(spark, feed.sink.path),
        DECODERS[topic].schema,
        now,
        feed.partition_minutes * MINUTE,
    )


def delivery_report(published: DataFrame) -> DataFrame:
    """Return the payload size and hash of every published message, for reconciliation with the messages sent."""
    return published.select(
        "topic",
        *MESSAGE_KEY,
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_sha256"),
    )


def reconcile_ingest_counts(
    messages: DataFrame, live_table: DataFrame, ttl: timedelta = HOUR
) -> DataFrame:
    """Compare a topic's message counts with its live table's row counts, by partition and hour received."""
    keys = ["partition_no", "hour_start"]
    received_counts = (
        deduplicate_messages(
            messages.select(
                *MESSAGE_KEY, floor_time("received_at", HOUR).alias("hour_start")
            )
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("messages"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
    )
    written_counts = (
        live_table.withColumn(
            "hour_start", floor_time(col("expires_at") - interval(ttl), HOUR)
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("rows_written"),
            count_distinct("offset_no").alias("used_messages"),
        )
    )
    unused_count = (col("messages") - col("used_messages")).alias("unused_messages")
    joined = received_counts.join(written_counts, keys, "left").fillna(0)
    return joined.select(
        *keys, "messages", "rows_written", unused_count, "first_offset", "last_offset"
    )
