"""Retention jobs for live rows, raw messages and daily files.

These jobs never delete data. Each copies the retained data to a new location and fails if that location is
already in use, so the old data can be removed once the copy has been verified.
"""

import logging
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, octet_length, when

from tickweave.concurrency import run_concurrently
from tickweave.feeds.messages import (
    PRICES_TOPIC,
    TRADES_TOPIC,
    both_topics,
    deduplicate_messages,
    payload_size_bytes,
)
from tickweave.folders import Location
from tickweave.functions.aggregates import sum_if
from tickweave.functions.clock import DAY, HOUR, interval, timestamp_literal
from tickweave.operators.lookup import ROW_COUNT, join_summary
from tickweave.plans.records import get_last_write_time, newest
from tickweave.schemas import MESSAGE_KEY

log = logging.getLogger(__name__)


def expire_live_stores(
    trades: DataFrame,
    prices: DataFrame,
    folder: Location,
    now: datetime | None = None,
    ttl: timedelta = HOUR,
) -> DataFrame:
    """Copy rows written less than ``ttl`` before ``now`` to ``trades`` and ``prices``; return their expiry times.

    The TTL is measured from write time, so late-arriving trades are retained as long as any others. ``now``
    defaults to the last write time.
    """
    cutoff = timestamp_literal(
        now or get_last_write_time(trades, prices).first().now
    ) - interval(ttl)

    def expire_store(store: str, df: DataFrame, write_time_col: str) -> DataFrame:
        retained = (folder / store).save(df.filter(col(write_time_col) > cutoff))
        log.info(
            "Expired %d rows of the %s store.",
            df.filter(col(write_time_col) <= cutoff).count(),
            store,
        )
        expires_at = col(write_time_col) + interval(ttl)
        return retained.select(
            lit(store).alias("store"),
            "uuid",
            "base",
            "ts",
            expires_at.alias("expires_at"),
        )

    expiry_tasks = [
        partial(expire_store, "trades", trades, "written_at"),
        partial(expire_store, "prices", prices, "ts"),
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(trades.sparkSession, expiry_tasks)
    )


def apply_message_retention(
    trade_messages: DataFrame,
    price_messages: DataFrame,
    folder: Location,
    now: datetime | None = None,
    retention: timedelta = DAY,
) -> DataFrame:
    """Copy deduplicated messages within ``retention`` to one folder per topic and return per-partition statistics.

    ``now`` defaults to the latest ``received_at`` across both topics.
    """
    messages = both_topics(trade_messages, price_messages)
    now = now or newest(messages.select("received_at")).first().now
    is_retained = col("received_at") > timestamp_literal(now) - interval(retention)
    messages_by_topic = {TRADES_TOPIC: trade_messages, PRICES_TOPIC: price_messages}
    copy_tasks = [
        partial((folder / topic).save, deduplicate_messages(df.filter(is_retained)))
        for topic, df in messages_by_topic.items()
    ]
    retained = both_topics(*run_concurrently(messages.sparkSession, copy_tasks))
    expired = deduplicate_messages(
        messages.filter(~is_retained).select("topic", *MESSAGE_KEY, "received_at")
    )
    return (
        retained.unionByName(expired, allowMissingColumns=True)
        .groupBy("topic", "partition_no")
        .agg(
            count_if(is_retained).alias("kept"),
            count_if(~is_retained).alias("dropped"),
            sum_if(is_retained, payload_size_bytes()).alias("kept_bytes"),
            F.min(when(is_retained, col("offset_no"))).alias("earliest_offset"),
            F.min(when(is_retained, col("received_at"))).alias("oldest_kept_at"),
        )
    )


def expire_market_files(
    lines: DataFrame, folder: Location, ttl: timedelta, now: datetime | None = None
) -> DataFrame:
    """Copy the lines of files within ``ttl`` to ``lines`` and write a summary of every file to ``files``.

    Each file is retained or expired as a whole, based on its upload time. ``now`` defaults to the latest upload time.
    """
    reference_time = (
        timestamp_literal(now) if now else newest(lines.select("created_at")).scalar()
    )
    files = (folder / "files").save(
        lines.groupBy("file_name")
        .agg(
            F.max("created_at").alias("created_at"),
            count("*").alias("line_count"),
            F.sum(octet_length("line_text") + 1).alias("size_bytes"),
        )
        .withColumn("expires_at", col("created_at") + interval(ttl))
        .withColumn("expired", col("expires_at") <= reference_time)
    )
    retained_files = files.filter(~files.expired).select(
        "file_name", col("line_count").alias(ROW_COUNT)
    )
    (folder / "lines").save(
        join_summary(lines, retained_files, ["file_name"], "line_no").drop(ROW_COUNT)
    )
    return files
