"""Streaming rollup tables that count each message exactly once, regardless of how late it arrives.

Each micro-batch is reduced to deltas that match the table schema and merged into the affected time partitions.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from tickweave.feeds.messages import payload_size_bytes
from tickweave.feeds.prices import ARRIVAL_ORDER, extract_message_ticks
from tickweave.feeds.trades import trade_time, with_trade_fields
from tickweave.functions.aggregates import sum_if
from tickweave.functions.clock import MINUTE, floor_time, interval
from tickweave.functions.json_values import json_number, json_string
from tickweave.plans.records import is_buy, filter_valid_volume_trades
from tickweave.schemas import MESSAGE_KEY
from tickweave.sinks.merge_table import CombineFn, MergeTable
from tickweave.streaming.memory import start_new_messages
from tickweave.streaming.runner import LiveTable, StreamStorage

MESSAGE_COUNTS_SCHEMA = (
    "topic string, minute_start timestamp_ntz, messages bigint, payload_bytes bigint"
)
SLIDING_VOLUME_SCHEMA = "base string, window_start timestamp_ntz, trades bigint, volume double, buy_volume double"

# Candles store the arrival order of their opening and closing messages so late data can update the open and close prices.
ARRIVAL_ORDER_TYPE = (
    "struct<received_at: timestamp_ntz, partition_no: int, offset_no: bigint>"
)
PRICE_CANDLES_SCHEMA = f"""
    base string, minute_start timestamp_ntz, open_price double, high_price double, low_price double,
    close_price double, ticks bigint, opened_by {ARRIVAL_ORDER_TYPE}, closed_by {ARRIVAL_ORDER_TYPE}
"""


def start_message_counts(messages: DataFrame, storage: StreamStorage) -> LiveTable:
    """Maintain the message count and total payload size per ``topic`` and minute received."""
    table = storage.timed_table(MESSAGE_COUNTS_SCHEMA, "minute_start")
    message_sizes = messages.select(
        "topic",
        *MESSAGE_KEY,
        "received_at",
        payload_size_bytes().alias("payload_bytes"),
    )
    sum_metrics = _make_sum_aggregator(
        ["topic", "minute_start"], ["messages", "payload_bytes"]
    )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return sum_metrics(
            batch_df.withColumns(
                {"minute_start": floor_time("received_at", MINUTE), "messages": lit(1)}
            )
        )

    return _start_rollup(
        message_sizes,
        storage,
        table,
        compute_deltas,
        sum_metrics,
        sources=["topic", "partition_no"],
    )


def start_price_candles(messages: DataFrame, storage: StreamStorage) -> LiveTable:
    """Maintain one-minute OHLC candles per coin from the raw price topic."""
    table = storage.timed_table(PRICE_CANDLES_SCHEMA, "minute_start")

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return extract_message_ticks(batch_df).select(
            "base",
            floor_time("received_at", MINUTE).alias("minute_start"),
            *(
                col("price").alias(f"{prefix}_price")
                for prefix in ("open", "high", "low", "close")
            ),
            lit(1).alias("ticks"),
            *(
                struct(*ARRIVAL_ORDER).alias(name)
                for name in ("opened_by", "closed_by")
            ),
        )

    def merge_candles(candles: DataFrame) -> DataFrame:
        return candles.groupBy("base", "minute_start").agg(
            min_by("open_price", "opened_by").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "closed_by").alias("close_price"),
            F.sum("ticks").alias("ticks"),
            F.min("opened_by").alias("opened_by"),
            F.max("closed_by").alias("closed_by"),
        )

    return _start_rollup(messages, storage, table, compute_deltas, merge_candles)


def start_sliding_volume(
    messages: DataFrame, storage: StreamStorage, window_duration: timedelta = 5 * MINUTE
) -> LiveTable:
    """Maintain volume per coin from the raw trade topic, in windows of ``window_duration`` that slide by one minute."""
    table = storage.timed_table(SLIDING_VOLUME_SCHEMA, "window_start")
    sum_metrics = _make_sum_aggregator(
        ["base", "window_start"], ["trades", "volume", "buy_volume"]
    )

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        trades = with_trade_fields(
            batch_df, ["base", "direction", "volume", "timestamp"]
        ).select(
            json_string(col("fields.base")).alias("base"),
            json_string(col("fields.direction")).alias("direction"),
            json_number(col("fields.volume")).alias("volume"),
            trade_time().alias("ts"),
        )
        window_starts = [
            col("minute_start") - interval(offset * MINUTE)
            for offset in range(window_duration // MINUTE)
        ]
        return (
            filter_valid_volume_trades(trades.filter(isnotnull("ts")))
            .groupBy("base", floor_time("ts", MINUTE).alias("minute_start"))
            .agg(
                count("*").alias("trades"),
                F.sum("volume").alias("volume"),
                sum_if(is_buy(), "volume").alias("buy_volume"),
            )
            .withColumn("window_start", explode(array(*window_starts)))
        )

    return _start_rollup(messages, storage, table, compute_deltas, sum_metrics)


def _make_sum_aggregator(
    group_cols: Sequence[str], sum_cols: Sequence[str]
) -> CombineFn:
    return lambda df: df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _start_rollup(
    messages: DataFrame,
    storage: StreamStorage,
    table: MergeTable,
    compute_deltas: Callable[[DataFrame], DataFrame],
    combine: CombineFn,
    sources: Sequence[str] = ("partition_no",),
) -> LiveTable:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, compute_deltas(batch_df), combine)

    return LiveTable(
        start_new_messages(messages, storage.progress, merge_batch, sources), table.read
    )
