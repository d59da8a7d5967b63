"""Maintain the coin board, a summary table with one row per coin, from both raw topics."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct, zeroifnull

from tickweave.caching import cached
from tickweave.feeds.messages import PRICES_TOPIC, TRADES_TOPIC
from tickweave.feeds.prices import ARRIVAL_ORDER, extract_message_ticks
from tickweave.feeds.trades import accepted_trades, typed_fields, with_trade_fields
from tickweave.functions.clock import HOUR, MINUTE, timestamp_literal, period_number
from tickweave.functions.json_values import json_string
from tickweave.sinks.merge_table import MergeTable
from tickweave.sinks.minutes import MinuteSet
from tickweave.streaming.current_prices import coin_bucket
from tickweave.streaming.memory import Clock, start_new_messages
from tickweave.streaming.price_check import PriceCheck
from tickweave.streaming.rollups import ARRIVAL_ORDER_TYPE
from tickweave.streaming.runner import LiveTable, StreamStorage

_COUNT_COLUMNS = [
    "ticks",
    "trades",
    "live_trades",
    "checked_trades",
    "off_market_trades",
]
COIN_BOARD_SCHEMA = f"base string, last_price double, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}"


def start_coin_board(
    messages: DataFrame, storage: StreamStorage, ttl: timedelta = HOUR
) -> LiveTable:
    """Maintain each coin's last price and its counts of ticks, trades, live trades and checked trades.

    ``messages`` is the output of ``both_topics``. A ``PriceCheck`` stores the trades and their check results in
    ``checked``. Each batch adds its own counts, then subtracts superseded check results and live trades that
    have exceeded ``ttl``, so the board is updated incrementally without scanning the history.
    """
    board = MergeTable(
        storage.table,
        f"{COIN_BOARD_SCHEMA}, priced_by {ARRIVAL_ORDER_TYPE}",
        "bucket",
        coin_bucket(),
    )
    receipts = storage.batch_table("base string, received_at timestamp_ntz", "receipts")
    price_check = PriceCheck(storage.part("checked"))
    clock = Clock(storage.progress.folder / "clock")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        trade_messages, price_messages = (
            batch.filter(batch.topic == topic) for topic in (TRADES_TOPIC, PRICES_TOPIC)
        )
        with cached(batch), cached(_parse_trades(trade_messages)) as trades, cached(
            extract_message_ticks(price_messages)
        ) as ticks:
            previous_cutoff, cutoff = (
                now and now - ttl for now in clock.advance(batch, batch_id)
            )
            is_live = col("received_at") > timestamp_literal(cutoff)
            metadata_columns = {
                "minute": period_number("received_at", MINUTE),
                "batch_id": lit(batch_id).cast("long"),
            }
            receipts.add(
                batch_id,
                trades.filter(is_live)
                .select("base", "received_at")
                .withColumns(metadata_columns),
            )
            expired = _filter_received_between(
                receipts, previous_cutoff, cutoff, ttl, storage.partition_width
            )
            deltas = [
                _to_price_updates(ticks),
                trades.select(
                    "base",
                    lit(1).alias("trades"),
                    is_live.cast("int").alias("live_trades"),
                ),
                expired.filter(col("batch_id") < batch_id).select(
                    "base", lit(-1).alias("live_trades")
                ),
            ]

            def merge_deltas(
                superseded_checks: DataFrame, new_checks: DataFrame
            ) -> None:
                # Both topics are already decoded, so unpersist the payloads to free cache for the check results.
                batch.unpersist()
                all_deltas = [
                    *deltas,
                    _to_price_check_deltas(superseded_checks, -1),
                    _to_price_check_deltas(new_checks, 1),
                ]
                board.merge(
                    batch_id,
                    _aggregate_by_coin(
                        reduce(lambda acc, df: acc.unionByName(df, True), all_deltas)
                    ),
                    _aggregate_by_coin,
                )

            price_check.take(
                trades,
                ticks.withColumnRenamed("received_at", "ts"),
                batch_id,
                merge_deltas,
            )

    query = start_new_messages(
        messages, storage.progress, process_batch, ["topic", "partition_no"]
    )
    return LiveTable(query, lambda: storage.table.read(COIN_BOARD_SCHEMA))


def _parse_trades(messages: DataFrame) -> DataFrame:
    parsed = with_trade_fields(messages).withColumns(
        {**typed_fields(), "base": json_string(col("fields.base"))}
    )
    return (
        accepted_trades(parsed)
        .filter(isnotnull("base"))
        .select("uuid", "base", "ts", "price_usd", "received_at")
    )


def _to_price_updates(ticks: DataFrame) -> DataFrame:
    arrival_order = struct(*ARRIVAL_ORDER).alias("priced_by")
    return ticks.select(
        "base", col("price").alias("last_price"), arrival_order, lit(1).alias("ticks")
    )


def _filter_received_between(
    receipts: MergeTable,
    after: datetime | None,
    until: datetime | None,
    ttl: timedelta,
    width: timedelta,
) -> DataFrame:
    """Return rows received in ``(after, until]``. The scan stops at ``after + ttl``, as earlier batches have no later rows."""
    minutes = []
    if after:
        first_minute, last_minute = (
            (bound - datetime.min) // MINUTE
            for bound in (after, min(until, after + ttl))
        )
        minutes = range(first_minute, last_minute + 1)
    rows = MinuteSet(frozenset(minutes), width).read(receipts.location, receipts.schema)
    return rows.filter(
        (col("received_at") > timestamp_literal(after))
        & (col("received_at") <= timestamp_literal(until))
    )


def _to_price_check_deltas(checked_trades: DataFrame, sign: int) -> DataFrame:
    off_market_delta = (sign * col("off_market").cast("int")).alias("off_market_trades")
    return checked_trades.filter(isnotnull("ticks")).select(
        "base", lit(sign).alias("checked_trades"), off_market_delta
    )


def _aggregate_by_coin(rows: DataFrame) -> DataFrame:
    return rows.groupBy("base").agg(
        max_by("last_price", "priced_by").alias("last_price"),
        *(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        F.max("priced_by").alias("priced_by"),
    )
