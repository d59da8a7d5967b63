"""Streaming sessionization of trades into bursts per market."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from tickweave.functions.clock import SECOND, interval, period_label, period_number
from tickweave.functions.keys import all_not_null
from tickweave.plans.records import is_buy, filter_valid_volume_trades
from tickweave.schemas import MARKET_KEY
from tickweave.sinks.merge_table import MergeTable
from tickweave.streaming.runner import LiveTable, StreamStorage

BURSTS_SCHEMA = """
    exchange string, base string, quote string, started_at timestamp_ntz, ended_at timestamp_ntz,
    trades bigint, buy_trades bigint, volume double
"""
_RANGE_SEPARATOR = "--"


def start_trade_bursts(
    trades: DataFrame, storage: StreamStorage, max_gap: timedelta = 30 * SECOND
) -> LiveTable:
    """Sessionize each market's trades into bursts with gaps of at most ``max_gap``. A late trade may merge two bursts.

    Trades in the same tumbling window of length ``max_gap`` always share a burst, so they are pre-aggregated and
    the window function sees at most one row per market and period. The table is partitioned by burst start and
    end period, so a batch rewrites only the partitions that overlap its trades.
    """
    to_label = partial(period_label, width=storage.partition_width)
    table = MergeTable(
        storage.table,
        BURSTS_SCHEMA,
        "periods",
        concat_ws(_RANGE_SEPARATOR, to_label("started_at"), to_label("ended_at")),
    )
    single_trade_bursts = filter_valid_volume_trades(
        trades.filter(all_not_null(MARKET_KEY))
    ).select(
        *MARKET_KEY,
        col("ts").alias("started_at"),
        col("ts").alias("ended_at"),
        lit(1).alias("trades"),
        is_buy().cast("int").alias("buy_trades"),
        "volume",
    )

    def find_overlapping_partitions(bursts: DataFrame) -> set[str]:
        gap = interval(max_gap)
        period_ranges = (
            bursts.select(
                to_label(bursts.started_at - gap), to_label(bursts.ended_at + gap)
            )
            .distinct()
            .collect()
        )
        return {
            name
            for name in table.partitions()
            if any(_overlaps(name, *bounds) for bounds in period_ranges)
        }

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        partial_bursts = _aggregate_bursts(
            batch.withColumn("burst", period_number("started_at", max_gap))
        )
        table.merge(
            batch_id,
            partial_bursts,
            lambda df: _merge_bursts(df, max_gap),
            find_overlapping_partitions,
        )

    return LiveTable(
        storage.progress.start_batches(single_trade_bursts, merge_batch), table.read
    )


def _overlaps(partition: str, range_start: str, range_end: str) -> bool:
    partition_start, partition_end = partition.split(_RANGE_SEPARATOR)
    return partition_start <= range_end and range_start <= partition_end


def _merge_bursts(partial_bursts: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge partial bursts that overlap or are within ``max_gap`` of each other."""
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        market_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_bursts.withColumn(
        "after_gap", col("started_at") > previous_end + interval(max_gap)
    )
    return _aggregate_bursts(
        flagged.withColumn("burst", count_if("after_gap").over(market_window))
    )


def _aggregate_bursts(partial_bursts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("trades", "buy_trades", "volume"))
    return (
        partial_bursts.groupBy(*MARKET_KEY, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *totals,
        )
        .drop("burst")
    )
