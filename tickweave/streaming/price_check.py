"""Validate streaming trades against the live price feed."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tickweave.caching import cached
from tickweave.feeds.prices import parse_price_ticks
from tickweave.functions.clock import MINUTE, period_number
from tickweave.functions.numbers import is_positive
from tickweave.sinks.merge_table import MergeTable
from tickweave.sinks.minutes import MinuteSet
from tickweave.streaming.runner import LiveTable, StreamStorage

MINUTE_RANGES_SCHEMA = "base string, ticks bigint, low_price double, high_price double"
CHECKED_TRADES_SCHEMA = """
    uuid string, base string, ts timestamp_ntz, price_usd double,
    ticks bigint, low_price double, high_price double, off_market boolean
"""
_TRADE_COLUMNS = ["uuid", "base", "ts", "price_usd"]
_PARTITION_COLUMNS = ["pace", "minute", "batch_id"]


@dataclass(frozen=True)
class PriceCheck:
    """Flags trades priced outside the range of the ``lookback`` window preceding the trade's minute.

    A stream-stream join would pair every trade with every tick and need a watermark to evict state. Instead, each
    batch appends price ranges per coin and minute, plus its trades validated against the ranges available so far.
    Trades with no matching ticks are stored with null results until ticks arrive. Late ticks trigger revalidation
    only of earlier partitions containing trades for the affected coins and minutes, and trades that are ahead of
    their batch's ticks are partitioned separately. Results therefore do not depend on which stream is ahead, and
    each trade is written only once as long as neither stream lags.
    """

    home: StreamStorage
    lookback: timedelta = 5 * MINUTE
    tolerance_pct: float = 1

    def read(self) -> DataFrame:
        return self._checked.read().filter(isnotnull("ticks")).drop(*_PARTITION_COLUMNS)

    def take(
        self,
        trades: DataFrame,
        new_ticks: DataFrame,
        batch_id: int,
        before_write: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Process a micro-batch. ``before_write`` receives the rows about to be replaced and those about to be written."""
        self._checked.recover()
        partition_exprs = {
            "minute": period_number("ts", MINUTE),
            "batch_id": lit(batch_id).cast("long"),
        }
        trades = trades.filter(
            isnotnull("base") & is_positive("price_usd")
        ).withColumns(partition_exprs)
        tick_ranges = new_ticks.withColumns(
            {"ticks": lit(1), "low_price": col("price"), "high_price": col("price")}
        )
        new_ranges = _merge_minute_ranges(
            tick_ranges.withColumns(partition_exprs)
        ).withColumn("batch_id", partition_exprs["batch_id"])
        with cached(new_ranges), ExitStack() as cache_stack:
            self._ranges.add(batch_id, new_ranges)
            tick_minutes = MinuteSet.of(new_ranges, self.home.partition_width)
            affected_partitions = self._affected_partitions(
                new_ranges, tick_minutes.shifted(self._steps), batch_id
            )
            ahead_marker = when(
                col("minute") > max(tick_minutes.numbers, default=0), "ahead"
            )
            new_results = self._compare(
                trades.withColumn("pace", ahead_marker), new_ranges, batch_id
            )
            stale_results = self._checked.read(affected_partitions)
            updated_results = (
                self._compare(stale_results, new_ranges, batch_id)
                if affected_partitions
                else stale_results
            )
            if before_write:
                # Cache the results so they are computed once for both the callback and the write.
                for results in (
                    [updated_results, new_results]
                    if affected_partitions
                    else [new_results]
                ):
                    cache_stack.enter_context(cached(results))
                before_write(stale_results, updated_results.unionByName(new_results))
            if affected_partitions:
                self._checked.replace(
                    f"{batch_id}-revision", updated_results, affected_partitions
                )
            self._checked.add(batch_id, new_results)

    @property
    def _ranges(self) -> MergeTable:
        return self.home.batch_table(MINUTE_RANGES_SCHEMA, "ranges")

    @property
    def _checked(self) -> MergeTable:
        return self.home.batch_table(
            f"{CHECKED_TRADES_SCHEMA}, pace string", "table", "pace"
        )

    @property
    def _steps(self) -> range:
        return range(1, self.lookback // MINUTE + 1)

    def _affected_partitions(
        self, new_ranges: DataFrame, minutes: MinuteSet, batch_id: int
    ) -> set[str]:
        if not self._checked.partitions():
            return set()
        previous_trades = minutes.read(
            self._checked.location, self._checked.schema
        ).filter(col("batch_id") < batch_id)
        return self._checked.partitions_of(
            previous_trades.join(
                self._bearing(new_ranges), ["base", "minute"], "left_semi"
            )
        )

    def _bearing(self, ranges: DataFrame) -> DataFrame:
        """Explode each price range into one row per later minute whose lookback window includes it."""
        return ranges.withColumn(
            "minute",
            explode(array(*(col("minute") + offset for offset in self._steps))),
        )

    def _compare(
        self, trades: DataFrame, new_ranges: DataFrame, batch_id: int
    ) -> DataFrame:
        """Validate ``trades`` against this batch's cached price ranges and those stored by other batches."""
        lookback_minutes = MinuteSet.of(trades, self.home.partition_width).shifted(
            [-offset for offset in self._steps]
        )
        stored_ranges = lookback_minutes.read(
            self._ranges.location, self._ranges.schema
        ).filter(col("batch_id") != batch_id)
        lookback_ranges = _merge_minute_ranges(
            self._bearing(stored_ranges.unionByName(lookback_minutes.pick(new_ranges)))
        )
        lower_bound = col("low_price") * ((100 - self.tolerance_pct) / 100)
        upper_bound = col("high_price") * ((100 + self.tolerance_pct) / 100)
        off_market = (~col("price_usd").between(lower_bound, upper_bound)).alias(
            "off_market"
        )
        # A struct join key forces a separate shuffle, which lets Spark split partitions skewed by high-volume minutes.
        join_key = struct("base", "minute")
        joined = trades.select(
            *_TRADE_COLUMNS, *_PARTITION_COLUMNS, join_key.alias("key")
        ).join(
            lookback_ranges.withColumn("key", join_key).drop("base", "minute"),
            "key",
            "left",
        )
        return joined.select(
            *_TRADE_COLUMNS,
            "ticks",
            "low_price",
            "high_price",
            off_market,
            *_PARTITION_COLUMNS,
        )


def start_price_check(
    trades: DataFrame,
    prices: DataFrame,
    storage: StreamStorage,
    lookback: timedelta = 5 * MINUTE,
    tolerance_pct: float = 1,
) -> LiveTable:
    """Run a ``PriceCheck`` on streams that use the trade and price store schemas."""
    price_check = PriceCheck(storage, lookback, tolerance_pct)
    events = trades.select(*_TRADE_COLUMNS).unionByName(
        parse_price_ticks(prices).select("base", "ts", "price"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            price_check.take(
                batch_df.filter(isnull("price")),
                batch_df.filter(isnotnull("price")),
                batch_id,
            )

    return LiveTable(
        storage.progress.start_batches(events, process_batch), price_check.read
    )


def _merge_minute_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("base", "minute").agg(
        F.sum("ticks").alias("ticks"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    )
