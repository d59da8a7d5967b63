"""Base views of the trade, price and market stores, shared by most reports.

Names are always compared exactly, and replay duplicates are counted until ``jobs.trade_upkeep`` removes them.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, log, struct, when

from tickweave.feeds.prices import parse_price_ticks
from tickweave.functions.aggregates import latest
from tickweave.functions.clock import HOUR, date_of, floor_time, interval
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import is_positive
from tickweave.operators.slices import TimeSlices
from tickweave.schemas import MARKET_FIELDS, MARKET_KEY


def is_buy() -> Column:
    return col("direction").eqNullSafe("buy")


def is_sell() -> Column:
    return col("direction").eqNullSafe("sell")


def filter_by_coin(df: DataFrame, coin: str | None) -> DataFrame:
    """Return the rows for ``coin``, or all rows if it is ``None``."""
    return df if coin is None else df.filter(col("base") == coin)


def filter_valid_volume_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null coin and a finite, positive volume."""
    return trades.filter(isnotnull("base") & is_positive("volume"))


def valued_trades(trades: DataFrame) -> DataFrame:
    """Apply ``filter_valid_volume_trades``, require a finite, positive USD price and add ``usd_value``."""
    priced_trades = filter_valid_volume_trades(trades).filter(is_positive("price_usd"))
    return priced_trades.withColumn("usd_value", col("volume") * col("price_usd"))


def get_sliced_ticks(prices: DataFrame) -> DataFrame:
    """Return ticks with skewed coins split into time slices. Slices are computed without reading the price column."""
    return TimeSlices.of(prices, ["base"], "ts").assign(
        parse_price_ticks(prices).select("uuid", "base", "ts", "price")
    )


def get_closing_prices(
    prices: DataFrame, width: timedelta, start_col: str
) -> DataFrame:
    """Return each coin's ``close_price`` per non-empty time bucket, with the bucket start in ``start_col``."""
    return (
        parse_price_ticks(prices)
        .groupBy("base", floor_time("ts", width).alias(start_col))
        .agg(latest("price").alias("close_price"))
    )


def compute_hourly_returns(prices: DataFrame) -> DataFrame:
    """Compute each coin's close-to-close ``log_return`` between consecutive hours that both have ticks."""
    coin_window = Window.partitionBy("base").orderBy("hour_start")
    is_consecutive = lag("hour_start").over(coin_window) + interval(HOUR) == col(
        "hour_start"
    )
    log_return = when(
        is_consecutive, log(col("close_price") / lag("close_price").over(coin_window))
    )
    closes = get_closing_prices(prices, HOUR, "hour_start")
    return closes.select("base", "hour_start", log_return.alias("log_return")).filter(
        isnotnull("log_return")
    )


def get_daily_listings(markets: DataFrame, *fields: str) -> DataFrame:
    """Return the most recently loaded ``fields`` per ``snapshot_date`` and market, excluding null key columns."""
    fields = fields or [name for name in MARKET_FIELDS if name not in MARKET_KEY]
    return (
        markets.filter(all_not_null(MARKET_KEY))
        .groupBy("base", "exchange", "quote", date_of("ts").alias("snapshot_date"))
        .agg(latest(struct(*fields)).alias("newest"))
        .select("snapshot_date", *MARKET_KEY, "newest.*")
    )


def get_latest_snapshot(markets: DataFrame) -> DataFrame:
    """Return the rows for the latest snapshot date."""
    latest_day_start = markets.agg(date_of(F.max("ts")).cast("timestamp_ntz")).scalar()
    return markets.filter(col("ts") >= latest_day_start)


def newest(*timestamp_dfs: DataFrame) -> DataFrame:
    """Return one row with the maximum value across the single-column DataFrames, as ``now``.

    Reports derive the current time from the data rather than the wall clock, so that they are reproducible.
    """
    return (
        reduce(DataFrame.union, timestamp_dfs)
        .toDF("time")
        .agg(F.max("time").alias("now"))
    )


def get_last_write_time(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row with the time of the last write to either live store, as ``now``."""
    return newest(trades.select("written_at"), prices.select("ts"))
