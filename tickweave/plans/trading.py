"""Analysis of the trade store."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, try_divide, when

from tickweave.feeds.prices import parse_price_ticks
from tickweave.feeds.trades import SIDES
from tickweave.functions.aggregates import STORE_ORDER, earliest, latest, sum_if
from tickweave.functions.clock import DAY, HOUR, MINUTE, date_of, floor_time, interval
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import positive_or_null, is_positive, percent_change
from tickweave.operators.lookup import join_summary
from tickweave.operators.quantiles import exact_percentiles
from tickweave.operators.sequences import join_as_of
from tickweave.operators.trailing import trailing_sums
from tickweave.plans.records import (
    is_buy,
    is_sell,
    filter_valid_volume_trades,
    valued_trades,
)
from tickweave.schemas import MARKET_KEY

CANDLE_WIDTHS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def trade_candles(trades: DataFrame) -> DataFrame:
    """Build minute, hour and day OHLCV candles per market. Each resolution is rolled up from the next finer one."""
    trade = struct(*STORE_ORDER, "price")
    candles = trades.filter(
        all_not_null(MARKET_KEY) & is_positive("price") & is_positive("volume")
    ).select(
        *MARKET_KEY,
        col("ts").alias("bucket_start"),
        trade.alias("first"),
        trade.alias("last"),
        col("price").alias("high_price"),
        col("price").alias("low_price"),
        lit(1).alias("trades"),
        "volume",
        (col("price") * col("volume")).alias("turnover"),
    )
    rollups = []
    for resolution, width in CANDLE_WIDTHS.items():
        candles = candles.groupBy(
            floor_time("bucket_start", width).alias("bucket_start"), *MARKET_KEY
        ).agg(
            *(F.min(column).alias(column) for column in ("first", "low_price")),
            *(F.max(column).alias(column) for column in ("last", "high_price")),
            *(
                F.sum(column).alias(column)
                for column in ("trades", "volume", "turnover")
            ),
        )
        rollups.append(candles.withColumn("resolution", lit(resolution)))
    return reduce(DataFrame.unionByName, rollups).select(
        *MARKET_KEY,
        "resolution",
        "bucket_start",
        col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        col("last.price").alias("close_price"),
        "trades",
        "volume",
        (col("turnover") / col("volume")).alias("vwap"),
    )


def with_prevailing_tick(
    df: DataFrame, prices: DataFrame, coin_col: str, max_age: timedelta = HOUR
) -> DataFrame:
    """As-of join on ``coin_col`` to add ``tick_price`` and ``tick_ts`` from the latest tick at or before ``ts``.

    Both are null if the tick's age is at least ``max_age``.
    """
    latest_tick = struct("ts", max_by("price", "uuid").alias("price")).alias("tick")
    ticks = (
        parse_price_ticks(prices)
        .groupBy("ts", col("base").alias(coin_col))
        .agg(latest_tick)
    )
    fresh_tick = when(col("ts") < col("tick.ts") + interval(max_age), col("tick"))
    joined = join_as_of(df, ticks, [coin_col], "ts", "tick")
    return joined.withColumns(
        {"tick_price": fresh_tick["price"], "tick_ts": fresh_tick["ts"]}
    ).drop("tick")


def trades_at_prevailing_price(
    trades: DataFrame, prices: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Enrich each trade with its coin's last known feed price and the premium paid over that price."""
    enriched = with_prevailing_tick(
        trades.select("uuid", "base", "ts", "price_usd"), prices, "base", max_age
    )
    return enriched.withColumn(
        "premium_pct", percent_change("tick_price", positive_or_null("price_usd"))
    )


def trailing_hour_vwap(trades: DataFrame) -> DataFrame:
    """For each trade, compute its coin's trade count, volume and USD VWAP over the trailing hour."""
    usd_trades = valued_trades(trades)
    measures = {
        "hour_trades": lit(1),
        "hour_volume": col("volume"),
        "hour_usd": col("usd_value"),
    }
    return usd_trades.join(
        trailing_sums(usd_trades, ["base"], "ts", HOUR, measures), ["base", "ts"]
    ).select(
        *("uuid", "base", "ts", "hour_trades", "hour_volume"),
        (col("hour_usd") / col("hour_volume")).alias("hour_vwap_usd"),
    )


def cumulative_order_flow(trades: DataFrame) -> DataFrame:
    """Compute each coin's buy and sell volume per minute, with running totals that reset at midnight."""
    intraday_window = Window.partitionBy("base", "day").orderBy("minute_start")
    return (
        filter_valid_volume_trades(trades)
        .filter(col("direction").isin(SIDES))
        .groupBy("base", floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            sum_if(is_buy(), "volume").alias("buy_volume"),
            sum_if(is_sell(), "volume").alias("sell_volume"),
        )
        .withColumn("day", date_of("minute_start"))
        .withColumns(
            {
                f"day_{side}_volume": F.sum(f"{side}_volume").over(intraday_window)
                for side in SIDES
            }
        )
        .withColumn(
            "day_buy_share",
            col("day_buy_volume") / (col("day_buy_volume") + col("day_sell_volume")),
        )
        .drop("day")
    )


def large_trades(trades: DataFrame, percentile: int = 99) -> DataFrame:
    """Return trades at or above their coin's exact ``percentile`` of USD value, with their share of its total."""
    usd_trades = valued_trades(trades)
    thresholds = exact_percentiles(
        usd_trades,
        ["base"],
        "usd_value",
        {"threshold_usd": percentile},
        totals={"coin_usd": F.sum("usd_value")},
    )
    return (
        join_summary(usd_trades, thresholds, ["base"])
        .filter(col("usd_value") >= col("threshold_usd"))
        .select(
            *(
                "uuid",
                "base",
                "exchange",
                "direction",
                "ts",
                "usd_value",
                "threshold_usd",
            ),
            try_divide("usd_value", "coin_usd").alias("share_of_coin"),
        )
    )


def cross_exchange_spread(trades: DataFrame) -> DataFrame:
    """Compute the spread of last trade prices across exchanges, per coin and minute with at least two exchanges."""
    return (
        trades.filter(all_not_null(["base", "exchange"]) & is_positive("price_usd"))
        .groupBy(floor_time("ts", MINUTE).alias("minute_start"), "base", "exchange")
        .agg(latest("price_usd").alias("price_usd"))
        .groupBy("base", "minute_start")
        .agg(
            count("*").alias("exchanges"),
            earliest("exchange", ["price_usd", "exchange"]).alias("low_exchange"),
            F.min("price_usd").alias("low_price_usd"),
            earliest("exchange", [-col("price_usd"), "exchange"]).alias(
                "high_exchange"
            ),
            F.max("price_usd").alias("high_price_usd"),
        )
        .filter(col("exchanges") >= 2)
        .withColumn("spread_pct", percent_change("low_price_usd", "high_price_usd"))
    )
