"""Queries for the coin dashboard panels. Passing ``coin`` restricts a panel's input and output to that coin."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from tickweave.feeds.prices import parse_price_ticks
from tickweave.feeds.trades import SIDES
from tickweave.functions.aggregates import STORE_ORDER, earliest, latest, sum_if
from tickweave.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    interval,
    seconds_between,
)
from tickweave.functions.numbers import finite_or_null, positive_or_null, percent_change
from tickweave.operators.sequences import with_neighbours
from tickweave.plans.records import (
    get_daily_listings,
    is_buy,
    is_sell,
    get_last_write_time,
    get_latest_snapshot,
    newest,
    filter_by_coin,
    filter_valid_volume_trades,
    get_sliced_ticks,
)
from tickweave.schemas import MARKET_NUMERIC_FIELDS


def coin_selector_list(
    trades: DataFrame, prices: DataFrame, markets: DataFrame, tracked_coins: DataFrame
) -> DataFrame:
    """List every stored or tracked coin with its latest symbol and the number of other coins sharing it."""
    symbol_order = when(isnotnull("base_symbol"), struct(*STORE_ORDER))
    listed_coins = markets.groupBy("base").agg(
        count("*").alias("market_rows"),
        max_by("base_symbol", symbol_order).alias("symbol"),
    )
    has_base = col("base") != ""
    symbol_collisions = (
        listed_coins.filter(has_base)
        .groupBy("symbol")
        .agg((count("*") - 1).alias("symbol_sharers"))
    )
    return (
        listed_coins.join(symbol_collisions, "symbol", "left")
        .join(
            trades.groupBy("base").agg(count("*").alias("trade_rows")), "base", "full"
        )
        .join(
            prices.groupBy("base").agg(count("*").alias("price_rows")), "base", "full"
        )
        .join(
            tracked_coins.select(col("coin").alias("base"), lit(True).alias("tracked")),
            "base",
            "full",
        )
        .filter(has_base)
        .select(
            "base",
            "symbol",
            "symbol_sharers",
            "tracked",
            "trade_rows",
            "price_rows",
            "market_rows",
        )
        .fillna(0)
        .fillna(False)
    )


def coin_overview(
    trades: DataFrame, prices: DataFrame, markets: DataFrame, live_for: timedelta = HOUR
) -> DataFrame:
    """Return one row per coin with its live price, recent trading activity and latest snapshot metrics."""
    cutoff = (
        get_last_write_time(trades, prices)
        .select(col("now") - interval(live_for))
        .scalar()
    )
    price_stats = (
        parse_price_ticks(prices.filter(col("ts") > cutoff))
        .groupBy("base")
        .agg(
            latest("price").alias("last_price"),
            percent_change(earliest("price"), latest("price")).alias("change_pct"),
        )
    )
    trade_stats = (
        filter_valid_volume_trades(trades.filter(col("written_at") > cutoff))
        .groupBy("base")
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            sum_if(is_buy(), "volume").alias("buy_volume"),
            sum_if(is_sell(), "volume").alias("sell_volume"),
        )
    )
    listing_stats = (
        get_daily_listings(get_latest_snapshot(markets), "volume_usd_24_hr")
        .groupBy("base")
        .agg(
            count_distinct("exchange").alias("exchanges"),
            F.sum(finite_or_null("volume_usd_24_hr")).alias("volume_usd_24h"),
        )
    )
    metric_cols = [*trade_stats.columns[1:], *listing_stats.columns[1:]]
    return (
        price_stats.join(trade_stats, "base", "full")
        .join(listing_stats, "base", "full")
        .fillna(0, metric_cols)
    )


def traded_volume(trades: DataFrame, coin: str | None = None) -> DataFrame:
    """Aggregate hourly trade count and volume per coin. USD volume only includes trades with a USD price."""
    price_usd = positive_or_null("price_usd")
    return (
        filter_valid_volume_trades(filter_by_coin(trades, coin))
        .groupBy("base", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            count(price_usd).alias("priced_trades"),
            F.sum(col("volume") * price_usd).alias("usd_volume"),
        )
    )


def buy_sell_split(trades: DataFrame, coin: str | None = None) -> DataFrame:
    """Break down each coin's trade count and volume by side: buy, sell or other (no valid direction)."""
    side_conditions = {
        "buy": is_buy(),
        "sell": is_sell(),
        "other": ~is_buy() & ~is_sell(),
    }
    return (
        filter_valid_volume_trades(filter_by_coin(trades, coin))
        .groupBy("base")
        .agg(
            *(
                count_if(condition).alias(f"{side}_trades")
                for side, condition in side_conditions.items()
            ),
            *(
                sum_if(condition, "volume").alias(f"{side}_volume")
                for side, condition in side_conditions.items()
            ),
        )
        .withColumn(
            "buy_share",
            try_divide("buy_volume", col("buy_volume") + col("sell_volume")),
        )
    )


def recent_buys_and_sells(
    trades: DataFrame, per_side: int = 10, coin: str | None = None
) -> DataFrame:
    """Return each coin's latest buys and sells. Each task applies the top-N limit before the shuffle."""
    recency_window = Window.partitionBy("base", "direction").orderBy(
        *map(desc, STORE_ORDER)
    )
    return (
        filter_by_coin(trades, coin)
        .filter(isnotnull("base") & col("direction").isin(SIDES))
        .withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= per_side)
        .select(
            "base",
            "direction",
            "recency",
            "uuid",
            "exchange",
            "quote",
            "price",
            "volume",
            "price_usd",
            "ts",
        )
    )


def latest_price(
    prices: DataFrame, live_for: timedelta = HOUR, coin: str | None = None
) -> DataFrame:
    """Return each coin's latest valid price, its age relative to the latest stored row, and whether it is live."""
    now = newest(prices.select("ts")).scalar()
    return (
        parse_price_ticks(filter_by_coin(prices, coin))
        .groupBy("base")
        .agg(F.max(struct(*STORE_ORDER, "price")).alias("last"))
        .select("base", "last.uuid", "last.ts", "last.price")
        .withColumn("age_seconds", seconds_between("ts", now).cast("long"))
        .withColumn("live", col("age_seconds") < live_for.total_seconds())
    )


def price_change(prices: DataFrame, coin: str | None = None) -> DataFrame:
    """Compute each tick's price change from the coin's previous tick, in USD and percent."""
    ticks = get_sliced_ticks(filter_by_coin(prices, coin))
    lagged = with_neighbours(
        ticks,
        ["base"],
        STORE_ORDER,
        lambda window: {"previous_price": lag("price").over(window)},
    )
    return lagged.withColumns(
        {
            "change_usd": col("price") - col("previous_price"),
            "change_pct": percent_change("previous_price", "price"),
        }
    )


def price_trend(prices: DataFrame, coin: str | None = None) -> DataFrame:
    """Compute hourly OHLC prices per coin, with the change from the previous available close."""
    close = col("close_price")
    prev_close = col("previous_close")
    trend = (
        when(close > prev_close, "up")
        .when(close < prev_close, "down")
        .when(close == prev_close, "flat")
    )
    return (
        parse_price_ticks(filter_by_coin(prices, coin))
        .groupBy("base", floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            earliest("price").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            latest("price").alias("close_price"),
            count("*").alias("ticks"),
        )
        .withColumn(
            "previous_close",
            lag(close).over(Window.partitionBy("base").orderBy("hour_start")),
        )
        .withColumns({"change_pct": percent_change(prev_close, close), "trend": trend})
    )


def top_movers(
    prices: DataFrame, span: timedelta = DAY, per_side: int = 10
) -> DataFrame:
    """Rank the top gainers and losers, comparing each coin's last price before ``span`` with its last within it."""
    cutoff = newest(prices.select("ts")).select(col("now") - interval(span)).scalar()
    is_recent = col("is_recent")
    sort_key = struct(*STORE_ORDER)
    change = col("change_pct")
    return (
        parse_price_ticks(prices)
        .withColumn("is_recent", col("ts") > cutoff)
        .groupBy("base")
        .agg(
            max_by("price", when(~is_recent, sort_key)).alias("old_price"),
            max_by("price", when(is_recent, sort_key)).alias("new_price"),
        )
        .withColumn("change_pct", percent_change("old_price", "new_price"))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn(
            "rank_no",
            row_number().over(
                Window.partitionBy("side").orderBy(F.abs(change).desc(), "base")
            ),
        )
        .filter(col("rank_no") <= per_side)
        .select("side", "rank_no", "base", "old_price", "new_price", "change_pct")
    )


def exchange_price_volume(
    trades: DataFrame, span: timedelta = DAY, coin: str | None = None
) -> DataFrame:
    """Aggregate volume and USD price range per coin and exchange over the ``span`` ending at the last write."""
    last_write = newest(trades.select("written_at"))
    start = last_write.select(col("now") - interval(span)).scalar()
    price_usd = positive_or_null("price_usd")
    return (
        filter_valid_volume_trades(filter_by_coin(trades, coin))
        .filter(
            isnotnull("exchange")
            & (col("ts") > start)
            & (col("ts") <= last_write.scalar())
        )
        .groupBy("base", "exchange")
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            F.sum(col("volume") * price_usd).alias("usd_volume"),
            F.min(price_usd).alias("low_price_usd"),
            F.max(price_usd).alias("high_price_usd"),
            max_by(price_usd, when(price_usd.isNotNull(), struct(*STORE_ORDER))).alias(
                "last_price_usd"
            ),
        )
    )


def selected_coin_markets(markets: DataFrame, coin: str, top_n: int = 20) -> DataFrame:
    """Return a coin's top markets by reported volume in the latest snapshot. Invalid volumes sort last."""
    sort_cols = [
        finite_or_null("volume_usd_24_hr").desc_nulls_last(),
        "exchange",
        "quote",
    ]
    listings = get_daily_listings(
        get_latest_snapshot(markets).filter(col("base") == coin),
        "quote_symbol",
        *MARKET_NUMERIC_FIELDS,
    )
    return (
        listings.orderBy(*sort_cols)
        .limit(top_n)
        .select(
            row_number()
            .over(Window.partitionBy("snapshot_date").orderBy(*sort_cols))
            .alias("rank_no"),
            *("snapshot_date", "exchange", "quote", "quote_symbol"),
            *("price_usd", "volume_usd_24_hr", "volume_percent"),
        )
    )


def selected_coin_live_chart(
    trades: DataFrame, prices: DataFrame, coin: str, minutes: int = 60
) -> DataFrame:
    """Return a coin's per-minute volume and price for the last ``minutes``, forward-filling missing prices."""
    last_minute = floor_time("now", MINUTE)
    first_minute = last_minute - interval((minutes - 1) * MINUTE)
    last_write = get_last_write_time(trades, prices)
    time_spine = last_write.select(
        "now", explode(sequence(lit(0), lit(minutes - 1))).alias("step")
    ).select(
        "now", (first_minute + interval(MINUTE) * col("step")).alias("minute_start")
    )
    in_scope = (col("base") == coin) & (
        col("ts") >= last_write.select(first_minute).scalar()
    )
    minute = floor_time("ts", MINUTE).alias("minute_start")
    coin_trades = filter_valid_volume_trades(trades.filter(in_scope))
    coin_ticks = parse_price_ticks(prices.filter(in_scope))
    trade_stats = coin_trades.groupBy(minute).agg(
        count("*").alias("trades"), F.sum("volume").alias("volume")
    )
    price_stats = coin_ticks.groupBy(minute).agg(
        count("*").alias("ticks"), latest("price").alias("price")
    )
    chart_window = Window.partitionBy("now").orderBy("minute_start")
    return (
        time_spine.filter(isnotnull("now"))
        .join(trade_stats, "minute_start", "left")
        .join(price_stats, "minute_start", "left")
        .fillna(0, ["trades", "volume", "ticks"])
        .withColumn("price", last("price", ignorenulls=True).over(chart_window))
        .withColumn(
            "change_pct", percent_change(lag("price").over(chart_window), "price")
        )
        .drop("now")
    )
