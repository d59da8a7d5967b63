"""Analysis of the daily market snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    get,
    isnotnull,
    isnull,
    lower,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tickweave.folders import materialize
from tickweave.functions.aggregates import sum_if
from tickweave.functions.clock import date_of
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import (
    finite_or_null,
    positive_or_null,
    is_positive,
    percent_change,
)
from tickweave.operators.lookup import join_summary
from tickweave.operators.quantiles import exact_percentiles
from tickweave.plans.records import get_daily_listings, valued_trades
from tickweave.schemas import MARKET_KEY


def snapshot_calendar(markets: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates with their ``snapshot_no``, ``previous_date`` and ``next_date``.

    The result has at most one row per calendar day, so it is always small enough to broadcast.
    """
    dates = markets.agg(sort_array(collect_set(date_of("ts"))).alias("dates"))
    indexed_dates = dates.select(
        "dates", posexplode("dates").alias("snapshot_no", "snapshot_date")
    )
    index = col("snapshot_no")
    adjacent_dates = {
        "previous_date": get("dates", index - 1),
        "next_date": get("dates", index + 1),
    }
    return broadcast(indexed_dates.withColumns(adjacent_dates).drop("dates"))


def composite_coin_price(markets: DataFrame, outlier_factor: float = 2.0) -> DataFrame:
    """Compute the volume-weighted USD price per coin and day, excluding outliers relative to the median price."""
    keys = ["snapshot_date", "base"]
    quotes = get_daily_listings(markets, "price_usd", "volume_usd_24_hr").select(
        *keys,
        xxhash64("exchange", "quote").alias("market_id"),
        positive_or_null("price_usd").alias("price"),
        positive_or_null("volume_usd_24_hr").alias("volume"),
    )
    quotes = materialize(quotes.dropna(), "quotes")
    medians = exact_percentiles(
        quotes, keys, "price", {"median_price": 50}, row_id="market_id"
    )
    price = col("price")
    median = col("median_price")
    is_outlier = (price > median * outlier_factor) | (price < median / outlier_factor)
    weight = when(~is_outlier, col("volume"))
    return (
        join_summary(quotes, medians, keys, row_id="market_id")
        .groupBy(*keys)
        .agg(
            count("*").alias("markets"),
            count_if(is_outlier).alias("outliers"),
            F.max(median).alias("median_price"),
            (F.sum(price * weight) / F.sum(weight)).alias("composite_price"),
            F.sum(weight).alias("volume_usd"),
            (F.max(weight) / F.sum(weight)).alias("top_market_share"),
        )
    )


def exchange_market_share(markets: DataFrame) -> DataFrame:
    """Rank exchanges by their share of each day's total reported volume."""
    volume = positive_or_null("volume_usd_24_hr")
    day_window = Window.partitionBy("snapshot_date")
    return (
        get_daily_listings(markets, "volume_usd_24_hr")
        .groupBy("snapshot_date", "exchange")
        .agg(
            count("*").alias("markets"),
            count_distinct("base").alias("coins"),
            sum_if(volume.isNotNull(), volume).alias("volume_usd"),
        )
        .withColumn(
            "share_pct",
            try_divide(100 * col("volume_usd"), F.sum("volume_usd").over(day_window)),
        )
        .withColumn(
            "rank_no",
            row_number().over(day_window.orderBy(desc("volume_usd"), "exchange")),
        )
    )


def market_day_over_day(markets: DataFrame) -> DataFrame:
    """Compare consecutive snapshots: each market's status (added, removed or continued), price and volume change."""
    listings = get_daily_listings(markets, "price_usd", "volume_usd_24_hr").select(
        "snapshot_date",
        *MARKET_KEY,
        struct("price_usd", "volume_usd_24_hr").alias("new"),
    )
    date_pairs = (
        snapshot_calendar(markets).select("snapshot_date", "previous_date").dropna()
    )
    new = listings.join(date_pairs, "snapshot_date")
    old = listings.withColumnsRenamed(
        {"snapshot_date": "previous_date", "new": "old"}
    ).join(date_pairs, "previous_date")
    join_keys = ["snapshot_date", *MARKET_KEY, "previous_date"]

    def compute_change_pct(metric: str) -> Column:
        return percent_change(
            positive_or_null(f"old.{metric}"), finite_or_null(f"new.{metric}")
        )

    return new.join(old, join_keys, "full").select(
        *join_keys,
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("continued")
        .alias("status"),
        "new.price_usd",
        "new.volume_usd_24_hr",
        compute_change_pct("price_usd").alias("price_change_pct"),
        compute_change_pct("volume_usd_24_hr").alias("volume_change_pct"),
    )


def market_listing_spans(markets: DataFrame) -> DataFrame:
    """Find the spans of consecutive snapshots that list each market. Days without a snapshot do not end a span."""
    listing_no = row_number().over(
        Window.partitionBy(*MARKET_KEY).orderBy("snapshot_no")
    )
    return (
        markets.filter(all_not_null(MARKET_KEY))
        .select(*MARKET_KEY, date_of("ts").alias("snapshot_date"))
        .distinct()
        .join(snapshot_calendar(markets), "snapshot_date")
        .withColumn("snapshots_missed", col("snapshot_no") - listing_no)
        .groupBy(*MARKET_KEY, "snapshots_missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            count("*").alias("snapshots"),
            bool_or(isnull("next_date")).alias("is_current"),
        )
        .drop("snapshots_missed")
    )


def traded_vs_reported_volume(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare USD volume from the trade feed with the volume the exchange reported in the next day's snapshot.

    Exchange names are lowercased for matching because snapshots capitalize them and trades don't. Only dates
    covered by both sources are compared.
    """
    keys = ["trade_date", "exchange", "base"]
    exchange = lower("exchange").alias("exchange")
    traded = (
        valued_trades(trades)
        .filter(isnotnull("exchange"))
        .select(
            date_of("ts").alias("trade_date"),
            exchange,
            "base",
            col("usd_value").alias("traded_usd"),
        )
    )
    reported = (
        get_daily_listings(markets, "volume_usd_24_hr")
        .filter(is_positive("volume_usd_24_hr"))
        .select(
            date_sub("snapshot_date", 1).alias("trade_date"),
            exchange,
            "base",
            col("volume_usd_24_hr").cast("double").alias("reported_usd"),
        )
    )
    sum_exprs = [
        F.sum(column).alias(column) for column in ("traded_usd", "reported_usd")
    ]
    volumes = (
        traded.unionByName(reported, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    covered_dates = (
        volumes.groupBy("trade_date").agg(*sum_exprs).dropna().select("trade_date")
    )
    status = when(isnull("reported_usd"), "traded_only").when(
        isnull("traded_usd"), "reported_only"
    )
    return volumes.join(broadcast(covered_dates), "trade_date").withColumns(
        {
            "reported_ratio": try_divide("reported_usd", "traded_usd"),
            "status": status.otherwise("both"),
        }
    )
