"""Read-only reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.feeds.messages import both_topics
from tickweave.plans import (
    assets,
    content_audit,
    dashboard,
    delivery_audit,
    estimates,
    markets,
    price_series,
    reconciliation,
    store_audit,
    trading,
)
from tickweave.sources.tables import Tables

DEFAULT_COIN = "aurelith"
DEFAULT_EXCHANGE = "quorvane"


def coin_selector_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each selectable coin with its ticker and the stores that contain it."""
    tables = Tables(spark, data_dir)
    return dashboard.coin_selector_list(
        tables["stored_trades"],
        tables["stored_prices"],
        tables["stored_markets"],
        tables["tracked_coins"],
    )


def traded_volume(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Compute each coin's hourly volume in coin units and USD."""
    return dashboard.traded_volume(Tables(spark, data_dir)["stored_trades"], coin=coin)


def buy_sell_split(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Break down each coin's trade count and volume into buys and sells."""
    return dashboard.buy_sell_split(Tables(spark, data_dir)["stored_trades"], coin=coin)


def recent_buys_and_sells(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Return the ten latest buys and ten latest sells for each coin."""
    return dashboard.recent_buys_and_sells(
        Tables(spark, data_dir)["stored_trades"], coin=coin
    )


def latest_price(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Return each coin's latest valid price and whether it is less than an hour old."""
    return dashboard.latest_price(Tables(spark, data_dir)["stored_prices"], coin=coin)


def price_change(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Compute the price change between consecutive ticks for each coin."""
    return dashboard.price_change(Tables(spark, data_dir)["stored_prices"], coin=coin)


def price_trend(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Compute each coin's hourly OHLC prices and close-to-close change."""
    return dashboard.price_trend(Tables(spark, data_dir)["stored_prices"], coin=coin)


def top_movers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers over the last 24 hours."""
    return dashboard.top_movers(Tables(spark, data_dir)["stored_prices"])


def exchange_price_volume_24h(
    spark: SparkSession, data_dir: str, coin: str | None = None
) -> DataFrame:
    """Compute traded volume and price range per coin and exchange over the last 24 hours."""
    return dashboard.exchange_price_volume(
        Tables(spark, data_dir)["stored_trades"], coin=coin
    )


def selected_coin_markets(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN
) -> DataFrame:
    """Return the selected coin's 20 largest markets in the latest snapshot."""
    return dashboard.selected_coin_markets(
        Tables(spark, data_dir)["stored_markets"], coin
    )


def selected_coin_live_chart(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN
) -> DataFrame:
    """Return the selected coin's per-minute price and volume for the last 60 minutes."""
    tables = Tables(spark, data_dir)
    return dashboard.selected_coin_live_chart(
        tables["stored_trades"], tables["stored_prices"], coin
    )


def price_grid_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each coin's price onto a five-minute grid covering the last day."""
    return price_series.price_grid_filled(Tables(spark, data_dir)["stored_prices"])


def price_chart_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample prices to four ticks per coin and hour for long-range charts."""
    return price_series.price_chart_thinning(Tables(spark, data_dir)["stored_prices"])


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly time-weighted average price (TWAP)."""
    return price_series.time_weighted_price(Tables(spark, data_dir)["stored_prices"])


def price_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 15-minute and 60-minute moving averages of each coin's one-minute closes."""
    return price_series.price_moving_averages(Tables(spark, data_dir)["stored_prices"])


def price_trend_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages of each coin's one-minute closes."""
    return price_series.price_trend_ema(Tables(spark, data_dir)["stored_prices"])


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily realized volatility from five-minute returns."""
    return price_series.realized_volatility(Tables(spark, data_dir)["stored_prices"])


def price_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's maximum drawdown and when the price recovered."""
    return price_series.price_drawdown(Tables(spark, data_dir)["stored_prices"])


def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns between every coin and each tracked coin."""
    tables = Tables(spark, data_dir)
    return price_series.coin_return_correlation(
        tables["stored_prices"], tables["tracked_coins"]
    )


def coin_market_beta(
    spark: SparkSession, data_dir: str, coin: str = DEFAULT_COIN
) -> DataFrame:
    """Compute the beta of each coin's hourly returns against a benchmark coin."""
    return price_series.coin_market_beta(Tables(spark, data_dir)["stored_prices"], coin)


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day candles for each market, with volume and average price."""
    return trading.trade_candles(Tables(spark, data_dir)["stored_trades"])


def trades_at_prevailing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the latest preceding feed price and compute the premium paid."""
    tables = Tables(spark, data_dir)
    return trading.trades_at_prevailing_price(
        tables["stored_trades"], tables["stored_prices"]
    )


def trailing_hour_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade with its coin's volume and USD VWAP over the trailing hour."""
    return trading.trailing_hour_vwap(Tables(spark, data_dir)["stored_trades"])


def cumulative_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's buy and sell volume per minute, with running totals since midnight."""
    return trading.cumulative_order_flow(Tables(spark, data_dir)["stored_trades"])


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of each coin's trades by USD value."""
    return trading.large_trades(Tables(spark, data_dir)["stored_trades"])


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-priced and highest-priced exchange per coin and minute."""
    return trading.cross_exchange_spread(Tables(spark, data_dir)["stored_trades"])


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each coin's trade size in USD."""
    return estimates.trade_size_quantiles(Tables(spark, data_dir)["stored_trades"])


def approx_busiest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the markets that account for at least 0.1% of all trades."""
    return estimates.busiest_markets(Tables(spark, data_dir)["stored_trades"])


def cross_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's hourly rate with the cross rate through a third asset."""
    return assets.cross_rate_check(Tables(spark, data_dir)["stored_trades"])


def implied_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each traded asset's USD price from its shortest conversion path."""
    return assets.implied_usd_prices(Tables(spark, data_dir)["stored_trades"])


def convertible_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's groups of mutually convertible assets (connected components)."""
    return assets.convertible_asset_groups(Tables(spark, data_dir)["stored_markets"])


def composite_coin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily composite USD price across markets, excluding outlier quotes."""
    return markets.composite_coin_price(Tables(spark, data_dir)["stored_markets"])


def exchange_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exchanges by their daily share of reported volume."""
    return markets.exchange_market_share(Tables(spark, data_dir)["stored_markets"])


def market_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the markets added, removed or changed between consecutive snapshots."""
    return markets.market_day_over_day(Tables(spark, data_dir)["stored_markets"])


def market_listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each market was listed."""
    return markets.market_listing_spans(Tables(spark, data_dir)["stored_markets"])


def traded_vs_reported_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trade feed volume with exchange-reported volume."""
    tables = Tables(spark, data_dir)
    return markets.traded_vs_reported_volume(
        tables["stored_trades"], tables["stored_markets"]
    )


def feed_subscription_filter(
    spark: SparkSession, data_dir: str, exchange: str = DEFAULT_EXCHANGE
) -> DataFrame:
    """Filter raw messages to those with trades from the given exchange or prices for tracked coins."""
    tables = Tables(spark, data_dir)
    return content_audit.subscribed_messages(
        tables.spread("trade_messages"),
        tables.spread("price_messages"),
        tables["tracked_coins"],
        exchange,
    )


def trade_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types each exchange sends to detect schema drift."""
    return content_audit.trade_field_drift(Tables(spark, data_dir)["trade_messages"])


def price_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per hour, the records that the price stream drops or stores with invalid values."""
    tables = Tables(spark, data_dir)
    return content_audit.price_message_audit(
        tables["price_messages"], tables["tracked_coins"]
    )


def market_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily market fetch status for each tracked coin."""
    tables = Tables(spark, data_dir)
    return content_audit.market_fetch_report(
        tables["market_replies"], tables["tracked_coins"]
    )


def market_csv_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each landed market file deviates from the expected eight-column schema."""
    return content_audit.market_csv_audit(Tables(spark, data_dir)["market_csv_lines"])


def market_csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each landed market file's column names and inferred types with the declared schema."""
    return content_audit.inferred_column_types(
        Tables(spark, data_dir)["market_csv_lines"]
    )


def topic_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topics with stores, counting received, stored, missing and duplicate rows per store and hour."""
    tables = Tables(spark, data_dir)
    topics = (tables.spread(name) for name in ("trade_messages", "price_messages"))
    return reconciliation.reconcile_stores(
        *topics, tables["stored_trades"], tables["stored_prices"]
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    tables = Tables(spark, data_dir)
    return delivery_audit.topic_offset_gaps(
        both_topics(tables["trade_messages"], tables["price_messages"])
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one minute in each feed, with the other feed's activity during each gap."""
    tables = Tables(spark, data_dir)
    return delivery_audit.feed_outages(
        both_topics(tables["trade_messages"], tables["price_messages"])
    )


def intake_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each stream's backlog under different ingestion rate limits."""
    tables = Tables(spark, data_dir)
    return delivery_audit.intake_backlog(
        both_topics(tables["trade_messages"], tables["price_messages"])
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure exchange-to-store trade latency per exchange and hour."""
    return delivery_audit.ingest_latency(Tables(spark, data_dir)["stored_trades"])


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late trades that each candidate watermark delay would drop."""
    return delivery_audit.late_trade_report(Tables(spark, data_dir)["stored_trades"])


def replay_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when restarts wrote duplicate trades, how many, and how far back each replay went."""
    return store_audit.replay_incidents(Tables(spark, data_dir)["stored_trades"])


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of coin and exchange names to their canonical form."""
    tables = Tables(spark, data_dir)
    return store_audit.name_variants(tables["stored_trades"], tables["stored_prices"])


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated ticks that deviate sharply from both the previous and next tick."""
    return store_audit.price_spikes(Tables(spark, data_dir)["stored_prices"])
