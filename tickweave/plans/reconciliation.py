"""Reconciliation of topic messages against stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, least, lit

from tickweave.feeds.messages import both_topics, deduplicate_messages
from tickweave.feeds.prices import decode_prices, live_price_rows
from tickweave.feeds.trades import decode_trades
from tickweave.functions.aggregates import sum_if
from tickweave.functions.clock import HOUR, floor_time
from tickweave.schemas import MESSAGE_KEY, TRADE_DEDUP_KEY


def reconcile_stores(
    trade_messages: DataFrame,
    price_messages: DataFrame,
    trades: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Reconcile received and stored row counts per store and hour.

    Stored IDs are random, so rows are matched on natural keys: the deduplication key for trades, coin and second
    for prices. Unmatched received rows are ``unstored``. Unmatched stored rows are ``doubled`` if their key was
    received at least once, and ``unsourced`` otherwise.
    """
    return both_topics(
        _reconcile(
            decode_trades(trade_messages).filter(isnotnull("ts")),
            trades,
            TRADE_DEDUP_KEY,
        ),
        _reconcile(
            live_price_rows(decode_prices(price_messages)), prices, ["ts", "base"]
        ),
    ).withColumnRenamed("topic", "store")


def _reconcile(decoded: DataFrame, store: DataFrame, keys: list[str]) -> DataFrame:
    """Reconcile one store, counting both sides in a single aggregation to avoid join skew on heavily repeated keys."""
    messages = deduplicate_messages(decoded.select(*keys, *MESSAGE_KEY)).select(
        *keys, lit(True).alias("sent")
    )
    received = col("received")
    stored = col("stored")
    matched = least(received, stored)
    return (
        messages.union(store.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(count_if("sent").alias("received"), count_if(~col("sent")).alias("stored"))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            F.sum(received).alias("received"),
            F.sum(stored).alias("stored"),
            F.sum(matched).alias("matched"),
            F.sum(received - matched).alias("unstored"),
            sum_if(received > 0, stored - matched).alias("doubled"),
            sum_if(received == 0, stored).alias("unsourced"),
        )
    )
