"""Trade store maintenance: deduplication, USD price backfill and republishing."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from tickweave.caching import cached
from tickweave.feeds.trades import encode_trades
from tickweave.folders import Location
from tickweave.functions.clock import HOUR
from tickweave.functions.numbers import positive_or_null, is_positive
from tickweave.plans.assets import USD_ASSET
from tickweave.plans.trading import with_prevailing_tick
from tickweave.schemas import TRADE_COLUMNS, TRADE_DEDUP_KEY
from tickweave.settings import SinkSettings
from tickweave.sinks.batches import complete_batches, publish

REPUBLISHED_SCHEMA = "uuid string, payload string, epoch_ms bigint, field_count int"


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the earliest written row for each trade, adding its number of ``copies`` and its last write time."""
    return (
        trades.groupBy(*TRADE_DEDUP_KEY)
        .agg(
            # Grouping normalizes -0.0 to 0.0, so take the numeric values from the retained row.
            F.min(struct("written_at", "uuid", "price", "volume", "price_usd")).alias(
                "first"
            ),
            count("*").alias("copies"),
            F.max("written_at").alias("last_written_at"),
        )
        .withColumns(
            {
                name: col("first")[name]
                for name in ("written_at", "uuid", "price", "volume", "price_usd")
            }
        )
        .select(*TRADE_COLUMNS, "copies", "last_written_at")
    )


def with_repaired_usd_prices(
    trades: DataFrame, prices: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Backfill missing USD prices and record the method used in ``repair``.

    A valid USD price is left unchanged (``kept``). A price quoted in USD is copied (``direct``). Other prices are
    ``converted`` using the quote asset's latest tick as of the trade, if it is less than ``max_age`` old; otherwise
    the USD price is ``unknown``. Only trades that need a tick lookup are shuffled.
    """
    price = positive_or_null("price")
    repair_method = (
        when(is_positive("price_usd"), "kept")
        .when(price.isNull() | isnull("quote"), "unknown")
        .when(col("quote") == USD_ASSET, "direct")
    )
    unconverted = trades.filter(repair_method.isNotNull()).withColumns(
        {
            "price_usd": coalesce(
                positive_or_null("price_usd"), when(repair_method == "direct", price)
            ),
            "repair": repair_method,
        }
    )
    converted = with_prevailing_tick(
        trades.filter(repair_method.isNull()), prices, "quote", max_age
    ).withColumns(
        {
            "price_usd": price * col("tick_price"),
            "repair": when(isnull("tick_price"), "unknown").otherwise("converted"),
        }
    )
    return unconverted.unionByName(converted.select(unconverted.columns))


def republish(trades: DataFrame, sink: SinkSettings) -> None:
    """Publish trades as feed messages. For a folder sink, only trades with unpublished IDs are appended, as a new batch."""
    folder = Location(trades.sparkSession, sink.path)
    if not (batches := sink.is_folder and complete_batches(folder)):
        publish(encode_trades(trades), sink, batch_id=0)
        return
    with cached(
        trades.join(folder.read("uuid string", batches), "uuid", "left_anti")
    ) as unpublished:
        if not unpublished.isEmpty():
            publish(encode_trades(unpublished), sink, len(batches))
