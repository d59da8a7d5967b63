"""Audits of stored data for quality issues that distort the dashboard: replays, name variants and price spikes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    lower,
    row_number,
    trim,
)

from tickweave.functions.aggregates import STORE_ORDER
from tickweave.functions.clock import MINUTE, date_of, period_number, period_start
from tickweave.functions.numbers import percent_change
from tickweave.operators.sequences import with_neighbours
from tickweave.plans.records import get_sliced_ticks
from tickweave.schemas import TRADE_DEDUP_KEY


def replay_incidents(trades: DataFrame) -> DataFrame:
    """Find runs of consecutive minutes within a day that have duplicate trade writes, as caused by a restart.

    ``copies`` counts the duplicate rows. ``replayed_from`` and ``replayed_until`` are their earliest and latest
    original write times, which show how far back the restarted consumer rewound.
    """
    original_at = col("original_at")
    duplicates_per_minute = (
        trades.groupBy(
            *TRADE_DEDUP_KEY, period_number("written_at", MINUTE).alias("minute")
        )
        .agg(count("*").alias("writes"), F.min("written_at").alias("first_at"))
        .withColumn(
            "original_at", F.min("first_at").over(Window.partitionBy(*TRADE_DEDUP_KEY))
        )
        .withColumn(
            "copies", col("writes") - (col("first_at") == original_at).cast("int")
        )
        .filter(col("copies") > 0)
        .groupBy("minute")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(original_at).alias("from"),
            F.max(original_at).alias("until"),
        )
        .withColumn("day", date_of(period_start("minute", MINUTE)))
    )
    run_id = col("minute") - row_number().over(
        Window.partitionBy("day").orderBy("minute")
    )
    return (
        duplicates_per_minute.withColumn("run", run_id)
        .groupBy("day", "run")
        .agg(
            period_start(F.min("minute"), MINUTE).alias("first_minute"),
            period_start(F.max("minute"), MINUTE).alias("last_minute"),
            F.sum("copies").alias("copies"),
            F.min("from").alias("replayed_from"),
            F.max("until").alias("replayed_until"),
        )
        .drop("day", "run")
    )


def name_variants(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Find coin and exchange names that differ from the most frequent spelling only by case or padding.

    Reports compare names exactly, so each variant appears as a separate coin or exchange. Use the result as a
    lookup table to normalize them.
    """
    trade_names = trades.select(col("base").alias("coin"), "exchange").unpivot(
        [], None, "kind", "spelling"
    )
    names = trade_names.union(prices.select(lit("coin"), "base")).filter(
        trim("spelling") != ""
    )
    frequency_window = Window.partitionBy("kind", lower(trim("spelling"))).orderBy(
        desc("uses"), "spelling"
    )
    return (
        names.groupBy("kind", "spelling")
        .agg(count("*").alias("uses"))
        .withColumns(
            {
                f"usual_{name}": first(name).over(frequency_window)
                for name in ("spelling", "uses")
            }
        )
        .filter(col("spelling") != col("usual_spelling"))
    )


def price_spikes(prices: DataFrame, min_pct: float = 3) -> DataFrame:
    """Find ticks priced more than ``min_pct`` percent above both adjacent ticks, or that far below both.

    Real price moves persist, so these are likely bad ticks. They still affect highs, lows and alerts.
    ``spike_pct`` is measured against the closer of the two adjacent prices.
    """

    def get_adjacent_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_price": lag("price").over(window),
            "next_price": lead("price").over(window),
        }

    low = least("previous_price", "next_price")
    high = greatest("previous_price", "next_price")
    clamped_price = least(greatest("price", low), high)
    return (
        with_neighbours(
            get_sliced_ticks(prices), ["base"], STORE_ORDER, get_adjacent_prices
        )
        .dropna()
        .withColumn("spike_pct", percent_change(clamped_price, "price"))
        .filter(F.abs("spike_pct") > min_pct)
    )
