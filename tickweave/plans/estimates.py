"""Single-pass aggregations over the trade store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tickweave.functions.clock import HOUR, floor_time, interval
from tickweave.functions.keys import all_not_null
from tickweave.plans.records import valued_trades
from tickweave.schemas import MARKET_KEY

SIZE_QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# 2^14 buckets give a standard error of 0.8% and use at most 16 KB.
SKETCH_LOG_BUCKETS = 14


def trade_size_quantiles(trades: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate USD trade size quantiles per coin, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = (get("sizes", i).alias(name) for i, name in enumerate(SIZE_QUANTILES))
    return (
        valued_trades(trades)
        .groupBy("base")
        .agg(
            count("*").alias("trades"),
            percentile_approx(
                "usd_value", list(SIZE_QUANTILES.values()), accuracy
            ).alias("sizes"),
            F.max("usd_value").alias("max_usd"),
        )
        .select("base", "trades", *quantiles, "max_usd")
    )


def hourly_market_sketches(trades: DataFrame) -> DataFrame:
    """Build hourly trade counts and a HyperLogLog ``sketch`` of their markets, to retain after the trades expire."""
    sketch = hll_sketch_agg(xxhash64(*MARKET_KEY), SKETCH_LOG_BUCKETS)
    return (
        trades.filter(all_not_null(MARKET_KEY))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("trades"),
            sketch.alias("sketch"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def active_markets(sketches: DataFrame, trailing_hours: int = 24) -> DataFrame:
    """Estimate distinct markets for each hour and the ``trailing_hours`` ending with it, using only sketches."""
    is_current_hour = col("hours_later") == 0
    return (
        sketches.withColumn(
            "hours_later", explode(sequence(lit(0), lit(trailing_hours - 1)))
        )
        .groupBy(
            (col("hour_start") + interval(HOUR) * col("hours_later")).alias(
                "hour_start"
            )
        )
        .agg(
            F.sum(when(is_current_hour, col("trades"))).alias("trades"),
            hll_sketch_estimate(
                hll_union_agg(when(is_current_hour, col("sketch")), True)
            ).alias("markets_1h"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"markets_{trailing_hours}h"
            ),
        )
        .filter(isnotnull("trades"))
    )


def busiest_markets(trades: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the markets that account for at least ``min_share`` of all trades.

    The counts are exact, since map-side aggregation makes counting about as cheap as a sketch.
    """
    counts = (
        trades.filter(all_not_null(MARKET_KEY))
        .groupBy(*MARKET_KEY)
        .agg(count("*").alias("trades_estimate"))
    )
    with_total = counts.withColumn(
        "total_trades", counts.agg(F.sum("trades_estimate")).scalar()
    )
    return with_total.filter(col("trades_estimate") / col("total_trades") >= min_share)
