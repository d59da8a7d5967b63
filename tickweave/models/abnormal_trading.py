"""Anomaly scores for each market's hourly trading activity.

Baselines for a market's trade rate, trade size, price movement and premium over the price feed are medians and
IQR-based spreads of its own hours, which are robust to outliers. Three patterns are scored, each by the weakest
of its required signals, measured as robust z-scores:

* ``wash_trading``: more or larger trades than usual, unusually uniform in size, with buys and sells in balance;
  or many buys that a sell matches exactly in price and volume.
* ``pump``: much higher turnover than usual, and a price that rises on net buying or exceeds the price feed.
* ``faulty_feed``: USD prices that deviate from the price feed without buying to explain it, a price that is stuck
  across trades of all sizes, or many trades with an invalid price or volume.

Replayed duplicates can resemble wash trading, so scores are most reliable on trades cleaned by ``jobs.trade_upkeep``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    struct,
    tanh,
    try_divide,
    when,
)

from tickweave.folders import Location, materialize
from tickweave.functions.aggregates import sum_if
from tickweave.functions.clock import HOUR, floor_time, seconds_between
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import positive_or_null, is_positive
from tickweave.plans.records import is_buy, is_sell
from tickweave.plans.trading import with_prevailing_tick
from tickweave.schemas import MARKET_KEY

# Lower bound on each feature's spread, so that noise in a very stable market does not trigger alerts.
MIN_SPREADS = {
    "pace": 0.4,
    "size": 0.4,
    "turnover": 0.6,
    "size_variety": 0.15,
    "price_drift": 0.01,
    "premium": 0.02,
    "unusable_share": 0.08,
    "mirrored_share": 0.05,
    "stuck_share": 0.08,
}

# Buying rarely triples a price within an hour. A larger premium is treated as a unit error.
_MAX_PUMP = math.log(3)

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The sample size (trades per hour, or hours per market) at which the confidence weight is 0.5.
_HALF_EVIDENCE = 3

# Scores saturate at this value, so that a single trade, however extreme, stays below the default alert threshold.
_MAX_SCORE = 12


def score_trading_hours(
    trades: DataFrame,
    prices: DataFrame,
    output_dir: Location,
    alert_threshold: float = 3.0,
) -> DataFrame:
    """Compute per-market baselines, save them as ``baselines``, and score every market hour against them."""
    hourly_features = materialize(
        compute_hourly_market_features(trades, prices), "market-hours"
    )
    return score(
        hourly_features,
        (output_dir / "baselines").save(compute_baselines(hourly_features)),
        alert_threshold,
    )


def compute_hourly_market_features(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute trading features per market and hour. A feature is null if there are too few trades to compute it."""
    price = positive_or_null("price")
    volume = positive_or_null("volume")
    buy_volume = sum_if(is_buy(), volume)
    sell_volume = sum_if(is_sell(), volume)
    in_first_half = seconds_between("hour_start", "ts") < HOUR.total_seconds() / 2

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5, 100)

    keyed_trades = trades.filter(all_not_null(MARKET_KEY))
    return (
        with_prevailing_tick(keyed_trades, prices, "base")
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy(*MARKET_KEY, "hour_start")
        .agg(
            count("*").alias("trades"),
            F.sum(volume * positive_or_null("price_usd")).alias("usd_volume"),
            try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
                "buy_lead"
            ),
            log(count("*")).alias("pace"),
            avg(log(volume)).alias("size"),
            log(F.sum(volume * price)).alias("turnover"),
            when(count(volume) >= _HALF_EVIDENCE, stddev_pop(log(volume))).alias(
                "size_variety"
            ),
            log(
                approx_median(when(~in_first_half, price))
                / approx_median(when(in_first_half, price))
            ).alias("price_drift"),
            approx_median(log(positive_or_null("price_usd") / col("tick_price"))).alias(
                "premium"
            ),
            avg((price * volume).isNull().cast("int")).alias("unusable_share"),
        )
        .join(
            _compute_repetition_features(keyed_trades),
            [*MARKET_KEY, "hour_start"],
            "left",
        )
    )


def _compute_repetition_features(trades: DataFrame) -> DataFrame:
    """Compute, per market and hour, the share of matched buys and sells and the top share of sizes at one price."""
    group_keys = [*MARKET_KEY, "hour_start"]
    return (
        trades.filter(is_positive("price") & is_positive("volume"))
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy(*group_keys, "price", "volume")
        .agg(
            count("*").alias("trades"),
            least(count_if(is_buy()), count_if(is_sell())).alias("pairs"),
        )
        .groupBy(*group_keys, "price")
        .agg(
            F.sum("trades").alias("trades"),
            F.sum("pairs").alias("pairs"),
            count("*").alias("sizes"),
        )
        .groupBy(*group_keys)
        .agg(
            (2 * F.sum("pairs") / F.sum("trades")).alias("mirrored_share"),
            ((F.max("sizes") - 1) / F.sum("sizes")).alias("stuck_share"),
        )
    )


def compute_baselines(hourly_features: DataFrame) -> DataFrame:
    """Compute each market's ``hours_seen`` and the ``median`` and ``spread`` of each feature."""

    def feature_baseline(feature: str) -> Column:
        quartiles = percentile_approx(feature, [0.25, 0.5, 0.75], 1000)
        spread = greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(MIN_SPREADS[feature])
        )
        return struct(quartiles[1].alias("median"), spread.alias("spread")).alias(
            f"usual_{feature}"
        )

    return hourly_features.groupBy(*MARKET_KEY).agg(
        count("*").alias("hours_seen"), *map(feature_baseline, MIN_SPREADS)
    )


def score(
    hourly_features: DataFrame, baselines: DataFrame, alert_threshold: float
) -> DataFrame:
    """Score each hour against ``baselines``. ``suspicion`` names the top pattern if it reaches ``alert_threshold``.

    The ``*_excess`` columns hold the robust z-scores of the hour's premium, trade size and trade rate.
    """

    def z_score(feature: str) -> Column:
        baseline = col(f"usual_{feature}")
        return coalesce(
            (col(feature) - baseline["median"]) / baseline["spread"], lit(0.0)
        )

    def confidence(count_col: str) -> Column:
        return col(count_col) / (col(count_col) + _HALF_EVIDENCE)

    def weighted_score(signal: Column) -> Column:
        capped = _MAX_SCORE * tanh(greatest(signal, lit(0.0)) / _MAX_SCORE)
        return capped * confidence("trades") * confidence("hours_seen")

    buy_imbalance = coalesce("buy_lead", lit(0.0))
    buying_pressure = least(greatest(buy_imbalance * 2, lit(0.0)), lit(1.0))
    activity = greatest(z_score("pace"), z_score("size"))
    uniformity = least(activity, -z_score("size_variety") * 2) * (
        1 - F.abs(buy_imbalance)
    )
    is_bid_up = (z_score("turnover") > 1) & (
        col("premium") - col("usual_premium.median")
    ).between(0, _MAX_PUMP)
    bid_up = when(is_bid_up, z_score("premium")).otherwise(0.0)
    patterns = {
        "wash_trading": greatest(uniformity, z_score("mirrored_share")),
        "pump": least(
            z_score("turnover") * 2,
            greatest(z_score("price_drift") * buying_pressure, bid_up),
        ),
        "faulty_feed": greatest(
            F.abs(z_score("premium")) - bid_up,
            z_score("stuck_share"),
            z_score("unusable_share"),
        ),
    }
    scores = {
        f"{name}_score": weighted_score(signal) for name, signal in patterns.items()
    }
    z_scores = (
        z_score(feature).alias(f"{feature}_excess")
        for feature in ("premium", "size", "pace")
    )
    top_score = col("score")
    top_pattern = coalesce(
        *(when(col(f"{name}_score") == top_score, name) for name in patterns)
    )
    return (
        hourly_features.join(baselines, MARKET_KEY)
        .withColumns(scores)
        .select(*MARKET_KEY, "hour_start", "trades", "usd_volume", *z_scores, *scores)
        .withColumn("score", greatest(*scores))
        .withColumn("suspicion", when(top_score >= alert_threshold, top_pattern))
    )
