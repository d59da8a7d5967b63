"""Next-hour forecast of each coin's USD volume.

A single linear model is shared by all coins. It predicts ``ln(1 + volume)`` from the coin's recent and long-run
averages and from market-wide activity in the previous hour, so a coin needs little history of its own.
"""

import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    cos,
    explode,
    expm1,
    greatest,
    hour,
    isnotnull,
    lag,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    signum,
    sin,
    when,
)

from tickweave.folders import Location, materialize
from tickweave.functions.clock import DAY, HOUR, floor_time, interval, timestamp_literal
from tickweave.plans.records import valued_trades

log = logging.getLogger(__name__)

HOURS_PER_DAY = DAY // HOUR
FEATURES = [
    "last_hour",
    "last_3_hours",
    "last_day",
    "usual",
    "active_share",
    "mood",
    "mood_effect",
    "sine",
    "cosine",
]

# Keeps exp() finite whatever the model predicts.
_MAX_LOG_VOLUME = 700.0


def forecast_latest_hours(
    trades: DataFrame, output_dir: Location, test_hours: int = 12
) -> DataFrame:
    """Forecast the last ``test_hours`` complete hours for every known coin, training on all earlier hours.

    The model is saved as ``model``. Its test error and that of a naive last-hour baseline are saved as ``report``.
    """
    current_hour = timestamp_literal(
        trades.agg(floor_time(F.max("written_at"), HOUR)).first()[0]
    )
    test_start = current_hour - interval(test_hours * HOUR)
    features = materialize(
        build_hourly_features(trades, test_start, current_hour), "volume-features"
    )
    model = train(features.filter(col("hour_start") < test_start))
    test_predictions = forecast(features.filter(col("hour_start") >= test_start), model)
    if model:
        model.save((output_dir / "model").uri)
    errors = {
        "model_error": _mean_squared_log_error("forecast_usd"),
        "last_hour_error": _mean_squared_log_error("previous_usd"),
    }
    report = (output_dir / "report").save(
        test_predictions.agg(*(error.alias(name) for name, error in errors.items()))
    )
    log.info("Mean squared error of log volume: %s", report.first().asDict())
    return test_predictions


def build_hourly_features(
    trades: DataFrame, test_start: Column, end_hour: Column
) -> DataFrame:
    """Build one row per hour before ``end_hour`` and coin first traded before both that hour and ``test_start``.

    Features use only earlier hours, to avoid leakage. Before ``test_start``, hours in which no coin traded are
    omitted, so a trade with an outlier timestamp adds one hour rather than decades of empty ones.
    """
    volumes = materialize(
        valued_trades(trades.filter(col("ts") < end_hour))
        .groupBy("base", floor_time("ts", HOUR).alias("hour_start"))
        .agg(F.sum("usd_value").alias("actual_usd")),
        "hourly-volumes",
    )
    forecast_hours = explode(
        sequence(test_start, end_hour - interval(HOUR), interval(HOUR))
    )
    # One row per calendar hour, which bounds both the unpartitioned window and the broadcast.
    hours = (
        volumes.select("hour_start")
        .union(trades.sparkSession.range(1).select(forecast_hours))
        .distinct()
    )
    hours = broadcast(
        hours.withColumn("hour_no", row_number().over(Window.orderBy("hour_start")))
    )
    grid = (
        volumes.filter(col("hour_start") < test_start)
        .groupBy("base")
        .agg(F.min("hour_start").alias("hour_start"))
        .join(hours, "hour_start")
        .select(
            "base", explode(sequence("hour_no", lit(hours.count()))).alias("hour_no")
        )
        .join(hours, "hour_no")
        .join(volumes, ["base", "hour_start"], "left")
        .fillna(0.0)
        .withColumn("label", least(log1p("actual_usd"), lit(_MAX_LOG_VOLUME)))
    )
    coin_window = Window.partitionBy("base").orderBy("hour_start")
    history_window = coin_window.rowsBetween(Window.unboundedPreceding, -1)
    follows_gap = lag("hour_start").over(coin_window) + interval(HOUR) < col(
        "hour_start"
    )
    coin_features = grid.withColumns(
        {
            "previous_usd": when(follows_gap, 0.0).otherwise(
                lag("actual_usd").over(coin_window)
            ),
            "last_hour": lag("label").over(coin_window),
            "last_3_hours": avg("label").over(coin_window.rowsBetween(-3, -1)),
            "last_day": avg("label").over(coin_window.rowsBetween(-HOURS_PER_DAY, -1)),
            "usual": avg("label").over(history_window),
            "active_share": avg(signum("label")).over(history_window),
        }
    ).filter(isnotnull("previous_usd"))
    # One row per calendar hour, so it can be broadcast.
    market_activity = coin_features.groupBy("hour_start").agg(
        avg(col("last_hour") - col("usual")).alias("mood")
    )
    # Coins that trade in about half of all hours are the most sensitive to market activity and time of day.
    sensitivity = col("active_share") * (1 - col("active_share"))
    day_angle = hour("hour_start") * (math.tau / HOURS_PER_DAY)
    return coin_features.join(broadcast(market_activity), "hour_start").withColumns(
        {
            "mood_effect": sensitivity * col("mood"),
            "sine": sensitivity * sin(day_angle),
            "cosine": sensitivity * cos(day_angle),
        }
    )


def train(features: DataFrame) -> LinearRegressionModel | None:
    """Fit the model in one pass, or return ``None`` if the input is empty or the label is constant."""
    min_label, max_label = features.agg(F.min("label"), F.max("label")).first()
    return (
        None
        if min_label == max_label
        else LinearRegression(solver="normal", regParam=0.01).fit(
            _assemble_features(features)
        )
    )


def forecast(features: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Forecast each row of ``build_hourly_features``. Without a model, use the coin's historical mean log volume."""
    predictions = (
        model.transform(_assemble_features(features))
        if model
        else features.withColumn("prediction", col("usual"))
    )
    log_volume = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VOLUME))
    volume = expm1(log_volume).alias("forecast_usd")
    return predictions.select(
        "base", "hour_start", "actual_usd", "previous_usd", volume
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)


def _mean_squared_log_error(prediction_col: str) -> Column:
    return avg(F.pow(log1p(prediction_col) - log1p("actual_usd"), 2))
