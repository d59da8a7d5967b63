"""Buy/sell classification, used to impute the side of trades without a valid direction.

A buy is filled at the ask and a sell at the bid, so a buy tends to be priced one spread above neighbouring trades.
A logistic regression on the price differences to those trades learns which magnitudes indicate the bid-ask spread
and which indicate a real price move.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lag, lit, signum, when

from tickweave.folders import Location, materialize
from tickweave.functions.aggregates import STORE_ORDER, has_multiple_values
from tickweave.functions.clock import HOUR, interval
from tickweave.functions.keys import all_not_null
from tickweave.functions.numbers import is_positive
from tickweave.operators.sequences import with_neighbours
from tickweave.operators.slices import with_time_slices
from tickweave.plans.records import is_buy, is_sell, newest
from tickweave.schemas import MARKET_KEY

log = logging.getLogger(__name__)

# Lag offsets of the same-market trades that each trade is compared with. Negative offsets are later trades.
NEIGHBOUR_OFFSETS = {
    "over_second_last": 2,
    "over_last": 1,
    "over_next": -1,
    "over_second_next": -2,
}

# One feature per neighbour and threshold: the sign of the log difference if its magnitude is larger, else zero.
DIFFERENCE_THRESHOLDS = (0.0, 0.0003, 0.001, 0.003, 0.01)


def classify_trade_sides(
    trades: DataFrame, output_dir: Location, test_hours: int = 12
) -> DataFrame:
    """Train on the labelled trades written before the last ``test_hours``, and classify all other trades.

    The model is saved as ``model``. Its test accuracy and that of the tick rule baseline are saved as ``report``.
    """
    test_cutoff = (
        newest(trades.select("written_at"))
        .select(col("now") - interval(test_hours * HOUR))
        .scalar()
    )
    split = (
        when(~is_buy() & ~is_sell(), "unlabeled")
        .when(col("written_at") > test_cutoff, "test")
        .otherwise("train")
    )
    features = materialize(
        with_price_differences(trades).withColumn("row_kind", split), "side-features"
    )
    model = train(features.filter(features.row_kind == "train"))
    predictions = classify(features.filter(features.row_kind != "train"), model)
    if model:
        model.save((output_dir / "model").uri)
    accuracy_checks = {
        "model_accuracy": col("predicted") == col("direction"),
        "tick_rule_accuracy": (col("over_last") > 0) == is_buy(),
    }
    test_predictions = predictions.filter(predictions.row_kind == "test")
    report = (output_dir / "report").save(
        test_predictions.agg(
            *(
                avg(is_correct.cast("int")).alias(name)
                for name, is_correct in accuracy_checks.items()
            )
        )
    )
    log.info("Share of test trades classified rightly: %s", report.first().asDict())
    return predictions.select(
        "uuid", "row_kind", "direction", "buy_probability", "predicted"
    )


def with_price_differences(trades: DataFrame) -> DataFrame:
    """Compute each priced trade's log price differences at ``NEIGHBOUR_OFFSETS`` in its market, or zero if missing."""

    def log_differences(market_window: WindowSpec) -> dict[str, Column]:
        return {
            name: coalesce(
                F.log(col("price") / lag("price", offset).over(market_window)), lit(0.0)
            )
            for name, offset in NEIGHBOUR_OFFSETS.items()
        }

    valid_trades = trades.filter(all_not_null(MARKET_KEY) & is_positive("price"))
    max_offset = max(map(abs, NEIGHBOUR_OFFSETS.values()))
    features = with_neighbours(
        with_time_slices(valid_trades, MARKET_KEY),
        MARKET_KEY,
        STORE_ORDER,
        log_differences,
        max_offset,
    )
    return features.select("uuid", "direction", "written_at", *NEIGHBOUR_OFFSETS)


def train(features: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit the model, or return ``None`` unless the data contains both buys and sells.

    The number of distinct feature vectors is bounded, so trades are pre-aggregated into counts per vector and
    each optimizer iteration reads only those counts, regardless of the number of trades.
    """
    counts = features.groupBy(
        _feature_pattern().alias("pattern"), is_buy().cast("double").alias("label")
    ).count()
    counts = materialize(counts, "side-patterns")
    total, has_both_sides = counts.agg(
        F.sum("count"), has_multiple_values("label")
    ).first()
    if not has_both_sides:
        return None
    examples = counts.withColumns(
        {"features": array_to_vector("pattern"), "share": col("count") / total}
    )
    return GeneralizedLinearRegression(
        family="binomial", weightCol="share", regParam=0.01, tol=1e-3
    ).fit(examples)


def classify(
    features: DataFrame, model: GeneralizedLinearRegressionModel | None
) -> DataFrame:
    """Add ``buy_probability`` and ``predicted``. Without a model, fall back to the tick rule: an uptick is a buy."""
    if model:
        scored = model.transform(
            features.withColumn("features", array_to_vector(_feature_pattern()))
        )
    else:
        scored = features.withColumn(
            "prediction", (col("over_last") > 0).cast("double")
        )
    side = when(col("prediction") >= 0.5, "buy").otherwise("sell")
    return scored.select(
        *features.columns,
        col("prediction").alias("buy_probability"),
        side.alias("predicted")
    )


def _feature_pattern() -> Column:
    def thresholded_sign(diff_col: str, threshold: float) -> Column:
        return when(F.abs(diff_col) > threshold, signum(diff_col)).otherwise(0.0)

    return array(
        *(
            thresholded_sign(name, threshold)
            for name in NEIGHBOUR_OFFSETS
            for threshold in DIFFERENCE_THRESHOLDS
        )
    ).cast("array<tinyint>")
