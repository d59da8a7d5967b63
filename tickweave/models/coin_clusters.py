"""Clustering of coins by trading activity, trade size and price range."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tickweave.folders import Location, materialize
from tickweave.functions.aggregates import has_multiple_values
from tickweave.operators.lookup import ROW_COUNT
from tickweave.operators.quantiles import exact_percentiles
from tickweave.plans.records import valued_trades

FEATURES = ["log_trades", "mean_log_size", "price_range"]


def cluster_coins(
    trades: DataFrame,
    output_dir: Location,
    num_clusters: int = 4,
    min_trades: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return each coin's profile with a ``cluster_no`` assigned by k-means on the standardized features.

    The cluster sizes and feature means are saved as ``means``.
    """
    profiles = materialize(coin_profiles(trades, min_trades), "coin-profiles")
    moment_exprs = (
        struct(avg(name), when(has_multiple_values(name), stddev_pop(name)))
        for name in FEATURES
    )
    moments = profiles.agg(*moment_exprs).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    ]
    if standardized:
        points = profiles.withColumn("features", array_to_vector(array(*standardized)))
        model = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            tol=0.005,
            predictionCol="cluster_no",
        ).fit(points)
        clustered = model.transform(points).drop("features")
    else:
        clustered = profiles.withColumn("cluster_no", lit(0))
    means = (avg(name).alias(name) for name in FEATURES)
    (output_dir / "means").save(
        clustered.groupBy("cluster_no").agg(count("*").alias("coins"), *means)
    )
    return clustered


def coin_profiles(trades: DataFrame, min_trades: int) -> DataFrame:
    """Compute each coin's features. The price range spans the 10th to 90th percentile to exclude outliers."""
    log_size = log("volume") + log("price_usd")
    summary = exact_percentiles(
        valued_trades(trades),
        ["base"],
        "price_usd",
        {"low": 10, "high": 90},
        {"mean_log_size": avg(log_size)},
    )
    return summary.filter(col(ROW_COUNT) >= min_trades).select(
        "base",
        log(ROW_COUNT).alias("log_trades"),
        "mean_log_size",
        (log("high") - log("low")).alias("price_range"),
    )
