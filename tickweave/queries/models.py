"""Queries that train a model, save it and return its results."""

from pyspark.sql import DataFrame, SparkSession

from tickweave.folders import resolve_output_folder
from tickweave.models.abnormal_trading import score_trading_hours
from tickweave.models.coin_clusters import cluster_coins
from tickweave.models.trade_side import classify_trade_sides
from tickweave.models.volume_forecast import forecast_latest_hours
from tickweave.sources.tables import Tables


def volume_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each coin's USD volume one hour ahead, for the last 12 hours.

    Writes the ``model`` and a ``report`` comparing its error with a naive baseline that repeats the previous hour.
    """
    folder = resolve_output_folder(spark, output_dir, "volume-forecast")
    return forecast_latest_hours(Tables(spark, data_dir)["stored_trades"], folder)


def trade_side_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict buy or sell for trades with no direction and for a test set of the last 12 hours.

    Writes the ``model`` and a ``report`` comparing its accuracy with the tick rule (every uptick is a buy).
    """
    folder = resolve_output_folder(spark, output_dir, "trade-side")
    return classify_trade_sides(Tables(spark, data_dir)["stored_trades"], folder)


def coin_behavior_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group coins into four clusters by trading behaviour.

    Writes the cluster ``means``. Coins with fewer than ten trades are excluded.
    """
    folder = resolve_output_folder(spark, output_dir, "coin-clusters")
    return cluster_coins(Tables(spark, data_dir)["stored_trades"], folder)


def abnormal_trading_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly anomaly scores per market to detect wash trading, pumps and feed errors.

    Writes per-market ``baselines``. For scores of three or more, the ``suspicion`` column names the
    detected pattern.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "abnormal-trading")
    return score_trading_hours(tables["stored_trades"], tables["stored_prices"], folder)


def watched_trading_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly anomaly scores per watched market to detect wash trading, pumps and feed errors.

    Uses the same scoring as ``abnormal_trading_scores``, with reference prices from the price store.
    """
    tables = Tables(spark, data_dir)
    trades = tables["watched_trades"].selectExpr("*", "STRING(trade_id) AS uuid")
    return score_trading_hours(
        trades,
        tables["stored_prices"],
        resolve_output_folder(spark, output_dir, "watched-trading"),
    )
