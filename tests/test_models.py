"""Test that models outperform their baselines on held-out data, avoid data leakage and handle edge cases."""

import math
import random
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    run_sql,
    make_trade,
    write_tables,
)
from tickweave import schemas
from tickweave.feeds.trades import SIDES
from tickweave.functions.clock import EPOCH, HOUR, timestamp_literal
from tickweave.models.coin_clusters import FEATURES
from tickweave.models.volume_forecast import build_hourly_features
from tickweave.queries import models
from tickweave.statements import load_statement


def stored_trades(data_dir):
    return pq.read_table(f"{data_dir}/stored_trades.parquet").to_pylist()


def test_forecast_outperforms_previous_hour_and_constant_baselines(
    spark, larger_dir, folder
):
    result = models.volume_forecast(spark, larger_dir, folder.uri).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_usd"),
        run_sql(load_statement("forecast_targets"), larger_dir),
    )
    actual, previous, forecast = (
        np.log1p(result[f"{name}_usd"]) for name in ("actual", "previous", "forecast")
    )
    model_mse = np.mean((forecast - actual) ** 2)
    baseline_mse = np.mean((previous - actual) ** 2)
    assert model_mse <= 0.8 * baseline_mse
    assert model_mse < np.var(actual)
    assert_same_rows(
        spark.read.parquet((folder / "report").uri), [(model_mse, baseline_mse)]
    )
    assert LinearRegressionModel.load((folder / "model").uri).numFeatures > 0


def test_forecast_does_not_leak_target_hour_data(spark, awkward_dir, tmp_path):
    def run_forecast(data_dir):
        result = models.volume_forecast(spark, data_dir).toArrow()
        assert_same_rows(
            result.drop_columns("forecast_usd"),
            run_sql(load_statement("forecast_targets"), data_dir),
        )
        assert all(
            0 <= volume < math.inf for volume in result["forecast_usd"].to_pylist()
        )
        return [
            (base, hour, volume)
            for base, hour, *_, volume in collect_rows(result)
            if hour <= cutoff
        ]

    cutoff = timestamp_at(22 * 3600)
    inflated_trades = [
        {**row, "volume": 1e6} if row["ts"] >= cutoff else row
        for row in stored_trades(awkward_dir)
    ]
    assert_same_rows(
        run_forecast(write_tables(tmp_path, stored_trades=inflated_trades)),
        run_forecast(awkward_dir),
    )


def test_forecast_trains_on_historical_and_bulk_loaded_trades(
    spark, awkward_dir, tmp_path
):
    def fit_coefficients(name, trades):
        models.volume_forecast(
            spark,
            write_tables(tmp_path / name, stored_trades=trades),
            str(tmp_path / name),
        )
        return LinearRegressionModel.load(
            str(tmp_path / name / "model")
        ).coefficients.toArray()

    bulk_trades = [
        {**row, "written_at": timestamp_at(26 * 3600)}
        for row in stored_trades(awkward_dir)
    ]
    historical_trades = [
        make_trade(
            n, 3600 * (n - 9000), base="beta", written_at=timestamp_at(26 * 3600)
        )
        for n in range(10)
    ]
    assert not np.allclose(
        fit_coefficients("recent", bulk_trades),
        fit_coefficients("long", bulk_trades + historical_trades),
    )


def test_trade_at_unix_epoch_adds_only_one_feature_row(spark):
    trades_df = create_df(
        spark,
        [make_trade(0, 0, ts=EPOCH), make_trade(1, 0), make_trade(2, 3600)],
        schemas.TRADES,
    )
    features_df = build_hourly_features(
        trades_df,
        timestamp_literal(timestamp_at(3 * 3600)),
        timestamp_literal(timestamp_at(4 * 3600)),
    )
    assert_same_rows(
        features_df.select("hour_start", "previous_usd"),
        [
            (timestamp_at(0), 0.0),
            (timestamp_at(3600), 10.0),
            (timestamp_at(10_800), 0.0),
        ],
    )


def test_classifier_outperforms_tick_rule(spark, larger_dir, folder):
    result = (
        models.trade_side_classifier(spark, larger_dir, folder.uri)
        .toArrow()
        .sort_by("uuid")
    )
    baseline = run_sql(load_statement("tick_rule_sides"), larger_dir).sort_by("uuid")
    assert collect_rows(result.select([0, 1, 2])) == collect_rows(
        baseline.select([0, 1, 2])
    )
    accuracies = [
        np.mean(
            [
                row["predicted"] == row["direction"]
                for row in table.to_pylist()
                if row["row_kind"] == "test"
            ]
        )
        for table in (result, baseline)
    ]
    assert accuracies[0] > accuracies[1]
    assert_same_rows(spark.read.parquet((folder / "report").uri), [accuracies])
    assert GeneralizedLinearRegressionModel.load((folder / "model").uri).numFeatures > 0


def test_classifier_does_not_leak_test_labels(
    spark, awkward_dir, tmp_path, as_if_large
):
    def predict_probabilities(data_dir):
        return (
            models.trade_side_classifier(spark, data_dir)
            .select("uuid", "row_kind", "buy_probability")
            .toArrow()
        )

    trades = stored_trades(awkward_dir)
    opposite_side = {"buy": "sell", "sell": "buy"}
    train_cutoff = max(row["written_at"] for row in trades) - 12 * HOUR
    for row in trades:
        if row["written_at"] > train_cutoff:
            row["direction"] = opposite_side.get(row["direction"])
    original = predict_probabilities(awkward_dir)
    assert_same_rows(
        original.select([0, 1]),
        run_sql(load_statement("tick_rule_sides"), awkward_dir).select([0, 1]),
    )
    assert all(
        0 <= probability <= 1 for probability in original["buy_probability"].to_pylist()
    )
    assert_same_rows(
        predict_probabilities(write_tables(tmp_path, stored_trades=trades)), original
    )


def test_clusters_have_lower_inertia_than_activity_quartiles(spark, larger_dir, folder):
    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    result = (
        models.coin_behavior_clusters(spark, larger_dir, folder.uri)
        .orderBy("log_trades", "base")
        .toArrow()
    )
    assert_same_rows(
        result.drop_columns("cluster_no"),
        run_sql(load_statement("coin_profiles"), larger_dir),
    )
    features = np.column_stack([result[name] for name in FEATURES])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    indices = np.arange(len(features))
    cluster_labels = np.array(result["cluster_no"])
    activity_quartiles = 4 * indices // len(indices)
    assert set(cluster_labels) == {0, 1, 2, 3}
    assert (
        np.mean(
            compute_squared_distances(cluster_labels).argmin(axis=1) == cluster_labels
        )
        >= 0.95
    )
    assert (
        compute_squared_distances(cluster_labels)[indices, cluster_labels].sum()
        <= 0.9
        * compute_squared_distances(activity_quartiles)[
            indices, activity_quartiles
        ].sum()
    )
    assert spark.read.parquet((folder / "means").uri).count() == 4


def test_clustering_handles_edge_case_rows(spark, awkward_dir):
    result = models.coin_behavior_clusters(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop_columns("cluster_no"),
        run_sql(load_statement("coin_profiles"), awkward_dir),
    )
    assert set(result["cluster_no"].to_pylist()) <= {0, 1, 2, 3}


def generate_trades_with_anomalies() -> list[dict]:
    """Generate two days of trades for one market, with wash trading, a pump and a faulty feed in hours 10, 20 and 30."""
    rng = random.Random(1)
    trades = []
    for hour in range(48):
        count = {10: 300, 20: 120}.get(hour, rng.randrange(20, 40))
        for step in range(count):
            price = rng.gauss(10, 0.02)
            volume = rng.lognormvariate(0, 1)
            side = rng.choice(["buy", "sell"])
            if hour == 10:
                volume, side = 5.0, ("buy", "sell")[step % 2]
            if hour == 20:
                price = 10 * (0.9 + 0.2 * step / count)
                volume = 3 * volume
                side = "buy"
            fields = {
                "price": price,
                "price_usd": price * (10 if hour == 30 else 1),
                "volume": volume,
            }
            trades.append(
                make_trade(
                    len(trades), 3600 * (hour + step / count), direction=side, **fields
                )
            )
    outlier_trade = make_trade(len(trades), 3600 * 48, price_usd=1000.0)
    return [*trades, outlier_trade]


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    prices = [
        (f"p{step}", "alpha", "10", timestamp_at(600 * step)) for step in range(6 * 48)
    ]
    data_dir = write_tables(
        tmp_path, stored_trades=generate_trades_with_anomalies(), stored_prices=prices
    )
    flagged_df = (
        models.abnormal_trading_scores(spark, data_dir)
        .select("hour_start", "suspicion")
        .dropna()
    )
    expected_anomalies = {10: "wash_trading", 20: "pump", 30: "faulty_feed"}
    assert_same_rows(
        flagged_df,
        [
            (timestamp_at(3600 * hour), pattern)
            for hour, pattern in expected_anomalies.items()
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_every_market_hour_has_finite_score(spark, awkward_dir):
    scores = models.abnormal_trading_scores(spark, awkward_dir).toArrow()
    hourly_counts_sql = """
        SELECT exchange, base, quote, date_trunc('hour', ts), count(*)
        FROM stored_trades WHERE exchange || base || quote IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(scores.select(range(5)), run_sql(hourly_counts_sql, awkward_dir))
    assert all(0 <= score < math.inf for score in scores["score"].to_pylist())


def test_watched_scores_flag_anomalies_but_not_fair_price_surges_or_split_orders(
    spark, tmp_path
):
    rng, trades = random.Random(2), []

    def add_trade(hour, price=None, volume=None, side=None):
        price = price or rng.gauss(10, 0.02)
        volume = volume or rng.lognormvariate(0, 1)
        fields = {
            "price": price,
            "price_usd": price,
            "volume": volume,
            "direction": side or rng.choice(SIDES),
        }
        trades.append(
            make_trade(0, 3600 * (hour + rng.random()), trade_id=len(trades), **fields)
        )
        return price, volume

    for hour, _ in product(range(48), range(30)):
        add_trade(hour, price=10.01 if hour == 25 else None)
    for _ in range(10):
        add_trade(5, *add_trade(5, side="buy"), side="sell")
    for _ in range(120):
        add_trade(15, price=rng.gauss(14, 0.5))
        add_trade(35)
        add_trade(45, volume=2.0, side="buy")
    prices = [
        (f"p{step}", "alpha", "10", timestamp_at(600 * step)) for step in range(6 * 48)
    ]
    scores_df = models.watched_trading_scores(
        spark, write_tables(tmp_path, watched_trades=trades, stored_prices=prices)
    )
    expected_anomalies = {5: "wash_trading", 15: "pump", 25: "faulty_feed"}
    assert_same_rows(
        scores_df.select("hour_start", "suspicion").dropna(),
        [(timestamp_at(3600 * h), p) for h, p in expected_anomalies.items()],
    )
