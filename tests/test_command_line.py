"""Tests for the CLI and its settings files."""

import json
import re
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from tickweave import cli
from tickweave.queries import catalog, streams
from tickweave.settings import SourceSettings, load_settings
from tickweave.statements import load_statement
from tickweave.streaming.supervisor import build_stream_starters

PROJECT_ROOT = Path(__file__).parents[1]


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_reports_read_feed_output(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("DATA_DIR", awkward_dir)
    monkeypatch.setenv("OUTPUT_DIR", str(tmp_path))
    cli.main(["feeds", str(PROJECT_ROOT / "examples" / "landed_files.toml")])
    cli.main(
        ["run", "traded_volume", str(tmp_path), "--result", str(tmp_path / "result")]
    )

    reference_sql = f"WITH stored_trades AS ({load_statement('trade_stream_ingest')}) {load_statement('traded_volume')}"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_sql(reference_sql, awkward_dir),
    )
    assert not spark.read.parquet(str(tmp_path / "price_candles" / "table")).isEmpty()


def test_run_passes_options_to_query(awkward_dir, capsys):
    cli.main(
        [
            "run",
            "coin_market_beta",
            awkward_dir,
            "--coin",
            "beta",
            "--where",
            "base <> 'gamma'",
        ]
    )
    stdout = capsys.readouterr().out
    assert "aurelith" in stdout and "gamma" not in stdout
    with pytest.raises(SystemExit, match="does not take --coin"):
        cli.main(["run", "top_movers_24h", awkward_dir, "--coin", "beta"])


def test_load_markets_loads_only_requested_dates(spark, tmp_path):
    for day in ("2024-03-01", "2024-03-02"):
        (tmp_path / f"{day}_markets.csv").write_text(
            f"header\n{day},alpha,usd,A,USD,1,2,3\n"
        )
    command = ["load-markets", str(tmp_path), str(tmp_path / "markets"), "--dates"]
    cli.main([*command, "2024-03-02"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "markets")).select("exchange"),
        [("2024-03-02",)],
    )
    with pytest.raises(SystemExit, match="no market files"):
        cli.main([*command, "2024-03-03"])


def test_catch_up_creates_and_backfills_missing_warehouse(spark, awkward_dir, tmp_path):
    cli.main(
        ["catch-up-markets", awkward_dir, str(tmp_path), str(tmp_path / "warehouse")]
    )
    days_df = (
        spark.read.parquet(str(tmp_path / "warehouse")).selectExpr("day(ts)").distinct()
    )
    assert_same_rows(days_df, [(11,), (12,), (13,), (14,), (16,)])


def test_summary_streams_stay_active(awkward_dir, tmp_path, monkeypatch):
    def run_until_idle(starters, _):
        queries = [start() for start in starters.values()]
        try:
            for query in queries:
                query.processAllAvailable()
            assert [query.isActive for query in queries] == [True] * 3
        finally:
            for query in queries:
                query.stop()

    monkeypatch.setenv("DATA_DIR", awkward_dir)
    monkeypatch.setenv("OUTPUT_DIR", str(tmp_path))
    monkeypatch.setattr(cli, "supervise", run_until_idle)
    cli.main(["feeds", str(streams.SUMMARY_SETTINGS), "--every", "200 milliseconds"])
    for name in (
        "current_prices",
        "message_counts",
        "coin_board",
        "coin_board/checked",
    ):
        assert list((tmp_path / name / "table").glob("*=*/part-*"))


def test_every_query_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    for doc_path in ("README.md", "docs/queries.md"):
        assert catalog().keys() <= set(
            re.findall(
                r"`(\w+)`", (PROJECT_ROOT / doc_path).read_text(encoding="utf-8")
            )
        )


def test_secrets_are_read_from_environment_and_excluded_from_repr(spark, monkeypatch):
    settings_path = PROJECT_ROOT / "examples" / "kafka_to_cassandra.toml"
    # The hosts and credentials are fake test values.
    for name in (
        "CASSANDRA_HOSTS",
        "CASSANDRA_USER",
        "CASSANDRA_PASSWORD",
        "KAFKA_SERVERS",
        "OUTPUT_DIR",
    ):
        monkeypatch.setenv(name, f"made-up-{name}")
    settings = load_settings(settings_path)
    assert (
        settings.spark["spark.cassandra.auth.password"] == "made-up-CASSANDRA_PASSWORD"
    )
    assert "PASSWORD" not in repr(settings)
    assert list(build_stream_starters(spark, settings)) == [
        "ingest.trades",
        "ingest.prices",
    ]

    monkeypatch.delenv("CASSANDRA_PASSWORD")
    with pytest.raises(ValueError, match="CASSANDRA_PASSWORD"):
        load_settings(settings_path)


def test_rejects_unknown_setting(tmp_path):
    feed_config = {
        "source": {"path": "in"},
        "sink": {"format": "console"},
        "checkpoint": "progress",
        "ttl": 60,
    }
    (tmp_path / "feeds.json").write_text(
        json.dumps({"ingest": {"trades": feed_config}})
    )
    with pytest.raises(ValueError, match="ttl"):
        load_settings(tmp_path / "feeds.json")


@pytest.mark.parametrize(
    "source",
    [
        {},
        {"format": "kafka", "topic": "trades"},
        {"path": "in", "max_messages_per_batch": 100},
        {
            "format": "kafka",
            "servers": "broker.invalid",
            "topic": "trades",
            "max_files_per_batch": 1,
        },
    ],
)
def test_rejects_incomplete_source_or_unsupported_batch_limit(source):
    with pytest.raises(ValueError):
        SourceSettings(**source)
