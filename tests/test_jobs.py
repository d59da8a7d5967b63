"""Test batch job output and idempotency."""

import csv
import json
import logging
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException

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
from tickweave.functions.clock import HOUR
from tickweave.jobs.market_load import MARKETS_TABLE_SCHEMA, load_market_files
from tickweave.jobs.retention import expire_live_stores
from tickweave.jobs.volume_history import update_volume_history
from tickweave.queries import catalog, jobs
from tickweave.settings import SinkSettings
from tickweave.statements import load_statement


@pytest.mark.parametrize(
    "name",
    [
        "market_snapshot_load",
        "market_daily_run",
        "market_warehouse_catchup",
        "dashboard_refresh",
        "trade_archive_compaction",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, folder, name):
    catalog()[name](spark, awkward_dir, folder.uri)
    assert_same_rows(
        catalog()[name](spark, awkward_dir, folder.uri),
        run_sql(load_statement(name), awkward_dir),
    )


def test_market_collect_preserves_raw_values(spark, tmp_path, folder, caplog):
    market = {
        "exchangeId": 'Zéphyr, "Pro"',
        "baseId": " alpha ",
        "quoteId": "a\\b",
        "priceUsd": "1.50",
    }
    body = json.dumps({"data": [market]})
    fetched_at = datetime(2024, 2, 28, 23, 50)
    responses = [
        (1, "alpha", fetched_at, 200, body),
        (2, "alpha", fetched_at, 503, body),
        (3, "other", fetched_at, 404, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", market_replies=responses, tracked_coins=[("alpha",)]
    )
    for _ in range(2):
        jobs.market_collect(spark, data_dir, folder.uri)

    (part_file,) = (tmp_path / "2024-02-29_markets.csv").glob("part-*")
    with part_file.open(encoding="utf-8", newline="") as file:
        header, row = csv.reader(file)
    assert (header, row) == (
        schemas.MARKET_FIELDS,
        ['Zéphyr, "Pro"', " alpha ", "a\\b", "", "", "", "1.50", ""],
    )
    assert collect_rows(
        (folder / "skipped_replies").read("reply_id bigint, status_code int")
    ) == [(2, 503)]
    assert any("503" in message for message in caplog.messages)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, folder):
    names = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('a ,"\\#\n\r코', repeat=length)
    ]
    responses = [
        (
            1,
            "alpha",
            timestamp_at(0),
            200,
            json.dumps({"data": [{"exchangeId": name} for name in names]}),
        )
    ]
    data_dir = write_tables(
        tmp_path / "data", market_replies=responses, tracked_coins=[("alpha",)]
    )
    jobs.market_daily_run(spark, data_dir, folder.uri)
    assert_same_rows(
        (folder / "markets").read("exchange string"), [(name,) for name in names]
    )


def test_reload_overwrites_only_requested_day(spark, tmp_path, folder, caplog):
    def write_csv(name, *lines):
        (tmp_path / name).write_text(
            "\r\n".join(["any,header", *lines, ""]), encoding="utf-8"
        )

    warehouse = SinkSettings(path=(folder / "warehouse").uri)
    write_csv(
        "2024-03-01_markets.csv",
        "North,alpha,usd,A,USD,100,n/a,1e1,extra",
        "",
        "  ",
        "South",
    )
    write_csv("2024-03-02_markets.csv", "Old,alpha,usd,A,USD,1,1,1")
    for invalid_name in ("2024-02-30_markets.csv", "2024-03-03_markets.csv.tmp"):
        write_csv(invalid_name, "Ignored,alpha,usd,A,USD,1,1,1")
    assert load_market_files(folder, warehouse) == [date(2024, 3, 1), date(2024, 3, 2)]

    write_csv("2024-03-02_markets.csv", "New,alpha,usd,A,USD,2,2,2")
    assert load_market_files(
        folder, warehouse, [date(2024, 3, 2), date(2024, 3, 9)]
    ) == [date(2024, 3, 2)]
    markets_df = (folder / "warehouse").read(MARKETS_TABLE_SCHEMA)
    expected = [
        ("North", 100.0, None, 10.0, datetime(2024, 3, 1)),
        ("South", None, None, None, datetime(2024, 3, 1)),
        ("New", 2.0, 2.0, 2.0, datetime(2024, 3, 2)),
    ]
    assert_same_rows(
        markets_df.select("exchange", *schemas.MARKET_NUMERIC_FIELDS, "ts"), expected
    )
    assert any("2024-03-09_markets.csv" in message for message in caplog.messages)


def test_upsert_without_new_files_preserves_rows_and_partition_files(
    spark, awkward_dir, folder, tmp_path
):
    initial_rows = collect_rows(
        jobs.market_snapshot_upsert(spark, awkward_dir, folder.uri)
    )
    initial_files = set(tmp_path.glob("markets/day=*/part-*"))
    assert_same_rows(
        jobs.market_snapshot_upsert(spark, awkward_dir, folder.uri), initial_rows
    )
    assert initial_files and set(tmp_path.glob("markets/day=*/part-*")) == initial_files


def test_volume_history_updates_incrementally(spark, folder):
    def load_trades(*trades):
        history_df = update_volume_history(
            create_df(spark, trades, schemas.TRADES), folder
        )
        return collect_rows(history_df.select("hour_start", "trades", "loads"))

    first_trade = make_trade(0, 0)
    same_day_trade = make_trade(1, 30)
    late_trade = make_trade(2, 60, written_at=timestamp_at(90_000))
    assert load_trades(first_trade) == [(timestamp_at(0), 1, 1)]
    assert load_trades(same_day_trade, late_trade) == [(timestamp_at(0), 3, 2)]
    assert load_trades(first_trade, same_day_trade, late_trade) == [
        (timestamp_at(0), 3, 2)
    ]


def test_retention_expires_rows_by_write_time_and_writes_new_table(
    spark, folder, caplog
):
    stored_trades = [
        make_trade(0, 0, written_at=timestamp_at(0)),
        make_trade(1, -9000, written_at=timestamp_at(0.000001)),
    ]
    trades_df = create_df(spark, stored_trades, schemas.TRADES)
    prices_df = create_df(
        spark, [("p", "alpha", None, timestamp_at(5))], schemas.PRICES
    )
    with caplog.at_level(logging.INFO, "tickweave"):
        expire_live_stores(
            trades_df, prices_df, folder, now=timestamp_at(3600), ttl=HOUR
        )
    assert (folder / "trades").read(
        schemas.TRADES
    ).toArrow().to_pylist() == stored_trades[1:]
    assert {
        "Expired 1 rows of the trades store.",
        "Expired 0 rows of the prices store.",
    } <= set(caplog.messages)
    with pytest.raises(AnalysisException, match="already exists"):
        expire_live_stores(trades_df, prices_df, folder)


def test_retained_messages_and_files_are_copied_unchanged(
    spark, awkward_dir, folder, either_size
):
    jobs.raw_message_retention(
        spark, awkward_dir, folder.uri, now=timestamp_at(7200), lifetime=HOUR
    )
    retained_messages_sql = f"SELECT DISTINCT * FROM trade_messages WHERE received_at > '{timestamp_at(3600)}'"
    assert_same_rows(
        (folder / "trades").read(schemas.MESSAGES),
        run_sql(retained_messages_sql, awkward_dir),
    )

    jobs.market_file_expiry(spark, awkward_dir, folder.uri)
    retained_files_sql = f"SELECT file_name FROM ({load_statement('market_file_expiry')}) WHERE NOT expired"
    retained_lines_sql = (
        f"SELECT * FROM market_csv_lines WHERE file_name IN ({retained_files_sql})"
    )
    assert_same_rows(
        (folder / "lines").read(schemas.MARKET_CSV_LINES),
        run_sql(retained_lines_sql, awkward_dir),
    )


def test_republishing_does_not_duplicate_messages(spark, data_dir, folder):
    jobs.trade_republish(spark, data_dir, folder.uri)
    published = collect_rows(jobs.trade_republish(spark, data_dir, folder.uri))
    parsed = [
        (uuid, *map(json.loads(payload).get, ("base", "price", "timestamp")))
        for uuid, payload, *_ in published
    ]
    expected_sql = "SELECT uuid, base, if(isfinite(price), price, NULL), epoch_us(ts) // 1000 FROM stored_trades"
    assert sorted(parsed) == sorted(collect_rows(run_sql(expected_sql, data_dir)))
