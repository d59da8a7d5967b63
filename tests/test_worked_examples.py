"""Small test cases with hand-computed results. All rows are synthetic, and some are intentionally malformed."""

from datetime import datetime

from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_trade,
    make_trade_message,
    write_tables,
)
from tickweave import schemas
from tickweave.queries import jobs, reports, streams


def test_live_dashboard_shows_last_hour_and_prunes_expired_partitions(spark, tmp_path):
    ticks = [
        (5, b'{"alpha":"1"}'),
        (8000, b'{"alpha":"8"}'),
        (11_000, b'{"alpha":"10"}'),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        trade_messages=[
            make_trade_message(0, 0),
            make_trade_message(1, 7400, volume=9.0),
            make_trade_message(2, 7401, volume=2.0),
            make_trade_message(3, 10_900, volume=3.0, direction="sell"),
        ],
        price_messages=[
            (0, offset, timestamp_at(seconds), payload)
            for offset, (seconds, payload) in enumerate(ticks)
        ],
        stored_markets=[
            (
                "m",
                "North",
                "alpha",
                "usd",
                "A",
                "USD",
                500.0,
                10.0,
                1.0,
                datetime(2024, 3, 9),
            )
        ],
    )
    expected = [("alpha", 10.0, 25.0, 2, 5.0, 2.0, 3.0, 1, 500.0)]
    assert_same_rows(
        streams.live_dashboard_run(spark, data_dir, str(tmp_path)), expected
    )
    expired_files = list(tmp_path.glob("*/table/expires=2024-03-10_02-00/*/part-*"))
    assert len(expired_files) == 2
    for file in expired_files:
        file.write_bytes(b"no reader may open this")
    assert_same_rows(
        streams.live_dashboard_run(spark, data_dir, str(tmp_path)), expected
    )


def test_backlog_grows_while_arrival_rate_exceeds_limit(spark, tmp_path):
    """Per-minute message counts of 7, 6, 2 and 1 give a mean rate of 4."""
    seconds = [0] * 7 + [60] * 6 + [120] * 2 + [600]
    data_dir = write_tables(
        tmp_path,
        trade_messages=[make_trade_message(n, s) for n, s in enumerate(seconds)],
    )
    expected = [
        (0, 4, 5, timestamp_at(60)),
        (25, 5, 3, timestamp_at(60)),
        (50, 6, 1, timestamp_at(0)),
        (100, 8, 0, None),
        (200, 12, 0, None),
    ]
    columns = ["headroom_pct", "minute_limit", "peak_backlog", "peak_minute"]
    assert_same_rows(reports.intake_backlog(spark, data_dir).select(columns), expected)


def test_duplicates_in_consecutive_minutes_form_one_incident(spark, tmp_path):
    duplicates = [
        make_trade(n, s, written_at=timestamp_at(w))
        for n, (s, w) in enumerate([(0, 600), (30, 670), (30, 1200)], 10)
    ]
    data_dir = write_tables(
        tmp_path,
        stored_trades=[
            make_trade(0, 0),
            make_trade(1, 30),
            make_trade(2, 650),
            *duplicates,
        ],
    )
    expected = [
        (timestamp_at(600), timestamp_at(660), 2, timestamp_at(1), timestamp_at(31)),
        (timestamp_at(1200), timestamp_at(1200), 1, timestamp_at(31), timestamp_at(31)),
    ]
    assert_same_rows(reports.replay_incidents(spark, data_dir), expected)


def test_name_variants_map_to_most_frequent_spelling(spark, tmp_path):
    trades = [
        make_trade(0, 0),
        make_trade(1, 0, base="ALPHA"),
        make_trade(2, 0, base="beta", exchange=" north"),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_trades=trades,
        stored_prices=[("p", "alpha", "1", timestamp_at(0))],
    )
    expected = [("coin", "ALPHA", 1, "alpha", 2), ("exchange", " north", 1, "north", 2)]
    assert_same_rows(reports.name_variants(spark, data_dir), expected)


def test_spike_detection_flags_reversals_and_ignores_level_shifts(spark, tmp_path):
    prices = [
        (f"p{n}", "alpha", price, timestamp_at(n))
        for n, price in enumerate("100 110 n/a 98 98 200 200 150 300".split())
    ]
    spikes_df = reports.price_spikes(
        spark, write_tables(tmp_path, stored_prices=prices)
    )
    assert_same_rows(
        spikes_df.select("uuid", "spike_pct"), [("p1", 10.0), ("p7", -25.0)]
    )


def test_malformed_messages_are_written_with_raw_payload(spark, tmp_path, folder):
    payloads = [
        b"\xff\x00{",
        b'{"timestamp":1700000000000,"base":"a"}],"x":[1',
        b'{"timestamp":1700000000000,"base":"a"},{"end":""}],"x":[1',
        *(
            b'{"timestamp":1700000000000,"price":%s}' % token
            for token in (b"+INF", b"-INF", b"+Infinity")
        ),
    ]
    valid_edge_case = make_trade_message(9, base="+INF -INF", priceUsd=float("nan"))
    messages = [
        (0, n, timestamp_at(0), payload) for n, payload in enumerate(payloads)
    ] + [valid_edge_case]
    jobs.trade_message_faults(
        spark,
        write_tables(tmp_path / "data", trade_messages=messages),
        (folder / "faults").uri,
    )
    written_df = (folder / "faults").read("payload binary, reason string")
    assert_same_rows(written_df, [(payload, "not_object") for payload in payloads])


def test_repair_updates_only_price_usd(spark, tmp_path, folder):
    trades = [
        make_trade(0, 0),
        make_trade(1, 0, price_usd=None, price=4.0),
        make_trade(2, 9, price_usd=0.0, quote="beta", base=None),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stored_trades=trades,
        stored_prices=[("p", "beta", "3", timestamp_at(5))],
    )
    jobs.trade_usd_repair(spark, data_dir, (folder / "repaired").uri)
    expected = [
        {**row, "price_usd": price}.values()
        for row, price in zip(trades, (10.0, 4.0, 30.0))
    ]
    assert_same_rows((folder / "repaired").read(schemas.TRADES), expected)


def test_reconciliation_distinguishes_missing_duplicate_and_orphan_rows(
    spark, tmp_path
):
    received = [
        make_trade_message(0, 0),
        make_trade_message(0, 0),
        make_trade_message(1, 5),
        make_trade_message(2, 5),
    ]
    stored = [
        make_trade(0, 0),
        make_trade(1, 0),
        make_trade(2, 0),
        make_trade(3, 5),
        make_trade(4, 9),
    ]
    data_dir = write_tables(tmp_path, trade_messages=received, stored_trades=stored)
    assert_same_rows(
        reports.topic_store_reconciliation(spark, data_dir),
        [("trades", timestamp_at(0), 3, 5, 2, 1, 2, 1)],
    )


def test_infers_narrowest_type_that_fits_all_column_values(spark, tmp_path):
    lines = [
        '"a,""b""",,c,d,e',
        " +7 ,1,2, ,",
        "  ",
        '"12345678901234567890123",.5e-3,NaN,1,"",extra',
    ]
    data_dir = write_tables(
        tmp_path,
        market_csv_lines=[
            ("f", n, timestamp_at(0), line) for n, line in enumerate(lines, 1)
        ],
    )
    result_df = reports.market_csv_inferred_types(spark, data_dir).select(
        "column_name", "value_count", "inferred_type"
    )
    expected = [
        ('a,"b"', 2, "integer"),
        (None, 2, "double"),
        ("c", 2, "string"),
        ("d", 2, "string"),
        ("e", 0, "empty"),
    ]
    assert_same_rows(result_df, expected)
