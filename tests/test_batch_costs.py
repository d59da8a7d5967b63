"""Tests that micro-batch I/O is roughly proportional to batch size and that running streams delete expired data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    with_row_counter,
    create_df,
    land,
    collect_rows,
    make_trade,
    make_trade_message,
)
from tickweave import schemas
from tickweave.feeds.messages import both_topics
from tickweave.feeds.trades import accepted_trades, decode_trades
from tickweave.functions.clock import HOUR, MINUTE
from tickweave.settings import SourceSettings
from tickweave.sinks.minutes import MinuteSet
from tickweave.sinks.partitions import append_missing_by_minute
from tickweave.sources.streams import stream_files
from tickweave.streaming.expiring import read_expiring_table, start_expiring_tables
from tickweave.streaming.price_check import PriceCheck
from tickweave.streaming.runner import StreamStorage


def test_checked_trades_are_rewritten_only_for_late_ticks_of_same_coin(
    spark, folder, tmp_path
):
    def process_batch(batch_id, trades, ticks):
        ticks = create_df(spark, ticks, "base string, ts timestamp_ntz, price double")
        price_check.take(create_df(spark, trades, schemas.TRADES), ticks, batch_id)
        return set(tmp_path.glob("table/period=*/part-*"))

    price_check = PriceCheck(StreamStorage(folder))
    initial_files = process_batch(
        0, [make_trade(0, 70)], [("alpha", timestamp_at(0), 20.0)]
    )
    files_after_append = process_batch(
        1,
        [make_trade(1, 670)],
        [("alpha", timestamp_at(600), 10.0), ("beta", timestamp_at(0), 10.0)],
    )
    assert initial_files < files_after_append
    files_after_rewrite = process_batch(2, [], [("alpha", timestamp_at(30), 10.0)])
    assert files_after_append - files_after_rewrite == initial_files
    assert_same_rows(
        price_check.read().select("ticks", "off_market"), [(2, False), (1, False)]
    )


def test_price_check_results_are_computed_once_for_callback_and_write(
    spark, folder, monkeypatch
):
    def record_written_rows(outdated, written_df):
        callback_rows.append(collect_rows(written_df.select("ticks", "off_market")))

    def process_batch(batch_id, trades, ticks):
        ticks = create_df(spark, ticks, "base string, ts timestamp_ntz, price double")
        price_check.take(
            create_df(spark, trades, schemas.TRADES),
            ticks,
            batch_id,
            record_written_rows,
        )

    price_check = PriceCheck(StreamStorage(folder))
    callback_rows = []
    row_counter = spark.sparkContext.accumulator(0)
    original_compare = PriceCheck._compare
    monkeypatch.setattr(
        PriceCheck,
        "_compare",
        lambda *args: with_row_counter(original_compare(*args), row_counter),
    )
    invalid_trades = [
        make_trade(1, 70, base=None),
        make_trade(2, 70, price_usd=None),
        make_trade(3, 70, price_usd=float("nan")),
    ]
    late_ticks = [("alpha", timestamp_at(30), 10.0), (None, timestamp_at(30), 10.0)]

    process_batch(
        0,
        [make_trade(0, 70), make_trade(0, 70), *invalid_trades],
        [("alpha", timestamp_at(0), 20.0)],
    )
    process_batch(1, [make_trade(4, 80)], late_ticks)
    assert row_counter.value == 2 + 3
    process_batch(1, [make_trade(4, 80)], late_ticks)
    process_batch(2, [], [])
    assert callback_rows == [[(1, True)] * 2, [(2, False)] * 3, [(2, False)] * 3, []]
    assert_same_rows(price_check.read().select("ticks", "off_market"), [(2, False)] * 3)


def test_key_lookup_scans_only_files_for_batch_minutes(spark, folder):
    for trade_id in range(4):
        trades_df = create_df(
            spark, [make_trade(trade_id, 1200 * trade_id)], schemas.TRADES
        )
        append_missing_by_minute(trades_df, folder / "table", "uuid", col("ts"), HOUR)
    minutes = MinuteSet(
        frozenset({(timestamp_at(1200) - datetime.min) // MINUTE}), HOUR
    )
    keys_df = minutes.read(folder / "table", "uuid string, minute bigint").select(
        "uuid"
    )
    assert [tuple(row) for row in keys_df.collect()] == [("t000001",)] and len(
        keys_df.inputFiles()
    ) == 3
    scan = keys_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_batch_decoding_respects_jit_method_size_limit(spark, folder, tmp_path):
    def process_batch(batch_df, _):
        method_limits.append(
            int(batch_df.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit"))
        )
        decoded_rows.extend(accepted_trades(decode_trades(batch_df)).collect())

    # Synthetic messages; the last two are deliberately malformed.
    messages = [
        *[make_trade_message(0)] * 2,
        make_trade_message(1, base=None),
        (0, 2, timestamp_at(0), None),
        (0, 3, timestamp_at(0), b"{"),
    ]
    land(tmp_path / "topic", create_arrow_table(messages, schemas.MESSAGES))
    topic_df = stream_files(
        spark, SourceSettings(path=str(tmp_path / "topic")), schemas.MESSAGES
    )
    method_limits, decoded_rows = [], []
    StreamStorage(folder).progress.start_batches(
        topic_df, process_batch
    ).awaitTermination()
    assert_same_rows(
        [(row.base, row.ts) for row in decoded_rows],
        [
            ("alpha", timestamp_at(0)),
            ("alpha", timestamp_at(0)),
            (None, timestamp_at(0)),
        ],
    )
    assert max(method_limits) <= 8000


def test_stream_deletes_expired_partitions_unless_created_by_previous_run(
    spark, folder, tmp_path, caplog
):
    storage = StreamStorage(folder / "live", partition_width=MINUTE)

    def run_stream(trades, prices):
        topic_dfs = []
        for name, messages in (("trades", trades), ("prices", prices)):
            for message in messages:
                land(tmp_path / name, create_arrow_table([message], schemas.MESSAGES))
            source = SourceSettings(path=str(tmp_path / name), max_files_per_batch=1)
            topic_dfs.append(stream_files(spark, source, schemas.MESSAGES))
        start_expiring_tables(both_topics(*topic_dfs), storage, ttl=2 * MINUTE).result()
        unexpired_df = read_expiring_table(storage, "trades")
        stored_df = (storage.folder / "trades").read("offset_no bigint")
        return [
            sorted(offset for offset, in collect_rows(df.select("offset_no")))
            for df in (unexpired_df, stored_df)
        ]

    trade_messages = [
        make_trade_message(0, 0),
        make_trade_message(1, 70),
        make_trade_message(2, 100),
        make_trade_message(3, 190),
    ]
    assert run_stream(
        [*trade_messages, trade_messages[0]], [(0, 0, timestamp_at(0), None)]
    ) == [[2, 3], [1, 2, 3]]
    assert (storage.folder / "clock").names() == ["3", "4"]
    assert run_stream([], [(0, 1, timestamp_at(300), None)]) == [[3], [1, 2, 3]]
    assert sum("safe to delete" in message for message in caplog.messages) == 1
