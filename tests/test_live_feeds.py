"""Test streaming rate limits, quarantine, alternative sinks, late data and supervision."""

import logging
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    land,
    collect_rows,
    run_sql,
    spark_options,
    make_trade,
    make_trade_message,
)
from tickweave import limits, schemas
from tickweave.functions.clock import MINUTE
from tickweave.queries import streams
from tickweave.settings import (
    FeedSettings,
    Settings,
    SinkSettings,
    SourceSettings,
    SummarySettings,
)
from tickweave.sources.streams import (
    kafka_records_to_messages,
    reader_options,
    stream_files,
)
from tickweave.statements import load_statement
from tickweave.streaming.bursts import start_trade_bursts
from tickweave.streaming.closed_minutes import report_late_trades, start_closed_minutes
from tickweave.streaming.ingest import read_live_table, start_ingest
from tickweave.streaming.price_check import start_price_check
from tickweave.streaming.runner import CheckpointConfig, StreamStorage
from tickweave.streaming.supervisor import StreamsFailedError, run_streams, supervise

# Intentionally malformed payload.
TRUNCATED_MESSAGE = (0, 9, timestamp_at(0), b'{"base": "alp\xff')


@pytest.fixture
def feed(spark, tmp_path) -> FeedSettings:
    """Return settings for a feed of two trade message files with an offset gap and one duplicate message."""
    for messages in (
        [make_trade_message(0), make_trade_message(63)],
        [make_trade_message(63), make_trade_message(64), TRUNCATED_MESSAGE],
    ):
        land(tmp_path / "topic", create_arrow_table(messages, schemas.MESSAGES))
    return FeedSettings(
        source=SourceSettings(path=str(tmp_path / "topic"), max_files_per_batch=1),
        sink=SinkSettings(path=str(tmp_path / "table")),
        checkpoint=str(tmp_path / "progress"),
        quarantine=str(tmp_path / "quarantine"),
    )


def create_micro_batch_stream(spark, tmp_path, *batches):
    for trades in batches:
        land(tmp_path / "trades", create_arrow_table(trades, schemas.TRADES))
    return stream_files(
        spark,
        SourceSettings(path=str(tmp_path / "trades"), max_files_per_batch=1),
        schemas.TRADES,
    )


def test_ingest_limits_batch_size_and_quarantines_invalid_messages(
    spark, feed, folder, caplog
):
    with caplog.at_level(logging.INFO, "tickweave"):
        start_ingest(spark, "trades", replace(feed, ttl_seconds=60)).awaitTermination()
    trades_df = read_live_table(spark, "trades", feed)
    assert_same_rows(
        trades_df.select("offset_no", "expires_at"),
        [(0, timestamp_at(60)), (63, timestamp_at(60)), (64, timestamp_at(60))],
    )
    assert [
        read_live_table(spark, "trades", feed, now).count()
        for now in (timestamp_at(59), timestamp_at(60))
    ] == [3, 0]
    assert collect_rows(
        (folder / "quarantine").read(f"{schemas.MESSAGES}, reason string")
    ) == [(*TRUNCATED_MESSAGE, "not_object")]
    assert "trades batch 0: read 2 messages, wrote 2 rows." in caplog.messages
    assert "trades batch 1: read 2 messages, wrote 1 rows." in caplog.messages
    for output_overrides in ({"quarantine": None}, {"sink": SinkSettings("console")}):
        with pytest.raises(ValueError, match="new checkpoint"):
            start_ingest(
                spark,
                "trades",
                replace(feed, checkpoint=(folder / "lost").uri, **output_overrides),
            )


def test_ingest_supports_console_sink(spark, feed, folder, caplog):
    with caplog.at_level(logging.INFO, "tickweave"):
        start_ingest(
            spark, "trades", replace(feed, sink=SinkSettings("console"))
        ).awaitTermination()
    assert "trades batch 0: read 2 messages, wrote 2 rows." in caplog.messages
    assert not (folder / "table").exists()


def test_stream_failure_is_reported_without_stopping_other_streams(
    spark, feed, folder, caplog
):
    invalid_sink_feed = replace(
        feed, sink=SinkSettings("no.such.connector"), checkpoint=(folder / "relay").uri
    )
    with pytest.raises(StreamsFailedError) as exc_info:
        run_streams(
            spark,
            Settings(ingest={"trades": feed}, relay={"trades": invalid_sink_feed}),
        )
    assert list(exc_info.value.failures) == ["relay.trades"]
    assert "trades batch 0: 0 messages delivered, 2 failed." in caplog.messages
    assert read_live_table(spark, "trades", feed).count() == 3


def test_restarted_stream_resumes_from_failed_batch(spark, folder, tmp_path):
    trades_df = create_micro_batch_stream(
        spark, tmp_path, [make_trade(0, 0)], [make_trade(1, 1)]
    )
    attempted_batch_ids = []

    def fail_once(_, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise ConnectionError

    supervise(
        {"flaky": lambda: CheckpointConfig(folder).start_batches(trades_df, fail_once)},
        restarts=1,
        pause_seconds=0,
    )
    assert attempted_batch_ids == [0, 1, 1]


def test_kafka_reader_options_set_rate_limit_and_tolerate_data_loss():
    source = SourceSettings(
        "kafka",
        None,
        "broker.invalid:9092",
        "trades",
        "readers",
        max_messages_per_batch=100,
    )
    assert reader_options(source) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades",
        "kafka.group.id": "readers",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "failOnDataLoss": "false",
    }


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    received_at = datetime(2024, 3, 10, 2, 30)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = spark.createDataFrame(
        [(2, 7, received_at.replace(tzinfo=UTC), b"{}")], schema
    )
    assert collect_rows(kafka_records_to_messages(records_df)) == [
        (2, 7, received_at, b"{}")
    ]


def test_late_trade_merges_bursts_across_hour_boundary(spark, folder, tmp_path):
    initial_trades = [
        make_trade(0, 3570),
        make_trade(1, 3630),
        make_trade(2, 3660.000001),
    ]
    trades_df = create_micro_batch_stream(
        spark, tmp_path, initial_trades, [make_trade(3, 3600, direction="sell")]
    )
    bursts_df = start_trade_bursts(trades_df, StreamStorage(folder)).result()
    expected = [
        (timestamp_at(3570), timestamp_at(3630), 3, 2),
        (timestamp_at(3660.000001), timestamp_at(3660.000001), 1, 1),
    ]
    assert_same_rows(
        bursts_df.select("started_at", "ended_at", "trades", "buy_trades"), expected
    )


def test_late_tick_updates_price_checks_in_later_partitions(spark, folder, tmp_path):
    for index, (seconds, price) in enumerate([(300, "10"), (0, "20")]):
        land(
            tmp_path / "prices",
            create_arrow_table(
                [(f"p{index}", "alpha", price, timestamp_at(seconds))], schemas.PRICES
            ),
        )
    prices_df = stream_files(
        spark,
        SourceSettings(path=str(tmp_path / "prices"), max_files_per_batch=1),
        schemas.PRICES,
    )
    trades_df = create_micro_batch_stream(
        spark,
        tmp_path,
        [make_trade(index, seconds) for index, seconds in enumerate([59, 359, 360])],
    )
    checked_df = start_price_check(
        trades_df, prices_df, StreamStorage(folder, partition_width=MINUTE)
    ).result()
    assert_same_rows(
        checked_df.select("ts", "low_price", "off_market"),
        [(timestamp_at(359), 20.0, True), (timestamp_at(360), 10.0, False)],
    )


def test_summary_stream_reads_from_live_table(spark, feed, folder):
    run_streams(spark, Settings(ingest={"trades": feed}))
    summary_settings = SummarySettings(
        SourceSettings(path=feed.sink.path),
        (folder / "bursts").uri,
        partition_minutes=5,
    )
    run_streams(spark, Settings(summary={"trade_bursts": summary_settings}))
    assert collect_rows(
        (folder / "bursts" / "table").read("base string, trades bigint")
    ) == [("alpha", 3)]


def test_configured_summary_refreshes_dashboard_from_live_tables(
    spark, awkward_dir, folder
):
    dashboard_df = streams.live_dashboard_run(spark, awkward_dir, folder.uri)
    trade_source, price_source = (
        SourceSettings(path=(folder / topic / "table").uri)
        for topic in ("trades", "prices")
    )
    summary_settings = SummarySettings(
        trade_source, (folder / "standing").uri, price_source=price_source
    )
    with pytest.raises(StreamsFailedError):
        run_streams(spark, Settings(summary={"dashboard": summary_settings}))
    run_streams(
        spark,
        Settings(
            summary={
                "dashboard": replace(
                    summary_settings, markets=f"{awkward_dir}/stored_markets.parquet"
                )
            }
        ),
    )
    refreshed_df = (folder / "standing" / "table").read(dashboard_df.schema)
    assert_same_rows(
        refreshed_df, run_sql(load_statement("live_dashboard_run"), awkward_dir)
    )


def test_late_trade_does_not_update_closed_minute(spark, folder, tmp_path):
    batches = [
        [make_trade(0, 0), make_trade(1, 590)],
        [make_trade(2, 30), make_trade(3, 700)],
        [make_trade(4, 710)],
        [make_trade(5, 45)],
    ]
    for trades in batches:
        land(tmp_path / "trades", create_arrow_table(trades, schemas.TRADES))
        closed_minutes_df = start_closed_minutes(
            SourceSettings(path=str(tmp_path / "trades")), StreamStorage(folder)
        ).result()
    assert collect_rows(closed_minutes_df) == [("alpha", timestamp_at(0), 2, 2.0)]
    assert (
        report_late_trades((folder / "trades").read(schemas.TRADES), closed_minutes_df)
        == 1
    )


def test_closed_minutes_drop_only_late_trades(spark, sample_dir):
    with spark_options(spark, {limits.BATCH_BYTES_PER_TASK.option: 16_000}):
        closed_counts = {
            (base, minute): count
            for base, minute, count, _ in collect_rows(
                streams.stream_closed_minutes(spark, sample_dir)
            )
        }
    bounds = collect_rows(run_sql(load_statement("closed_minute_bounds"), sample_dir))
    assert closed_counts.keys() <= {(base, minute) for base, minute, *_ in bounds}
    for base, minute, on_time_count, total_count, must_be_closed in bounds:
        if must_be_closed or (base, minute) in closed_counts:
            assert on_time_count <= closed_counts.get((base, minute), 0) <= total_count
