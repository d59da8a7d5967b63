"""Streaming queries that process all available input in the data folder, then stop and return their table."""

from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.feeds.messages import PRICES_TOPIC, TRADES_TOPIC, both_topics
from tickweave.folders import Location, resolve_output_folder
from tickweave.functions.clock import HOUR, MINUTE
from tickweave.settings import FeedSettings, Settings, SinkSettings, load_settings
from tickweave.sinks.partitions import overwrite_serving_table
from tickweave.sources.tables import Tables
from tickweave.streaming import ingest, rollups
from tickweave.streaming.backfill import start_backfill
from tickweave.streaming.board import COIN_BOARD_SCHEMA
from tickweave.streaming.bursts import start_trade_bursts
from tickweave.streaming.closed_minutes import report_late_trades, start_closed_minutes
from tickweave.streaming.current_prices import start_current_prices
from tickweave.streaming.dedup import start_payload_dedup
from tickweave.streaming.expiring import start_expiring_tables
from tickweave.streaming.live_dashboard import build_live_overview
from tickweave.streaming.price_alerts import start_price_alerts
from tickweave.streaming.price_check import start_price_check
from tickweave.streaming.rate_log import start_rate_log
from tickweave.streaming.runner import StreamStorage
from tickweave.streaming.supervisor import run_streams

TOPIC_TABLES = {TRADES_TOPIC: "trade_messages", PRICES_TOPIC: "price_messages"}

# Maximum number of restarts for a failed feed when feeds run concurrently.
RESTARTS = 1

SUMMARY_SETTINGS = Path(ingest.__file__).with_name("live_summaries.toml")


def feed_relay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both raw feeds unchanged to one folder per topic and return a delivery report.

    Writes ``trades/table`` and ``prices/table``, then reads them back to report each message's length and
    digest.
    """
    feeds = _build_feed_settings(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir, "relay")
    )
    run_streams(spark, Settings(relay=feeds), RESTARTS)
    published = (
        Location(spark, feed.sink.path).read(schemas.MESSAGES)
        for feed in feeds.values()
    )
    return ingest.delivery_report(both_topics(*published))


def trade_stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the trade topic into the live trades table.

    Writes ``trades/table``, whose rows expire an hour after receipt. Messages that are not JSON objects or lack a
    timestamp in epoch milliseconds go to ``trades/quarantine``.
    """
    return _run_ingest(spark, data_dir, output_dir, TRADES_TOPIC).drop("written_at")


def price_stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the price topic into the live prices table, one row per message and coin.

    Writes ``prices/table``, whose rows store the price as a string and expire an hour after receipt. Messages that
    are not JSON objects go to ``prices/quarantine``.
    """
    return _run_ingest(spark, data_dir, output_dir, PRICES_TOPIC)


def live_feeds_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest both topics concurrently and reconcile input messages with output rows.

    Writes ``trades`` and ``prices``. Returns counts of messages received, rows stored and messages that
    produced no rows, per topic, partition and hour.
    """
    tables = Tables(spark, data_dir)
    feeds = _build_feed_settings(
        tables, resolve_output_folder(spark, output_dir, "live-feeds")
    )
    run_streams(spark, Settings(ingest=feeds), RESTARTS)
    ingest_counts = (
        ingest.reconcile_ingest_counts(
            tables[TOPIC_TABLES[topic]], ingest.read_live_table(spark, topic, feed)
        )
        for topic, feed in feeds.items()
    )
    return both_topics(*ingest_counts)


def live_dashboard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new messages from both topics, then refresh the dashboard table from the live tables.

    Writes ``trades``, ``prices`` and ``dashboard``. Run it on a schedule to serve the dashboard without a
    separate store. A refresh reads only unexpired hourly partitions.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-dashboard")
    feeds = _build_feed_settings(tables, folder)
    run_streams(spark, Settings(ingest=feeds), RESTARTS)
    live_tables = (Location(spark, feed.sink.path) for feed in feeds.values())
    return overwrite_serving_table(
        build_live_overview(*live_tables, tables["stored_markets"]),
        folder / "dashboard",
    )


def live_tables_expiry_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lifetime: timedelta = HOUR,
) -> DataFrame:
    """Stream both topics into live tables with a row TTL, by default one hour from receipt.

    Writes ``trades`` and ``prices``, and deletes each ten-minute partition as its rows expire. Returns the rows
    still visible at the end, using the latest receive timestamp across both topics as the current time.
    """
    messages = both_topics(*map(Tables(spark, data_dir).stream, TOPIC_TABLES.values()))
    storage = StreamStorage(
        resolve_output_folder(spark, output_dir, "expiring-tables"),
        partition_width=10 * MINUTE,
    )
    return start_expiring_tables(messages, storage, lifetime).result()


def live_summaries_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | Path = SUMMARY_SETTINGS,
) -> DataFrame:
    """Run the summary streams for both topics from one settings file and return the coin board.

    Writes ``current_prices``, ``message_counts`` and ``coin_board``, which stores price-checked trades in ``checked``.
    Every micro-batch refreshes them. The ``feeds`` command runs the same file's streams continuously.
    """
    folder = resolve_output_folder(spark, output_dir, "live-summaries")
    settings = load_settings(settings_file, DATA_DIR=data_dir, OUTPUT_DIR=folder.uri)
    run_streams(spark, settings, RESTARTS)
    return StreamStorage(
        Location(spark, settings.summary["coin_board"].folder)
    ).table.read(COIN_BOARD_SCHEMA)


def trade_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the trade store from the trade topic without duplicating existing trades.

    Writes ``table``, partitioned by ``origin`` and period. Its rows never expire.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "trade-history")
    return start_backfill(
        tables.stream("trade_messages"), tables["stored_trades"], storage
    ).result()


def latest_price_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each coin's latest price from the price topic into a table seeded from the price store.

    Writes ``table``, with one row per coin. A late message never overwrites a newer price.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "current-prices")
    return start_current_prices(
        tables.stream("price_messages"), tables["stored_prices"], storage
    ).result()


def message_rate_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log trade feed throughput in windows that close on the first message after one minute has elapsed.

    Writes the closed windows to ``table`` and one line of text per window to ``log``.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "rate-log")
    return start_rate_log(tables.source("trade_messages"), storage).result()


def stream_messages_per_minute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count messages and bytes for both topics in one-minute tumbling windows.

    Writes ``table``. A late message updates its window.
    """
    messages = both_topics(*map(Tables(spark, data_dir).stream, TOPIC_TABLES.values()))
    return rollups.start_message_counts(
        messages, _create_stream_home(spark, output_dir, "message-counts")
    ).result()


def stream_trade_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate trade messages by payload.

    Writes the deduplicated messages to ``table``. Duplicates are matched on payload bytes, regardless of offset.
    """
    messages = Tables(spark, data_dir).stream("trade_messages")
    return (
        start_payload_dedup(
            messages, _create_stream_home(spark, output_dir, "distinct-trades")
        )
        .result()
        .drop("payload")
    )


def stream_price_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw price topic into one-minute candles per coin.

    Writes ``table``. A late message updates its candle.
    """
    messages = Tables(spark, data_dir).stream("price_messages")
    candles = rollups.start_price_candles(
        messages, _create_stream_home(spark, output_dir, "price-candles")
    )
    return candles.result().drop("opened_by", "closed_by")


def stream_sliding_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each coin's volume from the raw trade topic in five-minute windows that slide every minute.

    Writes ``table``. Each trade is assigned to five windows by event time, regardless of how late it arrives.
    """
    messages = Tables(spark, data_dir).stream("trade_messages")
    return rollups.start_sliding_volume(
        messages, _create_stream_home(spark, output_dir, "sliding-volume")
    ).result()


def stream_closed_minutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each coin's finalized per-minute volume, with ten minutes of allowed lateness.

    Writes ``table`` and logs the number of late trades dropped.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "closed-minutes")
    closed_windows = start_closed_minutes(
        tables.source("stored_trades"), storage
    ).result()
    report_late_trades(tables["stored_trades"], closed_windows)
    return closed_windows


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a coin's price has moved 2% since its last alert.

    Writes ``table``. Alerts are numbered per coin, and the first uses the coin's first tick as its reference price.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "price-alerts")
    return start_price_alerts(tables.source("stored_prices"), storage).result()


def stream_trade_price_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag trades priced outside the price feed's range over the preceding five minutes.

    Writes the trades to ``table`` and each coin's per-minute price ranges to ``ranges``. A trade is ``off_market``
    if its price is more than 1% outside the five-minute range.
    """
    tables = Tables(spark, data_dir)
    storage = _create_stream_home(spark, output_dir, "price-check")
    return start_price_check(
        tables.stream("stored_trades"), tables.stream("stored_prices"), storage
    ).result()


def stream_trade_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each market's trades into bursts separated by gaps of more than 30 seconds.

    Writes ``table``. A late trade may extend a burst or merge two bursts.
    """
    trades = Tables(spark, data_dir).stream("stored_trades")
    return start_trade_bursts(
        trades, _create_stream_home(spark, output_dir, "trade-bursts")
    ).result()


def _create_stream_home(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> StreamStorage:
    return StreamStorage(resolve_output_folder(spark, output_dir, purpose))


def _build_feed_settings(tables: Tables, folder: Location) -> dict[str, FeedSettings]:
    return {
        topic: FeedSettings(
            source=tables.source(table_name),
            sink=SinkSettings(path=(folder / topic / "table").uri),
            checkpoint=(folder / topic / "progress").uri,
            quarantine=(folder / topic / "quarantine").uri,
        )
        for topic, table_name in TOPIC_TABLES.items()
    }


def _run_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, topic: str
) -> DataFrame:
    feed = _build_feed_settings(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir, "live-feeds")
    )[topic]
    ingest.start_ingest(spark, topic, feed).awaitTermination()
    return ingest.read_live_table(spark, topic, feed)
