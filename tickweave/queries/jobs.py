"""Batch queries that write tables."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas
from tickweave.folders import resolve_output_folder
from tickweave.functions.clock import DAY, HOUR
from tickweave.jobs import (
    coin_dashboard,
    market_catchup,
    market_load,
    market_upsert,
    recovery,
    retention,
    trade_upkeep,
    volume_history,
)
from tickweave.jobs.archive import TradeArchive
from tickweave.jobs.market_sketches import update_market_sketches
from tickweave.plans import content_audit, dashboard, estimates
from tickweave.queries.reports import DEFAULT_COIN
from tickweave.settings import SinkSettings
from tickweave.sinks.partitions import overwrite_serving_table
from tickweave.sources.market_files import parse_market_lines
from tickweave.sources.tables import Tables


def market_collect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Export the market API responses for the tracked coins to one CSV file per day.

    Writes ``YYYY-MM-DD_markets.csv``, dated the day after each fetch, and records failed and malformed responses in
    ``skipped_replies``.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "market-files")
    return market_load.collect_markets(
        tables["market_replies"], tables["tracked_coins"], folder, dates
    )


def market_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Load the landed market files into the markets table, applying the schema by column position.

    Writes ``markets``, partitioned by the date in each file name. Reloading a day overwrites its partition.
    """
    landed = parse_market_lines(
        Tables(spark, data_dir).spread("market_csv_lines"), dates
    )
    table = resolve_output_folder(spark, output_dir, "market-load") / "markets"
    market_load.load_markets(landed, table)
    return table.read(schemas.MARKETS)


def market_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Export API responses to CSV files, load them alongside the stored markets, and summarize the table.

    Writes ``csv`` and ``markets``. Safe to rerun if interrupted between the two stages.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "market-daily")
    table = folder / "markets"
    market_load.import_history(tables["stored_markets"], table)
    markets = market_load.run_daily(
        tables["market_replies"], tables["tracked_coins"], folder / "csv", table, dates
    )
    return market_load.summarize_loads(markets)


def market_warehouse_catchup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: SinkSettings | None = None,
) -> DataFrame:
    """Backfill missing warehouse days from landed files, falling back to API responses, and report each day's status.

    Writes ``csv`` and a ``journal`` of its loads. ``warehouse`` defaults to a ``markets`` table initialized from
    the store. Days already in the warehouse are left unchanged.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "market-catchup")
    if warehouse is None:
        warehouse = SinkSettings(path=(folder / "markets").uri)
        market_load.import_history(tables["stored_markets"], folder / "markets")
    sources = (
        tables[name] for name in ("market_csv_lines", "market_replies", "tracked_coins")
    )
    return market_catchup.backfill_markets(*sources, warehouse, folder)


def market_snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed market files into a table with one row per market and day.

    Writes ``markets``, where incoming rows replace stored ones. Rows missing a market key go to ``quarantine``.
    A rerun merges only new files.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "market-upsert")
    landed = parse_market_lines(tables.spread("market_csv_lines"))
    return market_upsert.upsert_markets(tables["stored_markets"], landed, folder)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's serving table with each coin's live price, trading activity and listings.

    Live means written within the last hour. Listings come from the latest snapshot.
    """
    tables = Tables(spark, data_dir)
    overview = dashboard.coin_overview(
        tables["stored_trades"], tables["stored_prices"], tables["stored_markets"]
    )
    return overwrite_serving_table(
        overview, resolve_output_folder(spark, output_dir, "dashboard")
    )


def selected_coin_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coin: str = DEFAULT_COIN,
) -> DataFrame:
    """Write the serving tables for a coin's seven live panels, and return their chart series.

    Writes each full panel under the name of its query. An unknown coin produces empty panels.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "coin-dashboard")
    panels = coin_dashboard.write_panel_tables(
        tables["stored_trades"], tables["stored_prices"], coin, folder
    )
    return coin_dashboard.get_panel_series(panels)


def live_store_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    lifetime: timedelta = HOUR,
) -> DataFrame:
    """Copy the trades and prices that are still within their time to live (TTL).

    Writes ``trades`` and ``prices``, and logs the expired row count for each. Age is measured from write time.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "live-stores")
    return retention.expire_live_stores(
        tables["stored_trades"], tables["stored_prices"], folder, now, lifetime
    )


def raw_message_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    lifetime: timedelta = DAY,
) -> DataFrame:
    """Copy the raw messages within the retention period, and report what is retained per partition.

    Writes ``trades`` and ``prices``, with the retained messages deduplicated but otherwise unchanged.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "retained-messages")
    return retention.apply_message_retention(
        tables["trade_messages"], tables["price_messages"], folder, now, lifetime
    )


def market_file_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    lifetime: timedelta = 2 * DAY,
) -> DataFrame:
    """Copy the unexpired market files, and report each file's retention status.

    Writes the retained ``lines`` and a manifest of all ``files``. Expiry applies to whole files, by upload time.
    """
    folder = resolve_output_folder(spark, output_dir, "retained-files")
    return retention.expire_market_files(
        Tables(spark, data_dir)["market_csv_lines"], folder, lifetime, now
    )


def trade_archive_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Land the store's new trades as hourly batches, and compact closed batches into a few large files per day.

    Writes ``batches``, ``archive`` and a ``report`` of file, byte and row counts before and after. Returns every trade
    with its storage tier. Days without new trades are left unchanged.
    """
    archive = TradeArchive(
        resolve_output_folder(spark, output_dir, "trade-archive"), target_bytes
    )
    archive.land(Tables(spark, data_dir)["stored_trades"])
    archive.compact()
    return archive.read()


def trade_replay_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate trades replayed by restarts, and write the result.

    Duplicates share the same market, direction, price, volume and timestamp. The earliest write is kept.
    """
    deduplicated = trade_upkeep.deduplicate_trades(
        Tables(spark, data_dir)["stored_trades"]
    )
    return overwrite_serving_table(
        deduplicated, resolve_output_folder(spark, output_dir, "cleaned-trades")
    )


def trade_usd_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trades with missing USD prices filled in, and report the repair method for each.

    A price quoted in another asset is converted using that asset's latest tick, if it is less than an hour old.
    """
    tables = Tables(spark, data_dir)
    repaired = trade_upkeep.with_repaired_usd_prices(
        tables["stored_trades"], tables["stored_prices"]
    )
    table = overwrite_serving_table(
        repaired, resolve_output_folder(spark, output_dir, "repaired-trades")
    )
    return table.select("uuid", "base", "quote", "ts", "price_usd", "repair")


def trade_republish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored trades as feed messages, for other consumers to replay.

    The output directory acts as the topic. A rerun appends only trades that have not been published yet.
    """
    topic = resolve_output_folder(spark, output_dir, "republished-trades")
    trade_upkeep.republish(
        Tables(spark, data_dir).spread("stored_trades"), SinkSettings(path=topic.uri)
    )
    return topic.read(trade_upkeep.REPUBLISHED_SCHEMA)


def trade_message_faults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid trade messages with their raw payloads, and report the failure reason for each.

    A ``rejected`` message has no valid timestamp and never reaches the store. The others are stored but suspect.
    """
    invalid_messages = content_audit.faulty_trade_messages(
        Tables(spark, data_dir).spread("trade_messages")
    )
    return overwrite_serving_table(
        invalid_messages, resolve_output_folder(spark, output_dir, "faulty-messages")
    ).drop("payload")


def trade_message_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover and write trades whose timestamp or numeric fields require lenient parsing.

    They use the same IDs as the live table, so they can be upserted into it.
    """
    recovered = recovery.recover_trades(
        Tables(spark, data_dir).spread("trade_messages")
    )
    return overwrite_serving_table(
        recovered, resolve_output_folder(spark, output_dir, "recovered-trades")
    )


def volume_history_increment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each day's newly written trades into the hourly volume history.

    The history is retained after the trades expire. A rerun reads only the trades written since the last load.
    """
    history_folder = resolve_output_folder(spark, output_dir, "volume-history")
    return volume_history.update_volume_history(
        Tables(spark, data_dir)["stored_trades"], history_folder
    )


def approx_active_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly cardinality sketches of active markets, and estimate the distinct count per hour and day.

    The sketches can be merged for any longer period after the trades have expired. A rerun adds only the
    trades written since the previous run.
    """
    sketch_folder = resolve_output_folder(spark, output_dir, "market-sketches")
    return estimates.active_markets(
        update_market_sketches(Tables(spark, data_dir)["stored_trades"], sketch_folder)
    )
