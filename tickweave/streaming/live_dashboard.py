"""Refresh the dashboard's serving table from the live tables written by the ingest streams."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave import schemas
from tickweave.folders import Location
from tickweave.functions.clock import HOUR, interval
from tickweave.plans.dashboard import coin_overview
from tickweave.settings import SourceSettings
from tickweave.sinks.batches import expiry_folders, read_unexpired
from tickweave.sinks.partitions import overwrite_serving_table
from tickweave.sources.streams import stream_files
from tickweave.streaming.ingest import LIVE_PRICES_SCHEMA, LIVE_TRADES_SCHEMA
from tickweave.streaming.runner import LiveTable, StreamStorage


def build_live_overview(
    trades: Location,
    prices: Location,
    markets: DataFrame,
    ttl: timedelta = HOUR,
    width: timedelta = HOUR,
) -> DataFrame:
    """Build ``coin_overview`` from the live tables' unexpired partitions, given their ``ttl`` and partition ``width``."""
    now = max(
        filter(None, (_get_last_write_time(table, ttl) for table in (trades, prices))),
        default=None,
    )
    live_trades = read_unexpired(trades, LIVE_TRADES_SCHEMA, now, width)
    return coin_overview(
        live_trades,
        read_unexpired(prices, LIVE_PRICES_SCHEMA, now, width),
        markets,
        ttl,
    )


def start_dashboard_refresh(
    trades: SourceSettings,
    prices: SourceSettings,
    markets: Location,
    storage: StreamStorage,
    ttl: timedelta = HOUR,
) -> LiveTable:
    """Overwrite the serving table with the ``build_live_overview`` result whenever a batch lands in either live table."""
    spark = storage.folder.spark

    def build_overview() -> DataFrame:
        tables = (Location(spark, source.path) for source in (trades, prices))
        return build_live_overview(
            *tables, markets.read(schemas.MARKETS), ttl, storage.partition_width
        )

    trigger_stream = stream_files(spark, trades, "uuid string").union(
        stream_files(spark, prices, "uuid string")
    )
    query = storage.progress.start_batches(
        trigger_stream,
        lambda *_: overwrite_serving_table(build_overview(), storage.table),
    )
    return LiveTable(query, lambda: storage.table.read(build_overview().schema))


def _get_last_write_time(table: Location, ttl: timedelta) -> datetime | None:
    latest_partition = table.read(
        "expires_at timestamp_ntz", expiry_folders(table)[-1:]
    )
    return latest_partition.agg(F.max("expires_at") - interval(ttl)).first()[0]
