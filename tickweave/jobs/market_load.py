"""The daily market job: extract API replies to dated CSV files, then load those into the warehouse."""

import logging
from collections.abc import Collection
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, unix_micros

from tickweave import schemas
from tickweave.caching import cached
from tickweave.concurrency import run_concurrently
from tickweave.feeds.replies import explode_reply_markets, parse_tracked_replies
from tickweave.folders import Location, new_temp_location
from tickweave.functions.clock import DAY, date_of, from_epoch_micros, timestamp_literal
from tickweave.functions.numbers import finite_or_null
from tickweave.schemas import MARKET_FIELDS
from tickweave.settings import SinkSettings
from tickweave.sinks.batches import write_batch
from tickweave.sinks.partitions import replace_partitions
from tickweave.sources.market_files import (
    CSV_OPTIONS,
    file_name_for,
    find_market_files,
    read_market_files,
)

log = logging.getLogger(__name__)

# Loaded rows and imported history are stored in separate partitions, so reloading a date preserves its history.
MARKETS_TABLE_SCHEMA = f"{schemas.MARKETS}, snapshot_date date, origin string"
STORED_COLUMNS = ["uuid", *MARKET_FIELDS, "ts"]
ORIGIN_FILES = "files"
ORIGIN_STORE = "store"


def collect_markets(
    replies: DataFrame,
    tracked_coins: DataFrame,
    folder: Location,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Write the tracked coins' markets to one CSV per snapshot date in ``dates`` (default: all), and return them.

    Each CSV is a ``YYYY-MM-DD_markets.csv`` folder of part files, overwritten on rerun. Failed and malformed replies
    never fail the job; each is recorded with its status in the ``skipped_replies`` table under ``folder``.
    """
    spark = replies.sparkSession
    if dates:
        start, end = (datetime.combine(day, time()) for day in (min(dates), max(dates)))
        replies = replies.filter(
            col("fetched_at").between(
                timestamp_literal(start - DAY), timestamp_literal(end)
            )
        )
    parsed_replies = parse_tracked_replies(replies, tracked_coins)
    if dates is not None:
        parsed_replies = parsed_replies.filter(
            parsed_replies.snapshot_date.isin(list(dates))
        )
    markets = explode_reply_markets(parsed_replies)
    staging_folder = new_temp_location(spark, "collected-markets")
    with cached(parsed_replies):
        status_counts = (
            parsed_replies.groupBy("snapshot_date", "coin", "verdict", "status_code")
            .count()
            .collect()
        )
        skipped_replies = parsed_replies.filter(parsed_replies.verdict != "good").drop(
            "items"
        )
        run_concurrently(
            spark,
            [
                partial(
                    markets.write.partitionBy("snapshot_date").parquet,
                    staging_folder.uri,
                ),
                partial(
                    replace_partitions,
                    skipped_replies,
                    folder / "skipped_replies",
                    "snapshot_date",
                ),
            ],
        )
    for day, coin, verdict, status_code, count in status_counts:
        if verdict != "good":
            log.warning(
                "Skipped %d %s replies with status %s for %s on %s.",
                count,
                verdict,
                status_code,
                coin,
                day,
            )

    staged_markets = staging_folder.read(markets.schema)
    days = {row.snapshot_date for row in status_counts if row.verdict == "good"}
    run_concurrently(
        spark, [partial(_write_csv, staged_markets, day, folder) for day in days]
    )
    return staged_markets


def _write_csv(markets: DataFrame, day: date, folder: Location) -> None:
    writer = (
        markets.filter(markets.snapshot_date == day)
        .select(*MARKET_FIELDS)
        .write.mode("overwrite")
    )
    writer.options(header=True, encoding="UTF-8", **CSV_OPTIONS).csv(
        (folder / file_name_for(day)).uri
    )


def load_markets(markets: DataFrame, table: Location) -> None:
    """Write typed rows to the markets table, overwriting earlier loads of the same dates. Other dates are unchanged."""
    _overwrite_date_partitions(markets, table, ORIGIN_FILES)


def store_markets(markets: DataFrame, warehouse: SinkSettings) -> None:
    """Write typed rows to the warehouse: overwrite date partitions for Parquet, or append for a connector's table."""
    if warehouse.is_folder:
        load_markets(markets, Location(markets.sparkSession, warehouse.path))
    else:
        write_batch(markets.select(*STORED_COLUMNS), warehouse, batch_id=0)


def read_warehouse(spark: SparkSession, warehouse: SinkSettings) -> DataFrame:
    """Read the warehouse, reversing any column renames configured in its sink settings."""
    if warehouse.is_folder:
        return Location(spark, warehouse.path).read(schemas.MARKETS)
    df = spark.read.load(warehouse.path, warehouse.format, **warehouse.options)
    df = df.withColumnsRenamed(
        {
            sink_name: name
            for sink_name, name in warehouse.columns.items()
            if name in STORED_COLUMNS
        }
    )
    has_time_zone = dict(df.dtypes)["ts"] == "timestamp"
    return (
        df.withColumn("ts", from_epoch_micros(unix_micros("ts")))
        if has_time_zone
        else df
    )


def load_market_files(
    folder: Location, warehouse: SinkSettings, dates: Collection[date] | None = None
) -> list[date]:
    """Load the CSV files in ``folder`` for ``dates`` (default: all), and return the dates that had a file.

    Reloading a date produces the same ids, so the load is idempotent for a connector's table keyed by id.
    """
    files = find_market_files(folder, dates)
    for day in sorted(set(dates or ()) - files.keys()):
        log.warning("There is no %s in %s.", file_name_for(day), folder.uri)
    if files:
        store_markets(read_market_files(files.values()), warehouse)
    return list(files)


def import_history(stored_markets: DataFrame, table: Location) -> None:
    """Seed the markets table from an existing store, unless it has already been imported."""
    import_marker = table / "_imported"
    if not import_marker.exists():
        _overwrite_date_partitions(
            stored_markets.withColumn("snapshot_date", date_of("ts")),
            table,
            ORIGIN_STORE,
        )
        import_marker.touch()


def _overwrite_date_partitions(
    markets: DataFrame, table: Location, origin: str
) -> None:
    output_df = markets.select(
        *STORED_COLUMNS, "snapshot_date", lit(origin).alias("origin")
    )
    replace_partitions(output_df, table, "snapshot_date", "origin")


def run_daily(
    replies: DataFrame,
    tracked_coins: DataFrame,
    csv_folder: Location,
    table: Location,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Extract the markets to CSV, load the files and return the markets table.

    Both stages overwrite whole dates, so the job is safe to rerun after an interruption at any point.
    """
    collect_markets(replies, tracked_coins, csv_folder, dates)
    load_market_files(csv_folder, SinkSettings(path=table.uri), dates)
    return table.read(MARKETS_TABLE_SCHEMA)


def summarize_loads(markets: DataFrame) -> DataFrame:
    """Return total rows, rows loaded from files, distinct exchanges and USD volume per date and coin."""
    return markets.groupBy("snapshot_date", "base").agg(
        F.count("*").alias("market_rows"),
        count_if(col("origin") == ORIGIN_FILES).alias("new_rows"),
        count_distinct("exchange").alias("exchanges"),
        F.sum(finite_or_null("volume_usd_24_hr")).alias("volume_usd"),
    )
