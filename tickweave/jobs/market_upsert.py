"""Incremental upserts from newly landed files into a markets table with exactly one row per market and day."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tickweave.caching import cached
from tickweave.folders import Location, Workspace
from tickweave.functions.aggregates import latest
from tickweave.functions.clock import date_of
from tickweave.functions.keys import all_not_null
from tickweave.jobs.market_load import ORIGIN_STORE, ORIGIN_FILES, STORED_COLUMNS
from tickweave.plans.records import get_daily_listings
from tickweave.schemas import MARKET_FIELDS, MARKET_KEY
from tickweave.sinks.batches import append_batch, complete_batches
from tickweave.sinks.merge_table import MergeTable
from tickweave.sinks.partitions import append_missing

# Each row stores its source file and line, so that a late-arriving older file cannot overwrite it.
KEYED_MARKETS_SCHEMA = """
    snapshot_date date, exchange string, base string, quote string, base_symbol string, quote_symbol string,
    volume_usd_24_hr float, price_usd float, volume_percent float, outcome string,
    created_at timestamp_ntz, file_name string, line_no bigint
"""
FILE_ORDER = ["created_at", "file_name", "line_no"]
MERGED_FILES_SCHEMA = "file_name string, created_at timestamp_ntz, lines bigint"


def upsert_markets(
    stored_markets: DataFrame, landed_markets: DataFrame, folder: Location
) -> DataFrame:
    """Upsert the output of ``parse_market_lines`` into the ``markets`` table in ``folder`` and return the table.

    The first run initializes the table with the latest stored row per market and day. A row from a file fully
    replaces a stored row, and the latest file takes precedence regardless of merge order. ``outcome`` records
    whether the market and day appeared in the store, in files or in both. Rows with a null in the market key are
    written to ``quarantine``.

    Merged files are tracked in ``merged_files``. Only day partitions affected by new, appended or re-uploaded
    files are rewritten.
    """
    table = MergeTable(
        folder / "markets",
        KEYED_MARKETS_SCHEMA,
        "day",
        col("snapshot_date").cast("string"),
    )
    if not table.has_applied(ORIGIN_STORE):
        _quarantine(stored_markets, folder, ORIGIN_STORE)
        table.merge(
            ORIGIN_STORE,
            stored_markets,
            lambda rows: get_daily_listings(rows).withColumn("outcome", lit("kept")),
        )

    manifest = folder / "merged_files"
    manifest_batches = complete_batches(manifest)
    files = landed_markets.groupBy("file_name").agg(
        F.max("created_at").alias("created_at"), count("*").alias("lines")
    )
    with Workspace(folder.spark, "new-files") as workspace:
        new_files = workspace.save_lookup(
            files.subtract(manifest.read(MERGED_FILES_SCHEMA, manifest_batches))
        )
        if not new_files.isEmpty():
            with cached(
                landed_markets.join(new_files, "file_name", "left_semi")
            ) as new_rows:
                _quarantine(new_rows, folder, ORIGIN_FILES)
                table.merge(
                    f"{ORIGIN_FILES}-{uuid.uuid4()}",
                    new_rows.filter(all_not_null(MARKET_KEY)),
                    _merge_latest_values,
                )
            append_batch(new_files, manifest, len(manifest_batches))
    return table.read().drop(*FILE_ORDER)


def _merge_latest_values(rows: DataFrame) -> DataFrame:
    """Keep the latest values per market and day. Idempotent, so a failure before the manifest is updated is safe."""
    was_stored = count_if(col("outcome") != "inserted") > 0
    outcome = (
        when(count("file_name") == 0, "kept")
        .when(was_stored, "updated")
        .otherwise("inserted")
    )
    values = struct(
        *(name for name in MARKET_FIELDS if name not in MARKET_KEY), *FILE_ORDER
    )
    return (
        rows.groupBy("snapshot_date", *MARKET_KEY)
        .agg(latest(values, FILE_ORDER).alias("newest"), outcome.alias("outcome"))
        .select("snapshot_date", *MARKET_KEY, "newest.*", "outcome")
    )


def _quarantine(markets: DataFrame, folder: Location, origin: str) -> None:
    null_key_rows = markets.filter(~all_not_null(MARKET_KEY)).select(
        *STORED_COLUMNS, date_of("ts").alias("snapshot_date")
    )
    append_missing(
        null_key_rows,
        folder / "quarantine" / f"origin={origin}",
        "uuid",
        "snapshot_date",
    )
