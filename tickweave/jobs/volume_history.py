"""Hourly volume history, built incrementally from daily loads and retained after the source trades expire."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickweave.caching import cached
from tickweave.folders import Location
from tickweave.functions.clock import (
    HOUR,
    date_of,
    floor_time,
    timestamp_literal,
    parse_filename_time,
    format_filename_time,
)
from tickweave.plans.records import filter_valid_volume_trades
from tickweave.sinks.merge_table import MergeTable

log = logging.getLogger(__name__)

HISTORY_KEY = ["base", "exchange", "hour_start"]
HISTORY_SCHEMA = """
    base string, exchange string, hour_start timestamp_ntz,
    trades bigint, volume double, loads bigint, last_written_at timestamp_ntz
"""


def filter_since_last_load(trades: DataFrame, table: MergeTable) -> DataFrame:
    """Return trades written after the table's last load. Each batch must be named after its last write time."""
    table.recover()
    applied_batches = table.applied_batches()
    return (
        trades.filter(
            col("written_at")
            > timestamp_literal(parse_filename_time(applied_batches[-1]))
        )
        if applied_batches
        else trades
    )


def update_volume_history(trades: DataFrame, location: Location) -> DataFrame:
    """Merge the trades written since the last run into the history table, day by day, and return the table.

    Each load is applied once and recorded, so its trades are never reprocessed. A late-arriving trade updates the
    hour of its event time, however old. If a run loads a partial day, the next run adds the remainder.
    """
    history = MergeTable(
        location, HISTORY_SCHEMA, "day", date_of("hour_start").cast("string")
    )
    loads = (
        filter_valid_volume_trades(filter_since_last_load(trades, history))
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy(date_of("written_at").alias("load_date"), *HISTORY_KEY)
        .agg(
            count("*").alias("trades"),
            F.sum("volume").alias("volume"),
            lit(1).alias("loads"),
            F.max("written_at").alias("last_written_at"),
        )
    )
    with cached(loads):
        for load_date, last_written_at in sorted(
            loads.groupBy("load_date").agg(F.max("last_written_at")).collect()
        ):
            history.merge(
                format_filename_time(last_written_at),
                loads.filter(loads.load_date == load_date),
                _merge_hourly_totals,
            )
            log.info(
                "Merged the trades written until %s into the volume history.",
                last_written_at,
            )
    return history.read()


def _merge_hourly_totals(rows: DataFrame) -> DataFrame:
    """Add new hourly totals to any stored totals. Two partial loads from the same day count as one load."""
    last_written_at = F.max("last_written_at")
    is_same_load_date = (count("*") > 1) & (
        date_of(F.min("last_written_at")) == date_of(last_written_at)
    )
    return rows.groupBy(*HISTORY_KEY).agg(
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
        (F.sum("loads") - is_same_load_date.cast("int")).alias("loads"),
        last_written_at.alias("last_written_at"),
    )
