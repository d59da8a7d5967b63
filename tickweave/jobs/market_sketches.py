"""Hourly HyperLogLog sketches of the distinct markets traded, retained after the trades expire."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg

from tickweave.caching import cached
from tickweave.folders import Location
from tickweave.functions.clock import date_of, format_filename_time
from tickweave.jobs.volume_history import filter_since_last_load
from tickweave.plans.estimates import hourly_market_sketches
from tickweave.sinks.merge_table import MergeTable

SKETCHES_SCHEMA = "hour_start timestamp_ntz, trades bigint, sketch binary"


def update_market_sketches(trades: DataFrame, location: Location) -> DataFrame:
    """Merge trades written since the last run, however late, into their hourly sketches, and return the full table."""
    table = MergeTable(
        location, SKETCHES_SCHEMA, "day", date_of("hour_start").cast("string")
    )
    with cached(
        hourly_market_sketches(filter_since_last_load(trades, table))
    ) as new_sketches:
        if last_write_time := new_sketches.agg(F.max("last_written_at")).first()[0]:
            table.merge(
                format_filename_time(last_write_time),
                new_sketches,
                _merge_hourly_sketches,
            )
    return table.read()


def _merge_hourly_sketches(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(
        F.sum("trades").alias("trades"), hll_union_agg("sketch").alias("sketch")
    )
