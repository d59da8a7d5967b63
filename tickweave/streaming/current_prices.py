"""A table with each coin's current price, upserted from the live price topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from tickweave.feeds.prices import (
    ARRIVAL_ORDER,
    extract_message_ticks,
    parse_price_ticks,
)
from tickweave.functions.aggregates import latest
from tickweave.functions.clock import SECOND, floor_time
from tickweave.sinks.merge_table import MergeTable
from tickweave.streaming.runner import LiveTable, StreamStorage

# Each row stores its message's arrival order, so an out-of-order message from the same second cannot overwrite it.
CURRENT_PRICES_SCHEMA = """
    base string, price double, ts timestamp_ntz, origin string,
    received_at timestamp_ntz, partition_no int, offset_no bigint
"""
COIN_BUCKETS = 8


def coin_bucket() -> Column:
    return pmod(xxhash64("base"), lit(COIN_BUCKETS)).cast("string")


def start_current_prices(
    messages: DataFrame, stored_prices: DataFrame | None, storage: StreamStorage
) -> LiveTable:
    """Upsert each coin's latest valid price, optionally seeded from ``stored_prices``. Messages take precedence on ties."""
    table = MergeTable(storage.table, CURRENT_PRICES_SCHEMA, "bucket", coin_bucket())
    if stored_prices is not None:
        table.merge(
            "store", parse_price_ticks(stored_prices), _get_latest_stored_prices
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = extract_message_ticks(batch).withColumns(
            {"ts": floor_time("received_at", SECOND), "origin": lit("topic")}
        )
        table.merge(batch_id, _get_latest_prices(updates), _get_latest_prices)

    return LiveTable(
        storage.progress.start_batches(messages, upsert_batch),
        lambda: table.read().drop(*ARRIVAL_ORDER),
    )


def _get_latest_stored_prices(stored_ticks: DataFrame) -> DataFrame:
    return stored_ticks.groupBy("base").agg(
        latest("price").alias("price"),
        F.max("ts").alias("ts"),
        lit("store").alias("origin"),
    )


def _get_latest_prices(offers: DataFrame) -> DataFrame:
    latest_record = F.max(struct("ts", *ARRIVAL_ORDER, "price", "origin"))
    return (
        offers.groupBy("base")
        .agg(latest_record.alias("winner"))
        .select("base", "winner.*")
    )
