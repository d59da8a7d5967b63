"""Backfill the long-term trade history by replaying the trade topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.caching import cached
from tickweave.feeds.messages import deduplicate_messages
from tickweave.feeds.trades import accepted_trades, decode_trades
from tickweave.folders import Location
from tickweave.functions.clock import (
    DAY,
    MICROSECOND,
    MINUTE,
    timestamp_literal,
    format_to_seconds,
)
from tickweave.functions.keys import null_safe_join_condition
from tickweave.plans.records import newest
from tickweave.schemas import TRADE_COLUMNS, TRADE_DEDUP_KEY
from tickweave.sinks.minutes import MinuteSet, time_partition_columns
from tickweave.sinks.partitions import append_missing_by_minute, replace_partitions
from tickweave.streaming.runner import LiveTable, StreamStorage

HISTORY_SCHEMA = f"{schemas.TRADES}, ts_text string, origin string"


def start_backfill(
    messages: DataFrame, stored_trades: DataFrame, storage: StreamStorage
) -> LiveTable:
    """Append the topic's trades to a history table seeded from ``stored_trades``.

    Stored trades have random IDs, so incoming trades are matched against them by value within the same minutes.
    Topic trades are partitioned by receive time, which is stable across replays, and deduplicated by their
    deterministic IDs. Batch retries and replays without a checkpoint are therefore idempotent, and each batch reads
    about as much data as it contains.
    """
    store_location = storage.table / "origin=store"
    topic_location = storage.table / "origin=topic"
    import_marker = storage.table / "_imported"
    seed_rows = _to_history_rows(stored_trades).withColumns(
        time_partition_columns("ts", DAY)
    )
    if not import_marker.exists():
        replace_partitions(
            seed_rows.sortWithinPartitions("period", "minute"), store_location, "period"
        )
        import_marker.touch()
    high_water_mark = _get_high_water_mark(
        store_location, seed_rows.drop("period").schema
    )

    def append_new_trades(batch: DataFrame, _: int) -> None:
        with cached(
            _to_history_rows(
                accepted_trades(decode_trades(deduplicate_messages(batch)))
            )
        ) as incoming:
            new_trades = _exclude_stored_trades(
                incoming, store_location, high_water_mark
            )
            append_missing_by_minute(
                new_trades,
                topic_location,
                "uuid",
                col("written_at"),
                storage.partition_width,
            )

    return LiveTable(
        storage.progress.start_batches(messages, append_new_trades),
        lambda: storage.table.read(HISTORY_SCHEMA),
    )


def _get_high_water_mark(
    store_location: Location, schema: StructType
) -> datetime | None:
    """Return the end of the latest minute with a stored trade, using the last daily partition's Parquet footers."""
    day_partitions = [
        name
        for name in store_location.names()
        if name.removeprefix("period=")[:1].isdigit()
    ]
    last_minute = (
        newest(
            store_location.by_footers()
            .read(schema, day_partitions[-1:])
            .select("minute")
        )
        .first()
        .now
    )
    return (
        None
        if last_minute is None
        else datetime.min + last_minute * MINUTE + (MINUTE - MICROSECOND)
    )


def _exclude_stored_trades(
    incoming: DataFrame, store_location: Location, high_water_mark: datetime | None
) -> DataFrame:
    """Drop incoming trades that match a stored trade. Most are past the high-water mark and skip the anti join."""
    may_be_stored = coalesce(
        col("ts") <= timestamp_literal(high_water_mark), lit(False)
    )
    candidates = incoming.filter(may_be_stored).alias("old")
    stored = MinuteSet.of(
        candidates.withColumns(time_partition_columns("ts", DAY)), DAY
    ).read(store_location, f"{schemas.TRADES}, minute bigint")
    existing_keys = stored.select(*TRADE_DEDUP_KEY).distinct().alias("known")
    unmatched = candidates.join(
        existing_keys,
        null_safe_join_condition("old", "known", TRADE_DEDUP_KEY),
        "left_anti",
    )
    return incoming.filter(~may_be_stored).union(unmatched)


def _to_history_rows(trades: DataFrame) -> DataFrame:
    return trades.select(*TRADE_COLUMNS, format_to_seconds("ts").alias("ts_text"))
