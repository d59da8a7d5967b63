"""Live trade and price tables with TTL-based retention, enforced as the stream runs."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickweave.caching import cached
from tickweave.concurrency import run_concurrently
from tickweave.feeds.messages import both_topics
from tickweave.folders import Location, OwnedFolderTracker
from tickweave.functions.clock import HOUR, interval, timestamp_literal
from tickweave.schemas import MESSAGE_KEY
from tickweave.sinks.batches import (
    WRITTEN,
    append_expiring,
    expiry_folders,
    live_folders,
    read_unexpired,
)
from tickweave.streaming.ingest import DECODERS
from tickweave.streaming.memory import Clock, OffsetLedger
from tickweave.streaming.runner import LiveTable, StreamStorage

log = logging.getLogger(__name__)

# A retried batch needs its own markers and those of the previous batch.
_RETAINED_BATCHES = 2


def start_expiring_tables(
    messages: DataFrame, storage: StreamStorage, ttl: timedelta = HOUR
) -> LiveTable:
    """Decode messages from ``both_topics`` into the ``trades`` and ``prices`` tables, retaining rows for ``ttl``.

    The current time is the latest receive time on either topic. Messages that arrive expired are never written, and a
    partition is deleted once all its rows have expired, so a table retains at most one partition beyond ``ttl``.

    A stream deletes only directories created in the current run. Those from an earlier run hold at most one ``ttl``
    of data; when they expire, they are hidden from readers and logged but not deleted.
    """
    clock = _get_clock(storage)
    owned_folders = OwnedFolderTracker()
    reported_uris = set()
    ledger = OffsetLedger(storage.progress.folder / "ledger", ["topic", "partition_no"])
    marker_folders = [
        clock.location,
        *(storage.folder / topic / WRITTEN for topic in DECODERS),
    ]

    def update_table(
        topic: str, now: datetime | None, new_messages: DataFrame, batch_id: int
    ) -> None:
        decoder = DECODERS[topic]
        table = storage.folder / topic
        rows = decoder.rows(
            decoder.decode(new_messages.filter(new_messages.topic == topic)), ttl
        ).filter(col("expires_at") > timestamp_literal(now))
        with owned_folders.making_in(
            table,
            *(
                table / name
                for name in live_folders(table, now, storage.partition_width)
            )
        ):
            append_expiring(rows, table, batch_id, storage.partition_width)
        for name in set(expiry_folders(table)).difference(
            live_folders(table, now, storage.partition_width)
        ):
            expire_partition(table / name)

    def expire_partition(folder: Location) -> None:
        if folder.uri not in reported_uris and not owned_folders.remove(folder):
            reported_uris.add(folder.uri)
            log.warning(
                "%s has expired, but an earlier run made it. It is safe to delete.",
                folder.uri,
            )

    def update_tables(
        now: datetime | None, new_messages: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            new_messages.sparkSession,
            [
                partial(update_table, topic, now, new_messages, batch_id)
                for topic in DECODERS
            ],
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with owned_folders.making_in(ledger.location, *marker_folders):
            _, now = clock.advance(batch, batch_id)
            with cached(
                batch.filter(
                    col("received_at") + interval(ttl) > timestamp_literal(now)
                )
            ) as unexpired:
                ledger.pass_new(partial(update_tables, now), unexpired, batch_id)
        expired_ledger_folders = ledger.folders_before(now - ttl) if now else []
        for location in [
            *expired_ledger_folders,
            *(folder / str(batch_id - _RETAINED_BATCHES) for folder in marker_folders),
        ]:
            owned_folders.remove(location)

    def read_tables() -> DataFrame:
        shared_columns = [*MESSAGE_KEY, "base", "ts", "expires_at"]
        tables = (
            read_expiring_table(storage, topic).select(shared_columns)
            for topic in DECODERS
        )
        return both_topics(*tables).withColumnRenamed("topic", "store")

    return LiveTable(
        storage.progress.start_batches(messages, process_batch), read_tables
    )


def read_expiring_table(storage: StreamStorage, topic: str) -> DataFrame:
    """Read the unexpired rows of ``trades`` or ``prices``. The clock advances before each batch is written."""
    return read_unexpired(
        storage.folder / topic,
        DECODERS[topic].schema,
        _get_clock(storage).latest(),
        storage.partition_width,
    )


def _get_clock(storage: StreamStorage) -> Clock:
    return Clock(storage.folder / "clock")
