"""Deduplicate trade messages that the feed or the producer sent more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    sha2,
    xxhash64,
)

from tickweave.feeds.messages import payload_size_bytes
from tickweave.functions.clock import DAY, MILLISECOND, from_epoch_millis
from tickweave.sinks.partitions import append_missing_by_minute
from tickweave.streaming.runner import LiveTable, StreamStorage

DISTINCT_PAYLOADS_SCHEMA = """
    payload_sha256 string, payload_bytes bigint,
    partition_no int, offset_no bigint, received_at timestamp_ntz, payload binary
"""

# Partition time wraps around after a year, so invalid timestamps cannot create an unbounded number of partitions.
_DATED_SPAN = 366 * DAY // MILLISECOND

# Payloads without a timestamp are hash-distributed over this span, which starts after that year.
_UNDATED_SPAN = DAY // MILLISECOND


def start_payload_dedup(messages: DataFrame, storage: StreamStorage) -> LiveTable:
    """Deduplicate messages by payload, however far apart the duplicates arrive. Empty payloads are dropped.

    Each batch is checked against the hashes in the output table, so there is no separate state to lose or grow
    too large. Only hashes stored under the same minutes as the batch are read.
    """

    def deduplicate_batch(batch: DataFrame, _: int) -> None:
        deduplicated = batch.dropDuplicates(["payload"]).withColumns(
            {
                "payload_sha256": sha2("payload", 256),
                "payload_bytes": payload_size_bytes(),
            }
        )
        append_missing_by_minute(
            deduplicated,
            storage.table,
            "payload_sha256",
            _partition_time(),
            storage.partition_width,
        )

    query = storage.progress.start_batches(
        messages.filter(payload_size_bytes() > 0), deduplicate_batch
    )
    return LiveTable(query, lambda: storage.table.read(DISTINCT_PAYLOADS_SCHEMA))


def _partition_time() -> Column:
    """Derive the partition time from the payload's timestamp, which duplicates share regardless of arrival time."""
    event_millis = regexp_extract(
        col("payload").cast("string"), r'"timestamp": ?(\d{1,15})', 1
    ).try_cast("long")
    fallback_millis = _DATED_SPAN + pmod(xxhash64("payload"), lit(_UNDATED_SPAN))
    return from_epoch_millis(coalesce(event_millis % _DATED_SPAN, fallback_millis))
