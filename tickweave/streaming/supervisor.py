"""Run streaming queries concurrently, isolating failures so that the other queries keep running."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickweave import schemas
from tickweave.feeds.messages import both_topics
from tickweave.folders import Location
from tickweave.functions.clock import MINUTE, SECOND
from tickweave.settings import Settings, SummarySettings
from tickweave.sources.streams import stream_files, stream_topic
from tickweave.streaming.board import start_coin_board
from tickweave.streaming.bursts import start_trade_bursts
from tickweave.streaming.closed_minutes import start_closed_minutes
from tickweave.streaming.current_prices import start_current_prices
from tickweave.streaming.dedup import start_payload_dedup
from tickweave.streaming.expiring import start_expiring_tables
from tickweave.streaming.ingest import DECODERS, start_ingest, start_relay
from tickweave.streaming.live_dashboard import start_dashboard_refresh
from tickweave.streaming.price_alerts import start_price_alerts
from tickweave.streaming.price_check import start_price_check
from tickweave.streaming.rate_log import start_rate_log
from tickweave.streaming.rollups import (
    start_message_counts,
    start_price_candles,
    start_sliding_volume,
)
from tickweave.streaming.runner import LiveTable, StreamStorage

log = logging.getLogger(__name__)

StreamStarter = Callable[[], StreamingQuery]

POLL_SECONDS = 0.05


@dataclass(frozen=True)
class _SummarySources:
    """Builds the inputs for a summary stream from its settings."""

    spark: SparkSession
    settings: SummarySettings

    def topic(self) -> DataFrame:
        return stream_topic(self.spark, self.settings.source)

    def both_topics(self) -> DataFrame:
        return both_topics(
            self.topic(), stream_topic(self.spark, self.required("price_source"))
        )

    def trades(self) -> DataFrame:
        return stream_files(self.spark, self.settings.source, schemas.TRADES)

    def prices(self) -> DataFrame:
        return stream_files(self.spark, self.required("price_source"), schemas.PRICES)

    def stored_prices(self) -> DataFrame | None:
        source = self.settings.price_source
        return source and self.spark.read.schema(schemas.PRICES).load(
            source.path, source.format, **source.options
        )

    def ttl(self) -> timedelta:
        return self.settings.ttl_seconds * SECOND

    def markets(self) -> Location:
        return Location(self.spark, self.required("markets"))

    def required(self, name: str) -> Any:
        if (value := getattr(self.settings, name)) is None:
            raise ValueError(
                f"The summary in {self.settings.folder} needs the setting {name}."
            )
        return value


# Start functions, keyed by the summary name used in the settings file.
SUMMARY_STARTERS: dict[str, Callable[[_SummarySources, StreamStorage], LiveTable]] = {
    "rate_log": lambda inputs, storage: start_rate_log(inputs.settings.source, storage),
    "closed_minutes": lambda inputs, storage: start_closed_minutes(
        inputs.settings.source, storage
    ),
    "price_alerts": lambda inputs, storage: start_price_alerts(
        inputs.settings.source, storage
    ),
    "distinct_trades": lambda inputs, storage: start_payload_dedup(
        inputs.topic(), storage
    ),
    "sliding_volume": lambda inputs, storage: start_sliding_volume(
        inputs.topic(), storage
    ),
    "price_candles": lambda inputs, storage: start_price_candles(
        inputs.topic(), storage
    ),
    "current_prices": lambda inputs, storage: start_current_prices(
        inputs.topic(), inputs.stored_prices(), storage
    ),
    "message_counts": lambda inputs, storage: start_message_counts(
        inputs.both_topics(), storage
    ),
    "coin_board": lambda inputs, storage: start_coin_board(
        inputs.both_topics(), storage, inputs.ttl()
    ),
    "expiring_tables": lambda inputs, storage: start_expiring_tables(
        inputs.both_topics(), storage, inputs.ttl()
    ),
    "trade_bursts": lambda inputs, storage: start_trade_bursts(
        inputs.trades(), storage
    ),
    "price_check": lambda inputs, storage: start_price_check(
        inputs.trades(), inputs.prices(), storage
    ),
    "dashboard": lambda inputs, storage: start_dashboard_refresh(
        inputs.settings.source,
        inputs.required("price_source"),
        inputs.markets(),
        storage,
        inputs.ttl(),
    ),
}


class StreamsFailedError(RuntimeError):
    """Raised after all streams have terminated if any of them failed."""

    def __init__(self, failures: Mapping[str, Exception]) -> None:
        super().__init__(f"These streams failed: {', '.join(failures)}.")
        self.failures = dict(failures)


def run_streams(spark: SparkSession, settings: Settings, restarts: int = 0) -> None:
    """Run all configured streams and wait for them to terminate."""
    supervise(build_stream_starters(spark, settings), restarts)


def build_stream_starters(
    spark: SparkSession, settings: Settings
) -> dict[str, StreamStarter]:
    """A function to start each stream of the settings, by names such as ``ingest.trades``."""
    for section, registry in (("ingest", DECODERS), ("summary", SUMMARY_STARTERS)):
        if unknown_names := getattr(settings, section).keys() - registry.keys():
            raise ValueError(
                f"Unknown {section} {', '.join(sorted(unknown_names))}; choose from {', '.join(registry)}."
            )
    section_starters = {
        "relay": start_relay,
        "ingest": start_ingest,
        "summary": _start_summary,
    }
    return {
        f"{section}.{name}": partial(start_stream, spark, name, stream_settings)
        for section, start_stream in section_starters.items()
        for name, stream_settings in getattr(settings, section).items()
    }


def _start_summary(
    spark: SparkSession, name: str, summary: SummarySettings
) -> StreamingQuery:
    storage = StreamStorage(
        Location(spark, summary.folder),
        summary.trigger_interval,
        summary.partition_minutes * MINUTE,
    )
    return SUMMARY_STARTERS[name](_SummarySources(spark, summary), storage).query


def supervise(
    starters: Mapping[str, StreamStarter], restarts: int = 0, pause_seconds: float = 5.0
) -> None:
    """Run the streams until all terminate, retrying each failed one up to ``restarts`` times after ``pause_seconds``."""
    scheduled_starts = dict.fromkeys(starters, time.monotonic())
    active_queries: dict[str, StreamingQuery] = {}
    attempts: Counter[str] = Counter()
    failures: dict[str, Exception] = {}

    def handle_failure(name: str, error: Exception) -> None:
        log.error("Stream %s failed on attempt %d: %s", name, attempts[name], error)
        if attempts[name] <= restarts:
            scheduled_starts[name] = time.monotonic() + pause_seconds
        else:
            failures[name] = error

    try:
        while scheduled_starts or active_queries:
            for name in [
                name
                for name, start_at in scheduled_starts.items()
                if start_at <= time.monotonic()
            ]:
                del scheduled_starts[name]
                attempts[name] += 1
                try:
                    active_queries[name] = starters[name]()
                except Exception as error:
                    handle_failure(name, error)
            time.sleep(POLL_SECONDS)
            for name in [
                name for name, query in active_queries.items() if not query.isActive
            ]:
                try:
                    active_queries.pop(name).awaitTermination()
                except Exception as error:
                    handle_failure(name, error)
    finally:
        for query in active_queries.values():
            query.stop()
    if failures:
        raise StreamsFailedError(failures) from next(iter(failures.values()))
