"""Settings for the live feeds, loaded from a TOML or JSON file."""

from __future__ import annotations

import json
import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from string import Template
from typing import Any


@dataclass(frozen=True)
class SourceSettings:
    """Source settings for a topic: landed files under ``path``, or a broker if ``format`` is ``kafka``.

    Micro-batch size is limited by message count for Kafka, and by file count or bytes for file sources.
    ``options`` are passed to the Spark reader unchanged and override all other settings.
    """

    format: str = "parquet"
    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    consumer_group: str | None = None
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.is_broker:
            if not (self.servers and self.topic):
                raise ValueError("A kafka source needs servers and topic.")
            if self.max_files_per_batch or self.max_bytes_per_batch:
                raise ValueError("Limit a kafka source with max_messages_per_batch.")
        else:
            if not self.path:
                raise ValueError(f"A {self.format} source needs a path.")
            if self.max_messages_per_batch or (
                self.max_files_per_batch and self.max_bytes_per_batch
            ):
                raise ValueError(
                    "Limit a file source with one of max_files_per_batch and max_bytes_per_batch."
                )

    @property
    def is_broker(self) -> bool:
        return self.format == "kafka"


@dataclass(frozen=True)
class SinkSettings:
    """Settings for a sink: a Parquet folder, ``console``, ``kafka`` or any connector on the Spark classpath.

    To match an existing table's schema, ``columns`` maps each target column to a SQL expression over the input.
    """

    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.is_folder and not self.path:
            raise ValueError("A parquet sink needs a path.")

    @property
    def is_folder(self) -> bool:
        return self.format == "parquet"


@dataclass(frozen=True)
class FeedSettings:
    """Settings for one stream from a source to a sink.

    With a ``trigger_interval`` such as ``5 seconds`` the stream runs until stopped; otherwise it processes all
    available data and terminates. Rejected messages go to ``quarantine``, by default a folder in ``checkpoint``.
    A live Parquet table is partitioned by row expiry time, in intervals of ``partition_minutes``.
    """

    source: SourceSettings
    sink: SinkSettings
    checkpoint: str
    quarantine: str | None = None
    trigger_interval: str | None = None
    ttl_seconds: int = 3600
    partition_minutes: int = 60


@dataclass(frozen=True)
class SummarySettings:
    """Settings for a stream that summarizes a topic or live table. See ``streaming.runner.StreamStorage``.

    Summaries that combine trades and prices read prices from ``price_source``. For current prices, it is an
    optional store used to seed the table. ``ttl_seconds`` is the row TTL for summaries that use one.
    The dashboard also needs the path of the ``markets`` table, and the TTL and partition width of its sources.
    """

    source: SourceSettings
    folder: str
    trigger_interval: str | None = None
    partition_minutes: int = 60
    price_source: SourceSettings | None = None
    ttl_seconds: int = 3600
    markets: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level settings: Spark options and the ingest, relay and summary streams to run."""

    spark: Mapping[str, str] = field(default_factory=dict, repr=False)
    ingest: Mapping[str, FeedSettings] = field(default_factory=dict)
    relay: Mapping[str, FeedSettings] = field(default_factory=dict)
    summary: Mapping[str, SummarySettings] = field(default_factory=dict)

    def running_every(self, trigger_interval: str) -> Settings:
        """Return a copy of these settings with ``trigger_interval`` applied to every stream."""
        sections = {
            section: {
                name: replace(stream, trigger_interval=trigger_interval)
                for name, stream in streams.items()
            }
            for section, streams in (
                ("ingest", self.ingest),
                ("relay", self.relay),
                ("summary", self.summary),
            )
        }
        return replace(self, **sections)


def load_settings(path: str | Path, **variables: str) -> Settings:
    """Load settings from a ``.toml`` or ``.json`` file.

    ``${NAME}`` is resolved from ``variables``, falling back to the environment, so secrets can stay out of the file.
    """
    path = Path(path)
    parse = tomllib.loads if path.suffix == ".toml" else json.loads
    config = _substitute_env_vars(
        parse(path.read_text(encoding="utf-8")), {**os.environ, **variables}
    )
    try:
        for section, parse_stream in (
            ("ingest", _parse_feed_settings),
            ("relay", _parse_feed_settings),
            ("summary", _parse_summary_settings),
        ):
            config[section] = {
                name: parse_stream(**stream)
                for name, stream in config.get(section, {}).items()
            }
        return Settings(**config)
    except TypeError as error:
        raise ValueError(
            f"{path} has an unknown or missing setting: {error}"
        ) from error


def _parse_feed_settings(source: dict, sink: dict, **others: Any) -> FeedSettings:
    return FeedSettings(SourceSettings(**source), SinkSettings(**sink), **others)


def _parse_summary_settings(
    source: dict, price_source: dict | None = None, **others: Any
) -> SummarySettings:
    price_settings = price_source and SourceSettings(**price_source)
    return SummarySettings(
        SourceSettings(**source), price_source=price_settings, **others
    )


def _substitute_env_vars(value: Any, environment: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_env_vars(item, environment) for key, item in value.items()
        }
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(environment)
    except KeyError as missing:
        raise ValueError(
            f"The settings need the environment variable {missing}."
        ) from None
