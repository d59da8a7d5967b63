"""The daily job that backfills dates missing from the markets warehouse, using whichever source is available."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    nullif,
    sequence,
    size,
    when,
)

from tickweave.feeds.replies import parse_tracked_replies
from tickweave.folders import Location, materialize
from tickweave.functions.clock import date_of
from tickweave.jobs.market_load import collect_markets, read_warehouse, store_markets
from tickweave.settings import SinkSettings
from tickweave.sources.market_files import (
    find_market_files,
    parse_market_lines,
    read_market_files,
)

log = logging.getLogger(__name__)

FILES, REPLIES = "files", "replies"


def backfill_markets(
    csv_lines: DataFrame,
    replies: DataFrame,
    tracked_coins: DataFrame,
    warehouse: SinkSettings,
    folder: Location,
) -> DataFrame:
    """Backfill each date missing from the warehouse from its landed files, falling back to the API replies.

    Dates sourced from replies are first written to ``csv`` under ``folder``. Each date is recorded in ``journal``
    before loading and marked done afterwards, so the next run can detect a partial load. Row ids are deterministic,
    and only missing rows are appended to a connector's table.

    Return one row per calendar date from the first to the last date with data: its ``source``, the row counts
    available in files and replies, and the warehouse's row and coin counts after the backfill.
    """
    file_markets = parse_market_lines(csv_lines)
    journal = folder / "journal"
    source_counts = materialize(
        _summarize_sources(file_markets, parse_tracked_replies(replies, tracked_coins)),
        "market-offers",
    )
    # Safe to collect: at most one row per date.
    missing_days = source_counts.join(
        _summarize_warehouse(folder, warehouse), "snapshot_date", "left_anti"
    ).collect()
    for row in missing_days:
        (
            journal
            / (FILES if row.file_rows else REPLIES)
            / row.snapshot_date.isoformat()
        ).touch()

    completed_days = _list_dates(journal / "done") - {
        row.snapshot_date for row in missing_days
    }
    if days := _list_dates(journal / FILES) - completed_days:
        _load_days(parse_market_lines(csv_lines, days), days, warehouse, journal)
    if (
        days := _list_dates(journal / REPLIES)
        - _list_dates(journal / FILES)
        - completed_days
    ):
        collect_markets(replies, tracked_coins, folder / "csv", days)
        if files := find_market_files(folder / "csv", days):
            _load_days(
                read_market_files(files.values()), set(files), warehouse, journal
            )

    snapshot_date = col("snapshot_date")
    journal_sources = [
        when(snapshot_date.isin(sorted(_list_dates(journal / source))), source)
        for source in (FILES, REPLIES)
    ]
    source = coalesce(
        *journal_sources, when(isnotnull("market_rows"), "store"), lit("missing")
    )
    daily_counts = materialize(
        source_counts.join(
            _summarize_warehouse(folder, warehouse), "snapshot_date", "full"
        ),
        "market-days",
    )
    date_range = daily_counts.agg(
        sequence(F.min(snapshot_date), F.max(snapshot_date)).alias("days")
    )
    calendar = date_range.select(explode("days").alias("snapshot_date")).join(
        daily_counts, "snapshot_date", "left"
    )
    return calendar.select(
        snapshot_date, source.alias("source"), *daily_counts.columns[1:]
    ).fillna(0)


def _summarize_sources(file_markets: DataFrame, parsed_replies: DataFrame) -> DataFrame:
    file_rows = file_markets.select(
        "snapshot_date", lit(1).alias("file_rows"), lit(0).alias("reply_rows")
    )
    reply_rows = parsed_replies.filter(size("items") > 0).select(
        "snapshot_date", lit(0), size("items")
    )
    return (
        file_rows.union(reply_rows)
        .groupBy("snapshot_date")
        .agg(*(F.sum(name).alias(name) for name in file_rows.columns[1:]))
    )


def _summarize_warehouse(folder: Location, warehouse: SinkSettings) -> DataFrame:
    by_day = read_warehouse(folder.spark, warehouse).groupBy(
        date_of("ts").alias("snapshot_date")
    )
    return by_day.agg(
        count("*").alias("market_rows"),
        count_distinct(nullif("base", lit(""))).alias("coins"),
    )


def _list_dates(folder: Location) -> set[date]:
    return set(map(date.fromisoformat, folder.names()))


def _load_days(
    markets: DataFrame, days: set[date], warehouse: SinkSettings, journal: Location
) -> None:
    if not warehouse.is_folder:
        existing_df = read_warehouse(markets.sparkSession, warehouse).filter(
            date_of("ts").isin(sorted(days))
        )
        markets = markets.join(
            materialize(existing_df.select("uuid"), "loaded-markets"),
            "uuid",
            "left_anti",
        )
    store_markets(markets, warehouse)
    for day in sorted(days):
        (journal / "done" / day.isoformat()).touch()
        log.info("Loaded the markets of %s.", day)
