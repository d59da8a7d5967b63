"""Lenient reparsing of the trade topic to recover trades that the live decoder rejects or parses incorrectly."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from tickweave.feeds.messages import deduplicate_messages
from tickweave.feeds.trades import accepted_trades, typed_fields, with_trade_fields
from tickweave.functions.clock import (
    DAY,
    from_epoch_micros,
    from_epoch_millis,
    interval,
)
from tickweave.functions.json_values import json_string
from tickweave.functions.numbers import finite_or_null, parse_number
from tickweave.schemas import MESSAGE_KEY, TRADE_COLUMNS

# Accepted JSON keys for each numeric column.
_NUMBER_KEYS = {
    "price": ["price"],
    "volume": ["volume"],
    "price_usd": ["priceUsd", "price_usd"],
}
_ZONED_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def recover_trades(messages: DataFrame, max_delay: timedelta = DAY) -> DataFrame:
    """Return the trades for which lenient parsing recovers a timestamp or number that strict parsing misses.

    Numbers may be quoted. Timestamps may be quoted, fractional, in epoch seconds or ISO strings with a time zone.
    These timestamps are inferred, so they are accepted only within ``max_delay`` of the message's ``received_at``.
    Each trade has the same ``uuid`` as in the live table, so the result can be upserted into it.
    """
    strict_trades = with_trade_fields(messages).withColumns(typed_fields())
    lenient_numbers = {
        name: coalesce(
            name,
            *(
                finite_or_null(parse_number(json_string(col("fields")[key])))
                for key in keys
            )
        )
        for name, keys in _NUMBER_KEYS.items()
    }
    numbers_fixed = greatest(
        *(isnull(name) & number.isNotNull() for name, number in lenient_numbers.items())
    )
    is_ts_invalid = coalesce(~_is_within_max_delay(col("ts"), max_delay), lit(True))
    ts_candidates = (
        when(_is_within_max_delay(ts, max_delay), ts)
        for ts in _parse_timestamp_candidates(col("fields.timestamp"))
    )
    recovered = (
        strict_trades.withColumns({**lenient_numbers, "numbers_fixed": numbers_fixed})
        .withColumn("guess", when(is_ts_invalid, coalesce(*ts_candidates)))
        .withColumns({"ts": coalesce("guess", "ts"), "time_fixed": isnotnull("guess")})
        .filter(col("time_fixed") | col("numbers_fixed"))
    )
    return deduplicate_messages(
        accepted_trades(recovered).select(
            *MESSAGE_KEY, *TRADE_COLUMNS, "time_fixed", "numbers_fixed"
        )
    )


def _parse_timestamp_candidates(raw_ts: Column) -> list[Column]:
    text = json_string(raw_ts)
    number = parse_number(raw_ts)
    return [
        from_epoch_millis(number.try_cast("long")),
        from_epoch_millis((number * 1000).try_cast("long")),
        from_epoch_micros(
            unix_micros(when(text.rlike(_ZONED_ISO_TIME), text.try_cast("timestamp")))
        ),
    ]


def _is_within_max_delay(ts: Column, max_delay: timedelta) -> Column:
    return F.abs(ts - col("received_at")) <= interval(max_delay)
