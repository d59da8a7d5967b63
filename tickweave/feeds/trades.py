"""Decode and encode trade messages: one JSON object per trade, with a timestamp in epoch milliseconds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from tickweave.feeds.messages import TRADES_TOPIC, payload_text, parse_failure_reason
from tickweave.functions.clock import (
    EPOCH,
    HOUR,
    from_epoch_millis,
    interval,
    millis_between,
    timestamp_literal,
)
from tickweave.functions.json_values import (
    json_integer,
    json_number,
    json_text,
    with_json_fields,
)
from tickweave.functions.keys import deterministic_uuid
from tickweave.functions.numbers import finite_or_null, positive_or_null
from tickweave.schemas import MARKET_KEY, MESSAGE_KEY, TRADE_COLUMNS

# Keys declared in the trades table schema. Most exchanges send price_usd as priceUsd.
DECLARED_KEYS = [
    "exchange",
    "base",
    "quote",
    "direction",
    "price",
    "volume",
    "timestamp",
    "price_usd",
]
PAYLOAD_KEYS = (*DECLARED_KEYS, "priceUsd")
TEXT_KEYS = [*MARKET_KEY, "direction"]
SIDES = ["buy", "sell"]


def with_trade_fields(
    messages: DataFrame, keys: Sequence[str] = PAYLOAD_KEYS
) -> DataFrame:
    """Add ``fields`` with the type-tagged values for ``keys``, or null if the payload is not a UTF-8 JSON object."""
    return with_json_fields(messages, payload_text(), keys, "fields")


def trade_time() -> Column:
    """Parse the event time in ``fields`` as epoch milliseconds. Return null unless it is an unquoted integer."""
    return from_epoch_millis(json_integer(col("fields.timestamp")))


def typed_fields() -> dict[str, Column]:
    """Build typed trade columns from ``fields``. Strings in numeric fields become null, even quoted numbers."""
    fields = col("fields")
    return {
        **{key: json_text(fields[key]) for key in TEXT_KEYS},
        "price": json_number(fields["price"]),
        "volume": json_number(fields["volume"]),
        "ts": trade_time(),
        "price_usd": coalesce(
            json_number(fields["priceUsd"]), json_number(fields["price_usd"])
        ),
    }


def decode_trades(messages: DataFrame) -> DataFrame:
    """Add typed trade columns and a ``rejection`` reason, which is null for accepted messages.

    Only messages without a valid timestamp are rejected. Any other invalid value affects only its own column.
    """
    timestamp_error = when(isnull("fields.timestamp"), "no_timestamp").otherwise(
        "bad_timestamp"
    )
    rejection = parse_failure_reason(col("fields")).when(isnull("ts"), timestamp_error)
    return (
        with_trade_fields(messages)
        .withColumns(typed_fields())
        .withColumn("rejection", rejection)
        .drop("fields")
    )


def quality_warning_reason() -> Column:
    """Return the first data quality warning for a decoded trade, or null. Trades with warnings are still stored."""
    min_key_length = least(
        *(coalesce(octet_length(column), lit(0)) for column in MARKET_KEY)
    )
    return (
        when(min_key_length == 0, "no_market")
        .when(isnull("direction") | ~col("direction").isin(SIDES), "bad_direction")
        .when(positive_or_null("price").isNull(), "bad_price")
        .when(positive_or_null("volume").isNull(), "bad_volume")
    )


def accepted_trades(decoded: DataFrame) -> DataFrame:
    """Return accepted trades with ``uuid`` and ``written_at`` values that are deterministic across replays."""
    uuid = deterministic_uuid(lit(TRADES_TOPIC), *MESSAGE_KEY)
    return decoded.filter(isnotnull("ts")).withColumns(
        {"uuid": uuid, "written_at": col("received_at")}
    )


def live_trade_rows(decoded: DataFrame, ttl: timedelta = HOUR) -> DataFrame:
    """Build rows for the live trades table. Each row expires ``ttl`` after its message was received."""
    expires_at = (col("written_at") + interval(ttl)).alias("expires_at")
    return accepted_trades(decoded).select(*MESSAGE_KEY, *TRADE_COLUMNS, expires_at)


def encode_trades(trades: DataFrame) -> DataFrame:
    """Serialize stored trades as feed messages, omitting nulls and non-finite numbers (which JSON cannot encode)."""
    fields = {
        **{key: col(key) for key in TEXT_KEYS},
        "price": finite_or_null("price"),
        "volume": finite_or_null("volume"),
        "timestamp": col("epoch_ms"),
        "priceUsd": finite_or_null("price_usd"),
    }
    message = struct(*(value.alias(key) for key, value in fields.items()))
    return trades.withColumn(
        "epoch_ms", millis_between(timestamp_literal(EPOCH), "ts")
    ).select(
        "uuid",
        to_json(message, {"ignoreNullFields": "true"}).alias("payload"),
        "epoch_ms",
        sum(value.isNotNull().cast("int") for value in fields.values()).alias(
            "field_count"
        ),
    )
