"""Message handling shared by the trade and price topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    isnotnull,
    length,
    lit,
    try_validate_utf8,
    when,
)

from tickweave.functions.json_values import json_string, with_json_entries
from tickweave.schemas import MESSAGE_KEY

TRADES_TOPIC = "trades"
PRICES_TOPIC = "prices"


def both_topics(trade_messages: DataFrame, price_messages: DataFrame) -> DataFrame:
    """Union trade and price messages, adding a leading ``topic`` column."""
    trades_df = trade_messages.select(lit(TRADES_TOPIC).alias("topic"), "*")
    return trades_df.unionByName(price_messages.withColumn("topic", lit(PRICES_TOPIC)))


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered messages. Delivery is at-least-once, and redeliveries are exact duplicate rows.

    Select only the message key and required columns beforehand to reduce shuffle size.
    """
    return messages.distinct()


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def payload_size_bytes() -> Column:
    """Return the payload size in bytes, or zero for a null payload."""
    return coalesce(length("payload"), lit(0)).cast("long")


def parse_failure_reason(parsed: Column) -> Column:
    """Return why the payload failed to parse as a JSON object, or null. Chain ``when`` to add more reasons."""
    return when(payload_size_bytes() == 0, "empty").when(parsed.isNull(), "not_object")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return decoded messages with a non-null ``rejection``, including their raw payloads."""
    reason = col("rejection").alias("reason")
    return decoded.filter(isnotnull("rejection")).select(
        *MESSAGE_KEY, "received_at", "payload", reason
    )


def with_payload_entries(messages: DataFrame) -> DataFrame:
    """Add ``entries`` with the payload's distinct keys and their values, or null if it is not a JSON object."""
    return with_json_entries(messages, payload_text(), "entries")


def explode_entries(
    parsed: DataFrame, key_alias: str, *passthrough_cols: str
) -> DataFrame:
    """Explode ``with_payload_entries`` output into ``passthrough_cols``, ``key_alias`` and a type-tagged ``value``."""
    return parsed.select(*passthrough_cols, inline("entries")).select(
        *passthrough_cols, json_string(col("key")).alias(key_alias), "value"
    )
