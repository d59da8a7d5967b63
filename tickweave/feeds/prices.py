"""Parse price messages: JSON objects that map arbitrary coins to USD prices and have no event timestamp."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickweave.feeds.messages import (
    PRICES_TOPIC,
    explode_entries,
    parse_failure_reason,
    with_payload_entries,
)
from tickweave.functions.clock import HOUR, SECOND, floor_time, interval
from tickweave.functions.json_values import json_text
from tickweave.functions.keys import deterministic_uuid
from tickweave.functions.numbers import is_numeric_string, is_positive
from tickweave.schemas import MESSAGE_KEY

# Prices have no event time, so order them by arrival on the topic.
ARRIVAL_ORDER = ["received_at", *MESSAGE_KEY]


def is_valid_price(raw_price: Column) -> Column:
    """Check whether a string is a finite positive number. Also accepts type-tagged JSON values, quoted or not."""
    return is_numeric_string(raw_price) & is_positive(raw_price.try_cast("double"))


def parse_price_ticks(prices: DataFrame) -> DataFrame:
    """Filter to rows with a valid ``price`` string and cast it to double."""
    price = col("price")
    return prices.filter(is_valid_price(price)).withColumn(
        "price", price.try_cast("double")
    )


def extract_message_ticks(messages: DataFrame) -> DataFrame:
    """Return one row per message and coin with a valid price."""
    entries_df = explode_entries(with_payload_entries(messages), "base", *ARRIVAL_ORDER)
    return parse_price_ticks(entries_df.withColumnRenamed("value", "price"))


def decode_prices(messages: DataFrame) -> DataFrame:
    """Add the parsed ``entries`` and a ``rejection`` reason, which is null if the payload is a JSON object."""
    return with_payload_entries(messages).withColumn(
        "rejection", parse_failure_reason(col("entries"))
    )


def live_price_rows(decoded: DataFrame, ttl: timedelta = HOUR) -> DataFrame:
    """Build rows for the live prices table, one per decoded message and coin, preserving the raw price.

    Use ``received_at`` truncated to the second instead of processing time so that replays are deterministic.
    """
    timestamped_df = decoded.withColumn("ts", floor_time("received_at", SECOND))
    with_expiry_df = timestamped_df.withColumn("expires_at", col("ts") + interval(ttl))
    return explode_entries(
        with_expiry_df, "base", *MESSAGE_KEY, "ts", "expires_at"
    ).select(
        *MESSAGE_KEY,
        "base",
        json_text(col("value")).alias("price"),
        deterministic_uuid(lit(PRICES_TOPIC), *MESSAGE_KEY, "base").alias("uuid"),
        "ts",
        "expires_at",
    )
