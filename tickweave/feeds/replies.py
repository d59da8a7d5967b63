"""Parse market API replies, each of which lists one coin's markets in a ``data`` array."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, isnull, posexplode, when

from tickweave.functions.clock import date_of
from tickweave.functions.json_values import json_fields, json_text, with_json_fields

HTTP_OK = 200

# Maps the JSON fields of a market to output column names.
REPLY_FIELD_MAPPING = {
    "exchangeId": "exchange",
    "baseId": "base",
    "quoteId": "quote",
    "baseSymbol": "base_symbol",
    "quoteSymbol": "quote_symbol",
    "volumeUsd24Hr": "volume_usd_24_hr",
    "priceUsd": "price_usd",
    "volumePercent": "volume_percent",
}


def parse_tracked_replies(replies: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Filter replies to tracked coins, parse each body into ``items`` and add a ``verdict``.

    The verdict is ``failed`` if the status is not 200, ``broken`` if there is no ``data`` array, otherwise ``good``.
    Markets are fetched late in the evening, so ``snapshot_date`` is the day after the fetch.
    """
    is_success = col("status_code").eqNullSafe(HTTP_OK)
    tracked_df = replies.join(tracked_coins, "coin", "left_semi")
    parsed_df = with_json_fields(
        tracked_df, when(is_success, col("body")), ["data"], "reply", "array<string>"
    )
    return parsed_df.select(
        "reply_id",
        "coin",
        "fetched_at",
        "status_code",
        date_add(date_of("fetched_at"), 1).alias("snapshot_date"),
        col("reply.data").alias("items"),
        when(~is_success, "failed")
        .when(isnull("reply.data"), "broken")
        .otherwise("good")
        .alias("verdict"),
    )


def explode_reply_markets(parsed_replies: DataFrame) -> DataFrame:
    """Explode ``parse_tracked_replies`` output into one row per market, with its 1-based position and raw values."""
    items_df = parsed_replies.select(
        "reply_id", "snapshot_date", posexplode("items").alias("at", "item")
    )
    return items_df.withColumn(
        "market", json_fields(col("item"), list(REPLY_FIELD_MAPPING))
    ).select(
        "reply_id",
        (col("at") + 1).alias("item_no"),
        "snapshot_date",
        *(
            json_text(col(f"market.{key}")).alias(column)
            for key, column in REPLY_FIELD_MAPPING.items()
        ),
    )
