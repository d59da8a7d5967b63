"""Data quality audits of feeds and files, including records the loaders would drop or store with invalid values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    signum,
    when,
    zeroifnull,
)

from tickweave.feeds.messages import (
    both_topics,
    deduplicate_messages,
    explode_entries,
    payload_size_bytes,
    with_payload_entries,
)
from tickweave.feeds.prices import is_valid_price
from tickweave.feeds.replies import parse_tracked_replies
from tickweave.feeds.trades import (
    DECLARED_KEYS,
    decode_trades,
    quality_warning_reason,
    with_trade_fields,
)
from tickweave.functions.aggregates import latest, sum_if
from tickweave.functions.clock import HOUR, date_of, floor_time
from tickweave.functions.json_values import (
    json_entry,
    json_string,
    json_text,
    json_type,
)
from tickweave.functions.numbers import finite_or_null, parse_number
from tickweave.schemas import (
    MARKET_FIELDS,
    MARKET_NUMERIC_FIELDS,
    MARKET_NAME_FIELDS,
    MESSAGE_KEY,
)
from tickweave.sources.market_files import (
    split_all_fields,
    parse_snapshot_date,
    field_count,
    is_blank,
    split_line,
)

# Candidate types for a CSV value, ordered from narrowest to widest.
_TYPE_PATTERNS = {
    "integer": r"^ *[+-]?\d++ *\z",
    "double": r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z",
    "string": "",
}


def faulty_trade_messages(messages: DataFrame) -> DataFrame:
    """Return trade messages with quality issues and their raw payloads. ``rejected`` messages are never stored."""
    validated = decode_trades(messages).select(
        *MESSAGE_KEY,
        "received_at",
        coalesce("rejection", quality_warning_reason()).alias("reason"),
        isnotnull("rejection").alias("rejected"),
        payload_size_bytes().alias("payload_bytes"),
        "payload",
    )
    return deduplicate_messages(validated.filter(isnotnull("reason")))


def trade_field_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift per exchange: fields, JSON types, when seen, and whether the trades table declares them."""
    exchange = json_string(json_entry(col("entries"), "exchange"))
    parsed = with_payload_entries(deduplicate_messages(messages)).withColumn(
        "exchange", exchange
    )
    return (
        explode_entries(parsed, "field_name", "exchange", "received_at")
        .groupBy("exchange", "field_name", json_type(col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(DECLARED_KEYS))
    )


def price_message_audit(messages: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Count unparseable or empty price messages and entries with null or invalid prices, per hour."""
    is_entry = isnotnull("coin")
    is_valid = is_valid_price(col("value"))
    return (
        with_payload_entries(deduplicate_messages(messages))
        .withColumns(
            {
                "hour_start": floor_time("received_at", HOUR),
                "is_object": isnotnull("entries"),
            }
        )
        .select(
            "hour_start", "is_object", posexplode_outer("entries").alias("at", "entry")
        )
        .select(
            "hour_start",
            "is_object",
            "at",
            json_string(col("entry.key")).alias("coin"),
            "entry.value",
        )
        .join(tracked_coins.withColumn("tracked", lit(True)), "coin", "left")
        .groupBy("hour_start")
        .agg(
            count_if(~is_entry | (col("at") == 0)).alias("messages"),
            count_if(~col("is_object")).alias("unreadable"),
            count_if(col("is_object") & ~is_entry).alias("empty_objects"),
            count_if(is_entry).alias("entries"),
            count_if(is_entry & isnull("value")).alias("null_prices"),
            count_if(is_valid).alias("good_prices"),
            (F.count("value") - count_if(is_valid)).alias("bad_prices"),
            count_if(is_entry & isnull("tracked")).alias("untracked_entries"),
        )
    )


def subscribed_messages(
    trade_messages: DataFrame,
    price_messages: DataFrame,
    tracked_coins: DataFrame,
    exchange: str,
) -> DataFrame:
    """Filter both feeds to a subscription: trades from ``exchange`` and prices for the tracked coins."""
    trades = (
        with_trade_fields(trade_messages, ["exchange", "base"])
        .filter(json_string(col("fields.exchange")) == exchange)
        .select(
            *MESSAGE_KEY, json_text(col("fields.base")).alias("base"), "received_at"
        )
    )
    prices = (
        explode_entries(
            with_payload_entries(price_messages), "base", *MESSAGE_KEY, "received_at"
        )
        .join(tracked_coins.withColumnRenamed("coin", "base"), "base", "left_semi")
        .drop("value")
    )
    return deduplicate_messages(both_topics(trades, prices))


def market_fetch_report(replies: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Summarize request outcomes per fetch date and tracked coin, reporting skipped coins as missing."""
    fetch_date = date_of("fetched_at")
    fetch_dates = replies.agg(collect_set(fetch_date)).scalar()
    expected = tracked_coins.withColumn("dates", fetch_dates).select(
        explode("dates").alias("fetch_date"), "coin"
    )
    counts = {
        f"{status}_replies": count_if(col("verdict") == status)
        for status in ("good", "failed", "broken")
    }
    counts["markets"] = F.sum(array_size("items"))
    fetched = (
        parse_tracked_replies(replies, tracked_coins)
        .groupBy(fetch_date.alias("fetch_date"), "coin")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            latest("status_code", ["fetched_at", "reply_id"]).alias("last_status"),
        )
    )
    valid = col("good_replies")
    errors = col("failed_replies") + col("broken_replies")
    outcome = (
        when(valid + errors == 0, "missing")
        .when(valid == 0, "failed")
        .when(errors == 0, "ok")
        .otherwise("partial")
    )
    return (
        expected.join(fetched, ["fetch_date", "coin"], "left")
        .fillna(0, list(counts))
        .withColumn("outcome", outcome)
    )


def market_csv_audit(lines: DataFrame) -> DataFrame:
    """Audit each landed file's header and data lines against the expected eight-column schema."""
    expected_fields = len(MARKET_FIELDS)
    is_header = col("part") == 0
    is_body = col("part") > 0
    num_fields = col("field_count")
    is_data = is_body & ~is_blank("line_text")
    invalid_numbers = (
        isnotnull(name) & finite_or_null(parse_number(name)).isNull()
        for name in MARKET_NUMERIC_FIELDS
    )

    def count_lines_if(condition: Column) -> Column:
        return sum_if(condition, "copies")

    return (
        lines.groupBy(
            "file_name", signum(col("line_no") - 1).alias("part"), "line_text"
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("field_count", field_count("line_text"))
        .select("*", inline(array(split_line("line_text"))))
        .groupBy("file_name")
        .agg(
            parse_snapshot_date("file_name").alias("snapshot_date"),
            bool_or(is_header & (num_fields == expected_fields)).alias("header_ok"),
            count_lines_if(is_body & ~is_data).alias("blank_lines"),
            count_lines_if(is_data).alias("data_lines"),
            count_lines_if(is_data & (num_fields < expected_fields)).alias(
                "short_lines"
            ),
            count_lines_if(is_data & (num_fields > expected_fields)).alias(
                "long_lines"
            ),
            count_lines_if(is_data & greatest(*invalid_numbers)).alias(
                "bad_number_lines"
            ),
            sum_if(is_data, col("copies") - 1).alias("repeated_lines"),
        )
    )


def inferred_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each header column of each file and compare it with the declared type.

    Values are ranked by their narrowest matching type, so the column type is a max that allows partial aggregation.
    """
    exploded_fields = posexplode(split_all_fields("line_text")).alias("place", "value")
    type_rank = coalesce(
        *(
            when(col("value").rlike(regex), i)
            for i, regex in enumerate(_TYPE_PATTERNS.values(), 1)
        )
    )
    column_stats = (
        lines.filter((col("line_no") > 1) & ~is_blank("line_text"))
        .select("file_name", exploded_fields)
        .groupBy("file_name", "place")
        .agg(F.count("value").alias("value_count"), F.max(type_rank).alias("rank"))
    )
    inferred_type = get(lit(["empty", *_TYPE_PATTERNS]), zeroifnull("rank"))
    declared_type = get(
        lit(
            ["string"] * len(MARKET_NAME_FIELDS)
            + ["double"] * len(MARKET_NUMERIC_FIELDS)
        ),
        "place",
    )
    headers = lines.filter(col("line_no") == 1).select("file_name", exploded_fields)
    return headers.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        col("value").alias("column_name"),
        zeroifnull("value_count").alias("value_count"),
        inferred_type.alias("inferred_type"),
        declared_type.alias("declared_type"),
        (~inferred_type.eqNullSafe(declared_type)).alias("departs"),
    )
