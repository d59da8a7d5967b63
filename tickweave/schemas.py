"""Schemas and key columns of the input tables."""

MARKET_KEY = ["exchange", "base", "quote"]
MESSAGE_KEY = ["partition_no", "offset_no"]

TRADE_COLUMNS = [
    "uuid",
    *MARKET_KEY,
    "direction",
    "price",
    "volume",
    "ts",
    "price_usd",
    "written_at",
]

# Stored rows that match on these columns are duplicates of the same trade. The timestamp comes first
# because Spark sorts fastest when the leading column has high cardinality.
TRADE_DEDUP_KEY = ["ts", *MARKET_KEY, "direction", "price", "volume"]

# The eight market fields, in the column order of the daily CSV files.
MARKET_NAME_FIELDS = [*MARKET_KEY, "base_symbol", "quote_symbol"]
MARKET_NUMERIC_FIELDS = ["volume_usd_24_hr", "price_usd", "volume_percent"]
MARKET_FIELDS = [*MARKET_NAME_FIELDS, *MARKET_NUMERIC_FIELDS]

MESSAGES = (
    "partition_no int, offset_no bigint, received_at timestamp_ntz, payload binary"
)
MARKET_REPLIES = "reply_id bigint, coin string, fetched_at timestamp_ntz, status_code int, body string"
MARKET_CSV_LINES = (
    "file_name string, line_no bigint, created_at timestamp_ntz, line_text string"
)
TRADES = """
    uuid string, exchange string, base string, quote string, direction string,
    price double, volume double, ts timestamp_ntz, price_usd double, written_at timestamp_ntz
"""
WATCHED_TRADES = """
    trade_id bigint, exchange string, base string, quote string, direction string,
    price double, volume double, ts timestamp_ntz, price_usd double
"""
PRICES = "uuid string, base string, price string, ts timestamp_ntz"
MARKETS = """
    uuid string, exchange string, base string, quote string, base_symbol string, quote_symbol string,
    volume_usd_24_hr float, price_usd float, volume_percent float, ts timestamp_ntz
"""

TABLES = {
    "trade_messages": MESSAGES,
    "price_messages": MESSAGES,
    "market_replies": MARKET_REPLIES,
    "market_csv_lines": MARKET_CSV_LINES,
    "stored_trades": TRADES,
    "stored_prices": PRICES,
    "stored_markets": MARKETS,
    "watched_trades": WATCHED_TRADES,
    "tracked_coins": "coin string",
}
