"""Tests for the wire formats against Python's JSON parser. All payloads are synthetic, many deliberately malformed."""

import json
import math
import random
from datetime import datetime

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
    make_trade,
    make_trade_message,
)
from tickweave import schemas
from tickweave.feeds.prices import decode_prices, live_price_rows, parse_price_ticks
from tickweave.feeds.trades import decode_trades, encode_trades
from tickweave.functions.clock import EPOCH, LAST_EPOCH_MILLISECOND, MILLISECOND
from tickweave.jobs.recovery import recover_trades

VALID_TRADE_PAYLOADS = [
    rb'{"base":"alpha","price":1.5,"timestamp":1709251200123,"priceUsd":2e3}',
    rb'{"route":{"base":"x","hops":[1,"]"]},"timestamp":0,"base":"a \"b\" \\","price":NaN,"price_usd":7}',
    rb' { "base" : "caf\n" , "price" : "1.5" , "timestamp" : 5 , "timestamp" : 253402300799999 } ',
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b'"text"',
    b"[]",
    b"[{}]",
    b"{}{}",
    b"{},{}",
    b"{'timestamp':1}",
    b"\xff{}",
]


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [
            (0, offset, timestamp_at(0), payload)
            for offset, payload in enumerate(payloads)
        ],
        schemas.MESSAGES,
    )


def corrupt_payload(payload: bytes, rng: random.Random) -> bytes:
    """Randomly delete, insert or replace one byte, or truncate the payload."""
    position = rng.randrange(len(payload))
    noise = rng.choice([b"", *(bytes([byte]) for byte in b'"\\{}[],: 0.e-\t\xff')])
    return (
        payload[:position]
        + noise
        + rng.choice(
            [payload[position:], payload[position + 1 :], payload[position + 1 :], b""]
        )
    )


def expected_trade(payload: bytes | None) -> tuple:
    """Return the expected rejection reason, base, price, timestamp and USD price for a trade payload."""
    try:
        fields = json.loads(payload.decode()) if payload else None
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "not_object" if payload else "empty", None, None, None, None

    def get_float(key):
        return float(fields[key]) if type(fields.get(key)) in (int, float) else None

    epoch_ms = fields.get("timestamp")
    ts = (
        EPOCH + epoch_ms * MILLISECOND
        if type(epoch_ms) is int and 0 <= epoch_ms <= LAST_EPOCH_MILLISECOND
        else None
    )
    rejection_reason = (
        None if ts else "no_timestamp" if epoch_ms is None else "bad_timestamp"
    )
    price_usd = (
        get_float("price_usd")
        if get_float("priceUsd") is None
        else get_float("priceUsd")
    )
    return rejection_reason, fields.get("base"), get_float("price"), ts, price_usd


def test_trade_decoding_matches_strict_json_parser(spark):
    rng = random.Random(1)
    payloads = [
        *VALID_TRADE_PAYLOADS,
        *MALFORMED_PAYLOADS,
        *(corrupt_payload(rng.choice(VALID_TRADE_PAYLOADS), rng) for _ in range(6000)),
    ]
    decoded_df = decode_trades(create_messages_df(spark, payloads))
    result_df = decoded_df.select(
        "payload", "rejection", "base", "price", "ts", "price_usd"
    )
    assert_same_rows(
        result_df, [(payload, *expected_trade(payload)) for payload in payloads]
    )


def test_decoded_prices_are_preserved_as_strings(spark):
    expected_by_json_value = {
        '" 1,5 "': " 1,5 ",
        '""': "",
        '"say \\"E\\" \\\\"': 'say "E" \\',
        "null": None,
        "7": "7",
        "12.50": "12.5",
        "1e3": "1000.0",
        "0.00001250": "0.0000125",
        "-25000000.5": "-25000000.5",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "NaN": "NaN",
        "true": "true",
        '{ "usd" : "1", "tags": [ "a\\"b", 2 ] }': '{"usd":"1","tags":["a\\"b",2]}',
    }
    payloads = [
        f'{{"Coin ": "replaced", "Coin ": {value}}}'.encode()
        for value in expected_by_json_value
    ]
    prices_df = live_price_rows(
        decode_prices(
            create_messages_df(spark, [*payloads, b"{}", *MALFORMED_PAYLOADS])
        )
    )
    expected = [
        (offset, "Coin ", text)
        for offset, text in enumerate(expected_by_json_value.values())
    ]
    assert_same_rows(prices_df.select("offset_no", "base", "price"), expected)


def test_only_plain_positive_numbers_parse_as_ticks(spark):
    valid_prices = {"1": 1.0, " 2.5 ": 2.5, "+.5": 0.5, "3.": 3.0, "1E-3": 0.001}
    invalid_prices = [
        None,
        "",
        "0",
        "-1",
        "1,5",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "0x1p4",
        "1_0",
        "1\n",
        "1 2",
    ]
    prices_df = create_df(
        spark, [(text,) for text in (*valid_prices, *invalid_prices)], "price string"
    )
    assert_same_rows(
        parse_price_ticks(prices_df), [(price,) for price in valid_prices.values()]
    )


def test_encoded_trades_round_trip_exactly(spark):
    trades = [
        make_trade(
            0,
            0.0019,
            base='a "quoted" \\ 코인\n',
            price=0.1 + 0.2,
            volume=5e-324,
            price_usd=-1e300,
        ),
        make_trade(
            1,
            0,
            exchange=None,
            direction="",
            price=math.nan,
            volume=math.inf,
            price_usd=None,
        ),
        make_trade(2, 0, ts=datetime(1969, 12, 31, 23, 59, 59, 999500)),
    ]
    encoded_rows = sorted(
        collect_rows(encode_trades(create_df(spark, trades, schemas.TRADES)))
    )
    for trade, (uuid, payload, epoch_ms, field_count) in zip(
        trades, encoded_rows, strict=True
    ):
        fields = {name: trade[name] for name in schemas.TRADE_DEDUP_KEY if name != "ts"}
        fields.update(
            timestamp=(trade["ts"] - EPOCH) // MILLISECOND, priceUsd=trade["price_usd"]
        )
        expected = {
            key: value
            for key, value in fields.items()
            if value not in (None, math.inf) and value == value
        }
        assert "\n" not in payload
        assert json.loads(payload) == expected
        assert (uuid, epoch_ms, field_count) == (
            trade["uuid"],
            expected["timestamp"],
            len(expected),
        )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, None),
        (
            {"timestamp": "2024-03-10T03:30:00.250+01:00"},
            (timestamp_at(5400.25), 10.0, True, False),
        ),
        (
            {"timestamp": (timestamp_at(5400) - EPOCH).total_seconds()},
            (timestamp_at(5400), 10.0, True, False),
        ),
        ({"timestamp": "2020-03-10T01:00:00Z", "price": "2.5"}, None),
        ({"price": "2.5"}, (timestamp_at(5400), 2.5, False, True)),
        ({"price": "NaN"}, None),
    ],
)
def test_lenient_parsing_recovers_only_plausible_trades(spark, changes, expected):
    recovered_df = recover_trades(
        create_df(spark, 2 * [make_trade_message(0, 5400, **changes)], schemas.MESSAGES)
    )
    assert collect_rows(
        recovered_df.select("ts", "price", "time_fixed", "numbers_fixed")
    ) == ([expected] if expected else [])
