"""Small synthetic test tables with frequent ties, boundary values, nulls, duplicates and invalid numbers."""

import csv
import io
import json
import math
import random
import uuid
from datetime import datetime, timedelta

from tests.support import timestamp_at
from tickweave.feeds.replies import REPLY_FIELD_MAPPING
from tickweave.functions.clock import EPOCH

COINS = 3 * ["aurelith"] + [
    "beta",
    "gamma",
    "delta",
    "BETA",
    " beta",
    "",
    "코인",
    "\U0001f4b0",
    "usd",
]
EXCHANGES = ["quorvane", "quorvane", "north, ltd.", 'the "pro"', "zéphyr", "ZÉPHYR", ""]
TRACKED = ["aurelith", "beta", "steady", "never-seen"]
BAD_NUMBERS = [None, 0.0, -0.0, -1.0, math.nan, math.inf]
BAD_PRICES = [None, "", "n/a", "NaN", "Infinity", "0", "-1", "1,5", "1e999", "7f"]
GOOD_PRICES = ["100", "102", "98", "100.0", " 101.5 ", "1e2", "104.04", "50", "2.5E+2"]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    generator = _TestDataGenerator(seed)
    trades = generator.trades()
    return {
        "stored_trades": trades,
        "stored_prices": generator.prices(),
        "stored_markets": generator.markets(),
        "tracked_coins": [(coin,) for coin in TRACKED],
        "trade_messages": generator.messages(
            [
                generator.trade_payload(trade)
                for trade in trades[:60] + generator.trades()
            ]
        ),
        "price_messages": generator.messages(
            [generator.price_payload() for _ in range(500)]
        ),
        "market_replies": generator.replies(),
        "market_csv_lines": generator.csv_lines(),
    }


class _TestDataGenerator(random.Random):
    def mostly(self, common_values: list, rare_values: list):
        return self.choice(rare_values if self.random() < 0.1 else common_values)

    def uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128)))

    def time(self) -> datetime:
        """Return a timestamp on or near a coarse grid, so many are exactly 30 seconds, an hour or a day apart."""
        hour = self.choice([0, 1, 1, 2, 3, 4, 5, 7, 22, 23, 24, 25, 25, 26])
        second = (
            self.choice([0, 0, 30, 60, 90, 120, 300, 330, 600, 900, 3540, 3570])
            if hour < 26
            else 0
        )
        return timestamp_at(
            hour * 3600
            + second
            + (self.mostly([0], [-1e-6, 1e-6, 0.001, 0.5]) if hour < 26 else 0)
        )

    def market(self) -> dict:
        return {
            "exchange": self.mostly(EXCHANGES, [None]),
            "base": self.mostly(COINS, [None, f"rare-{self.randrange(30)}"]),
            "quote": self.mostly(
                ["usd", "usd", "beta", "gamma"],
                [None, "aurelith", f"rare-{self.randrange(30)}"],
            ),
        }

    def number(self) -> float | None:
        return self.mostly(
            [
                1.0,
                2.0,
                4.0,
                50.0,
                99.0,
                100.0,
                101.0,
                0.125,
                self.randrange(1, 9000) / 8,
            ],
            BAD_NUMBERS,
        )

    def trades(self) -> list[dict]:
        trades = []
        for _ in range(700):
            ts = self.time()
            delay = self.mostly([0, 0.5, 10, 60], [-1, 60.001, 600, 3600])
            trades.append(
                {
                    **self.market(),
                    **{
                        name: self.number() for name in ("price", "volume", "price_usd")
                    },
                    "direction": self.mostly(
                        ["buy", "sell"], [None, "BUY", " sell", "unknown"]
                    ),
                    "ts": ts if self.random() < 0.98 else datetime(1970, 1, 20, 18, 43),
                    "written_at": min(
                        ts + timedelta(seconds=delay), timestamp_at(26 * 3600)
                    ),
                }
            )
        hot_key_trade = {
            **trades[0],
            "exchange": "quorvane",
            "base": "aurelith",
            "quote": "beta",
            "volume": 2.0,
            "price": 4.0,
        }
        replays = [
            {**trade, "price_usd": self.number()}
            for trade in self.choices(trades, k=50) + [hot_key_trade] * 370
        ]
        return [{**trade, "uuid": self.uuid()} for trade in trades + replays]

    def prices(self) -> list[tuple]:
        random_rows = [
            (self.choice(COINS), self.mostly(GOOD_PRICES, BAD_PRICES), self.time())
            for _ in range(800)
        ]
        same_ts_rows = [
            ("aurelith", self.choice(GOOD_PRICES), timestamp_at(3630))
            for _ in range(400)
        ]
        constant_rows = [
            ("steady", "1", timestamp_at(hour * 3600)) for hour in range(8)
        ]
        single_tick_rows = [
            ("once", "3", timestamp_at(0)),
            ("unpriced", "n/a", timestamp_at(60)),
        ]
        return [
            (self.uuid(), *row)
            for row in random_rows + same_ts_rows + constant_rows + single_tick_rows
        ]

    def listing(self) -> dict:
        symbols = {
            name: self.mostly(["AAA", "BBB", "C C "], [None])
            for name in ("base_symbol", "quote_symbol")
        }
        metrics = {
            name: self.number()
            for name in ("volume_usd_24_hr", "price_usd", "volume_percent")
        }
        return {**self.market(), **symbols, **metrics}

    def markets(self) -> list[dict]:
        days = [datetime(2024, 3, day) for day in (5, 6, 8, 9, 10, 11, 12)]
        return [
            {
                **self.listing(),
                "uuid": self.uuid(),
                "ts": self.choice(days) + timedelta(hours=self.choice([0, 0, 2.5])),
            }
            for _ in range(700)
        ]

    def trade_payload(self, trade: dict) -> bytes:
        millis = (trade["ts"] - EPOCH) // timedelta(milliseconds=1)
        message = {
            name: trade[name]
            for name in ("exchange", "base", "quote", "direction", "price", "volume")
        }
        message["timestamp"] = self.mostly(
            [millis], [None, str(millis), millis + 0.5, -1, 10**15, millis // 1000]
        )
        message[self.choice(["priceUsd", "price_usd"])] = self.mostly(
            [trade["price_usd"]], ["3.5", "NaN"]
        )
        message.update(
            self.mostly(
                [{}],
                [
                    {"maker": True},
                    {"route": {"base": "x"}},
                    {"base": 7},
                    {"volume": "1"},
                ],
            )
        )
        message.pop(self.mostly([None], list(message)), None)
        return json.dumps(message, ensure_ascii=self.random() < 0.5).encode()

    def price_payload(self) -> bytes:
        valid = [*GOOD_PRICES, 7, 12.5]
        invalid = [*BAD_PRICES, {"usd": "1"}, [1], True]
        entries = [
            f"{json.dumps(self.choice(COINS))}: {json.dumps(self.mostly(valid, invalid))}"
            for _ in range(self.randrange(5))
        ]
        return f"{{{', '.join(entries)}}}".encode()

    def messages(self, payloads: list[bytes]) -> list[tuple]:
        offsets = [2**32 - 100, 0, 65_500]
        messages = []
        for payload in payloads + self.choices(payloads, k=30):
            partition = self.randrange(len(offsets))
            offsets[partition] += self.mostly([1], [1, 2, 7, 200_000])
            malformed = [
                None,
                b"",
                b"{}",
                b"[1]",
                b"null",
                b"\xff\xfe",
                payload[:-1],
                payload + b" x",
            ]
            messages.append(
                (
                    partition,
                    offsets[partition],
                    self.time(),
                    self.mostly([payload], malformed),
                )
            )
        return (
            self.sample(messages, len(messages))
            + self.choices(messages, k=50)
            + [messages[0]] * 300
        )

    def replies(self) -> list[tuple]:
        replies = []
        for reply_id in range(120):
            listings = [self.listing() for _ in range(self.randrange(4))]
            items = [
                {
                    key: str(listing[column])
                    for key, column in REPLY_FIELD_MAPPING.items()
                    if listing[column] is not None
                }
                for listing in listings
            ]
            body = json.dumps(
                {
                    "data": items
                    + self.mostly([[]], [[None], [7], [{}], [{"baseId": "two\nlines"}]])
                }
            )
            replies.append(
                (
                    reply_id,
                    self.choice(COINS),
                    datetime(2024, 3, self.choice([11, 12, 13, 15]), 23, 59),
                    self.choice([200, 200, 200, 200, 503, None]),
                    self.choice(
                        [body] * 12
                        + [
                            body[:-2],
                            None,
                            "<html>",
                            '{"data":null}',
                            '{"data":{}}',
                            "[]",
                        ]
                    ),
                )
            )
        return replies

    def csv_lines(self) -> list[tuple]:
        prefixes = [
            "a/2024-03-11",
            "b/2024-03-11",
            "a/2024-03-12",
            "a/2024-03-14",
            "a/2024-02-30",
        ]
        files = [f"{prefix}_markets.csv" for prefix in prefixes] + [
            "a/2024-03-12_markets.csv.tmp"
        ]
        lines = []
        for file_name in files:
            created_at = datetime(2024, 3, self.choice([10, 11, 12, 13]))
            texts = [self.csv_line() for _ in range(60)]
            lines += [
                (file_name, line_no, created_at, text)
                for line_no, text in enumerate(texts + texts[:9], start=1)
            ]
        return lines

    def csv_line(self) -> str:
        fields = [*self.listing().values(), "extra"][: self.mostly([8], [3, 7, 9])]
        line = io.StringIO()
        csv.writer(
            line,
            lineterminator="",
            quoting=self.mostly([csv.QUOTE_MINIMAL], [csv.QUOTE_ALL]),
        ).writerow(fields)
        return self.mostly(
            [line.getvalue()],
            ["", "  ", ",,,,,,,", "a,b,c,d,e,n/a, 2 ,1e3", "#a,b,c,d,e,1, ,3"],
        )
