"""Generate a small random dataset with edge cases frequent enough to occur in combination.

All data is synthetic, including the deliberately malformed strings.
"""

import json
from datetime import datetime, timezone
from random import Random

from marketbook import schemas

DAY = 86400
NOW = 1749988800
STORED_PULLS = [
    NOW - hours * 3600
    for hours in (400, 300, 250, 204, 180, 156, 132, 127, 84, 60, 36, 30, 12, 5)
]
LANDED_PULLS = [STORED_PULLS[3] + 60, NOW + DAY, NOW + DAY + 7200, NOW + 2 * DAY]
MISSING = [None, "", "nan", "N/A"]
PAIRS = ["BTCUSDC"] * 4 + ["QVNUSDC", "btcusdc"]
TAGS = [
    "Sports",
    "SPORTS",
    "Sports ",
    "Bitcoin",
    "crypto",
    "Crypto Prices",
    "Film, TV",
    "Women's Chess",
    "Édition",
    "文化",
]
OUTCOMES = [["Yes", "No"]] * 6 + [
    ["Yes", "YES"],
    ["Home", "Draw", "Away"],
    [None, "No"],
    [None, None],
    ["Yes"],
]
TEAMS = ["Otters", "Herons", "de Newts", "Pikes", "Gales"]
QUESTIONS = [
    "Will Bitcoin reach ${}K in June?",
    "Will Bitcoin dip to $ {},000?",
    "will the price of bitcoin be less than ${}k on Friday?",
    "Will the price of Bitcoin be between ${}K and $111,111?",
    *["Will the price of Bitcoin be greater than ${}K?"] * 4,
    "Will Quorvane reach ${}K before Bitcoin does in July?",
    "Will Bitcoin reach ${}.5K?",
    "Will Bitcoin reach $, or ${}?",
    "Will Bitcoin reach ${}99999999999999999K?",
    "Bitcoin Up or Down on day {}?",
    "Bitcoin Up or Down, {} PM ET",
    "Will Tarn Holdings purchase Bitcoin in May and reach ${}K?",
    "Otters vs. Herons",
]


class _RandomDataGenerator(Random):
    def spoil(self, value, *replacements, chance: float = 0.12):
        """Return a random replacement with probability `chance`, otherwise `value`."""
        return self.choice(replacements) if self.random() < chance else value

    def tokens(self, market_index: int) -> list:
        """Generate a market's token list. Some markets reuse the next market's token IDs."""
        owner_index = self.spoil(market_index, market_index + 1)
        outcomes = self.spoil(self.choice(OUTCOMES), self.sample(TEAMS, 2), chance=0.3)
        winner_indices = self.choice([[], [], [], [0], [1], [0, 1]])
        tokens = [
            {
                "token_id": self.spoil(
                    f"{owner_index}-{index}", None, "", f"{owner_index}-0", chance=0.08
                ),
                "outcome": outcome,
                "price": self.spoil(self.randrange(1001) / 1000, None, 1.0),
                "winner": self.spoil(index in winner_indices, None),
            }
            for index, outcome in enumerate(outcomes)
        ]
        return self.spoil(tokens, [], [*tokens, tokens[0]], [*tokens, None])

    def tags(self) -> list:
        """Generate a tag list that may contain duplicates."""
        return self.spoil(
            [self.choice(TAGS[:5]), *self.choices(TAGS, k=self.randrange(3))], []
        )

    def question(self) -> str | None:
        """Generate a market question, usually about a price."""
        return self.spoil(
            self.choice(QUESTIONS).format(self.randrange(90, 112)),
            *MISSING,
            chance=0.06,
        )

    def levels(self, side: str) -> list[tuple[str, str]]:
        """Generate (price, size) strings with a tick size coarse enough to cause duplicate prices and crossed books."""
        min_tick = 8 if side == "bid" else 17
        prices = (
            self.spoil(
                self.randrange(min_tick, min_tick + 12) / 40, 0.0, 1.0, chance=0.02
            )
            for _ in range(self.randrange(1, 6))
        )
        levels = [
            (
                self.spoil(str(price), f"{price}0", f"{price}e0", "n/a", ""),
                self.choice(["0", "50", "50", "33.3", "66.7", "900"]),
            )
            for price in prices
        ]
        return self.spoil(levels, [], chance=0.05)

    def spot_levels(self, side: str) -> list[list[str]]:
        """Generate spot levels as [price, volume] strings."""
        base_cents = 9_990_000 if side == "bid" else 10_000_001
        return [
            [
                f"{(base_cents + self.randrange(4) * 2500) / 100:.8f}",
                str(self.randrange(9)),
            ]
            for _ in range(self.randrange(4))
        ]

    def delivered(self, rows: list) -> list:
        """Simulate at-least-once, out-of-order delivery by duplicating some rows and shuffling."""
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))


def _generate_raw_market(rng: _RandomDataGenerator, market_index: int) -> dict:
    tags = rng.tags()
    tokens = json.dumps(rng.tokens(market_index))
    end_time = (NOW + rng.choice([-2, 0, 3, 3, 3, 7, 20, 31, 90]) * DAY) // 1000
    row = {
        "question_id": f"q{market_index}",
        "condition_id": rng.spoil(f"c{market_index}", *MISSING),
        "neg_risk_market_id": rng.choice(
            [f"c{market_index + 1}", f"c{market_index}", "set1", "set2", *MISSING]
        ),
        "question": rng.question(),
        "description": rng.choice(
            [' a "b",\\\r\nc\t', "\r", "#\\", '""', "\\N", "question_id", *MISSING]
        ),
        "end_date_iso": rng.spoil(
            str(end_time),
            f"{end_time}.0",
            f"{end_time}.5",
            "-5",
            "9" * 25,
            *MISSING,
            chance=0.3,
        ),
        "accepting_order_timestamp": rng.choice(
            ["1749000", "1749000.0", "1749900", "soon"]
        ),
        "minimum_tick_size": rng.choice(["0.001", "1e-2", "1e99", "inf", *MISSING]),
        "tags": rng.choice(
            [repr(tags), "{" + ",".join(f'"{tag}"' for tag in tags) + "}"]
        ),
        "tokens": rng.spoil(
            tokens,
            tokens[:-1],
            tokens + "x",
            '{"token_id": "1-0"}',
            *MISSING,
            chance=0.08,
        ),
        "rewards": rng.spoil("{}", *MISSING),
    }
    row["tags"] = rng.spoil(row["tags"], "Sports; Games", "['Sports'", *MISSING)
    raw_values = {
        "boolean": [
            "True",
            "true",
            "T",
            "YES",
            "y",
            "1",
            "False",
            "n",
            "maybe",
            None,
            "nan",
        ],
        "int": [
            "5",
            "-5",
            "15.00",
            "1.5",
            "007",
            "2147483648",
            "9223372036854775808",
            "free",
            *MISSING,
        ],
    }
    return row | {
        name: rng.choice(raw_values[dtype])
        for name, dtype in schemas.MARKETS.items()
        if dtype in raw_values
    }


def _generate_raw_books(rng: _RandomDataGenerator, token_ids: list[str]) -> list[dict]:
    rows = {}
    for token_id, pull_time in (
        (token_id, pull_time) for token_id in token_ids for pull_time in STORED_PULLS
    ):
        for _ in range(6 if token_id == "1-0" else rng.spoil(1, 0, 2)):
            event_time = pull_time + rng.choice([-DAY - 9, -600, -600, 0, 40])
            for side in rng.spoil(
                ["bid", "ask"], ["ask"], ["bid", "ask", "ask"], ["bid", "bid", "ask"]
            ):
                ladder = (
                    "{"
                    + ", ".join(
                        f'"{price}": {size}' for price, size in rng.levels(side)
                    )
                    + "}"
                )
                malformed_ladders = (
                    ladder[:-1],
                    ladder + "{}",
                    "[]",
                    '{"0.4": "7", "0.45": null, "0.3": [1]}',
                    *MISSING,
                )
                row = {
                    "token_id": token_id,
                    "market": rng.spoil(f"c{token_id[:-2]}", *MISSING, chance=0.04),
                    "asset_id": rng.spoil(token_id, *MISSING, chance=0.04),
                    "timestamp_unix": rng.spoil(
                        str(event_time),
                        f"{event_time}.0",
                        f"{event_time}.0",
                        "nan",
                        chance=0.08,
                    ),
                    "retrieve_time": rng.spoil(
                        str(pull_time),
                        f"{pull_time}.0",
                        f"{pull_time}.0",
                        "nan",
                        chance=0.06,
                    ),
                    "side": rng.spoil(
                        side, side.upper(), side.title(), side.title(), "both"
                    ),
                    "orderbook": rng.spoil(ladder, *malformed_ladders, chance=0.04),
                    "hash": rng.spoil(f"h{event_time}", *MISSING),
                }
                rows[token_id, row["timestamp_unix"], row["side"]] = row
    # The latest pulls yield no snapshot because they contain only a token with no matching market.
    orphan_row = {"token_id": "9" * 78, "side": "ask", "orderbook": '{"0.5": 1}'}
    return [
        *rows.values(),
        *(
            {**orphan_row, "timestamp_unix": str(time), "retrieve_time": str(time)}
            for time in (NOW, NOW - 1)
        ),
    ]


def _generate_raw_spot(rng: _RandomDataGenerator, pull_times: list[int]) -> list[dict]:
    volumes = {}
    for pull_time, pair in ((pull_time, rng.choice(PAIRS)) for pull_time in pull_times):
        for side in ("bid", "ask"):
            for price, volume in rng.spot_levels(side):
                key = (
                    pair,
                    rng.spoil(str(pull_time), f"{pull_time}.0", "nan"),
                    rng.spoil(side, side.upper()),
                    rng.spoil(price, "nan", "1e5"),
                )
                volumes[key] = rng.spoil(volume, "1e-05", *MISSING)
    for pair in ("BTCUSDC", "QVNUSDC"):
        volumes |= {
            (pair, str(NOW), "bid", "100000.08"): "1",
            (pair, str(NOW), "ask", "100000.09"): "1",
        }
    return [
        dict(zip(schemas.SPOT_RAW, (*key, volume))) for key, volume in volumes.items()
    ]


def _generate_catalog_entry(
    rng: _RandomDataGenerator, market_index: int, pull_time: int
) -> dict:
    market_rng = _RandomDataGenerator(market_index)
    end_iso = datetime.fromtimestamp(
        rng.spoil(NOW + 9 * DAY, pull_time, pull_time - 1), timezone.utc
    ).strftime("%Y-%m-%dT%H:%M:%S")
    edge_case_times = (
        f"{end_iso}.250Z",
        f"{end_iso}+02:00",
        end_iso,
        end_iso[:10],
        "2025-09-31T00:00:00Z",
        "TBD",
        "",
        None,
    )
    return {
        "question_id": rng.spoil(f"q{market_index}", None, ""),
        "condition_id": rng.spoil(f"c{market_index}", *MISSING),
        "question": rng.spoil(market_rng.question(), rng.question()),
        "description": rng.choice(['x,"y"\r\n\\', " ", *MISSING]),
        "end_date_iso": rng.spoil(f"{end_iso}Z", *edge_case_times),
        "accepting_order_timestamp": rng.choice([f"{end_iso}Z", *edge_case_times]),
        "accepting_orders": rng.spoil(True, False, None),
        "closed": rng.spoil(False, True, None),
        "minimum_order_size": rng.spoil(5, None),
        "rewards": rng.spoil('{"rates": null}', "", None),
        "tags": rng.spoil(market_rng.tags(), None, [None, "Sports"], [None]),
        "tokens": rng.spoil(
            market_rng.tokens(market_index), rng.tokens(market_index), None, chance=0.3
        ),
    }


def _generate_book_response(
    rng: _RandomDataGenerator, token_id: str, pull_time: int
) -> dict:
    seconds = rng.choice(
        [pull_time, pull_time - 600, STORED_PULLS[-1] - 600, STORED_PULLS[-2]]
    )
    millis = seconds * 1000 + rng.choice([0, 0, 500, 1500])
    sides = {
        f"{side}s": [
            rng.spoil(
                {
                    "price": price,
                    "size": size,
                    "timestamp": rng.spoil(None, str(millis - 999), "soon"),
                },
                None,
                chance=0.03,
            )
            for price, size in rng.levels(side)
        ]
        for side in rng.spoil(["bid", "ask"], ["bid"], ["ask"], [])
    }
    return {
        "retrieve_time": pull_time,
        "token_id": token_id,
        "market": rng.spoil(f"c{token_id[:-2]}", *MISSING),
        "asset_id": token_id,
        "timestamp": rng.spoil(str(millis), "unknown", "", None),
        "hash": rng.choice(["a", "b", "c", "", None]),
        **sides,
    }


def _generate_spot_depth(rng: _RandomDataGenerator, pull_time: int) -> dict:
    sides = {
        f"{side}s": [
            rng.spoil(
                level, None, level[:1], [*level, "1"], ["n/a", "1"], [level[0], None]
            )
            for level in rng.spot_levels(side)
        ]
        for side in rng.spoil(["bid", "ask"], ["bid"], [])
    }
    return {"retrieve_time": pull_time, "currency_pair": rng.choice(PAIRS), **sides}


def _line(rng: _RandomDataGenerator, feed: str, document: dict) -> dict:
    def add_schema_drift(fields):
        if not isinstance(fields, dict):
            return fields
        extra_fields = {
            "desk": rng.choice(["true", "", None, "a\nb"]),
            "rank": 7,
            "locked": True,
            "Desk": [1, {"b": 2, "a": None}],
            "a.b `c`": 1.5,
        }
        retained = {key: value for key, value in fields.items() if rng.random() > 0.06}
        nested = {
            key: [add_schema_drift(item) for item in retained[key]]
            for key in ("data", "tokens")
            if retained.get(key)
        }
        return (
            retained
            | nested
            | dict(rng.sample(sorted(extra_fields.items()), rng.randrange(3)))
        )

    text = json.dumps(add_schema_drift(document))
    malformed_lines = (
        None,
        " \t",
        text[:-1],
        text[: len(text) // 2],
        text + "}",
        f"[{text}]",
        "<html>",
        '{"error": "busy"}',
        "null",
    )
    return {
        "feed": rng.spoil(feed, feed.upper(), chance=0.04),
        "line": rng.spoil(text, *malformed_lines, chance=0.25),
    }


def generate_edge_case_tables(seed: int, n_markets: int = 60) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    token_ids = [
        f"{market_index}-{index}"
        for market_index in range(n_markets + 4)
        for index in range(rng.spoil(2, 3, chance=0.3))
    ]
    spot_times = [NOW - 3600 * hours for hours in rng.sample(range(1, 380), 150)]

    pages = [
        {
            "retrieve_time": pull_time,
            "data": rng.spoil(
                [
                    rng.spoil(_generate_catalog_entry(rng, i, pull_time), None)
                    for i in market_indices
                ],
                None,
                [],
            ),
        }
        for pull_time in LANDED_PULLS
        for market_indices in (
            rng.choices(range(n_markets // 3, n_markets + 3), k=8)
            for _ in range(n_markets // 8)
        )
    ]
    responses = [
        _generate_book_response(rng, token_id, pull_time)
        for pull_time in LANDED_PULLS
        for token_id in token_ids
        for _ in range(rng.randrange(3))
    ]
    depths = [
        _generate_spot_depth(
            rng, rng.choice([rng.choice(spot_times), NOW + 1200 * rng.randrange(70)])
        )
        for _ in range(200)
    ]
    documents = {"catalog": pages, "book": responses[:80], "spot": depths[:60]}
    lines = [
        _line(rng, feed, document)
        for feed, rows in documents.items()
        for document in rows
    ]

    def to_feed_rows(rows: list[dict], id_column: str) -> list[dict]:
        return rng.delivered(
            [
                {id_column: row_id, **row}
                for row_id, row in enumerate(rng.sample(rows, len(rows)))
            ]
        )

    return {
        "markets_raw": [
            _generate_raw_market(rng, market_index) for market_index in range(n_markets)
        ],
        "books_raw": _generate_raw_books(rng, token_ids),
        "spot_raw": _generate_raw_spot(rng, spot_times),
        "catalog_pages": to_feed_rows(pages, "page_id"),
        "token_books": to_feed_rows(responses, "response_id"),
        "spot_depth": to_feed_rows(depths, "depth_id"),
        "landed_json": to_feed_rows(lines, "line_id"),
    }
