"""Operators for raw responses to token order book requests."""

from pyspark.sql import DataFrame

from marketbook import schemas
from marketbook.functions.casts import to_epoch_millis
from marketbook.functions.ladders import build_ladder, parse_valid_levels
from marketbook.functions.sql import assign, assign_once, to_aliased_columns
from marketbook.functions.times import millis_to_seconds
from marketbook.operators.flat import clean_nulls, nested_to_json
from marketbook.operators.ordered import latest_per_key

PULL_TOKEN_KEY = ["retrieve_time", "token_id"]

# Sort order for a token's responses. The last one is the current response.
RESPONSE_ORDER = ("retrieve_time", "timestamp_unix", "response_id")

# A failed request leaves both sides null.
HAS_BOOK_SIDE = "(bids IS NOT NULL OR asks IS NOT NULL)"


def resolve_book_time(responses: DataFrame) -> DataFrame:
    """Add `book_millis`: the earliest level timestamp on either side, falling back to the response timestamp."""
    level_timestamps = "array_compact(concat(coalesce(bids.timestamp, array()), coalesce(asks.timestamp, array())))"
    earliest_millis = (
        f"array_min(transform({level_timestamps}, stamp -> {to_epoch_millis('stamp')}))"
    )
    return assign_once(
        responses,
        book_millis=f"coalesce({earliest_millis}, {to_epoch_millis('timestamp')})",
    )


def book_time_to_seconds(responses: DataFrame) -> DataFrame:
    """Replace `book_millis` with `timestamp_unix`, in seconds rounded half to even."""
    return assign(responses, timestamp_unix=millis_to_seconds("book_millis")).drop(
        "book_millis"
    )


def build_ladders(responses: DataFrame) -> DataFrame:
    """Convert `bids` and `asks` to maps from price to size. A null side becomes an empty map."""
    return assign(
        responses,
        **{
            side: build_ladder(f"coalesce({side}, array())")
            for side in ("bids", "asks")
        },
    )


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Keep responses with at least one book side and a valid timestamp, adding it as `timestamp_unix`."""
    return book_time_to_seconds(
        resolve_book_time(responses.filter(HAS_BOOK_SIDE)).filter(
            "book_millis IS NOT NULL"
        )
    )


def split_book_sides(books: DataFrame) -> DataFrame:
    """Unpivot each book into exactly two rows, with `side` and its ladder as `orderbook`. Empty sides are kept."""
    return books.selectExpr(
        "*", "stack(2, 'bid', bids, 'ask', asks) AS (side, orderbook)"
    ).drop("bids", "asks")


def flatten_books(responses: DataFrame) -> DataFrame:
    """Flatten valid responses to the raw book table schema, keeping `response_id`."""
    sides = nested_to_json(
        split_book_sides(build_ladders(filter_valid_responses(responses))),
        {"orderbook": "{}"},
    )
    return clean_nulls(
        sides.select("response_id", *schemas.BOOKS_RAW), required=PULL_TOKEN_KEY
    )


def best_prices(responses: DataFrame) -> DataFrame:
    """Compute the best bid, best ask and mid price for each valid response."""
    prices = assign_once(
        filter_valid_responses(responses).select(
            "token_id", *RESPONSE_ORDER, "bids", "asks"
        ),
        bid_price=f"array_max({parse_valid_levels('bids')}.price)",
        ask_price=f"array_min({parse_valid_levels('asks')}.price)",
    )
    return assign(prices.drop("bids", "asks"), mid="(bid_price + ask_price) / 2")


def book_coverage(responses: DataFrame, requested_tokens: DataFrame) -> DataFrame:
    """Count requested tokens per pull by result (valid book, only failures, no response), plus unrequested tokens."""
    response_flags = resolve_book_time(responses).selectExpr(
        *PULL_TOKEN_KEY,
        "false AS wanted",
        f"{HAS_BOOK_SIDE} AND book_millis IS NOT NULL AS usable",
    )
    request_flags = requested_tokens.selectExpr(
        *PULL_TOKEN_KEY, "true AS wanted", "boolean(NULL) AS usable"
    )
    all_flags = response_flags.unionByName(request_flags)
    token_status = all_flags.groupBy(*PULL_TOKEN_KEY).agg(
        *to_aliased_columns(wanted="any(wanted)", usable="any(usable)")
    )
    return token_status.groupBy("retrieve_time").agg(
        *to_aliased_columns(
            n_wanted="count_if(wanted)",
            n_usable="count_if(wanted AND usable)",
            n_failed="count_if(wanted AND NOT usable)",
            n_missing="count_if(usable IS NULL)",
            n_unwanted="count_if(NOT wanted)",
        )
    )


def catalog_price_gaps(catalog_prices: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the gap between each catalog price and the mid price of the token's latest book in the same pull.

    Tokens whose latest book has no mid price are excluded.
    """
    latest_books = latest_per_key(
        best_prices(responses), PULL_TOKEN_KEY, RESPONSE_ORDER
    ).filter("mid IS NOT NULL")
    return catalog_prices.join(latest_books, PULL_TOKEN_KEY).selectExpr(
        *PULL_TOKEN_KEY,
        "catalog_price",
        "bid_price",
        "ask_price",
        "round(catalog_price - mid, 6) AS gap",
        "catalog_price < bid_price OR catalog_price > ask_price AS outside_spread",
    )
