"""Quote history: best prices and depth per listed token and snapshot."""

from pyspark.sql import DataFrame

from marketbook import schemas
from marketbook.functions.ids import pack_ids, unpack_ids
from marketbook.functions.ladders import (
    highest_price,
    level_count,
    lowest_price,
    filter_tradable_levels,
    total_shares,
)
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import to_timestamp
from marketbook.operators.joins import Sieve
from marketbook.operators.levels import LISTING_COLUMNS

_QUOTE_KEY = ("token_id", "market_id", "asset_id", "retrieve_time")

BUSY_SIDES = 10_000

# Aggregations that combine the per-side rows from `with_side_quotes` into one quote.
SIDE_AGGREGATES = {
    "bid_price": "max(bid_price)",
    "ask_price": "min(ask_price)",
    "bid_shares": "sum(bid_shares)",
    "ask_shares": "sum(ask_shares)",
}


def with_side_quotes(books: DataFrame) -> DataFrame:
    """Add the best price and total shares for each row's side. Both are null if the side has no levels."""
    has_bids, has_asks = (
        f"lower(side) = '{side}' AND {level_count('orderbook')} > 0"
        for side in ("bid", "ask")
    )
    return assign(
        books,
        bid_price=f"IF({has_bids}, {highest_price('orderbook')}, NULL)",
        ask_price=f"IF({has_asks}, {lowest_price('orderbook')}, NULL)",
        bid_shares=f"IF({has_bids}, {total_shares('orderbook')}, NULL)",
        ask_shares=f"IF({has_asks}, {total_shares('orderbook')}, NULL)",
    )


def drop_empty_levels(books: DataFrame) -> DataFrame:
    """Drop levels without shares, so that each book's best prices are tradable."""
    return assign(books, orderbook=filter_tradable_levels("orderbook"))


def find_skewed_tokens(books: DataFrame) -> Sieve:
    """Build a Bloom filter over the tokens with too many book sides for a single task."""
    return Sieve.of_repeats([books], ["token_id"], more_than=BUSY_SIDES)


def _side_quotes(books: DataFrame) -> DataFrame:
    sides = with_side_quotes(books.filter(f"{level_count('orderbook')} > 0"))
    return assign(sides, retrieve_time=to_timestamp("retrieve_time")).select(
        *_QUOTE_KEY, *SIDE_AGGREGATES
    )


def _aggregate_sides(sides: DataFrame) -> DataFrame:
    return sides.groupBy(*_QUOTE_KEY).agg(*to_aliased_columns(**SIDE_AGGREGATES))


def _join_listings(quotes: DataFrame, tokens: DataFrame) -> DataFrame:
    listings = tokens.groupBy(*LISTING_COLUMNS).agg(
        *to_aliased_columns(times_listed="count(*)")
    )
    scaled_shares = {
        name: f"{name} * times_listed" for name in ("bid_shares", "ask_shares")
    }
    return assign(quotes.join(listings, "token_id"), **scaled_shares).drop(
        "times_listed"
    )


def top_of_book(
    books: DataFrame, tokens: DataFrame, skewed_tokens: Sieve | None = None
) -> DataFrame:
    """Compute the best bid, best ask and total shares on each side across all books per listing and snapshot.

    This is equivalent to aggregating the level table, without building it: ladders are summed within their rows and
    pre-aggregated per snapshot before the shuffle, then joined to the listings. Even a frequently captured token enters
    the join with one row per snapshot. A missing side yields nulls, and a token listed twice counts its shares twice.

    If `skewed_tokens` (from `find_skewed_tokens`) is given, only those tokens are pre-aggregated. All others are
    aggregated in the join's shuffle, during which ids are packed.
    """
    if skewed_tokens is None:
        return _join_listings(_aggregate_sides(_side_quotes(books)), tokens)
    regular, skewed = (
        pack_ids(_side_quotes(df))
        for df in (skewed_tokens.passed(books), skewed_tokens.caught(books))
    )
    quotes = _aggregate_sides(
        regular.union(_aggregate_sides(skewed)).repartition("token_id")
    )
    return unpack_ids(
        _join_listings(
            quotes, pack_ids(tokens.select(*LISTING_COLUMNS)).repartition("token_id")
        )
    )


def with_spread_and_mid(best_quotes: DataFrame) -> DataFrame:
    """Add the spread and mid price (`list_price`) to `top_of_book`. Both are null for a one-sided quote."""
    quotes = assign(
        best_quotes,
        market_spread="ask_price - bid_price",
        list_price="(ask_price + bid_price) / 2",
    )
    return quotes.selectExpr(*schemas.QUOTES)
