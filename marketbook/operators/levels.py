"""Outcome tokens and the fact table of order book price levels."""

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import epoch_date, market_time, to_timestamp
from marketbook.operators.joins import build_key_lookup

# Listing columns joined onto a token's books. Values come from the current market row, even for old snapshots.
LISTING_COLUMNS = (
    "question_id",
    "question",
    "tags",
    "outcome",
    "winner",
    "token_id",
    "market_end_date",
)

SIDES_PER_BUCKET = 250_000


def explode_tokens(markets: DataFrame) -> DataFrame:
    """Explode each market's token array into one row per entry, with a 1-based `position` and all market columns.

    Null, empty and duplicate token ids are kept. `winner` is the string `true` or `false`.
    """
    # An inner explode would make Spark add a filter that parses the token list two more times.
    exploded = markets.selectExpr(
        "*", "posexplode_outer(tokens) AS (index, token)"
    ).filter("index IS NOT NULL")
    return exploded.selectExpr(
        *markets.columns,
        "index + 1 AS position",
        "token.token_id",
        "token.outcome",
        "token.price",
        "string(token.winner) AS winner",
        f"{market_time('end_date_iso')} AS market_end_date",
    )


def join_books_to_markets(
    books: DataFrame, tokens: DataFrame, *extra_keys: str
) -> DataFrame:
    """Inner join each book side to every listing of its token, dropping books with unknown tokens.

    Ladders are still nested here, so the join shuffles one row per book side rather than per level. Adaptive query
    execution splits the partitions of skewed tokens.
    """
    with_timestamps = assign(
        books,
        orderbook_timestamp=to_timestamp("timestamp_unix"),
        retrieve_time=to_timestamp("retrieve_time"),
    ).drop("timestamp_unix", "hash")
    return with_timestamps.join(
        tokens.select(*LISTING_COLUMNS, *extra_keys), [*extra_keys, "token_id"]
    )


def join_books_by_day(
    books: DataFrame, tokens: DataFrame, sides_per_slot: int = SIDES_PER_BUCKET
) -> DataFrame:
    """Run `join_books_to_markets`, using the join's shuffle to also cluster the result by retrieval day.

    Each day is hashed into buckets (`slot`) of about `sides_per_slot` book sides, which also spreads out skewed tokens.
    Listings are replicated to the buckets that need them, based on the books' key columns. The output stays partitioned
    by bucket only if `spark.sql.requireAllClusterKeysForCoPartition` is disabled.
    """
    with_day = assign(books, day=f"coalesce(string({epoch_date('retrieve_time')}), '')")
    buckets_per_day = build_key_lookup(
        with_day.groupBy("day").agg(
            *to_aliased_columns(slots=f"count(*) DIV {sides_per_slot:d} + 1")
        )
    )
    bucket_expr = "xxhash64(day, pmod(xxhash64(token_id, timestamp_unix), slots))"
    bucketed_books = assign(
        with_day.join(buckets_per_day, "day"), slot=bucket_expr
    ).drop("day", "slots")
    listings = (
        bucketed_books.select("slot", "token_id")
        .distinct()
        .join(tokens.select(*LISTING_COLUMNS), "token_id")
    )
    # Force a sort-merge join, as broadcasting the listings would undo the repartitioning of the books.
    partitioned_listings = listings.repartition("slot").hint("merge")
    return join_books_to_markets(
        bucketed_books.repartition("slot"), partitioned_listings, "slot"
    ).drop("slot")


def explode_levels(book_sides: DataFrame) -> DataFrame:
    """Explode each ladder into `price` and `shares` rows. Empty and malformed ladders produce no rows."""
    return book_sides.selectExpr("*", "explode(orderbook) AS (price, shares)").drop(
        "orderbook"
    )
