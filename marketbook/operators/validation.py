"""Data quality rules for the derived tables. Each rule takes a table and returns the rows that violate it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign
from marketbook.operators.joins import build_key_lookup, prepare_for_skew_join
from marketbook.sources.scratch import materialize

Rule = Callable[[DataFrame], DataFrame]

KEYS = {
    "markets": ["question_id"],
    "books": ["token_id", "timestamp_unix", "side"],
    "spot": ["currency_pair", "retrieve_time", "side", "price"],
    "levels": [
        "question_id",
        "token_id",
        "orderbook_timestamp",
        "retrieve_time",
        "side",
        "price",
        "shares",
    ],
    "quotes": ["question_id", "token_id", "retrieve_time"],
    "arbitrage": ["question_id", "retrieve_time"],
}


def null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column."""
    return rows.filter(" OR ".join(f"{column} IS NULL" for column in key))


def _find_duplicate_values(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().filter("count > 1").select(*columns)


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys, ignoring keys that contain a null.

    For most rows, only a hash of the key is shuffled. Full keys are compared only for rows with a duplicate hash.
    """
    non_null = rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
    hashed = assign(non_null, _hash=f"xxhash64({', '.join(key)})")
    if (
        duplicate_hashes := build_key_lookup(_find_duplicate_values(hashed, "_hash"))
    ).isEmpty():
        return rows.limit(0)
    candidates = materialize(hashed.join(duplicate_hashes, "_hash", "left_semi"))
    return candidates.join(
        prepare_for_skew_join(_find_duplicate_values(candidates, *key)),
        list(key),
        "left_semi",
    ).select(*rows.columns)


def shared_tokens(quotes: DataFrame) -> DataFrame:
    """Return quotes for tokens listed under more than one market or outcome."""
    listings = quotes.select("token_id", "question_id", "outcome").distinct()
    return quotes.join(
        build_key_lookup(_find_duplicate_values(listings, "token_id")),
        "token_id",
        "left_semi",
    ).select(*quotes.columns)


def bad_instances(arbitrage: DataFrame) -> DataFrame:
    """Return snapshots in which either side of a binary market does not have exactly one quote."""
    return arbitrage.filter(
        "yes_instances IS DISTINCT FROM 1 OR no_instances IS DISTINCT FROM 1"
    )


# Rule registry, keyed by (table name, rule name).
RULES: dict[tuple[str, str], Rule] = {
    **{(table, "null_key"): partial(null_keys, key=key) for table, key in KEYS.items()},
    **{
        (table, "repeated_key"): partial(repeated_keys, key=key)
        for table, key in KEYS.items()
    },
    ("markets", "shared_condition"): partial(repeated_keys, key=["condition_id"]),
    ("quotes", "shared_token"): shared_tokens,
    ("arbitrage", "bad_instances"): bad_instances,
}
