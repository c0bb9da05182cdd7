"""Incrementally update the stored quote history between full refreshes.

A token's quotes for a day are recomputed if a book was added to that day or moved from it to a later pull. All of its
quotes are recomputed if a listing was added or removed. If only a listing's question, tags, end date or winner changed,
the stored quotes are patched without reading the books. The narrow `book_days` index identifies the affected partitions.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketbook.defaults import DEFAULT_TAGS
from marketbook.functions.casts import to_epoch_seconds
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import epoch_date
from marketbook.operators.joins import Sieve, build_key_lookup
from marketbook.operators.levels import LISTING_COLUMNS, explode_tokens
from marketbook.operators.merge import BOOK_KEY
from marketbook.operators.quotes import with_spread_and_mid, top_of_book
from marketbook.operators.typed import type_books, type_markets
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.daily import staging_folder
from marketbook.plans.extract import extract_books, extract_catalog
from marketbook.plans.load import load_books, load_markets
from marketbook.plans.market_data import MarketData
from marketbook.plans.refresh import needs_shuffle_by_day, replace_table, store_quotes
from marketbook.session import with_settings
from marketbook.sources.scratch import materialize
from marketbook.sources.table import Partitioning
from marketbook.sources.warehouse import (
    BOOK_DAYS,
    BOOKS_RAW,
    MARKETS_RAW,
    QUOTES,
    is_current,
    mark_current,
)

_PULL_DAY_OF_BOOK = Partitioning(
    "pull_day", epoch_date(to_epoch_seconds("retrieve_time"))
).name
_TOKEN_DAY_KEY = ["token_id", "pull_day"]

# A listing's null-safe join key and its descriptive (non-key) columns.
_LISTING_KEY = "to_json(struct(question_id, token_id, outcome))"
_DESCRIPTION_COLUMNS = ("question", "tags", "winner", "market_end_date")


class QuoteUpdate(NamedTuple):
    """Replacement rows for a set of daily quote partitions, already laid out for writing."""

    quotes: DataFrame
    days: list[str]


def _book_days(books_raw: DataFrame) -> DataFrame:
    columns = to_aliased_columns(
        token_hash="xxhash64(token_id)",
        pull_day=_PULL_DAY_OF_BOOK,
        book_day=BOOKS_RAW.partitioning.name,
    )
    return books_raw.select(*columns).distinct()


def snapshot_listings(staged_markets: DataFrame, warehouse: str) -> DataFrame:
    """Materialize the listings currently stored in the warehouse for the staged markets."""
    stored = MARKETS_RAW.at(staged_markets.sparkSession, warehouse).read()
    return materialize(
        explode_tokens(
            type_markets(stored.join(staged_markets, "question_id", "left_semi"))
        ).select(*LISTING_COLUMNS)
    )


def find_affected_token_days(staged_books: DataFrame, warehouse: str) -> DataFrame:
    """Return the (token, pull day) pairs of the staged books and the stored books they replace. Call before loading."""
    table = BOOKS_RAW.at(staged_books.sparkSession, warehouse)
    candidates = Sieve.of(staged_books, BOOK_KEY).caught(
        table.read(table.partitions_of(staged_books))
    )
    replaced = candidates.join(staged_books, list(BOOK_KEY), "left_semi")
    key_columns = ["token_id", *to_aliased_columns(pull_day=_PULL_DAY_OF_BOOK)]
    return materialize(
        staged_books.select(*key_columns)
        .union(replaced.select(*key_columns))
        .distinct()
    )


def index_books(staged_books: DataFrame, warehouse: str) -> None:
    """Append the staged books to the `book_days` index, rebuilding it first if another kind of load left it stale."""
    spark = staged_books.sparkSession
    if not is_current(spark, warehouse, BOOK_DAYS):
        replace_table(
            _book_days(BOOKS_RAW.at(spark, warehouse).read()), warehouse, BOOK_DAYS
        )
    _book_days(staged_books).write.mode("append").parquet(
        BOOK_DAYS.at(spark, warehouse).path
    )


def diff_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed `listing` and its `token_id`, with the new values in `patch` if only descriptive columns changed."""
    versions = assign(old, is_new="false").union(assign(new, is_new="true"))
    agg_template = f"sort_array(collect_list(struct({', '.join(_DESCRIPTION_COLUMNS)})) FILTER (WHERE {{}} is_new))"
    grouped = versions.groupBy("token_id", *to_aliased_columns(listing=_LISTING_KEY))
    changed = grouped.agg(
        *to_aliased_columns(old=agg_template.format("NOT"), new=agg_template.format(""))
    ).filter("old != new")
    is_patchable = "size(old) = size(new) AND size(array_distinct(old)) = 1 AND size(array_distinct(new)) = 1"
    return changed.selectExpr(
        "token_id", "listing", f"IF({is_patchable}, new[0], NULL) AS patch"
    )


def plan_update(
    warehouse: str, changes: DataFrame, loaded_days: DataFrame
) -> QuoteUpdate:
    """Build replacement quotes for the days affected by a load, reading only the affected book and quote partitions.

    Within those partitions, books and quotes for unaffected tokens are filtered out before any shuffle.
    """
    spark = loaded_days.sparkSession
    changes = build_key_lookup(changes)
    targets = changes.selectExpr(
        "token_id", "string(NULL) AS only_day", "patch IS NULL AS from_books"
    ).union(loaded_days.selectExpr("token_id", "pull_day", "true"))
    index = BOOK_DAYS.at(spark, warehouse).read()
    matches = index.join(assign(targets, token_hash="xxhash64(token_id)"), "token_hash")
    matches = materialize(
        matches.filter("only_day IS NULL OR only_day = pull_day").select(
            *_TOKEN_DAY_KEY, "book_day", "from_books"
        )
    )
    (quote_days, book_days), stale_keys, affected_filter = run_concurrently(
        spark,
        matches.selectExpr(
            "collect_set(pull_day)", "collect_set(book_day) FILTER (WHERE from_books)"
        ).first,
        lambda: build_key_lookup(matches.filter("from_books").select(*_TOKEN_DAY_KEY)),
        lambda: Sieve.of(matches, _TOKEN_DAY_KEY),
    )

    table = QUOTES.at(spark, warehouse)
    stored = assign(table.read(quote_days), pull_day=QUOTES.partitioning.name)
    retained = assign(
        affected_filter.caught(stored).join(stale_keys, _TOKEN_DAY_KEY, "left_anti"),
        listing=_LISTING_KEY,
    )
    retained = retained.join(changes, ["token_id", "listing"], "left")
    quotes = assign(
        retained,
        **{
            name: f"IF(patch IS NULL, {name}, patch.{name})"
            for name in _DESCRIPTION_COLUMNS
        },
    )
    quotes = quotes.selectExpr(*QUOTES.columns)
    if book_days:
        books = assign(
            BOOKS_RAW.at(spark, warehouse).read(book_days), pull_day=_PULL_DAY_OF_BOOK
        )
        books = type_books(
            affected_filter.caught(books).join(stale_keys, _TOKEN_DAY_KEY, "left_semi")
        )
        quotes = quotes.unionByName(
            with_spread_and_mid(top_of_book(books, MarketData(spark, warehouse).tokens))
        )
    return QuoteUpdate(
        table.arrange_beside(quotes, affected_filter.passed(stored).drop("pull_day")),
        quote_days,
    )


def update_quotes(warehouse: str, changes: DataFrame, loaded_days: DataFrame) -> None:
    """Incrementally update the stored quotes. They must have been up to date before the last load."""
    update = plan_update(warehouse, changes, loaded_days)
    QUOTES.at(loaded_days.sparkSession, warehouse).replace_partitions(
        *update, arranged=True
    )
    mark_current(loaded_days.sparkSession, warehouse, QUOTES)


def incremental_price_tracker(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
) -> DataFrame:
    """Load the landed catalog and books, update the affected quotes, and return the full quote table.

    Falls back to a full rebuild if another load or an interrupted run left the stored quotes stale.
    """
    session = with_settings(spark)
    staging = staging_folder(warehouse)
    markets, books = run_concurrently(
        spark,
        lambda: extract_catalog(session, landing, staging),
        lambda: extract_books(session, landing, staging, tags),
    )
    load_steps = (
        lambda: load_markets(markets, warehouse),
        lambda: load_books(books, warehouse),
    )

    if is_current(spark, warehouse, QUOTES):
        old_listings, loaded_days, _ = run_concurrently(
            spark,
            lambda: snapshot_listings(markets, warehouse),
            lambda: find_affected_token_days(books, warehouse),
            lambda: index_books(books, warehouse),
        )
        run_concurrently(spark, *load_steps)
        mark_current(spark, warehouse, BOOK_DAYS)
        update_quotes(
            warehouse,
            diff_listings(old_listings, snapshot_listings(markets, warehouse)),
            loaded_days,
        )
    else:
        run_concurrently(spark, *load_steps)
        data = MarketData(session, warehouse)
        store_quotes(data, warehouse, needs_shuffle_by_day(data))
    return QUOTES.at(spark, warehouse).read()
