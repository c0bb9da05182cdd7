"""Incrementally ingest newly landed pulls into the warehouse's raw tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.defaults import DEFAULT_TAGS
from marketbook.operators.catalog import (
    filter_unexpired,
    flatten_markets,
    explode_market_entries,
    open_token_ids,
)
from marketbook.operators.joins import split_by_keys, prepare_for_skew_join
from marketbook.operators.responses import HAS_BOOK_SIDE, PULL_TOKEN_KEY, flatten_books
from marketbook.operators.spot import depth_levels
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.load import ExtraMarketFields, load_books, load_markets, load_spot
from marketbook.sources.landed import stream_feed
from marketbook.sources.scratch import materialize
from marketbook.sources.table import TableSpec
from marketbook.sources.warehouse import BY_PULL_DAY
from marketbook.streaming.runner import AVAILABLE_NOW, follow, upsert_latest

WANTED_TOKENS = TableSpec(
    "wanted_tokens", {"retrieve_time": "bigint", "token_id": "string"}, BY_PULL_DAY
)

# Responses that no catalog page has requested yet. They are buffered because the page may arrive late.
PENDING_RESPONSES = TableSpec(
    "held_responses", schemas.FEEDS["token_books"], BY_PULL_DAY
)


def fold_pages(
    pages: DataFrame,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    more_fields: ExtraMarketFields | None = None,
) -> None:
    """Load a batch of catalog pages, record their requested tokens, and load and clear matching pending responses."""
    spark = pages.sparkSession
    entries = explode_market_entries(pages)

    def load_entries() -> None:
        markets = materialize(flatten_markets(filter_unexpired(entries)))
        load_markets(markets, warehouse, any_order=True, more_fields=more_fields)

    def process_requested_tokens() -> None:
        requested_tokens = prepare_for_skew_join(open_token_ids(entries, tags))
        days = upsert_latest(
            WANTED_TOKENS.at(spark, warehouse), requested_tokens, PULL_TOKEN_KEY
        )
        pending_table = PENDING_RESPONSES.at(spark, warehouse)
        pending_table.finish_change()
        if days := set(days) & set(pending_table.partitions()):
            _load_responses(
                pending_table.read(days).join(
                    requested_tokens, PULL_TOKEN_KEY, "left_semi"
                ),
                warehouse,
            )
            pending_table.replace_partitions(
                pending_table.read(days).join(
                    requested_tokens, PULL_TOKEN_KEY, "left_anti"
                ),
                days,
            )

    run_concurrently(spark, load_entries, process_requested_tokens)


def fold_responses(responses: DataFrame, warehouse: str) -> None:
    """Load a batch's book responses for requested tokens and buffer the unmatched ones as pending."""
    spark = responses.sparkSession
    table = WANTED_TOKENS.at(spark, warehouse)
    requested_tokens = table.read(table.partitions_of(responses))
    matched_df, unmatched_df = split_by_keys(
        responses.filter(HAS_BOOK_SIDE), requested_tokens, PULL_TOKEN_KEY
    )
    run_concurrently(
        spark,
        lambda: _load_responses(matched_df, warehouse),
        lambda: upsert_latest(
            PENDING_RESPONSES.at(spark, warehouse), unmatched_df, ["response_id"]
        ),
    )


def fold_depth(responses: DataFrame, warehouse: str) -> None:
    """Load a batch of spot depth responses."""
    load_spot(depth_levels(responses), warehouse, any_order=True)


def _load_responses(responses: DataFrame, warehouse: str) -> None:
    load_books(materialize(flatten_books(responses)), warehouse, any_order=True)


def ingest_snapshots(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    files_per_batch: int | None = None,
) -> None:
    """Ingest the files that have landed since the last call into the raw tables, then stop.

    The result matches a single batch load of all files, however they are split across micro-batches and calls. The
    catalog is ingested before the books because it determines which books to load. The spot feed depends on neither.
    """

    def ingest_feed(feed: str, batch_handler) -> None:
        follow(
            stream_feed(spark, landing, feed, files_per_batch),
            warehouse,
            feed,
            batch_handler,
            AVAILABLE_NOW,
        )

    def ingest_venue_feeds() -> None:
        ingest_feed("catalog_pages", partial(fold_pages, tags=tuple(tags)))
        ingest_feed("token_books", fold_responses)

    run_concurrently(
        spark, ingest_venue_feeds, lambda: ingest_feed("spot_depth", fold_depth)
    )
