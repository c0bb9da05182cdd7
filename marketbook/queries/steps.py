"""Queries that expose each pipeline step's intermediate output, for tracing row-level lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook import schemas
from marketbook.defaults import DEFAULT_ASSET, DEFAULT_TAGS, resolve_report_time
from marketbook.functions.sql import assign
from marketbook.operators import (
    arbitrage,
    catalog,
    flat,
    levels,
    merge,
    quotes,
    reports,
    responses,
    sentiment,
    spot,
)
from marketbook.operators.typed import with_ladder_totals
from marketbook.plans import refresh
from marketbook.plans.market_data import MarketData
from marketbook.sources import staged_csv
from marketbook.sources.landed import read_catalog_fields, read_feed
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.warehouse import SPOT

_ENTRY_ID_COLUMNS = ("page_id", "position", "question_id")


def _read_catalog_entries(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    pages = read_catalog_fields(spark, data_dir, ["question_id", *fields])
    return catalog.explode_market_entries(pages.dropDuplicates(["page_id"]))


def _read_book_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "token_books").dropDuplicates(["response_id"])


def _get_best_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    return arbitrage.best_ask_per_outcome(MarketData(spark, data_dir).quotes)


def _get_token_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.token_movers(MarketData(spark, data_dir).newest_quotes(2)).drop(
        "question_id", "tags"
    )


def _get_price_targets_and_spot(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    data = MarketData(spark, data_dir)
    questions = sentiment.label_horizon(
        sentiment.select_asset_questions(data.newest_arbitrage()), as_of
    )
    spot_price = data.spot_mids().agg(
        F.lit(DEFAULT_ASSET).alias("asset"), F.max("price").alias("spot")
    )
    return sentiment.extract_price_target(questions), spot_price


def filter_unexpired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries that had not expired at retrieval time."""
    return catalog.filter_unexpired(
        _read_catalog_entries(spark, data_dir, "end_date_iso")
    ).select(*_ENTRY_ID_COLUMNS, "end_date_iso")


def drop_tokenless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries with at least one token."""
    return catalog.drop_tokenless(
        _read_catalog_entries(spark, data_dir, "tokens")
    ).select(*_ENTRY_ID_COLUMNS)


def filter_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries that accept orders."""
    return catalog.filter_open(
        _read_catalog_entries(spark, data_dir, "accepting_orders")
    ).select(*_ENTRY_ID_COLUMNS)


def filter_by_tags(
    spark: SparkSession, data_dir: str, tags: tuple[str, ...] = DEFAULT_TAGS
) -> DataFrame:
    """Return catalog entries that match any of the given tags."""
    return flat.join_lists(
        catalog.filter_by_tags(
            _read_catalog_entries(spark, data_dir, "tags"), tags
        ).select(*_ENTRY_ID_COLUMNS, "tags")
    )


def encode_market_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's listing and end times as epoch seconds divided by 1000."""
    time_columns = ("accepting_order_timestamp", "end_date_iso")
    return catalog.encode_market_times(
        _read_catalog_entries(spark, data_dir, *time_columns)
    ).select(*_ENTRY_ID_COLUMNS, *time_columns)


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's tokens and rewards serialized to JSON for staging."""
    entries = flat.clean_nulls(
        _read_catalog_entries(spark, data_dir, *catalog.JSON_DEFAULTS)
    )
    return flat.nested_to_json(entries, catalog.JSON_DEFAULTS).select(
        *_ENTRY_ID_COLUMNS, *catalog.JSON_DEFAULTS
    )


def clean_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw markets that have both tokens and rewards, with empty strings replaced by null."""
    return flat.clean_nulls(
        MarketData(spark, data_dir).markets_raw, required=["tokens", "rewards"]
    )


def resolve_book_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book response's earliest level timestamp, falling back to its own, in epoch milliseconds."""
    return responses.resolve_book_time(_read_book_responses(spark, data_dir)).select(
        "response_id", "token_id", "book_millis"
    )


def book_time_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book response's timestamp in epoch seconds, the unit used for storage."""
    return responses.book_time_to_seconds(resolve_book_time(spark, data_dir))


def build_ladders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid response's price levels after dropping invalid levels and deduplicating by price."""
    sides = responses.split_book_sides(
        responses.build_ladders(
            responses.filter_valid_responses(_read_book_responses(spark, data_dir))
        )
    )
    return sides.selectExpr(
        "response_id", "side", "explode(orderbook) AS (price, size)"
    )


def split_book_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bid and ask rows of every valid response, without filtering by token."""
    sides = responses.split_book_sides(
        responses.build_ladders(
            responses.filter_valid_responses(_read_book_responses(spark, data_dir))
        )
    )
    return with_ladder_totals(sides).select(
        "response_id", "token_id", "timestamp_unix", "side", "n_levels", "shares"
    )


def join_books_to_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored book side to every market that lists its token, without exploding the ladder."""
    data = MarketData(spark, data_dir)
    sides = with_ladder_totals(levels.join_books_to_markets(data.books, data.tokens))
    time_columns = ("orderbook_timestamp", "retrieve_time", "market_end_date")
    return sides.select(
        "question_id", "outcome", "token_id", *time_columns, "side", "n_levels"
    )


def explode_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price level of every stored book, including tokens that no market lists."""
    price_levels = levels.explode_levels(MarketData(spark, data_dir).books)
    return price_levels.select("token_id", "timestamp_unix", "side", "price", "shares")


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best bid, best ask and depth per listed token and snapshot."""
    data = MarketData(spark, data_dir)
    best_quotes = quotes.top_of_book(data.books, data.tokens)
    return best_quotes.select(
        "question_id", "outcome", "token_id", "retrieve_time", *quotes.SIDE_AGGREGATES
    )


def best_ask_per_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best ask per market, outcome and snapshot."""
    return _get_best_asks(spark, data_dir).select(
        "question_id", "retrieve_time", "outcome", "ask_price"
    )


def outcome_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the set of quoted outcomes per market and snapshot."""
    return flat.join_lists(arbitrage.outcome_sets(_get_best_asks(spark, data_dir)))


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted outcome with its market's full outcome set for that snapshot."""
    asks = arbitrage.attach_outcomes(_get_best_asks(spark, data_dir))
    return flat.join_lists(
        asks.select("question_id", "retrieve_time", "outcome", "outcomes")
    )


def pivot_binary_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each binary market's two asks into one row per snapshot."""
    pairs = arbitrage.pivot_binary_outcomes(
        arbitrage.attach_outcomes(_get_best_asks(spark, data_dir))
    )
    return flat.join_lists(pairs.drop("question", "tags", "market_end_date"))


def flag_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs of asks that sum to less than $1."""
    flagged = arbitrage.flag_arbitrage(pivot_binary_outcomes(spark, data_dir))
    return flagged.drop("outcomes", "yes_instances", "no_instances")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of the arbitrage table, the input to the arbitrage and sentiment reports."""
    return flat.join_lists(MarketData(spark, data_dir).newest_arbitrage())


def last_n_snapshots(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the latest `n` quote snapshots, the input to the mover, spread and closing reports."""
    return flat.join_lists(
        MarketData(spark, data_dir).newest_quotes(n).drop("market_end_date")
    )


def top_gainers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` tokens by percentage gain since the previous snapshot."""
    return reports.top_gainers(_get_token_movers(spark, data_dir), k)


def top_losers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` tokens by percentage loss since the previous snapshot."""
    return reports.top_losers(_get_token_movers(spark, data_dir), k)


def top_absolute_movers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` tokens by absolute dollar change since the previous snapshot."""
    return reports.top_absolute_movers(_get_token_movers(spark, data_dir), k)


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arbitrage report with export headers and formatting applied."""
    return reports.format_report(
        reports.arbitrage_opportunities(MarketData(spark, data_dir).newest_arbitrage())
    )


def label_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon of each Bitcoin price question as of each snapshot."""
    questions = sentiment.label_horizon(
        sentiment.select_asset_questions(MarketData(spark, data_dir).arbitrage)
    )
    return questions.select("question_id", "market_id", "retrieve_time", "time_frame")


def attach_spot(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the percentage move from the spot price to each current Bitcoin price target."""
    targets, spot_price = _get_price_targets_and_spot(
        spark, data_dir, resolve_report_time(as_of)
    )
    moves = sentiment.attach_spot(targets.filter("target > 0"), spot_price, ["asset"])
    return moves.select(
        "question_id", "market_id", "time_frame", "target", "spot", "move"
    )


def sentiment_by_horizon(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the spot price and weights used to compute the current Bitcoin sentiment scores."""
    targets, spot_price = _get_price_targets_and_spot(
        spark, data_dir, resolve_report_time(as_of)
    )
    return sentiment.sentiment_by_horizon(targets, spot_price, ["asset"]).drop("asset")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical Bitcoin score with its sentiment label."""
    data = MarketData(spark, data_dir)
    scores = sentiment.label_sentiment(
        sentiment.sentiment_history(data.arbitrage, data.spot)
    )
    return scores.select("retrieve_time", "time_frame", "score", "label")


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the spot upsert and return the levels it would insert or update. Nothing is written."""
    incoming_levels = spot.depth_levels(read_feed(spark, data_dir, "spot_depth"))
    merge_keys = ["currency_pair", "retrieve_time", "side", "price"]
    merged = merge.upsert(
        MarketData(spark, data_dir).spot,
        incoming_levels,
        merge_keys,
        ["depth_id", "position"],
    )
    return (
        assign(merged, action=merge.ACTION)
        .filter(F.col("action") != merge.KEPT)
        .select(*schemas.SPOT, "action")
    )


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed spot table and return the row count per date partition."""
    warehouse = new_scratch_folder(spark, "warehouse")
    refresh.replace_table(MarketData(spark, data_dir).spot, warehouse, SPOT)
    stored_spot = MarketData(spark, warehouse).with_partition_column(SPOT)
    return stored_spot.groupBy("retrieve_date").agg(F.count("*").alias("n_rows"))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed spot levels as CSV, then read them back and cast them to the spot schema."""
    path = staged_csv.write_csv(
        MarketData(spark, data_dir).spot, new_scratch_folder(spark, "export"), "spot"
    )
    raw_levels = staged_csv.read_csv_as_text(spark, path, schemas.SPOT)
    return raw_levels.selectExpr(
        *(f"cast({name} AS {data_type})" for name, data_type in schemas.SPOT.items())
    )
