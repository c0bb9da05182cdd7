"""Rebuild the warehouse's derived tables from its raw tables, and run SQL over both.

Every rebuild is a full refresh: old snapshots use their market's current row, and a book can move to a later snapshot.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.ids import pack_ids, unpack_ids
from marketbook.operators import typed
from marketbook.operators.arbitrage import arbitrage_table
from marketbook.operators.joins import fits_broadcast
from marketbook.operators.levels import (
    LISTING_COLUMNS,
    explode_levels,
    join_books_by_day,
    join_books_to_markets,
)
from marketbook.operators.quotes import (
    find_skewed_tokens,
    with_spread_and_mid,
    top_of_book,
)
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.market_data import (
    MarketData,
    log_out_of_range_times,
    read_raw,
    repartition_for_parsing,
)
from marketbook.session import with_settings
from marketbook.sources import warehouse as tables
from marketbook.sources.table import TableSpec

log = logging.getLogger(__name__)

# Avoid another shuffle when both sides are co-partitioned on a subset of the join keys.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@dataclass(frozen=True)
class CastStep:
    """Configuration for casting a raw table to its typed counterpart."""

    raw: TableSpec
    table: TableSpec
    cast: Callable[[DataFrame], DataFrame]
    readers: typed.Parsers


MARKET_CAST_STEP = CastStep(
    tables.MARKETS_RAW, tables.MARKETS, typed.type_markets, typed.MARKET_PARSERS
)
BOOK_CAST_STEP = CastStep(
    tables.BOOKS_RAW, tables.BOOKS, typed.type_books, typed.BOOK_PARSERS
)
SPOT_CAST_STEP = CastStep(
    tables.SPOT_RAW, tables.SPOT, typed.type_spot, typed.SPOT_PARSERS
)


def replace_table(
    df: DataFrame, warehouse: str, spec: TableSpec, arranged: bool = False
) -> None:
    """Overwrite a derived table, marking it stale until the write completes."""
    spark = df.sparkSession
    tables.mark_stale(spark, warehouse, [spec])
    spec.at(spark, warehouse).replace(df.selectExpr(*spec.columns), arranged)
    tables.mark_current(spark, warehouse, spec)


def store_typed(
    spark: SparkSession, raw_folder: str, warehouse: str, step: CastStep
) -> dict[str, int]:
    """Overwrite a typed table, then log and return the per-column cast failure counts observed during the write."""
    observation = Observation()
    source_df = read_raw(spark, raw_folder, step.raw)
    raw_df = repartition_for_parsing(source_df, raw_folder, step.raw)
    arranged = step.raw.at(spark, raw_folder).is_partitioned()
    if step.table.partitioning and not arranged:
        arranged = not step.raw.partitioning.needs_arranging(
            source_df, shuffled=raw_df is not source_df
        )
    typed_df = step.cast(typed.with_raw_text(raw_df, step.readers))
    observed_df = typed_df.observe(
        observation,
        *typed.cast_failure_counts(step.readers),
        *typed.out_of_range_time_counts(step.readers)
    )
    replace_table(observed_df, warehouse, step.table, arranged)
    # Spark drops the observation from a plan that turns out to have no rows.
    metrics = observation.get if step.table.at(spark, warehouse).has_files() else {}
    log_out_of_range_times(metrics)
    failure_counts = {
        column: count
        for column, count in metrics.items()
        if count and column in step.readers
    }
    level = logging.WARNING if failure_counts else logging.INFO
    log.log(
        level,
        "%s: %d values could not be read %s",
        step.raw.name,
        sum(failure_counts.values()),
        failure_counts,
    )
    return failure_counts


def needs_shuffle_by_day(data: MarketData) -> bool:
    """Return whether book-derived tables need a shuffle by pull date, rather than each task writing to every date."""
    return tables.BY_PULL_DAY.needs_arranging(
        typed.cast_book_columns(data.books_raw), shuffled=True
    )


def store_levels(data: MarketData, warehouse: str, gather: bool = True) -> None:
    """Overwrite the levels table, by far the largest, without shuffling the exploded rows.

    Stored books are already partitioned by date and need no shuffle if the token listings can be broadcast. Otherwise
    the join takes one shuffle, with IDs packed and ladders still nested. With `gather`, that shuffle also clusters rows
    by date, at the cost of replicating each listing per date. A `with_settings` session also avoids sorting the levels.
    """
    listings = data.tokens.select(*LISTING_COLUMNS)
    if fits_broadcast(listings):
        book_sides = join_books_to_markets(data.books, F.broadcast(listings))
        if gather and not data.is_stored(tables.BOOKS):
            book_sides = tables.LEVELS.at(data.spark, warehouse).arrange(book_sides)
    elif not gather:
        book_sides = unpack_ids(
            join_books_to_markets(
                pack_ids(data.books), pack_ids(listings).hint("merge")
            )
        )
    else:
        join_data = MarketData(
            with_settings(data.spark, _COPARTITIONED_JOIN_SETTINGS), data.folder
        )
        book_sides = unpack_ids(
            join_books_by_day(pack_ids(join_data.books), pack_ids(join_data.tokens))
        )
    replace_table(explode_levels(book_sides), warehouse, tables.LEVELS, arranged=True)


def store_quotes(data: MarketData, warehouse: str, gather: bool = True) -> None:
    """Overwrite the quotes table. Without `gather`, the aggregation, join and write share a single shuffle."""
    skewed_tokens = (
        None
        if gather
        else find_skewed_tokens(
            data.books if data.is_stored(tables.BOOKS) else data.books_raw
        )
    )
    quotes = with_spread_and_mid(top_of_book(data.books, data.tokens, skewed_tokens))
    replace_table(quotes, warehouse, tables.QUOTES, arranged=not gather)


def store_arbitrage(data: MarketData, warehouse: str, gather: bool = True) -> None:
    """Overwrite the arbitrage table, packing IDs before the quotes are shuffled by market."""
    arbitrage_df = unpack_ids(arbitrage_table(pack_ids(data.quotes)))
    replace_table(arbitrage_df, warehouse, tables.ARBITRAGE, arranged=not gather)


def refresh_tables(
    spark: SparkSession, warehouse: str, raw_folder: str | None = None
) -> MarketData:
    """Rebuild and return the six derived tables, using the raw tables in the warehouse or in `raw_folder`.

    Each step reads the stored output of earlier steps. If interrupted, queries compute the remaining tables on demand.
    """
    tables.mark_stale(spark, warehouse, tables.DERIVED_TABLES)
    for spec in tables.RAW_TABLES:
        spec.at(spark, warehouse).finish_change()

    session = with_settings(spark)
    steps = (MARKET_CAST_STEP, BOOK_CAST_STEP, SPOT_CAST_STEP)
    run_concurrently(
        spark,
        *(
            partial(store_typed, session, raw_folder or warehouse, warehouse, step)
            for step in steps
        )
    )
    typed_data = MarketData(session, warehouse)
    shuffle_by_day = needs_shuffle_by_day(MarketData(session, raw_folder or warehouse))
    store_levels(typed_data, warehouse, shuffle_by_day)
    store_quotes(typed_data, warehouse, shuffle_by_day)
    store_arbitrage(MarketData(session, warehouse), warehouse, shuffle_by_day)
    return MarketData(spark, warehouse)


def refresh_if_stale(spark: SparkSession, warehouse: str) -> MarketData:
    """Rebuild the derived tables if a load or interrupted refresh left them stale, provided all raw tables exist."""
    has_raw_tables = all(
        spec.at(spark, warehouse).exists() for spec in tables.RAW_TABLES
    )
    all_current = all(
        tables.is_current(spark, warehouse, spec) for spec in tables.DERIVED_TABLES
    )
    return (
        refresh_tables(spark, warehouse)
        if has_raw_tables and not all_current
        else MarketData(spark, warehouse)
    )


def query_tables(
    spark: SparkSession, warehouse: str, statement: str, raw_folder: str | None = None
) -> DataFrame:
    """Register the three raw and six derived tables as temporary views under their own names and run a SQL statement.

    For partition pruning, filter on `book_date` in `books` or on `retrieve_date` in the other derived history tables.
    """
    raw_data = MarketData(spark, raw_folder or warehouse)
    derived_data = MarketData(spark, warehouse)

    def register_view(spec: TableSpec) -> None:
        df = (
            getattr(raw_data, spec.name)
            if spec in tables.RAW_TABLES
            else derived_data.with_partition_column(spec)
        )
        df.createOrReplaceTempView(spec.name)

    run_concurrently(
        spark,
        *(
            partial(register_view, spec)
            for spec in (*tables.RAW_TABLES, *tables.DERIVED_TABLES)
        )
    )
    return spark.sql(statement)
