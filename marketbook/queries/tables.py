"""Queries that build the derived tables from the raw tables and run data quality checks on the raw data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketbook.operators import audits, typed
from marketbook.operators.flat import join_lists, nested_to_json
from marketbook.plans import refresh, validate
from marketbook.plans.market_data import MarketData
from marketbook.session import with_settings
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.staged_csv import read_csv_as_text, write_csv
from marketbook.sources.table import TableSpec
from marketbook.sources.warehouse import ARBITRAGE, DERIVED_TABLES, LEVELS, QUOTES

QUOTES_BY_RISK_KIND = """
    WITH quoted AS (
        SELECT question_id, retrieve_time, count(*) AS n_quotes,
               sum(list_price) AS prices, count(list_price) AS n_prices
        FROM quotes
        WHERE retrieve_time IS NOT NULL
        GROUP BY question_id, retrieve_time
    ),
    flagged AS (SELECT DISTINCT question_id, retrieve_time, is_arbitrage FROM arbitrage WHERE is_arbitrage = 1)
    SELECT retrieve_time, neg_risk, sum(n_quotes) AS n_quotes, count(*) AS n_markets,
           try_divide(sum(prices), sum(n_prices)) AS mean_price, count(is_arbitrage) AS n_flagged
    FROM quoted
    LEFT JOIN flagged USING (question_id, retrieve_time)
    JOIN markets USING (question_id)
    GROUP BY retrieve_time, neg_risk
"""


def _build_typed_table(
    spark: SparkSession, data_dir: str, step: refresh.CastStep
) -> DataFrame:
    warehouse = new_scratch_folder(spark, "warehouse")
    refresh.store_typed(with_settings(spark), data_dir, warehouse, step)
    return step.table.at(spark, warehouse).read()


def _rebuild_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    warehouse = new_scratch_folder(spark, "warehouse")
    refresh.replace_table(
        getattr(MarketData(with_settings(spark), data_dir), spec.name), warehouse, spec
    )
    return join_lists(spec.at(spark, warehouse).read())


def type_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the markets table with its 33 typed columns and return it with the token list as JSON."""
    return join_lists(
        nested_to_json(
            _build_typed_table(spark, data_dir, refresh.MARKET_CAST_STEP),
            {"tokens": None},
        )
    )


def type_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order book history with typed timestamps and ladders, and return it with ladder totals."""
    return typed.with_ladder_totals(
        _build_typed_table(spark, data_dir, refresh.BOOK_CAST_STEP)
    ).drop("orderbook")


def type_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the spot history with typed timestamps, prices and volumes."""
    return _build_typed_table(spark, data_dir, refresh.SPOT_CAST_STEP)


def order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every order book price level with its market's question, outcome and end date."""
    warehouse = new_scratch_folder(spark, "warehouse")
    data = MarketData(with_settings(spark), data_dir)
    refresh.store_levels(data, warehouse, refresh.needs_shuffle_by_day(data))
    return join_lists(LEVELS.at(spark, warehouse).read())


def price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the best bid and ask, spread, mid price and depth per token and snapshot."""
    return _rebuild_table(spark, data_dir, QUOTES).drop("market_end_date")


def arbitrage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the binary market history, flagging rows whose two asks sum to less than $1."""
    return _rebuild_table(spark, data_dir, ARBITRAGE)


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six derived tables and return their daily totals."""
    refreshed = refresh.refresh_tables(
        spark, new_scratch_folder(spark, "warehouse"), raw_folder=data_dir
    )
    return audits.daily_totals(
        refreshed.tables(*(spec.name for spec in DERIVED_TABLES))
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six derived tables and count the rows that violate unique key constraints or sanity checks."""
    warehouse = new_scratch_folder(spark, "warehouse")
    refresh.refresh_tables(spark, warehouse, raw_folder=data_dir)
    return validate.validate_warehouse(spark, warehouse)


def query_tables(
    spark: SparkSession, data_dir: str, statement: str = QUOTES_BY_RISK_KIND
) -> DataFrame:
    """Write the derived tables and run SQL over all nine tables. By default, compare mutually exclusive markets with the rest."""
    warehouse = new_scratch_folder(spark, "warehouse")
    refresh.refresh_tables(spark, warehouse, raw_folder=data_dir)
    return refresh.query_tables(spark, warehouse, statement, raw_folder=data_dir)


def staged_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw markets as CSV and read back the columns most prone to corruption in a round trip."""
    path = write_csv(
        MarketData(spark, data_dir).markets_raw,
        new_scratch_folder(spark, "export"),
        "markets_raw",
    )
    error_prone_columns = (
        "question",
        "description",
        "end_date_iso",
        "tags",
        "rewards",
        "tokens",
        "token_token_id",
    )
    return read_csv_as_text(spark, path).select("question_id", *error_prone_columns)


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's tags as a normalized list, regardless of their format in the raw table."""
    markets = MarketData(spark, data_dir).markets
    return join_lists(
        markets.selectExpr("question_id", "array_size(tags) AS n_tags", "tags")
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outcome token of the stored markets, with its market's attributes."""
    token_columns = ("position", "token_id", "outcome", "price", "winner")
    market_columns = ("question", "tags", "accepting_orders", "market_end_date")
    data = MarketData(spark, data_dir)
    data.warn_of_far_end_dates()
    return join_lists(
        data.tokens.select("question_id", *token_columns, *market_columns)
    )


def market_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw market values that fail to cast and would otherwise silently become null."""
    return typed.market_cast_failures(MarketData(spark, data_dir).markets_raw)


def audit_bigint_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which integer-like raw columns contain values that overflow a 64-bit integer."""
    data = MarketData(spark, data_dir)
    findings = (
        audits.audit_bigint_range(getattr(data, table), columns).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, columns in audits.INTEGER_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, findings)


def book_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw order book rows that would be silently dropped from the derived tables or distort them."""
    data = MarketData(spark, data_dir)
    return audits.book_quality_audit(data.books_raw, data.tokens)


def pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or incomplete daily snapshots in the stored history."""
    return audits.pull_health(MarketData(spark, data_dir).books_raw)
