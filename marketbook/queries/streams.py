"""Queries that stream all landed data into a new scratch directory and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from marketbook.sources.scratch import new_scratch_folder
from marketbook.streaming import books, spot


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest best bid and ask for each token."""
    return books.stream_latest_quotes(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )


def stream_arbitrage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each snapshot in which a binary market's two asks sum to less than $1."""
    return books.stream_arbitrage_alerts(
        spark, data_dir, new_scratch_folder(spark, "stream"), warehouse=data_dir
    )


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order books whose mid price moved at least five cents from the token's previous book."""
    return books.stream_price_jumps(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )


def stream_distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per distinct order book, showing how long it stayed unchanged."""
    return books.stream_distinct_books(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )


def stream_spot_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly OHLC candles of the mid price per currency pair."""
    return spot.stream_spot_candles(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )


def stream_spot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency pair's sessions of uninterrupted snapshots and the outages between them."""
    return spot.stream_spot_sessions(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )


def stream_books_with_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order book with the Bitcoin spot price as of the book's timestamp."""
    return spot.stream_books_with_spot(
        spark, data_dir, new_scratch_folder(spark, "stream")
    )
