"""Queries on depth and spreads, per order book and per topic."""

from pyspark.sql import DataFrame, SparkSession

from marketbook.operators import depth, topics
from marketbook.plans.market_data import MarketData
from marketbook.session import SMALL_TASK_SETTINGS, with_settings
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.table import store_result


def depth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order book's cumulative depth, starting from the best price."""
    return depth.depth_curve(
        MarketData(with_settings(spark, SMALL_TASK_SETTINGS), data_dir).pulled_books
    )


def fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the execution cost of buying or selling 100, 1,000 or 10,000 shares in each order book."""
    return depth.fill_cost(
        MarketData(with_settings(spark, SMALL_TASK_SETTINGS), data_dir).pulled_books
    )


def approx_common_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent order sizes across all books, an indicator of automated quoting."""
    return depth.common_order_sizes(MarketData(spark, data_dir).books)


def liquidity_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quoted market count, depth and spread by topic, per day and overall."""
    return topics.liquidity_by_tag(MarketData(spark, data_dir).quotes)


def widest_spreads_by_tag(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the widest relative spreads per topic and snapshot."""
    return topics.widest_spreads_by_tag(MarketData(spark, data_dir).quotes, k)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate spread quantiles per topic over the full quote history."""
    return topics.approx_spread_quantiles(MarketData(spark, data_dir).quotes)


def approx_active_tokens(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store a sketch per topic and day, and use them to estimate distinct quoted tokens per day and week."""
    sketches = topics.daily_token_sketches(MarketData(spark, data_dir).quotes)
    stored_sketches = store_result(
        sketches, store or new_scratch_folder(spark, "warehouse"), "token_sketches"
    )
    return topics.approx_active_tokens(stored_sketches)
