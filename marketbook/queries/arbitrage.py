"""Queries on linked markets and on arbitrage beyond the two best asks."""

from pyspark.sql import DataFrame, SparkSession

from marketbook.operators import arbitrage, groups
from marketbook.plans.market_data import MarketData


def executable_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pairs available for under $1 and their profit, for each binary market arbitrage."""
    data = MarketData(spark, data_dir)
    return arbitrage.executable_arbitrage(data.pulled_books, data.markets)


def all_outcome_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arbitrage across all of a market's listed outcomes, including draws. Skip markets with an empty book."""
    data = MarketData(spark, data_dir)
    return arbitrage.all_outcome_arbitrage(data.prices, data.markets)


def sell_side_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where selling one token of each of a market's outcomes yields more than $1."""
    data = MarketData(spark, data_dir)
    return arbitrage.sell_side_arbitrage(data.pulled_books, data.markets)


def strike_ladder_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrage between two strikes of the same price question, where the higher is priced as more likely."""
    data = MarketData(spark, data_dir)
    return arbitrage.strike_ladder_arbitrage(data.books, data.tokens)


def linked_market_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of mutually exclusive markets, flagging those where buying every Yes token costs under $1."""
    data = MarketData(spark, data_dir)
    return arbitrage.linked_market_arbitrage(
        data.prices_of(arbitrage.exclusive_markets(data.markets)), data.markets
    )


def arbitrage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and peak profitability of each arbitrage episode."""
    return arbitrage.arbitrage_episodes(MarketData(spark, data_dir).arbitrage)


def linked_market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively linked markets into connected components."""
    return groups.linked_market_groups(MarketData(spark, data_dir).markets)
