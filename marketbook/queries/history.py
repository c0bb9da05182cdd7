"""Time series queries on prices and order books."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketbook.functions.sql import assign
from marketbook.functions.times import to_timestamp
from marketbook.operators import backtest, depth, history, spot
from marketbook.plans.market_data import MarketData
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.table import store_result

log = logging.getLogger(__name__)


def token_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's best prices per snapshot, with the change since its previous quote."""
    return history.token_price_history(MarketData(spark, data_dir).prices)


def token_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's trailing weekly range and volatility, and its drawdown."""
    return history.token_volatility(token_price_history(spark, data_dir))


def daily_closing_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily price series per token, forward-filling days on which its order book did not change."""
    data = MarketData(spark, data_dir)
    data.warn_of_far_book_times("timestamp_unix", "retrieve_time")
    return history.daily_closing_quotes(data.books)


def spot_mid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mid price, spread and resting volume per currency pair and pull."""
    mid_history = spot.spot_mid_history(MarketData(spark, data_dir).spot)
    return assign(mid_history, retrieve_time=to_timestamp("retrieve_time"))


def price_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well prices are calibrated as probabilities, using resolved markets."""
    data = MarketData(spark, data_dir)
    return history.price_calibration(
        data.prices_of(history.resolved_markets(data.markets)), data.markets
    )


def book_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ladder across consecutive order books and report added, removed and resized levels."""
    return depth.book_level_changes(MarketData(spark, data_dir).books)


def backtest_movers(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backtest buying tokens right after a price rise or fall, using actual order book prices.

    The trades and per-strategy totals are written to `store`, and the totals are logged.
    """
    data = MarketData(spark, data_dir)
    store = store or new_scratch_folder(spark, "backtest")
    trades = store_result(
        backtest.backtest_movers(data.pulled_books, data.markets),
        store,
        "backtest_trades",
    )
    for total in sorted(
        store_result(
            backtest.strategy_totals(trades), store, "backtest_totals"
        ).collect()
    ):
        log.info(
            "%s by %d cents, settled: %s, %d trades, cost %.2f, profit %.2f", *total
        )
    return trades
