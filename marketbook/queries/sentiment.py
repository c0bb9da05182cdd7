"""Queries for the crypto asset sentiment implied by prediction market prices."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.defaults import (
    DEFAULT_ASSET,
    ASSET_PAIRS,
    DEFAULT_PAIR,
    resolve_report_time,
)
from marketbook.models import strike_curve
from marketbook.operators import sentiment
from marketbook.operators.catalog import filter_by_tags
from marketbook.operators.flat import join_lists
from marketbook.operators.history import token_price_history
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.market_data import MarketData
from marketbook.sources.scratch import materialize


def _compute_sentiment_scores(
    spark: SparkSession, data_dir: str, pairs: Mapping[str, str], as_of: datetime | None
) -> DataFrame:
    data = MarketData(spark, data_dir)
    snapshot, mids = run_concurrently(
        spark,
        data.newest_arbitrage,
        lambda: materialize(data.spot_mids(pairs.values())),
    )
    return sentiment.current_sentiment(
        snapshot, mids, pairs, resolve_report_time(as_of)
    )


def _get_latest_price_targets(data: MarketData) -> DataFrame:
    return sentiment.extract_price_target(
        sentiment.select_asset_questions(data.newest_arbitrage())
    )


def bitcoin_sentiment(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Score Bitcoin sentiment from 1 to 100 for three horizons, using the latest prediction market and spot prices."""
    return _compute_sentiment_scores(
        spark, data_dir, {DEFAULT_ASSET: DEFAULT_PAIR}, as_of
    ).drop("asset", "spot")


def sentiment_by_asset(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    pairs: Mapping[str, str] = ASSET_PAIRS,
) -> DataFrame:
    """Score sentiment for multiple assets in one run, each against its own spot pair."""
    return _compute_sentiment_scores(spark, data_dir, pairs, as_of).drop(
        "bullish", "bearish"
    )


def select_asset_questions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    asset: str = DEFAULT_ASSET,
) -> DataFrame:
    """Return an asset's price questions from the latest snapshot, labeled with their horizon."""
    questions = sentiment.select_asset_questions(
        MarketData(spark, data_dir).newest_arbitrage(), [asset]
    )
    return join_lists(
        sentiment.label_horizon(questions, resolve_report_time(as_of)).drop(
            "asset", "retrieve_time"
        )
    )


def extract_price_target(
    spark: SparkSession, data_dir: str, asset: str = DEFAULT_ASSET
) -> DataFrame:
    """Extract the price target from each market's question."""
    questions = MarketData(spark, data_dir).markets.select(
        "question_id", "question", F.lit(asset).alias("asset")
    )
    return sentiment.extract_price_target(questions).drop("asset")


def sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score Bitcoin sentiment for every historical snapshot, using the spot price as of that snapshot."""
    data = MarketData(spark, data_dir)
    return sentiment.sentiment_history(data.arbitrage, data.spot)


def sentiment_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sentiment scores against the next day's Bitcoin price move, per horizon."""
    data = MarketData(spark, data_dir)
    return sentiment.sentiment_track_record(
        sentiment.sentiment_history(data.arbitrage, data.spot), data.spot
    )


def spot_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each Bitcoin-tagged token's price to the spot price."""
    data = MarketData(spark, data_dir)
    prices = data.prices_of(filter_by_tags(data.markets, [DEFAULT_ASSET]))
    return sentiment.spot_sensitivity(token_price_history(prices), data.spot)


def implied_bitcoin_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied Bitcoin price and its uncertainty for each set of mutually exclusive range markets."""
    data = MarketData(spark, data_dir)
    return sentiment.implied_price(_get_latest_price_targets(data), data.markets)


def strike_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a consistent curve of the probability that Bitcoin closes above each strike, per end date."""
    return strike_curve.fit_strike_curve(
        _get_latest_price_targets(MarketData(spark, data_dir))
    )
