"""Queries that fit a model, save it to the `store` folder and return its results.

If `store` is omitted, the model is saved to a scratch folder. With `refit=False`, training is skipped and the data is
scored with the model previously saved in `store`.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.models import (
    anomalies,
    comovement,
    liquidity,
    price_move,
    ratings,
    topic,
    winner,
)
from marketbook.models.store import load_parameters, save_parameters
from marketbook.operators.catalog import filter_by_tags, explode_market_entries
from marketbook.plans.market_data import MarketData
from marketbook.sources.landed import (
    read_catalog_fields,
    read_feed,
    repartition_responses,
)
from marketbook.sources.scratch import materialize, new_scratch_folder
from marketbook.sources.table import store_result

# The price move model trains on outcomes before its cutoff. The topic model trains on markets listed before its
# cutoff, which is in thousands of epoch seconds. Later data is used for prediction.
MOVES_TRAINING_CUTOFF = datetime(2025, 6, 9, tzinfo=timezone.utc)
TOPICS_TRAINING_CUTOFF = 1749340


def _load_or_fit_model(
    spark: SparkSession,
    store: str | None,
    name: str,
    refit: bool,
    fit: Callable[[], Mapping],
) -> dict:
    """Load the saved model parameters, first fitting and saving them if `refit` is set."""
    store = store or new_scratch_folder(spark, "models")
    if refit:
        save_parameters(spark, store, name, fit())
    return load_parameters(spark, store, name)


def comoving_tokens(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each actively quoted token, find those with the most similar price changes over the last seven snapshots."""
    return comovement.find_comoving_tokens(
        comovement.build_price_change_vectors(MarketData(spark, data_dir).prices), k
    )


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team strength ratings to the prices of all head-to-head sports markets."""
    data = MarketData(spark, data_dir)
    sports_markets = filter_by_tags(data.markets, ["sports"])
    return ratings.team_ratings(
        ratings.head_to_head(data.prices_of(sports_markets), sports_markets)
    )


def predict_winner(
    spark: SparkSession, data_dir: str, store: str | None = None, refit: bool = True
) -> DataFrame:
    """Predict token win probabilities in unresolved markets, using a price calibration fitted on resolved markets."""
    data = MarketData(spark, data_dir)
    prices = materialize(
        data.prices.select("token_id", "retrieve_time", "mid", "spread").dropna()
    )
    coefficients = _load_or_fit_model(
        spark,
        store,
        "winner",
        refit,
        lambda: winner.fit_winner_model(prices, data.markets),
    )
    return winner.predict_winner(prices, data.markets, coefficients)


def monitor_winner_model(
    spark: SparkSession, data_dir: str, store: str | None = None, refit: bool = True
) -> DataFrame:
    """Evaluate the saved winner model's predictions for each landed pull against subsequent outcomes.

    Scored responses are written to the `scored_responses` table in `store`.
    """
    data = MarketData(spark, data_dir)
    store = store or new_scratch_folder(spark, "models")
    coefficients = _load_or_fit_model(
        spark,
        store,
        "winner",
        refit,
        lambda: winner.fit_winner_model(data.prices, data.markets),
    )
    responses = repartition_responses(
        read_feed(spark, data_dir, "token_books"), data_dir
    )
    scored_df = store_result(
        winner.score_responses(responses, data.markets, coefficients),
        store,
        "scored_responses",
    )
    return winner.monitor_scores(
        scored_df,
        explode_market_entries(read_catalog_fields(spark, data_dir, ["tokens"])),
    )


def predict_price_move(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = MOVES_TRAINING_CUTOFF,
    store: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the probability that each token's next mid is higher, training on pre-cutoff book features and moves."""
    examples = materialize(
        price_move.build_move_examples(MarketData(spark, data_dir).prices)
    )
    coefficients = _load_or_fit_model(
        spark,
        store,
        "price_move",
        refit,
        lambda: price_move.fit_move_model(examples, cutoff),
    )
    return price_move.predict_price_move(examples, coefficients, cutoff)


def suggest_topic(
    spark: SparkSession,
    data_dir: str,
    listed_before: int = TOPICS_TRAINING_CUTOFF,
    store: str | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict a topic for each newer or untagged market, using a text classifier trained on older tagged markets."""
    examples = materialize(
        topic.build_topic_examples(MarketData(spark, data_dir).markets)
    )
    is_training = (
        F.col("known_topic").isNotNull()
        & (F.col("accepting_order_timestamp") < listed_before)
    ).eqNullSafe(True)
    model_path = f"{store or new_scratch_folder(spark, 'models')}/topic"
    model = (
        topic.fit_topic_model(examples.filter(is_training))
        if refit
        else PipelineModel.load(model_path)
    )
    if refit:
        model.write().overwrite().save(model_path)
    return model.transform(examples.filter(~is_training)).select(
        "question_id", "known_topic", "predicted_topic"
    )


def liquidity_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None, refit: bool = True
) -> DataFrame:
    """Cluster tokens into four liquidity tiers, where tier 1 has the greatest depth."""
    profiles = materialize(
        liquidity.liquidity_profiles(MarketData(spark, data_dir).prices)
    )
    model_params = _load_or_fit_model(
        spark,
        store,
        "liquidity_tiers",
        refit,
        lambda: asdict(liquidity.fit_tiers(profiles)),
    )
    return liquidity.LiquidityTierModel(**model_params).assign(profiles)


def unusual_books(
    spark: SparkSession, data_dir: str, store: str | None = None, refit: bool = True
) -> DataFrame:
    """Rank all order books by anomaly score to detect possible spoofing, order entry errors or feed failures."""
    data = MarketData(spark, data_dir)
    store = store or new_scratch_folder(spark, "models")
    graded_books = materialize(anomalies.grade_books(data.books, data.tokens))
    if refit:
        store_result(anomalies.fit_grade_shares(graded_books), store, "grade_shares")
    return anomalies.rank_book_anomalies(
        graded_books, spark.read.parquet(f"{store}/grade_shares.parquet")
    )
