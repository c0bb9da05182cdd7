"""A calibration model, trained on resolved markets, that maps quoted prices to win probabilities."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.statistics import log_odds
from marketbook.models.logistic import fit_logistic, probability
from marketbook.operators.history import (
    WINNER_COUNT,
    resolved_markets,
    resolved_quotes,
    latest_mids,
)
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.levels import explode_tokens
from marketbook.operators.responses import best_prices
from marketbook.sources.scratch import materialize


def fit_winner_model(prices: DataFrame, markets: DataFrame) -> dict[str, float]:
    """Fit a logistic regression of `won` on mid-price log-odds and spread, using all quotes of resolved markets.

    Prices are discrete, so identical quotes are pre-aggregated into weighted rows to keep each iteration cheap.
    """
    quote_counts = (
        resolved_quotes(prices, markets)
        .groupBy("mid", "spread", "won")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    examples = materialize(assign(quote_counts, log_odds=log_odds("mid")))
    return fit_logistic(
        examples, ["log_odds", "spread"], "won", weight="n"
    ).coefficients


def predict_winner(
    prices: DataFrame, markets: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Predict the win probability of each quoted token in an unresolved market from its latest mid price.

    A market's probabilities do not necessarily sum to 1.
    """
    unresolved = (
        explode_tokens(markets)
        .filter(f"{WINNER_COUNT} = 0")
        .select("question_id", "position", "token_id")
    )
    quotes = assign(
        unresolved.join(latest_mids(prices), "token_id"), log_odds=log_odds("mid")
    )
    return quotes.selectExpr(
        *unresolved.columns,
        "retrieve_time",
        "mid",
        f"{probability(coefficients)} AS probability",
    )


def score_responses(
    responses: DataFrame, markets: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Predict a win probability for each distinct, valid, two-sided response, excluding tokens of resolved markets."""
    quotes = (
        best_prices(responses).filter("mid IS NOT NULL").dropDuplicates(["response_id"])
    )
    unresolved = quotes.join(
        explode_tokens(resolved_markets(markets)), "token_id", "left_anti"
    )
    rounded = assign(
        unresolved, mid="round(mid, 6)", spread="round(ask_price - bid_price, 6)"
    )
    return assign(rounded, log_odds=log_odds("mid")).selectExpr(
        "response_id",
        "token_id",
        "retrieve_time",
        "mid",
        "spread",
        f"{probability(coefficients)} AS probability",
    )


def monitor_scores(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute model and price Brier scores per pull of `score_responses`, on the tokens resolved in the catalog."""
    tokens = resolved_markets(catalog).selectExpr("inline(tokens)")
    labels = tokens.groupBy("token_id").agg(
        *to_aliased_columns(won="max(IF(winner, 1D, 0D))")
    )
    metrics = to_aliased_columns(
        n_scored="count(*)",
        mean_probability="avg(probability)",
        n_decided="count(won)",
        model_brier="avg(power(won - probability, 2))",
        price_brier="avg(power(won - mid, 2))",
    )
    return (
        scored.join(prepare_for_skew_join(labels), "token_id", "left")
        .groupBy("retrieve_time")
        .agg(*metrics)
    )
