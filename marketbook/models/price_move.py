"""Predict whether a token's next mid price will be higher, using order book features and recent price moves."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import timestamp_literal
from marketbook.models.logistic import fit_logistic, probability
from marketbook.operators.history import TOKEN_SNAPSHOT_KEY
from marketbook.operators.ordered import over


def _scale_and_clip(value: str, scale: float) -> str:
    return f"greatest(-3D, least(3D, coalesce({value}, 0D) / {scale}D))"


# Features are scaled by their typical magnitude so that regularisation applies evenly, and clipped so that a malformed
# book cannot dominate the fit. None uses data from after its own snapshot, which avoids look-ahead bias.
FEATURES = {
    "imbalance": _scale_and_clip(
        "try_divide(bid_shares - ask_shares, bid_shares + ask_shares)", 0.5
    ),
    "depth": _scale_and_clip("ln(bid_shares + ask_shares) - 7", 4.0),
    "width": _scale_and_clip("spread", 0.2),
    "lean": _scale_and_clip("mid - 0.5", 0.5),
    "certainty": _scale_and_clip("power(2 * mid - 1, 4)", 1.0),
    "last_move": _scale_and_clip("mid - previous_mid", 0.1),
}

# Book imbalance is an established signal and is always selected. Other features need an absolute z-score of at least
# this threshold. It is high because a market's tokens mirror each other, so standard errors are underestimated.
MAIN_FEATURE = "imbalance"
SIGNIFICANCE_THRESHOLD = 5.0


def build_move_examples(prices: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each mid in `token_prices`, plus `rose` and `next_time` from the next mid, if any."""
    token_window = over(["token_id"], ["retrieve_time"])
    labelled_prices = assign(
        prices.filter("mid IS NOT NULL"),
        previous_mid=f"lag(mid) {token_window}",
        rose=f"double(int(lead(mid) {token_window} > mid))",
        next_time=f"lead(retrieve_time) {token_window}",
    )
    return labelled_prices.select(
        *TOKEN_SNAPSHOT_KEY, "rose", "next_time", *to_aliased_columns(**FEATURES)
    )


def fit_move_model(examples: DataFrame, cutoff: datetime) -> dict[str, float]:
    """Fit the model on examples whose label was known before `cutoff`.

    Price moves are mostly noise, so weak features would overfit a short history. The model is therefore refitted on
    only the main feature and the statistically significant ones.
    """
    train_df = examples.filter(f"next_time < {timestamp_literal(cutoff)}")
    full_fit = fit_logistic(train_df, list(FEATURES), "rose")
    z_scores = {
        name: abs(full_fit.coefficients[name]) / full_fit.errors[name]
        for name in FEATURES
    }
    selected_features = [
        name
        for name in FEATURES
        if name == MAIN_FEATURE or z_scores[name] >= SIGNIFICANCE_THRESHOLD
    ]
    return fit_logistic(train_df, selected_features, "rose").coefficients


def predict_price_move(
    examples: DataFrame, coefficients: Mapping[str, float], cutoff: datetime
) -> DataFrame:
    """Predict `p_up`, the probability that the next mid is higher, for each example at or after `cutoff`."""
    test_df = examples.filter(f"retrieve_time >= {timestamp_literal(cutoff)}")
    return test_df.selectExpr(
        *TOKEN_SNAPSHOT_KEY, f"{probability(coefficients)} AS p_up"
    )
