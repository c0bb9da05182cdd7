"""Asset price sentiment derived from prediction market prices."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.defaults import DEFAULT_ASSET, DEFAULT_PAIR
from marketbook.functions.questions import (
    LONG_TERM,
    MEDIUM_TERM,
    SHORT_TERM,
    is_price_question,
    classify_horizon,
    price_target,
    classify_sentiment,
)
from marketbook.functions.sql import assign, assign_once, to_aliased_columns
from marketbook.functions.statistics import correlation, slope
from marketbook.functions.times import SECONDS_PER_DAY, timestamp_literal
from marketbook.operators.arbitrage import exclusive_markets
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.ordered import price_as_of
from marketbook.operators.spot import MID_IN_CENTS, pair_prices
from marketbook.sources.scratch import materialize

# Minimum percentage distance between target and spot price for a question to be scored, per horizon.
MIN_MOVE_PCT = {SHORT_TERM: 0.25, MEDIUM_TERM: 0.5, LONG_TERM: 2.0}

NEUTRAL_SCORE = 50

_EXPLODE_HORIZONS = (
    f"explode(array({', '.join(map(repr, MIN_MOVE_PCT))})) AS time_frame"
)


def select_asset_questions(
    arbitrage: DataFrame, assets: Iterable[str] = (DEFAULT_ASSET,)
) -> DataFrame:
    """Select questions about an asset's price, with one row per matching `asset`.

    `yes_probability` is the best ask of the second outcome, not its mid price.
    """
    candidates = arbitrage.withColumn("asset", F.explode(F.lit(list(assets))))
    return candidates.filter(is_price_question("question", "asset")).selectExpr(
        "asset",
        "retrieve_time",
        "question_id",
        "market_id",
        "question",
        "tags",
        "get(outcomes, 0) AS first_outcome",
        "market_end_date",
        "yes_price AS yes_probability",
    )


def label_horizon(questions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add `time_frame`, measured from `as_of` if given, otherwise from each row's snapshot time."""
    reference_time = "retrieve_time" if as_of is None else timestamp_literal(as_of)
    return assign(
        questions,
        time_frame=classify_horizon(
            "question", "asset", "market_end_date", reference_time
        ),
    )


def extract_price_target(questions: DataFrame) -> DataFrame:
    """Add `target`, the price target for `asset` parsed from each question. Only positive values are valid."""
    return assign_once(questions, target=price_target("question", "asset"))


def attach_spot(
    questions: DataFrame, spot_prices: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join questions to positive `spot` prices and add `move`, the absolute percentage change from spot to target."""
    joined = questions.join(spot_prices.filter("spot > 0"), list(join_keys))
    return assign(joined, move="try_divide(abs(target - spot), spot) * 100")


def sentiment_by_horizon(
    questions: DataFrame, spot_prices: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Score all three horizons from 1 to 100 for each row of `spot_prices`, which has one `spot` price per group.

    Each question is weighted by its move times its probability. It is bullish if the target is above the spot price
    and bearish if below. The score is the balance of those weights: 50 with no weight, and null without a positive
    spot price. Questions are pre-aggregated by target so that a skewed group contributes few rows to the join.
    """
    by_target = questions.filter("yes_probability IS NOT NULL AND target > 0").groupBy(
        *group_keys, "time_frame", "target"
    )
    targets = by_target.agg(
        *to_aliased_columns(n_markets="count(*)", probability="sum(yes_probability)")
    )
    threshold_cases = " ".join(
        f"WHEN '{horizon}' THEN {min_pct}D" for horizon, min_pct in MIN_MOVE_PCT.items()
    )
    signals = attach_spot(targets, spot_prices, group_keys).filter(
        f"move >= CASE time_frame {threshold_cases} END"
    )

    aggregations = {
        "n_markets": "sum(n_markets)",
        "bullish": "sum(move * probability) FILTER (WHERE target > spot)",
        "bearish": "sum(move * probability) FILTER (WHERE target < spot)",
    }
    horizons = signals.unionByName(
        spot_prices.selectExpr(*group_keys, "spot", _EXPLODE_HORIZONS),
        allowMissingColumns=True,
    )
    weights = horizons.groupBy(*group_keys, "time_frame", "spot").agg(
        *to_aliased_columns(
            **{
                name: f"IF(spot > 0, coalesce({expr}, 0), NULL)"
                for name, expr in aggregations.items()
            }
        )
    )
    raw_score = f"coalesce({NEUTRAL_SCORE} + try_divide(50 * (bullish - bearish), bullish + bearish), {NEUTRAL_SCORE})"
    return assign(
        weights,
        score=f"IF(spot > 0, int(greatest(1, least(100, bround({raw_score})))), NULL)",
    )


def label_sentiment(scores: DataFrame) -> DataFrame:
    """Add `label`, one of seven bands from Strongly Bearish to Strongly Bullish."""
    return assign(scores, label=classify_sentiment("score"))


def current_sentiment(
    snapshot: DataFrame,
    mid_prices: DataFrame,
    pairs: Mapping[str, str],
    as_of: datetime,
) -> DataFrame:
    """Compute labelled scores for each asset in one snapshot of the arbitrage table, using its pair's `spot_mid`."""
    price_by_pair = {
        pair: F.max(F.when(F.col("currency_pair") == pair, F.col("price")))
        for pair in pairs.values()
    }
    spot_structs = [
        F.struct(F.lit(asset).alias("asset"), price_by_pair[pair].alias("spot"))
        for asset, pair in pairs.items()
    ]
    spot_prices = mid_prices.agg(F.array(*spot_structs).alias("spots")).selectExpr(
        "inline(spots)"
    )
    questions = extract_price_target(
        label_horizon(select_asset_questions(snapshot, pairs), as_of)
    )
    return label_sentiment(sentiment_by_horizon(questions, spot_prices, ["asset"]))


def sentiment_history(
    arbitrage: DataFrame,
    spot: DataFrame,
    asset: str = DEFAULT_ASSET,
    pair: str = DEFAULT_PAIR,
) -> DataFrame:
    """Compute scores for every snapshot, using the latest two-sided spot pull at or before the snapshot time."""
    # Collapse unrelated rows to one per snapshot, so the history is scanned once and the materialized result is small.
    mentions_asset = F.lower("question").contains(asset.lower())
    row_struct = F.struct(*arbitrage.drop("retrieve_time").columns)
    masked = arbitrage.select(
        "retrieve_time", F.when(mentions_asset, row_struct).alias("row")
    )
    candidates = materialize(masked.distinct()).select("retrieve_time", "row.*")

    times = candidates.selectExpr("unix_seconds(retrieve_time) AS time")
    prices = price_as_of(times, pair_prices(spot, pair, MID_IN_CENTS))
    spot_prices = prices.selectExpr(
        "timestamp_seconds(time) AS retrieve_time", "price AS spot"
    )
    questions = extract_price_target(
        label_horizon(select_asset_questions(candidates, [asset]))
    )
    return sentiment_by_horizon(questions, spot_prices, ["retrieve_time"])


def sentiment_track_record(
    history: DataFrame, spot: DataFrame, pair: str = DEFAULT_PAIR
) -> DataFrame:
    """Backtest `sentiment_history` scores per horizon against the first spot price 24 to 48 hours later."""
    # Negate timestamps to turn the backward as-of join into a forward one: the first price at or after each time.
    scores = materialize(
        assign(
            history.filter("score IS NOT NULL"),
            time=f"-(unix_seconds(retrieve_time) + {SECONDS_PER_DAY})",
        )
    )
    next_day_prices = price_as_of(
        scores, assign(pair_prices(spot, pair), time="-time")
    ).filter(f"time - price_time <= {SECONDS_PER_DAY}")
    forward_returns = scores.join(next_day_prices, "time").selectExpr(
        "time_frame", "score", "price / spot - 1 AS gain"
    )
    horizons = history.sparkSession.range(0, 1, 1, 1).selectExpr(_EXPLODE_HORIZONS)
    return (
        forward_returns.unionByName(horizons, allowMissingColumns=True)
        .groupBy("time_frame")
        .agg(
            *to_aliased_columns(
                n_obs="count(score)",
                n_calls="count_if(score >= 55 OR score < 45)",
                n_right="count_if(score >= 55 AND gain > 0 OR score < 45 AND gain < 0)",
                correlation=correlation("score", "gain"),
            )
        )
    )


def spot_sensitivity(
    history: DataFrame, spot: DataFrame, pair: str = DEFAULT_PAIR, min_obs: int = 3
) -> DataFrame:
    """Regress each token's mid price changes from `token_price_history` on the pair's concurrent spot returns."""
    interval_bounds = (
        "unix_seconds(prev_time) AS start",
        "unix_seconds(retrieve_time) AS finish",
    )
    intervals = materialize(
        history.filter("mid_change IS NOT NULL").selectExpr(
            "token_id", *interval_bounds, "mid_change"
        )
    )
    times = intervals.selectExpr("explode(array(start, finish)) AS time")
    prices = price_as_of(times, pair_prices(spot, pair).filter("price > 0")).filter(
        "price IS NOT NULL"
    )
    for bound in ("start", "finish"):
        intervals = intervals.join(
            prices.selectExpr(f"time AS {bound}", f"price AS {bound}_price"), bound
        )
    observations = assign(intervals, gain="finish_price / start_price - 1")
    regressions = observations.groupBy("token_id").agg(
        *to_aliased_columns(
            n_obs="count(*)",
            beta=slope("gain", "mid_change"),
            correlation=correlation("gain", "mid_change"),
        )
    )
    return regressions.filter(F.col("n_obs") >= min_obs)


def implied_price(questions: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the probability-weighted mean and standard deviation of targets per set of mutually exclusive markets."""
    market_sets = exclusive_markets(markets).select("question_id", "neg_risk_market_id")
    valid_questions = questions.filter("yes_probability > 0 AND target > 0").join(
        market_sets, "question_id"
    )
    targets = valid_questions.groupBy("neg_risk_market_id", "target").agg(
        *to_aliased_columns(
            n="count(*)",
            probability="sum(yes_probability)",
            likeliest="max(yes_probability)",
        )
    )
    targets = materialize(targets)
    set_stats = targets.groupBy("neg_risk_market_id").agg(
        *to_aliased_columns(
            n_markets="sum(n)",
            total_probability="sum(probability)",
            expected_price="sum(probability * target) / sum(probability)",
            likeliest_target="min(struct(-likeliest, target)).target",
        )
    )
    # Use two-pass variance: squaring five-digit prices before centering would cause catastrophic cancellation.
    variance = (
        "sum(probability * power(target - expected_price, 2)) / total_probability"
    )
    by_market_set = targets.join(
        prepare_for_skew_join(set_stats.filter("n_markets >= 2")), "neg_risk_market_id"
    ).groupBy(*set_stats.columns)
    return by_market_set.agg(
        *to_aliased_columns(price_stddev=f"IF(count(*) > 1, sqrt({variance}), 0D)")
    ).select(
        "neg_risk_market_id",
        "n_markets",
        "total_probability",
        "expected_price",
        "price_stddev",
        "likeliest_target",
    )
