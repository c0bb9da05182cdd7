"""Validate the models against brute-force solutions, optimality conditions or held-out data."""

from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from marketbook.models import (
    anomalies,
    comovement,
    liquidity,
    price_move,
    ratings,
    store,
    strike_curve,
    topic,
    winner,
)
from marketbook.models.logistic import fit_logistic
from marketbook.plans.market_data import MarketData
from marketbook.queries import models
from marketbook.queries.crosscheck import build_query_sql
from marketbook.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.folders import make_raw_book, make_raw_market, write_tables

DAY = 86400


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_query_sql(name), data_dir).to_pandas()


def to_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.assign(
        **{
            column: pdf[column].dt.tz_convert(None)
            for column in pdf.select_dtypes("datetimetz")
        }
    )


def log_odds(prices):
    probabilities = np.clip(prices, 0.01, 0.99)
    return np.log(probabilities / (1 - probabilities))


def assert_nearest_neighbours(actual: pd.DataFrame, series: pd.DataFrame) -> None:
    correlations = pd.DataFrame(np.corrcoef(series), series.index, series.index)
    assert set(actual.token_id) == set(series.index)
    for token, rows in actual.sort_values("rank").groupby("token_id"):
        top_correlations = correlations[token].drop(token).nlargest(3)
        assert list(rows["rank"]) == list(range(1, len(top_correlations) + 1))
        assert rows.other_token_id.is_unique and token not in set(rows.other_token_id)
        np.testing.assert_allclose(rows.correlation, top_correlations, atol=1e-9)
        np.testing.assert_allclose(
            rows.correlation, correlations[token][rows.other_token_id], atol=1e-9
        )


def test_comoving_tokens_match_brute_force_search(spark, sample_dir):
    changes = run_reference_sql("token_price_history", sample_dir).pivot(
        index="token_id", columns="retrieve_time", values="mid_change"
    )
    series = changes.iloc[:, -7:].dropna()
    assert_nearest_neighbours(
        to_pandas(models.comoving_tokens(spark, sample_dir)),
        series[series.nunique(axis=1) > 1],
    )


def test_comoving_tokens_exclude_series_with_missing_or_constant_changes(
    spark, tmp_path
):
    mid_cents = {
        "wavy": [50, 52, 49, 55, 51, 50, 58, 54],
        "twin": [30, 32, 29, 35, 31, 30, 38, 34],
        "mirror": [50, 48, 51, 45, 49, 50, 42, 46],
        "steady climb": [10, 11, 12, 13, 14, 15, 16, 17],
        "gap": [50, 52, 49, None, 51, 50, 58, 54],
        "new": [None, 52, 49, 55, 51, 50, 58, 54],
    }
    mids = [
        (token, day, mid / 100)
        for token in mid_cents
        for day, mid in enumerate(mid_cents[token], start=1)
        if mid
    ]
    books = [
        side
        for token, day, mid in mids
        for side in make_raw_book(token, day * DAY, {mid: 1}, {mid: 1})
    ]
    actual = (
        models.comoving_tokens(spark, write_tables(tmp_path, books_raw=books))
        .orderBy("rank")
        .collect()
    )
    assert Counter(row.token_id for row in actual) == {
        "wavy": 2,
        "twin": 2,
        "mirror": 2,
    }
    neighbours = [
        (row.other_token_id, round(row.correlation, 9))
        for row in actual
        if row.token_id == "wavy"
    ]
    assert neighbours == [("twin", 1), ("mirror", -1)]


@pytest.mark.parametrize(("n_tokens", "shapes_per_cell"), [(3, 1), (600, 2), (600, 40)])
def test_neighbours_are_exact_across_cells_and_with_duplicate_vectors(
    spark, n_tokens, shapes_per_cell
):
    changes = np.random.default_rng(1).normal(size=(n_tokens, 7))
    changes[: n_tokens // 3] = changes[0]
    changes -= changes.mean(axis=1, keepdims=True)
    series = pd.DataFrame(
        changes / np.linalg.norm(changes, axis=1, keepdims=True),
        [f"t{n}" for n in range(n_tokens)],
    )
    vectors_df = spark.createDataFrame(
        zip(series.index, series.to_numpy().tolist()),
        "token_id string, shape array<double>",
    )
    assert_nearest_neighbours(
        to_pandas(
            comovement.find_comoving_tokens(vectors_df, shapes_per_cell=shapes_per_cell)
        ),
        series,
    )


def assert_optimal_ratings(ratings_df, matches: list[tuple]) -> None:
    match_counts = Counter(team for match in matches for team in match[:2])
    design = np.array(
        [
            [(team == first) - (team == second) for team in match_counts]
            for first, second, _ in matches
        ]
    )
    solution = np.linalg.solve(
        design.T @ design + np.eye(len(match_counts)),
        design.T @ [match[2] for match in matches],
    )
    rows = ratings_df.collect()
    assert {row.team: row.n_matches for row in rows} == match_counts and len(
        rows
    ) == len(match_counts)
    assert {row.team: row.strength for row in rows} == pytest.approx(
        dict(zip(match_counts, np.exp(solution))), rel=1e-9
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_team_ratings_match_closed_form_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    mids = (
        run_reference_sql("token_price_history", data_dir)
        .sort_values("retrieve_time")
        .groupby("token_id")
        .mid.last()
        .dropna()
    )
    matches = []
    for _, tokens in (
        run_reference_sql("listed_tokens", data_dir)
        .sort_values("position")
        .groupby("question_id")
    ):
        first_token, outcomes = tokens.iloc[0], list(tokens.outcome)
        has_two_teams = len(outcomes) == len(set(outcomes)) == 2 and all(
            name and name.lower() not in ("yes", "no") for name in outcomes
        )
        if (
            has_two_teams
            and "sports" in (first_token.tags or "").lower().split("|")
            and first_token.token_id in mids
        ):
            matches.append((*outcomes, log_odds(mids[first_token.token_id])))
    assert matches
    assert_optimal_ratings(models.team_ratings(spark, data_dir), matches)


def test_team_ratings_are_unchanged_when_skewed_league_is_split_across_blocks(spark):
    rng = Random(1)
    matches = [
        (*rng.sample(["hub", "a", "b", "c", "d", "e"], 2), rng.gauss(0, 1))
        for _ in range(40)
    ]
    matches += [(f"x{n % 40}", f"y{n % 40}", rng.gauss(0, 1)) for n in range(79)] + [
        ("even", "level", 0.0)
    ]
    matches_df = spark.createDataFrame(
        matches, "team string, opponent string, edge double"
    )
    assert_optimal_ratings(
        ratings.team_ratings(matches_df, pairings_per_block=5), matches
    )
    assert_optimal_ratings(ratings.team_ratings(matches_df, max_rounds=1), matches)
    with pytest.raises(RuntimeError, match="did not settle"):
        ratings.team_ratings(matches_df, pairings_per_block=5, max_rounds=1)


def test_strike_curve_is_independent_of_band_size(spark):
    rng = Random(1)
    observations = [
        (target, rng.random() - target / 90)
        for target in rng.choices(range(1, 60), k=120)
    ]
    questions_df = spark.createDataFrame(
        observations, "target bigint, yes_probability double"
    ).selectExpr(
        "*",
        "'Will it BE GREATER THAN $1?' AS question",
        "timestamp_seconds(0) AS market_end_date",
    )
    targets = sorted({target for target, _ in observations})

    def mean(low: int, high: int) -> float:
        return np.mean(
            [
                probability
                for target, probability in observations
                if low <= target <= high
            ]
        )

    expected = [
        min(max(mean(low, high) for high in targets[i:]) for low in targets[: i + 1])
        for i in range(len(targets))
    ]
    for band_size in (1, 7, 1000):
        fitted = (
            to_pandas(strike_curve.fit_strike_curve(questions_df, band_size))
            .sort_values("target")
            .fitted
        )
        np.testing.assert_allclose(fitted, expected, atol=1e-12)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_win_probabilities_match_l2_regularized_optimum(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    quotes = run_reference_sql("listed_tokens", data_dir).merge(
        run_reference_sql("token_price_history", data_dir).dropna(subset="mid"),
        on="token_id",
    )

    def build_design_matrix(pdf: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(pdf)), log_odds(pdf.mid), pdf.spread])

    training = quotes[quotes.n_winners == 1]
    x = build_design_matrix(training)
    y = (training.winner == "true").to_numpy()
    weights = np.zeros(3)
    for _ in range(3000):
        weights -= np.linalg.solve(
            x.T @ x / 4 + np.eye(3),
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights,
        )

    keys = ["question_id", "position"]
    latest = (
        quotes[quotes.n_winners == 0]
        .sort_values("retrieve_time")
        .groupby(keys)
        .tail(1)
        .sort_values(keys)
    )
    actual = to_pandas(models.predict_winner(spark, data_dir)).sort_values(keys)
    quote_columns = [*keys, "token_id", "retrieve_time", "mid"]
    assert (
        actual[quote_columns].to_numpy().tolist()
        == latest[quote_columns].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        actual.probability,
        1 / (1 + np.exp(-build_design_matrix(latest) @ weights)),
        atol=1e-9,
    )


def test_logistic_coefficients_are_finite_for_empty_and_separable_data(spark, tmp_path):
    examples_df = spark.createDataFrame(
        [(40.0, 1.0), (-40.0, 0.0)], "x double, label double"
    )
    assert fit_logistic(examples_df.limit(0), ["x"], "label").coefficients == {
        "intercept": 0,
        "x": 0,
    }
    coefficients = fit_logistic(examples_df, ["x"], "label").coefficients
    assert coefficients["x"] == pytest.approx(80 / (1 + np.exp(40 * coefficients["x"])))
    store.save_parameters(spark, str(tmp_path), "model", coefficients)
    assert store.load_parameters(spark, str(tmp_path), "model") == coefficients


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_move_model_held_out_auc_is_comparable_to_book_imbalance_baseline(
    spark, sample_dir
):
    history = (
        run_reference_sql("token_price_history", sample_dir)
        .dropna(subset="mid")
        .sort_values("retrieve_time")
    )
    history["next_mid"] = history.groupby("token_id").mid.shift(-1)
    held_out = history[history.retrieve_time >= datetime(2025, 6, 9)]
    scored = held_out.merge(
        to_pandas(models.predict_price_move(spark, sample_dir)),
        how="outer",
        validate="1:1",
    )
    assert len(scored) == len(held_out) and scored.p_up.between(0, 1).all()

    labelled = scored.dropna(subset="next_mid")
    imbalance = (
        labelled.bid_shares / (labelled.bid_shares + labelled.ask_shares)
    ).fillna(0.5)
    is_up = labelled.next_mid > labelled.mid
    assert area_under_curve(labelled.p_up, is_up) >= max(
        0.55, area_under_curve(imbalance, is_up) - 0.02
    )


def test_move_model_learns_synthetic_depth_signal_despite_anomalous_books(
    spark, tmp_path
):
    rng, books, labels = Random(1), [], {}
    cutoff = int(models.MOVES_TRAINING_CUTOFF.timestamp())
    for token in map(str, range(20)):
        mid_cents = 50
        for time in range(cutoff - 15 * DAY, cutoff + 5 * DAY, DAY):
            labels[token, time] = is_up = rng.random() < 0.5
            books += make_raw_book(
                token,
                time,
                {(mid_cents - 1) / 100: 900 if is_up else 100},
                {(mid_cents + 1) / 100: 300},
            )
            mid_cents += 1 if is_up else -1
    books += make_raw_book("no shares", cutoff, {0.4: 0}, {0.6: 0}) + make_raw_book(
        "crossed", cutoff, {900: 1}, {0: 1}
    )
    books += make_raw_book("one-sided", cutoff, {0.4: 1}, {})

    predictions_df = models.predict_price_move(
        spark, write_tables(tmp_path, books_raw=books)
    )
    probabilities = {
        row[:2]: row[2]
        for row in predictions_df.selectExpr(
            "token_id", "unix_seconds(retrieve_time)", "p_up"
        ).collect()
    }
    assert all(
        0 < probabilities.pop((token, cutoff)) < 1 for token in ("no shares", "crossed")
    )
    held_out = {key: is_up for key, is_up in labels.items() if key[1] >= cutoff}
    assert {
        key: probability > 0.5 for key, probability in probabilities.items()
    } == held_out


def test_move_predictions_have_no_lookahead_bias(spark, sample_dir):
    def fit_and_predict(prices_df):
        examples_df = materialize(price_move.build_move_examples(prices_df))
        model = price_move.fit_move_model(examples_df, models.MOVES_TRAINING_CUTOFF)
        return price_move.predict_price_move(
            examples_df, model, models.MOVES_TRAINING_CUTOFF
        )

    prices_df = MarketData(spark, sample_dir).prices
    time_filter = "retrieve_time < TIMESTAMP '2025-06-10 00:00:00Z'"
    assert_same_rows(
        fit_and_predict(prices_df).where(time_filter),
        fit_and_predict(prices_df.where(time_filter)),
    )


def test_suggested_topics_beat_majority_class_baseline_on_held_out_markets(
    spark, sample_dir
):
    actual = to_pandas(models.suggest_topic(spark, sample_dir))
    markets = run_reference_sql("typed_markets", sample_dir).dropna(subset="question")
    is_training = (markets.tag_text.fillna("") != "") & (
        markets.accepting_order_timestamp < models.TOPICS_TRAINING_CUTOFF
    )
    assert sorted(actual.question_id) == sorted(markets[~is_training].question_id)
    assert set(actual.predicted_topic) == {"sports", "crypto", "other"}
    labelled = actual.dropna(subset="known_topic")
    baseline_errors = len(labelled) - labelled.known_topic.value_counts().max()
    assert (
        labelled.predicted_topic != labelled.known_topic
    ).sum() <= baseline_errors / 4


def test_untagged_and_undated_markets_are_classified_by_question_text(spark, tmp_path):
    question_templates = {
        "SPORTS": "Otters vs. Pikes, game {}",
        "bitcoin": "Will Bitcoin reach ${}K?",
        "Sports ": "Rain on day {}?",
    }
    markets = [
        make_raw_market(
            f"{tag}{n}",
            {},
            question=template.format(n),
            tags=repr([tag]),
            accepting_order_timestamp="1",
        )
        for tag, template in question_templates.items()
        for n in range(5)
    ]
    markets += [
        make_raw_market(
            "untagged",
            {},
            question="HERONS VS. NEWTS",
            tags="{}",
            accepting_order_timestamp="1",
        ),
        make_raw_market(
            "undated", {}, question="Will Quorvane reach $3,500?", tags="['Weather']"
        ),
        make_raw_market("unworded", {}, question="nan"),
    ]
    predictions_df = models.suggest_topic(
        spark, write_tables(tmp_path, markets_raw=markets)
    )
    assert set(map(tuple, predictions_df.collect())) == {
        ("untagged", None, "sports"),
        ("undated", "other", "crypto"),
    }


def test_single_class_topic_model_loads_and_scores_questions_without_words(
    spark, tmp_path
):
    rows = [("a", 1, "Otters vs. Pikes", ["SPORTS", "Crypto"]), ("b", 1, "???", [])]
    schema = "question_id string, accepting_order_timestamp bigint, question string, tags array<string>"
    examples_df = topic.build_topic_examples(spark.createDataFrame(rows, schema))
    topic.fit_topic_model(examples_df.dropna()).save(str(tmp_path / "model"))
    predictions_df = (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(examples_df)
        .select("known_topic", "predicted_topic")
    )
    assert set(map(tuple, predictions_df.collect())) == {
        ("sports", "sports"),
        (None, "sports"),
    }


def assert_valid_tiers(actual: pd.DataFrame) -> None:
    features = actual[["log_depth", "mean_spread"]]
    scaled = (features - features.mean()) / features.std(ddof=0).where(
        features.nunique() > 1, np.inf
    )
    centroids = scaled.groupby(actual.tier).mean()
    assert list(centroids.index) == list(
        range(1, min(4, len(features.drop_duplicates())) + 1)
    )
    assert centroids.log_depth.is_monotonic_decreasing

    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual.tier - 1]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.99
    if len(actual) >= 100:
        quartiles = (features.log_depth.rank(method="first") - 1) * 4 // len(actual)
        assert (
            assigned_distances.sum()
            <= ((scaled - scaled.groupby(quartiles).transform("mean")) ** 2).sum().sum()
            + 1e-9
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_liquidity_tiers_converge_and_are_tighter_than_depth_quartiles(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = to_pandas(models.liquidity_clusters(spark, data_dir))
    assert_valid_tiers(actual)
    books = run_reference_sql("token_price_history", data_dir).query(
        "mid == mid and bid_shares + ask_shares > 0"
    )
    books = books.assign(depth=np.log(books.bid_shares + books.ask_shares))
    profiles = books.groupby("token_id")[["depth", "spread"]].mean()
    np.testing.assert_allclose(
        actual.sort_values("token_id")[["log_depth", "mean_spread"]],
        profiles,
        atol=1e-15,
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1, 1)] * 200 + [(1, 2), (2, 1), (9, 9)],
        [(n, 0.1) for n in range(120)],
        [(1, 1)] * 5 + [(2, 2)],
        [(1, 1)],
    ],
    ids=["mostly copies", "constant spread", "two points", "one token"],
)
def test_liquidity_tiers_on_degenerate_profiles(spark, points):
    rows = [
        (f"t{n}", float(depth), float(spread))
        for n, (depth, spread) in enumerate(points)
    ]
    profiles_df = materialize(
        spark.createDataFrame(
            rows, "token_id string, log_depth double, mean_spread double"
        )
    )
    assert_valid_tiers(to_pandas(liquidity.fit_tiers(profiles_df).assign(profiles_df)))


@pytest.mark.parametrize(
    ("n_sound", "n_of_each"),
    [(50, 1), (860, 20)],
    ids=["once among 50", "in 2% of all books"],
)
def test_injected_anomalies_rank_above_all_valid_books(
    spark, tmp_path, n_sound, n_of_each
):
    bids = dict.fromkeys((0.48, 0.47, 0.46), 100)
    asks = dict.fromkeys((0.52, 0.53, 0.54), 100)
    anomalous_books = {
        "wall_behind_best_price": (bids | {0.40: 900_000}, asks | {0.60: 900_000}),
        "price_out_of_range": (bids, asks | {53.0: 100}),
        "price_off_tick": (bids | {0.4555: 100}, asks),
        "crossed_book": (bids | {0.58: 100}, asks),
        "empty_order": (bids | {0.45: 0}, asks),
    }
    times = range(1, n_of_each + 1)
    books = [
        side
        for time in range(n_sound)
        for side in make_raw_book("usual", time + 1, bids, asks)
    ]
    books += [
        side
        for token, sides in anomalous_books.items()
        for time in times
        for side in make_raw_book(token, time, *sides)
    ]
    bad_timestamp_sides = (
        side
        for time in times
        for side in make_raw_book("unreadable_time", time, bids, asks)
    )
    books += [side | {"timestamp_unix": "nan"} for side in bad_timestamp_sides]
    market = make_raw_market(
        "q", dict.fromkeys(["usual", *anomalous_books], "Yes"), minimum_tick_size="0.01"
    )

    data_dir = write_tables(tmp_path, markets_raw=[market], books_raw=books)
    actual = models.unusual_books(spark, data_dir).orderBy("rank").collect()
    assert [row.rank for row in actual] == list(range(1, len(books) // 2 + 1))
    assert all(row.signal == row.token_id for row in actual[:-n_sound])
    assert {row.suspicion for row in actual[:-n_sound]} == {
        "spoofing",
        "mistyped_order",
        "broken_feed",
    }
    assert {(row.token_id, row.faulty, row.score) for row in actual[-n_sound:]} == {
        ("usual", False, 0)
    }


def test_all_audit_failures_in_sample_rank_above_valid_books(spark, sample_dir):
    actual = to_pandas(models.unusual_books(spark, sample_dir))
    audit = run_reference_sql("book_quality_audit", sample_dir)
    audit = audit.query("problem != 'orphan'").assign(
        timestamp_unix=pd.to_numeric(audit.timestamp_unix, "coerce")
    )
    audited = audit.merge(actual, "left", ["token_id", "timestamp_unix"])
    assert {"bad_price", "bad_size", "bad_time"} <= set(audit.problem) and audited[
        "rank"
    ].notna().all()
    assert (
        audited["rank"].max() < actual[~actual.faulty]["rank"].min() < 0.1 * len(actual)
    )


@pytest.mark.parametrize(
    ("query", "module", "fit"),
    [
        (models.predict_winner, winner, "fit_winner_model"),
        (models.monitor_winner_model, winner, "fit_winner_model"),
        (models.predict_price_move, price_move, "fit_move_model"),
        (models.suggest_topic, topic, "fit_topic_model"),
        (models.liquidity_clusters, liquidity, "fit_tiers"),
        (models.unusual_books, anomalies, "fit_grade_shares"),
    ],
)
def test_saved_model_scores_without_refitting(
    spark, awkward_dir, tmp_path, monkeypatch, query, module, fit
):
    expected = query(spark, awkward_dir, store=str(tmp_path)).toArrow()
    monkeypatch.delattr(module, fit)
    assert expected.num_rows
    assert_same_rows(
        query(spark, awkward_dir, store=str(tmp_path), refit=False), expected
    )
