"""Unsupervised detection of order book anomalies that suggest spoofing, a mistyped order or a broken feed.

Each book is graded on several signals. The model is a histogram of those grades among books with the same tick size,
and a lower tail probability gives a higher anomaly score. Invalid books, such as those with a price above a dollar,
rank first regardless of how common their fault is.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.ladders import highest_price, level_count, lowest_price
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.history import IS_KNOWN_SIDE
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.ordered import CUMULATIVE_FRAME, over, with_ordinal
from marketbook.operators.quotes import with_side_quotes

MAX_GRADE = 63

_BOOK_KEY = ("token_id", "timestamp_unix", "retrieve_time")


def _log2_grade(ratio: str) -> str:
    """Return SQL that buckets a ratio on a log scale, with two grades per doubling above 1."""
    return f"int(least({MAX_GRADE}, 2 * log2(greatest(1D, {ratio}))))"


def _smoothed_ratio(shares: str, other_shares: str) -> str:
    """Return SQL for the ratio of two sizes, smoothed so that a near-zero denominator does not inflate it."""
    return f"{shares} / (abs({other_shares}) + 100)"


def _flag(condition: str) -> str:
    return f"IF({condition}, 1, 0)"


# Maps each signal to its suspected cause and grade expression. Grades range from 0 (normal) to MAX_GRADE.
SIGNALS = {
    "wall_behind_best_price": ("spoofing", _log2_grade("wall_ratio")),
    "many_levels": ("spoofing", _log2_grade("n_levels / 8")),
    "lopsided_depth": (
        "spoofing",
        _log2_grade(_smoothed_ratio("deeper_side", "thinner_side")),
    ),
    "price_out_of_range": ("mistyped_order", _flag("lowest <= 0 OR highest >= 1")),
    "price_off_tick": ("mistyped_order", _flag("decimals > tick_decimals")),
    "wide_spread": ("mistyped_order", _log2_grade("(ask_price - bid_price) / 0.05")),
    "crossed_book": (
        "broken_feed",
        _log2_grade(
            "IF(bid_price >= ask_price, 2 + (bid_price - ask_price) / 0.005, 0)"
        ),
    ),
    "empty_order": ("broken_feed", _flag("smallest <= 0")),
    "unreadable_side": ("broken_feed", _flag("readable_sides < 2 OR has_unknown_side")),
    "unreadable_time": ("broken_feed", _flag("lacks_time")),
    "clock_apart_from_pull": (
        "broken_feed",
        _log2_grade("abs(retrieve_time - timestamp_unix) / 3600"),
    ),
}

# Signals that a valid book never triggers.
FAULT_SIGNALS = (
    "price_out_of_range",
    "crossed_book",
    "empty_order",
    "unreadable_side",
    "unreadable_time",
)


def _decimal_places(price: str) -> str:
    """Return SQL for the number of decimal places in a price, capped at 6."""
    when_clauses = (
        f"WHEN abs({price} * 1e{n} - rint({price} * 1e{n})) < 1e-6 THEN {n}"
        for n in range(6)
    )
    return f"CASE {' '.join(when_clauses)} ELSE 6 END"


def compute_book_features(books: DataFrame) -> DataFrame:
    """Compute the features for `SIGNALS`, one row per book. Books without a timestamp are keyed by retrieval time."""
    sides = assign(
        with_side_quotes(books),
        pull_if_untimed="IF(timestamp_unix IS NULL, retrieve_time, NULL)",
        shares="coalesce(bid_shares, ask_shares)",
        largest="array_max(map_values(orderbook))",
        at_best_price="orderbook[coalesce(bid_price, ask_price)]",
    )
    return sides.groupBy("token_id", "timestamp_unix", "pull_if_untimed").agg(
        *to_aliased_columns(
            retrieve_time="max(retrieve_time)",
            bid_price="max(bid_price)",
            ask_price="min(ask_price)",
            deeper_side="max(shares)",
            thinner_side="min(shares)",
            n_levels=f"sum({level_count('orderbook')})",
            readable_sides="count(orderbook)",
            has_unknown_side=f"any(({IS_KNOWN_SIDE}) IS NOT TRUE)",
            lacks_time="any(timestamp_unix IS NULL OR retrieve_time IS NULL)",
            lowest=f"min({lowest_price('orderbook')})",
            highest=f"max({highest_price('orderbook')})",
            smallest="min(array_min(map_values(orderbook)))",
            decimals=f"max(array_max(transform(map_keys(orderbook), price -> {_decimal_places('price')})))",
            wall_ratio=f"max({_smoothed_ratio('largest', 'shares - largest')}) FILTER (WHERE largest > at_best_price)",
        )
    )


def grade_books(books: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each book's `grades` in `SIGNALS` order and its peer group `peers` (tick decimals, or -1 if unknown)."""
    ticks = tokens.filter("minimum_tick_size > 0").groupBy("token_id")
    ticks = ticks.agg(
        *to_aliased_columns(
            tick_decimals=f"max({_decimal_places('minimum_tick_size')})"
        )
    )
    grades = ", ".join(grade for _, grade in SIGNALS.values())
    features = compute_book_features(books).join(
        prepare_for_skew_join(ticks), "token_id", "left"
    )
    return features.select(
        *_BOOK_KEY,
        *to_aliased_columns(
            peers="coalesce(tick_decimals, -1)", grades=f"array({grades})"
        ),
    )


def fit_grade_shares(graded_books: DataFrame) -> DataFrame:
    """Fit tail probabilities: the `share` of books at or above each grade, per peer group and `signal` index."""
    grades = graded_books.selectExpr("peers", "posexplode(grades) AS (signal, grade)")
    counts = grades.groupBy("peers", "signal", "grade").count()
    partition_cols = ["peers", "signal"]
    tail_probability = f"sum(count) {over(partition_cols, ['grade DESC'], CUMULATIVE_FRAME)} / sum(count) {over(partition_cols)}"
    return assign(counts, share=tail_probability).drop("count")


def rank_book_anomalies(graded_books: DataFrame, shares: DataFrame) -> DataFrame:
    """Rank all books, with `faulty` books first and then by descending `score`.

    The score is the total surprisal, `-log10(share)`, across all signals. Grades not seen during fitting fall back to
    the model's minimum share. `signal` is the book's rarest fault, or its rarest signal if it has no faults, and is
    reported with its `suspicion` and `peer_share`. All three are null if the book triggers no signal.
    """
    grades = graded_books.selectExpr(
        "*", "posexplode(grades) AS (signal, grade)"
    ).filter("grade > 0 OR signal = 0")
    # The model is small enough to broadcast: at most 8 peer groups x 11 signals x 64 grades.
    grade_shares = grades.join(
        F.broadcast(shares), ["peers", "signal", "grade"], "left"
    )
    tail_probability = F.coalesce(
        "share", F.lit(shares.agg(F.min("share")).first()[0] or 1.0)
    )
    grade_shares = grade_shares.withColumn(
        "share", F.when(F.col("grade") > 0, tail_probability)
    )
    is_fault = f"signal IN {tuple(map(list(SIGNALS).index, FAULT_SIGNALS))}"
    books = grade_shares.groupBy(*_BOOK_KEY).agg(
        *to_aliased_columns(
            faulty=f"any(grade > 0 AND {is_fault})",
            score="round(coalesce(sum(abs(log10(share))), 0), 9)",
            rarest=f"min(struct(NOT {is_fault}, share, signal)) FILTER (WHERE grade > 0)",
        )
    )
    ranked = with_ordinal(books, ["NOT faulty", "-score", *_BOOK_KEY])
    suspected_causes = F.lit([cause for cause, _ in SIGNALS.values()])
    signal_names = F.lit(list(SIGNALS))
    return ranked.orderBy("ordinal").select(
        F.col("ordinal").alias("rank"),
        *_BOOK_KEY,
        "faulty",
        "score",
        F.get(suspected_causes, "rarest.signal").alias("suspicion"),
        F.get(signal_names, "rarest.signal").alias("signal"),
        F.col("rarest.share").alias("peer_share"),
    )
