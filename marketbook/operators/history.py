"""Token price history, derived from order books alone.

Books are first reduced to one row per token and snapshot, or per token and day, so frequently captured tokens do not
skew the window functions that follow.
"""

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import SECONDS_PER_DAY, LAST_SECOND, period_number
from marketbook.operators.levels import explode_tokens
from marketbook.operators.ordered import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from marketbook.operators.quotes import SIDE_AGGREGATES, with_side_quotes

TOKEN_SNAPSHOT_KEY = ["token_id", "retrieve_time"]

IS_KNOWN_SIDE = "lower(side) IN ('bid', 'ask')"
WINNER_COUNT = "array_size(filter(tokens.winner, won -> won))"


def _sides_with_valid_times(books: DataFrame) -> DataFrame:
    """Keep bid and ask rows where both times are non-null and `retrieve_time` fits in a timestamp."""
    return books.filter(
        f"timestamp_unix IS NOT NULL AND retrieve_time <= {LAST_SECOND} AND {IS_KNOWN_SIDE}"
    )


def newest_books(books: DataFrame) -> DataFrame:
    """Keep the rows with the latest `timestamp_unix` per token and snapshot, casting `retrieve_time` to a timestamp.

    Spark drops the older books within each task, before the shuffle.
    """
    sides = assign(
        _sides_with_valid_times(books), retrieve_time="timestamp_seconds(retrieve_time)"
    )
    return (
        assign(sides, age=f"rank() {over(TOKEN_SNAPSHOT_KEY, ['timestamp_unix DESC'])}")
        .filter("age = 1")
        .drop("age")
    )


def token_prices(snapshots: DataFrame) -> DataFrame:
    """Compute best prices, shares, `mid` and `spread` for each book in `newest_books`, including empty books."""
    quotes = (
        with_side_quotes(snapshots)
        .groupBy(*TOKEN_SNAPSHOT_KEY)
        .agg(*to_aliased_columns(**SIDE_AGGREGATES))
    )
    return assign(
        quotes,
        mid="round((bid_price + ask_price) / 2, 6)",
        spread="round(ask_price - bid_price, 6)",
    )


def token_price_history(prices: DataFrame) -> DataFrame:
    """Add `prev_time` and `mid_change` to `token_prices`, based on the token's previous snapshot with a mid price."""
    preceding_window = over(["token_id"], ["retrieve_time"], PRECEDING_ROWS_FRAME)
    return assign(
        prices,
        prev_time=f"max(IF(mid IS NULL, NULL, retrieve_time)) {preceding_window}",
        mid_change=f"round(mid - last(mid) IGNORE NULLS {preceding_window}, 6)",
    )


def latest_mids(prices: DataFrame) -> DataFrame:
    """Return the time, mid and spread of each token's latest snapshot in `token_prices` with a non-null mid."""
    latest = {
        name: f"max_by({name}, retrieve_time)"
        for name in ("retrieve_time", "mid", "spread")
    }
    return (
        prices.filter("mid IS NOT NULL")
        .groupBy("token_id")
        .agg(*to_aliased_columns(**latest))
    )


def token_volatility(history: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each quote's rolling range, mean and volatility, and its drawdown from the token's running peak.

    The window covers `window_days` calendar days, starting at midnight and ending at the quote. No single window frame
    can express this, so moments are computed separately for the preceding full days and the current day, then pooled.
    """
    quotes = assign(
        history.filter("mid IS NOT NULL"),
        day=period_number("unix_seconds(retrieve_time)"),
    )
    windows = {
        "past": over(
            ["token_id"],
            ["day"],
            f"RANGE BETWEEN {window_days - 1} PRECEDING AND 1 PRECEDING",
        ),
        "today": over(["token_id", "day"], ["retrieve_time"], CUMULATIVE_FRAME),
    }
    moments = {
        "n": "count(mid)",
        "low": "min(mid)",
        "high": "max(mid)",
        "sum": "sum(mid)",
        "steps": "count(mid_change)",
        "step_low": "min(mid_change)",
        "step_high": "max(mid_change)",
        "step_mean": "avg(mid_change)",
        "step_var": "var_pop(mid_change)",
    }
    stat_exprs = {
        f"{period}_{name}": f"{moments[name]} {windows[period]}"
        for period in windows
        for name in moments
    }
    stats = assign(
        quotes,
        peak=f"max(mid) {over(['token_id'], ['retrieve_time'], CUMULATIVE_FRAME)}",
        **stat_exprs,
    )

    n_changes = "(past_steps + today_steps)"
    sum_of_squares = f"""coalesce(past_steps * past_step_var, 0) + coalesce(today_steps * today_step_var, 0)
        + coalesce(power(past_step_mean - today_step_mean, 2) * past_steps * today_steps / {n_changes}, 0)"""
    is_constant = "least(past_step_low, today_step_low) = greatest(past_step_high, today_step_high)"
    return stats.select(
        *TOKEN_SNAPSHOT_KEY,
        *to_aliased_columns(
            n_quotes="past_n + today_n",
            low="least(past_low, today_low)",
            high="greatest(past_high, today_high)",
            mean_mid="(coalesce(past_sum, 0) + today_sum) / (past_n + today_n)",
            volatility=f"IF({n_changes} < 2, NULL, IF({is_constant}, 0D, sqrt(({sum_of_squares}) / ({n_changes} - 1))))",
            drawdown="peak - mid",
        ),
    )


def daily_closing_quotes(books: DataFrame) -> DataFrame:
    """Return each token's closing quote per UTC day, forward-filled through the last day the token was seen.

    An unchanged book is stored only under its latest snapshot. Using the book's own timestamp recovers the days in
    between, which are flagged as `carried`. Books timestamped after the year 9999 have no valid date and are excluded.
    """
    valid_books = _sides_with_valid_times(books).filter(
        f"timestamp_unix <= {LAST_SECOND}"
    )
    sides = assign(
        with_side_quotes(valid_books), first_day=period_number("timestamp_unix")
    )
    # Nulls sort below any price, so the max struct holds the best price among the rows of the day's last book.
    closes = sides.groupBy("token_id", "first_day").agg(
        *to_aliased_columns(
            book_time="timestamp_seconds(max(timestamp_unix))",
            bid_price="max(struct(timestamp_unix, bid_price AS price)).price",
            ask_price="-max(struct(timestamp_unix, -ask_price AS price)).price",
            last_seen="max(greatest(timestamp_unix, retrieve_time))",
        )
    )
    next_close_day = f"lead(first_day) {over(['token_id'], ['first_day'])}"
    last_seen_day = period_number(
        f"max(last_seen) {over(['token_id'], ['first_day'], CUMULATIVE_FRAME)}",
        SECONDS_PER_DAY,
    )
    date_ranges = assign(
        closes, last_day=f"coalesce({next_close_day} - 1, {last_seen_day})"
    )
    return assign(
        date_ranges, number="explode(sequence(first_day, last_day))"
    ).selectExpr(
        "token_id",
        "date_from_unix_date(int(number)) AS day",
        "book_time",
        "bid_price",
        "ask_price",
        "(bid_price + ask_price) / 2 AS mid",
        "number > first_day AS carried",
    )


def resolved_markets(markets: DataFrame) -> DataFrame:
    """Return the markets with exactly one winning token."""
    return markets.filter(f"{WINNER_COUNT} = 1")


def resolved_quotes(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Join the non-null mids of `token_prices` to the tokens of `resolved_markets`, adding `won` as 1 or 0."""
    resolved_tokens = explode_tokens(resolved_markets(markets))
    outcomes = resolved_tokens.selectExpr(
        "question_id", "token_id", "IF(winner = 'true', 1D, 0D) AS won"
    )
    return prices.filter("mid IS NOT NULL").join(outcomes, "token_id")


def price_calibration(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the win rate and Brier score of resolved markets' tokens per ten-cent mid price bucket."""
    observations = resolved_quotes(prices, markets).filter("mid BETWEEN 0 AND 1")
    bucketed = assign(
        observations, bucket="int(least(bigint(rint(mid * 1000000)) DIV 100000, 9))"
    )
    partial_aggs = {
        "n": "count(*)",
        "mids": "sum(mid)",
        "wins": "sum(won)",
        "errors": "sum(power(mid - won, 2))",
    }
    return (
        bucketed.groupBy("bucket", "question_id")
        .agg(*to_aliased_columns(**partial_aggs))
        .groupBy("bucket")
        .agg(
            *to_aliased_columns(
                n_obs="sum(n)",
                n_markets="count(*)",
                mean_price="sum(mids) / sum(n)",
                win_rate="sum(wins) / sum(n)",
                brier="sum(errors) / sum(n)",
            )
        )
    )
