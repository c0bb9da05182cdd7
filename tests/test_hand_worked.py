"""Tests of queries and their edge cases, using small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime, timedelta, timezone
from math import sqrt

import pytest

from marketbook.cli import discover_queries
from marketbook.defaults import AS_OF_ENV_VAR
from tests.folders import (
    make_catalog_entry,
    page,
    make_raw_book,
    make_raw_market,
    make_raw_spot,
    response,
    write_tables,
)

DAY = 86400
MON = 1750032000
TUE, WED, THU, FRI = (MON + days * DAY for days in range(1, 5))
YES_NO = {"y": "Yes", "n": "No"}


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given tables.

    Timestamps are converted to epoch seconds and doubles are rounded to 6 decimal places.
    """

    def run_query(name: str, *columns: str, **tables) -> set[tuple]:
        result_df = discover_queries()[name](
            spark, write_tables(tmp_path, **tables)
        ).select(*columns or "*")
        templates = {"timestamp": "unix_seconds({})", "double": "round({}, 6)"}
        rows = result_df.selectExpr(
            *(
                templates.get(dtype, "{}").format(column)
                for column, dtype in result_df.dtypes
            )
        ).collect()
        assert len(rows) == len(set(rows))
        return set(map(tuple, rows))

    return run_query


def mids(token_id: str, mid_by_time: dict[int, float]) -> list[dict]:
    return [
        side
        for time, mid in mid_by_time.items()
        for side in make_raw_book(token_id, time, {mid: 1}, {mid: 1})
    ]


def asks(time: int, **prices: float) -> list[dict]:
    return [
        side
        for token_id, price in prices.items()
        for side in make_raw_book(token_id, time, {}, {price: 1})
    ]


def make_spot_levels(mid_by_time: dict[int, float]) -> list[dict]:
    return [
        level
        for time, mid in mid_by_time.items()
        for level in make_raw_spot(time, {mid - 1: 1}, {mid + 1: 1})
    ]


def make_price_target_market(name: str, question: str, **columns: str) -> dict:
    tokens = {f"{name}_yes": "Yes", f"{name}_no": "No"}
    return make_raw_market(
        name, tokens, question=question, end_date_iso=str(FRI // 1000), **columns
    )


def test_market_version_spans_missed_pull_and_revert_creates_new_version(answer):
    pages = [
        page(
            1,
            MON,
            make_catalog_entry("q", question="Draft"),
            make_catalog_entry("q", question="A"),
        ),
        page(4, FRI, make_catalog_entry("q", question="A")),
        page(2, WED, make_catalog_entry("q", question="A")),
        page(3, THU, make_catalog_entry("q", question="B"), make_catalog_entry("")),
    ]
    columns = ("version", "valid_from", "valid_to", "n_pulls", "question")
    expected = {(1, MON, THU, 2, "A"), (2, THU, FRI, 1, "B"), (3, FRI, None, 1, "A")}
    assert answer("market_versions", *columns, catalog_pages=pages) == expected


def test_full_catalog_reports_first_exclusion_reason_for_latest_entry(answer):
    entries = [
        make_catalog_entry("bad_date", end_date_iso="2030-02-30T00:00:00Z"),
        make_catalog_entry("expired", end_date_iso="2025-06-16T23:59:59Z"),
        make_catalog_entry("tokenless", "", accepting_orders=False),
        make_catalog_entry("not_open", "t", accepting_orders=None, tags=[]),
        make_catalog_entry("off_topic", "t", tags=["Sports "]),
        make_catalog_entry("wanted", "t", end_date_iso="2025-06-17T00:00:00Z"),
    ]
    pages = [page(1, TUE, *entries), page(2, MON, make_catalog_entry("wanted"))]
    actual = answer(
        "full_catalog",
        "question_id",
        "status",
        "first_seen",
        "n_pulls",
        catalog_pages=pages,
    )
    expected_excluded = {
        (entry["question_id"], entry["question_id"], TUE, 1) for entry in entries[:-1]
    }
    assert actual == expected_excluded | {("wanted", "wanted", MON, 2)}


def test_book_coverage_counts_tokens_not_responses(answer):
    null_sides = {"bids": None, "asks": None}
    responses = [
        response(1, MON, "retried", 0, 0, **null_sides),
        response(2, MON, "retried", 0.1, 0.2),
        response(3, MON, "failed", 0, 0, **null_sides),
        response(4, MON, "untimed", 0.1, 0.2, timestamp="soon"),
        response(5, TUE, "retried", 0.1, 0.2),
    ]
    pages = [
        page(
            1,
            MON,
            make_catalog_entry("a", "retried", "failed"),
            make_catalog_entry("b", "untimed", "missing"),
        )
    ]
    actual = answer("book_coverage", catalog_pages=pages, token_books=responses)
    assert actual == {(MON, 4, 1, 2, 1, 0), (TUE, 0, 0, 0, 0, 1)}


def test_catalog_price_equal_to_ask_is_within_spread(answer):
    tokens = [
        {"token_id": "y", "price": 0.9},
        {"token_id": "y", "price": 0.5},
        {"token_id": "n", "price": 0.7},
    ]
    responses = [
        response(1, MON, "y", 0.1, 0.2),
        response(2, MON, "y", 0.4, 0.5),
        response(3, MON, "n", 0.5, 0.6),
    ]
    actual = answer(
        "catalog_price_gaps",
        catalog_pages=[page(1, MON, make_catalog_entry("q", tokens=tokens))],
        token_books=responses,
    )
    assert actual == {
        (MON, "y", 0.5, 0.4, 0.5, 0.05, False),
        (MON, "n", 0.7, 0.5, 0.6, 0.15, True),
    }


def test_quality_audit_reports_every_violation_per_row(answer):
    valid_book = make_raw_book("y", 1, {0.4: 1}, {})
    books = (
        valid_book
        + make_raw_book("y", 2, {0.5: 0}, {0.5: 1, 1.0: 1})
        + make_raw_book("stray", 1, {}, {})[:1]
    )
    books += [
        valid_book[0] | {"timestamp_unix": "nan", "side": "buy", "orderbook": '{"0.4'}
    ]
    assert answer(
        "book_quality_audit",
        markets_raw=[make_raw_market("q", YES_NO)],
        books_raw=books,
    ) == {
        ("y", "2", "bid", "bad_size"),
        ("y", "2", "bid", "crossed"),
        ("y", "2", "ask", "bad_price"),
        ("stray", "1", "bid", "orphan"),
        *(
            ("y", "nan", "buy", violation)
            for violation in ("bad_time", "bad_side", "bad_ladder")
        ),
    }


def test_level_changes_span_multi_week_gaps(answer):
    later_time = MON + 30 * DAY
    books = make_raw_book("y", MON, {0.1: 5, 0.2: 7, 0.3: 1}, {}) + make_raw_book(
        "y", later_time, {0.2: 3, 0.3: 1, 0.4: 2}, {}
    )
    expected = {
        ("y", "bid", later_time, MON, 1, 1, 1, 2, 9),
        ("y", "ask", later_time, MON, 0, 0, 0, 0, 0),
    }
    assert answer("book_level_changes", books_raw=books) == expected


def test_depth_accumulates_from_best_level_with_positive_size(answer):
    books = make_raw_book(
        "y", MON, {0.3: 10, 0.5: 0, 0.4: 5}, {0.7: 1, 0.6: 2}
    ) + make_raw_book("y", 1, {0.9: 1}, {}, pull=MON)
    assert answer(
        "depth_curve",
        "side",
        "level",
        "price",
        "cum_shares",
        "cum_notional",
        books_raw=books,
    ) == {
        ("bid", 1, 0.4, 5, 2),
        ("bid", 2, 0.3, 15, 5),
        ("ask", 1, 0.6, 2, 1.2),
        ("ask", 2, 0.7, 3, 1.9),
    }


def test_book_with_millisecond_timestamp_is_latest_but_excluded_from_daily_close(
    answer, caplog
):
    books = make_raw_book("y", MON, {0.2: 1}, {0.3: 1}) + make_raw_book(
        "y", MON * 1000, {0.6: 1}, {0.7: 1}, pull=MON
    )
    books += make_raw_book(
        "n", MON * 1000, {0.1: 1}, {0.2: 1}, pull=MON
    ) + make_raw_book("y", 1, {}, {}, pull=TUE * 1000)
    assert answer("token_price_history", "token_id", "mid", books_raw=books) == {
        ("y", 0.65),
        ("n", 0.15),
    }
    assert "retrieve_time: 2 values lie after the year 9999" in caplog.text
    assert answer("depth_curve", "price", books_raw=books) == {
        (0.6,),
        (0.7,),
        (0.1,),
        (0.2,),
    }
    assert answer("daily_closing_quotes", "token_id", "mid", books_raw=books) == {
        ("y", 0.25)
    }
    assert "timestamp_unix: 4 values lie after the year 9999" in caplog.text


@pytest.mark.parametrize("name", ["explode_tokens", "closing_soon", "refresh_tables"])
def test_out_of_range_end_date_is_logged(answer, caplog, name):
    answer(
        name,
        markets_raw=[make_raw_market("q", YES_NO, end_date_iso=str(FRI))],
        books_raw=asks(MON, y=0.5),
    )
    assert "end_date_iso: 1 values lie after the year 9999" in caplog.text


def test_reports_default_to_current_time_when_as_of_is_unset(answer, monkeypatch):
    tomorrow = int((datetime.now(timezone.utc) + timedelta(days=1)).timestamp())
    markets = [
        make_price_target_market("old", "Ended?"),
        make_raw_market(
            "new", YES_NO, question="Open?", end_date_iso=str(tomorrow // 1000)
        ),
    ]
    tables = {"markets_raw": markets, "books_raw": asks(MON, old_yes=0.5, y=0.5)}
    assert answer("closing_soon", "question", **tables) == {("Ended?",), ("Open?",)}
    monkeypatch.delenv(AS_OF_ENV_VAR)
    assert answer("closing_soon", "question", **tables) == {("Open?",)}


def test_volatility_uses_seven_day_window_and_drawdown_uses_full_history(answer):
    books = mids("y", {MON: 0.8, TUE: 0.5, WED: 0.6, MON + 7 * DAY: 0.4})
    columns = ("n_quotes", "low", "high", "mean_mid", "volatility", "drawdown")
    assert answer("token_volatility", *columns, books_raw=books) == {
        (1, 0.8, 0.8, 0.8, None, 0),
        (2, 0.5, 0.8, 0.65, None, 0.3),
        (3, 0.5, 0.8, 0.633333, round(sqrt(0.08), 6), 0.2),
        (3, 0.4, 0.6, 0.5, round(sqrt(0.13 / 3), 6), 0.4),
    }


def test_daily_close_forward_fills_unchanged_book_until_last_pull(answer):
    books = make_raw_book("y", MON, {0.2: 1}, {0.4: 1}) + make_raw_book(
        "y", WED - 1, {0.3: 1}, {}, pull=THU
    )
    assert answer(
        "daily_closing_quotes",
        "day",
        "book_time",
        "bid_price",
        "mid",
        "carried",
        books_raw=books,
    ) == {
        (date(2025, 6, 16), MON, 0.2, 0.3, False),
        (date(2025, 6, 17), WED - 1, 0.3, None, False),
        (date(2025, 6, 18), WED - 1, 0.3, None, True),
        (date(2025, 6, 19), WED - 1, 0.3, None, True),
    }


def test_calibration_assigns_boundary_to_upper_bin_and_one_dollar_to_last_bin(answer):
    markets = [
        make_raw_market("q", YES_NO, winner="y"),
        make_raw_market("undecided", {"u": "Yes"}),
    ]
    books = (
        mids("y", {MON: 0.3, TUE: 1.0, WED: 1.5})
        + mids("n", {MON: 0.38})
        + mids("u", {MON: 0.5})
    )
    expected = {(3, 2, 1, 0.34, 0.5, 0.3172), (9, 1, 1, 1, 1, 0)}
    assert answer("price_calibration", markets_raw=markets, books_raw=books) == expected


def test_arbitrage_episode_spans_missing_snapshot_but_ends_when_market_is_absent(
    answer,
):
    markets = [make_raw_market("q", YES_NO), make_raw_market("other", {"o": "Yes"})]
    books = (
        asks(MON, y=0.4, n=0.5)
        + asks(WED, y=0.3, n=0.5)
        + asks(THU, o=0.5)
        + asks(FRI, y=0.45, n=0.5)
    )
    expected = {("q", MON, WED, 2, 20, False), ("q", FRI, FRI, 1, 5, True)}
    assert (
        answer("arbitrage_episodes", markets_raw=markets, books_raw=books) == expected
    )


def test_linked_market_arbitrage_requires_all_asks_and_sum_strictly_below_one(answer):
    markets = [
        make_raw_market(name, {name: "YES"}, neg_risk="True", neg_risk_market_id="set")
        for name in "abc"
    ]
    books = (
        asks(MON, a=0.7, b=0.2, c=0.1)
        + asks(TUE, a=0.6, b=0.2, c=0.1)
        + asks(WED, a=0.1, b=0.1)
    )
    assert answer("linked_market_arbitrage", markets_raw=markets, books_raw=books) == {
        ("set", MON, 3, 3, 1, False),
        ("set", TUE, 3, 3, 0.9, True),
        ("set", WED, 3, 2, None, False),
    }


def test_sell_side_arbitrage_ignores_zero_size_bids(answer):
    books = make_raw_book("y", MON, {0.9: 0, 0.4: 5}, {}) + make_raw_book(
        "n", MON, {0.5: 5}, {}
    )
    books += make_raw_book("y", TUE, {0.9: 0, 0.55: 5}, {}) + make_raw_book(
        "n", TUE, {0.5: 5}, {}
    )
    actual = answer(
        "sell_side_arbitrage",
        markets_raw=[make_raw_market("q", YES_NO)],
        books_raw=books,
    )
    assert actual == {("q", TUE, 2, 1.05, 5)}


def test_strike_ladder_arbitrage_ignores_zero_size_asks(answer):
    markets = [
        make_price_target_market("low", "Will it be greater than $90K?"),
        make_price_target_market("high", "Will it be greater than $95,000?"),
    ]
    books = asks(MON, low_yes=0.4, low_no=0.7, high_yes=0.6, high_no=0.5)
    books += asks(TUE, low_no=0.7, high_yes=0.6, high_no=0.5) + make_raw_book(
        "low_yes", TUE, {}, {0.4: 0, 0.6: 1}
    )
    columns = (
        "retrieve_time",
        "yes_question_id",
        "yes_strike",
        "no_question_id",
        "no_strike",
        "profit_pct",
    )
    actual = answer(
        "strike_ladder_arbitrage", *columns, markets_raw=markets, books_raw=books
    )
    assert actual == {(MON, "low", 90_000, "high", 95_000, 10)}


def test_liquidity_counts_quote_under_each_tag_but_once_in_totals(answer):
    markets = [
        make_raw_market("q", YES_NO, tags="['A', 'a', 'B']"),
        make_raw_market("untagged", {"u": "Yes"}),
    ]
    books = (
        make_raw_book("y", MON, {0.2: 1}, {0.3: 2})
        + make_raw_book("n", MON, {0.4: 3}, {0.7: 4})
        + asks(MON, u=0.5)
    )
    day = date(2025, 6, 16)
    tagged = (2, 1, 0, 10, 0.2)
    untagged = (1, 1, 1, 1, None)
    totals = (3, 2, 1, 11, 0.2)
    metrics_by_tag = {"a": tagged, "b": tagged, None: untagged}
    assert answer("liquidity_by_tag", markets_raw=markets, books_raw=books) == {
        *(("tag_day", tag, day, *metrics) for tag, metrics in metrics_by_tag.items()),
        *(("tag", tag, None, *metrics) for tag, metrics in metrics_by_tag.items()),
        ("day", None, day, *totals),
        ("total", None, None, *totals),
    }


def test_widest_spreads_break_ties_by_token_and_rank_crossed_quotes_last(answer):
    markets = [
        make_raw_market("q", dict.fromkeys("abcd", "Yes"), tags="['X', 'x']"),
        make_raw_market("untagged", {"u": "Yes"}),
    ]
    quotes = {
        "a": (0.1, 0.3),
        "b": (0.2, 0.6),
        "c": (0.6, 0.4),
        "d": (0, 0),
        "u": (0.1, 0.9),
    }
    books = [
        side
        for token, (bid, ask) in quotes.items()
        for side in make_raw_book(token, MON, {bid: 1}, {ask: 1})
    ]
    expected = {
        ("x", MON, 1, "a", 100),
        ("x", MON, 2, "b", 100),
        ("x", MON, 3, "c", -40),
    }
    assert (
        answer("widest_spreads_by_tag", markets_raw=markets, books_raw=books)
        == expected
    )


def make_sentiment_tables() -> dict[str, list[dict]]:
    """Build raw tables for two markets with price targets 10% above and 5% below a spot price of 100,000.

    The bullish-to-bearish weight ratio is 4:1 on Monday and Tuesday, then 1:3 on Thursday.
    """
    probabilities = {MON: (0.4, 0.2), TUE: (0.4, 0.2), THU: (0.1, 0.6)}
    books = [
        asks(time, up_yes=up, up_no=0.9, down_yes=down, down_no=0.9)
        for time, (up, down) in probabilities.items()
    ]
    return {
        "markets_raw": [
            make_price_target_market("up", "Will Bitcoin reach $110K?"),
            make_price_target_market("down", "Will Bitcoin dip to $95K?"),
        ],
        "books_raw": sum(books, []),
        "spot_raw": make_spot_levels(
            {MON + 1: 100_000, WED: 102_000, THU - 1: 100_000, THU + 2 * DAY: 101_000}
        ),
    }


def test_sentiment_history_uses_point_in_time_spot_price(answer):
    actual = answer("sentiment_history", **make_sentiment_tables())
    assert len(actual) == 9 and actual > {
        (MON, "Short-term", None, None, None, None, None),
        (TUE, "Short-term", 100_000, 2, 4, 1, 80),
        (TUE, "Long-term", 100_000, 0, 0, 0, 50),
        (THU, "Short-term", 100_000, 2, 1, 3, 25),
    }


def test_sentiment_track_record_uses_prices_one_to_two_days_later_inclusive(answer):
    expected = {
        ("Short-term", 2, 2, 1, 1),
        ("Medium-term", 2, 0, 0, None),
        ("Long-term", 2, 0, 0, None),
    }
    assert answer("sentiment_track_record", **make_sentiment_tables()) == expected


def test_spot_sensitivity_is_regression_slope_of_mid_changes_on_spot_returns(answer):
    markets = [
        make_raw_market(
            "q", dict.fromkeys(["follows", "flat", "brief"], "Yes"), tags="['BITCOIN']"
        )
    ]
    books = mids("follows", {MON: 0.5, TUE: 0.7, WED: 0.5, THU: 0.5}) + mids(
        "brief", {MON: 0.1, TUE: 0.2, WED: 0.3}
    )
    books += mids("flat", dict.fromkeys((MON, TUE, WED, THU), 0.5))
    spot = make_spot_levels({MON: 100, TUE: 110, WED: 99})
    actual = answer(
        "spot_sensitivity", markets_raw=markets, books_raw=books, spot_raw=spot
    )
    assert actual == {("follows", 3, 2, 1), ("flat", 3, 0, None)}


def test_implied_price_is_weighted_average_of_range_midpoints(answer):
    neg_risk_fields = {"neg_risk": "True", "neg_risk_market_id": "set"}
    markets = [
        make_price_target_market(
            "low",
            "Will the price of Bitcoin be between $90K and $100K?",
            **neg_risk_fields,
        ),
        make_price_target_market(
            "high",
            "Will the price of Bitcoin be between $100K and $110K?",
            **neg_risk_fields,
        ),
    ]
    books = asks(MON, low_yes=0.1, low_no=0.9, high_yes=0.4, high_no=0.7)
    actual = answer("implied_bitcoin_price", markets_raw=markets, books_raw=books)
    assert actual == {("set", 2, 0.5, 103_000, 4000, 105_000)}


def test_backtest_strategy_buys_once_at_first_fillable_signal(answer):
    books = mids("y", {MON: 0.4, TUE: 0.5}) + make_raw_book(
        "y", WED, {0.55: 1}, {0.55: 50, 0.65: 50}
    )
    books += make_raw_book("y", THU, {0.6: 1}, {0.6: 100}) + mids(
        "open", {MON: 0.5, WED: 0.3}
    )
    books += make_raw_book("open", TUE, {0.48: 1}, {0.48: 100})
    assert answer(
        "backtest_movers",
        markets_raw=[make_raw_market("q", YES_NO, winner="y")],
        books_raw=books,
    ) == {
        ("rise", 2, "y", WED, 60, "won", 100, 40),
        ("rise", 5, "y", WED, 60, "won", 100, 40),
        ("fall", 2, "open", TUE, 48, "open", 30, -18),
    }


def test_model_monitor_compares_untrained_model_with_market_price(answer):
    resolved_market = make_catalog_entry(
        "q", tokens=[{"token_id": "y", "winner": True}, {"token_id": "n"}]
    )
    quotes = [
        (MON, "y", 0.7, 0.9),
        (MON, "n", 0.3, 0.5),
        (MON, "settled", 0.1, 0.2),
        (TUE, "open", 0.1, 0.2),
    ]
    responses = [
        response(response_id, *quote) for response_id, quote in enumerate(quotes)
    ]
    assert answer(
        "monitor_winner_model",
        markets_raw=[make_raw_market("old", {"settled": "Yes"}, winner="settled")],
        catalog_pages=[page(1, WED, resolved_market)],
        token_books=[
            *responses,
            responses[0],
            response(9, MON, "y", 0.7, 0.9, asks=[]),
        ],
    ) == {(MON, 2, 0.5, 2, 0.25, 0.1), (TUE, 1, 0.5, 0, None, None)}
