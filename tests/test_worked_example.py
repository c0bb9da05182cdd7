"""Test the reports on four synthetic markets against hand-calculated results."""

import csv
from pathlib import Path

import pytest
from pytest import approx

from marketbook.operators.arbitrage import arbitrage_table
from marketbook.plans.dashboard import export_dashboard
from marketbook.plans.market_data import MarketData
from marketbook.queries import arbitrage, liquidity, reports, sentiment
from tests.folders import (
    AS_OF,
    make_raw_book,
    make_raw_market,
    make_raw_spot,
    write_tables,
)

YESTERDAY, TODAY = 1749859200, 1749945600

RAW_MARKETS = [
    make_raw_market(
        "q1",
        {"y1": "Yes", "n1": "No"},
        question="Will Bitcoin reach $110K in June?",
        tags='{"Bitcoin","Crypto"}',
        end_date_iso="1750248",
    ),
    make_raw_market(
        "q2",
        {"y2": "Yes", "n2": "No"},
        question="Will Bitcoin dip to $90,000 in June?",
        tags="['Bitcoin']",
        end_date_iso="1750248",
    ),
    make_raw_market(
        "q3",
        {"k3": "Kestrels", "c3": "Comets"},
        question="Kestrels vs. Comets",
        tags='{"Sports","Cup"}',
        end_date_iso="1750032",
    ),
    make_raw_market(
        "q4",
        {"r4": "Reds", "d4": "Draw", "b4": "Blues"},
        question="Reds vs. Blues",
        tags='{"Sports"}',
        end_date_iso="1750118",
    ),
]
RAW_BOOKS = [
    *make_raw_book("y1", YESTERDAY, {0.39: 10}, {0.41: 10}),
    *make_raw_book("y2", YESTERDAY, {0.45: 10}, {0.55: 10}),
    *make_raw_book("y1", TODAY, {0.48: 100, 0.47: 50}, {0.50: 80, 0.55: 20}),
    *make_raw_book("n1", TODAY, {0.49: 10}, {0.52: 10}),
    *make_raw_book("y2", TODAY, {0.20: 10}, {0.30: 10}),
    *make_raw_book("n2", TODAY, {}, {0.75: 10}),
    *make_raw_book("k3", TODAY, {0.60: 10}, {0.70: 10, 0.75: 20}),
    *make_raw_book("c3", TODAY, {0.10: 10}, {0.20: 15, 0.25: 100}),
    *(
        side
        for token in ("r4", "d4", "b4")
        for side in make_raw_book(token, TODAY, {0.28: 10}, {0.30: 10})
    ),
]
RAW_SPOT = make_raw_spot(TODAY, {99999.99: 1, 99990: 2}, {100000.01: 1, 100010: 2})


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        markets_raw=RAW_MARKETS,
        books_raw=RAW_BOOKS,
        spot_raw=RAW_SPOT,
    )


def values(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]


def test_quotes(spark, folder):
    quotes_df = MarketData(spark, folder).quotes
    metric_columns = (
        "ask_price",
        "bid_price",
        "market_spread",
        "bid_shares",
        "ask_shares",
        "list_price",
    )
    today_quotes = {
        row[0]: row[1:]
        for row in values(
            quotes_df.filter(f"unix_seconds(retrieve_time) = {TODAY}"),
            "token_id",
            *metric_columns,
        )
    }
    assert quotes_df.count() == 11
    assert today_quotes["y1"] == approx((0.50, 0.48, 0.02, 150, 100, 0.49))
    assert today_quotes["n2"] == (0.75, None, None, None, 10, None)


def test_outcome_position_determines_yes_and_no_prices(spark, folder):
    arbitrage_df = MarketData(spark, folder).arbitrage.orderBy(
        "retrieve_time", "question_id"
    )
    assert values(
        arbitrage_df, "question_id", "yes_price", "no_price", "is_arbitrage"
    ) == [
        ("q1", None, 0.41, 0),
        ("q2", None, 0.55, 0),
        ("q1", 0.50, 0.52, 0),
        ("q2", 0.30, 0.75, 0),
        ("q3", 0.70, 0.20, 1),
    ]


def test_collation_can_swap_prices_without_changing_arbitrage_flag(spark, tmp_path):
    books = make_raw_book("a", TODAY, {}, {0.3: 1}) + make_raw_book(
        "b", TODAY, {}, {0.6: 1}
    )
    folder = write_tables(
        tmp_path,
        markets_raw=[make_raw_market("q", {"a": "de Newts", "b": "Otters"})],
        books_raw=books,
    )
    quotes_df = MarketData(spark, folder).quotes
    assert values(arbitrage_table(quotes_df), "no_price", "is_arbitrage") == [(0.6, 1)]
    assert values(
        arbitrage_table(quotes_df, "UNICODE"), "no_price", "is_arbitrage"
    ) == [(0.3, 1)]


def test_arbitrage_profit_and_executable_size(spark, folder):
    opportunities_df = reports.arbitrage_opportunities(spark, folder)
    assert values(opportunities_df, "question_id", "guaranteed_profit_percentage") == [
        ("q3", approx(10))
    ]
    # Ten pairs fill at 0.90 and five at 0.95. The next pair would cost exactly $1.00 and only break even.
    assert values(
        arbitrage.executable_arbitrage(spark, folder), "pairs", "cost", "profit"
    ) == [approx((15, 13.75, 1.25))]


def test_empty_draw_book_causes_false_positive_only_in_two_outcome_arbitrage(
    spark, tmp_path
):
    books = [side for side in RAW_BOOKS if side["token_id"] != "d4"] + make_raw_book(
        "d4", TODAY, {}, {}
    )
    folder = write_tables(tmp_path, markets_raw=RAW_MARKETS, books_raw=books)
    opportunities_df = reports.arbitrage_opportunities(spark, folder)
    assert values(opportunities_df, "question_id", "guaranteed_profit_percentage") == [
        ("q4", approx(40)),
        ("q3", approx(10)),
    ]
    assert values(
        arbitrage.all_outcome_arbitrage(spark, folder).filter("is_arbitrage"),
        "question_id",
    ) == [("q3",)]


def test_top_movers(spark, folder):
    assert values(
        reports.top_movers(spark, folder),
        "view",
        "token_id",
        "price_change",
        "pct_change",
    ) == [
        ("gainers", "y1", approx(0.09), approx(22.5)),
        ("losers", "y2", approx(-0.25), approx(-50)),
        ("absolute", "y2", approx(-0.25), approx(-50)),
        ("absolute", "y1", approx(0.09), approx(22.5)),
    ]


def test_spreads_break_ties_by_token(spark, folder):
    token_ids, spread_pcts = zip(
        *values(reports.widest_spreads(spark, folder), "token_id", "spread_pct")
    )
    assert token_ids == ("c3", "y2", "k3", "b4", "d4", "r4", "n1", "y1")
    assert spread_pcts == approx(
        (66.67, 40, 15.38, 6.90, 6.90, 6.90, 5.94, 4.08), abs=0.005
    )


def test_closing_markets(spark, folder):
    assert [
        row.hours_until_close for row in reports.closing_soon(spark, folder).collect()
    ] == approx([12, 35.888889, 72, 72])
    assert values(reports.closing_by_tag(spark, folder, tag="Sports"), "question") == [
        ("Kestrels vs. Comets",),
        ("Reds vs. Blues",),
    ]
    assert reports.closing_by_tag(spark, folder, tag="sports").isEmpty()
    tags_df = reports.distinct_tags(spark, folder).orderBy("ordinal")
    assert values(tags_df, "tag", "n_markets") == [
        ("Bitcoin", 2),
        ("Crypto", 1),
        ("Cup", 1),
        ("Sports", 2),
    ]


def test_sentiment_rounds_half_to_even(spark, folder):
    scores_df = sentiment.bitcoin_sentiment(spark, folder).orderBy("time_frame")
    assert values(scores_df, *scores_df.columns) == [
        ("Long-term", 0, 0, 0, 50, "Neutral"),
        ("Medium-term", 0, 0, 0, 50, "Neutral"),
        ("Short-term", 2, 5, 3, 62, "Slightly Bullish"),
    ]


def test_spot_mid_rounds_half_up_and_uses_only_latest_snapshot(spark, tmp_path):
    spot_rows = (
        make_raw_spot(1, {100000.08: 1}, {100000.09: 1})
        + make_raw_spot(1, {5: 1}, {6: 1}, "OLD")
        + make_raw_spot(2, {5: 1}, {}, "OLD")
    )
    folder = write_tables(tmp_path, spot_raw=spot_rows)
    assert reports.spot_mid(spark, folder).first().price == 100000.09
    assert values(reports.spot_mid(spark, folder, "OLD"), "bid_price", "price") == [
        (5, None)
    ]


def test_order_equal_to_book_depth_is_fully_filled(spark, folder):
    fills_df = liquidity.fill_cost(spark, folder).filter(
        f"token_id = 'y1' AND side = 'ask' AND unix_seconds(retrieve_time) = {TODAY}"
    )
    assert values(
        fills_df.orderBy("order_size").limit(2),
        "filled",
        "avg_price",
        "worst_price",
        "complete",
    ) == [
        (100, approx(0.51), 0.55, True),
        (100, approx(0.51), 0.55, False),
    ]


def read_exported_csv(export_dir: Path, name: str) -> list[dict]:
    part_files = sorted((export_dir / f"{name}.csv").glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]


def test_dashboard_export_is_formatted_sorted_and_overwritten(
    spark, folder, sample_dir, tmp_path
):
    export_dashboard(spark, sample_dir, str(tmp_path), AS_OF)
    hours = [
        float(row["Hours until Market Close"])
        for row in read_exported_csv(tmp_path, "closing")
    ]
    assert len(hours) > 100 and hours == sorted(hours)

    export_dashboard(spark, folder, str(tmp_path), AS_OF)
    (opportunity,) = read_exported_csv(tmp_path, "arbitrage")
    assert (
        opportunity["Yes Price"],
        opportunity["No Price"],
        opportunity["Guaranteed Profit %"],
    ) == ("0.700", "0.200", "10.00%")
    assert opportunity["Last Refresh"] == "2025-06-15 00:00:00 UTC"
    assert [row["Time Frame"] for row in read_exported_csv(tmp_path, "sentiment")] == [
        "Short-term",
        "Medium-term",
        "Long-term",
    ]
    assert [row["Market End Date"] for row in read_exported_csv(tmp_path, "closing")][
        :2
    ] == ["2025-06-16 00:00:00 UTC", "2025-06-16 23:53:20 UTC"]
