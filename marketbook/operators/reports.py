"""Reports on the current state of the markets. Each takes only the relevant snapshots, not the full history."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbook.functions.casts import format_fixed_decimal
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.tags import joined
from marketbook.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    to_timestamp,
    format_utc_timestamp,
)
from marketbook.operators.arbitrage import PROFIT_PCT
from marketbook.operators.flat import join_lists
from marketbook.operators.ordered import with_ordinal

# Export header for each report column.
HEADERS = {
    "rank": "Rank",
    "question_id": "Question ID",
    "market_id": "Market ID",
    "token_id": "Token ID",
    "question": "Question",
    "tags": "Tags",
    "outcome": "Outcome",
    "time_frame": "Time Frame",
    "n_markets": "# of Markets",
    "bullish": "Bullish Weight",
    "bearish": "Bearish Weight",
    "score": "Score",
    "label": "Sentiment",
    "yes_price": "Yes Price",
    "no_price": "No Price",
    "guaranteed_profit_percentage": "Guaranteed Profit %",
    "current_price": "Current Trading Price ($)",
    "prev_list_price": "Previous Trading Price ($)",
    "price_change": "Price Change ($)",
    "pct_change": "Price Change (%)",
    "ask_price": "Ask Price",
    "bid_price": "Bid Price",
    "spread": "Spread ($)",
    "spread_pct": "Spread (%)",
    "bid_shares": "# of Bid Shares (Volume)",
    "ask_shares": "# of Ask Shares (Volume)",
    "market_end_date": "Market End Date",
    "hours_until_close": "Hours until Market Close",
    "refreshed": "Last Refresh",
}

# SQL expressions for columns exported as formatted strings.
FORMATS = {
    "yes_price": format_fixed_decimal("yes_price", 3),
    "no_price": format_fixed_decimal("no_price", 3),
    "guaranteed_profit_percentage": f"concat({format_fixed_decimal('guaranteed_profit_percentage', 2)}, '%')",
    "market_end_date": format_utc_timestamp("market_end_date"),
}


def _rank_top_k(
    df: DataFrame, metric: str, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows by `metric`, ranked from 1. Only those rows reach the single-partition window.

    The metric is rounded to 9 decimals for comparison so that floating-point error cannot break ties.
    """
    sort_order: list[Column] = [
        F.expr(f"round({metric}, 9)").desc_nulls_last(),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    return (
        df.orderBy(*sort_order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*")
    )


def arbitrage_opportunities(snapshot: DataFrame) -> DataFrame:
    """Return the flagged markets in one snapshot of the arbitrage table, sorted by profit descending."""
    columns = ("question_id", "market_id", "question", "tags", "yes_price", "no_price")
    flagged = snapshot.filter("is_arbitrage = 1").selectExpr(
        *columns, f"{PROFIT_PCT} AS guaranteed_profit_percentage"
    )
    tiebreakers = map(F.asc_nulls_last, ("question", "question_id", "market_id"))
    return flagged.orderBy(
        F.expr("round(guaranteed_profit_percentage, 9)").desc(), *tiebreakers
    )


def token_movers(two_snapshots: DataFrame) -> DataFrame:
    """Compute the mid price change for each token that has a mid price in both quote snapshots.

    If a token has multiple quotes in a snapshot, the highest is used.
    """
    # Structs compare field by field, so min() picks the newer snapshot's highest quote, with null outcomes last.
    current_quote = """min(struct(-unix_micros(retrieve_time), -list_price, question_id, outcome IS NULL,
                          outcome, question, tags, list_price))"""
    previous_quote = "min(struct(retrieve_time, -list_price, list_price))"
    by_token = two_snapshots.filter("list_price IS NOT NULL").groupBy("token_id")
    quote_pairs = by_token.agg(
        *to_aliased_columns(
            newer=current_quote,
            older=previous_quote,
            in_both="min(retrieve_time) < max(retrieve_time)",
        )
    )
    return quote_pairs.filter("in_both").selectExpr(
        "token_id",
        *(f"newer.{name}" for name in ("question_id", "question", "tags", "outcome")),
        "newer.list_price AS current_price",
        "older.list_price AS prev_list_price",
        "newer.list_price - older.list_price AS price_change",
        "try_divide(newer.list_price - older.list_price, older.list_price) * 100 AS pct_change",
    )


def top_gainers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tokens with the largest percentage gain."""
    return _rank_top_k(
        movers.filter("pct_change > 0 AND round(pct_change, 9) > 0"),
        "pct_change",
        ["token_id"],
        k,
    )


def top_losers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tokens with the largest percentage loss."""
    return _rank_top_k(
        movers.filter("pct_change < 0 AND round(pct_change, 9) < 0"),
        "-pct_change",
        ["token_id"],
        k,
    )


def top_absolute_movers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` tokens with the largest absolute price change in dollars. Unchanged tokens are eligible."""
    return _rank_top_k(movers, "abs(price_change)", ["token_id"], k)


MOVER_VIEWS = {
    "gainers": top_gainers,
    "losers": top_losers,
    "absolute": top_absolute_movers,
}


def top_movers(movers: DataFrame, k: int = 5) -> DataFrame:
    """Union all `MOVER_VIEWS`, with a `view` column identifying each."""
    views = (
        rank_fn(movers, k).selectExpr(f"'{view}' AS view", "*")
        for view, rank_fn in MOVER_VIEWS.items()
    )
    return reduce(DataFrame.unionByName, views)


def widest_spreads(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` two-sided quotes in a snapshot with the widest spread relative to the mid price."""
    two_sided = snapshot.filter("market_spread IS NOT NULL")
    spreads = assign(
        two_sided,
        spread="market_spread",
        spread_pct="try_divide(market_spread, list_price) * 100",
    )
    ranked = _rank_top_k(
        spreads,
        "spread_pct",
        ["token_id", "question_id", "outcome", "winner", "market_id", "asset_id"],
        k,
    )
    quote_columns = (
        "ask_price",
        "bid_price",
        "spread",
        "spread_pct",
        "bid_shares",
        "ask_shares",
    )
    return ranked.select(
        "rank", "token_id", "question", "outcome", "tags", *quote_columns
    )


def closing_markets(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Return the markets in a quotes or levels snapshot that end after `as_of`, with the hours until close.

    Markets are deduplicated by question, tags and end date.
    """
    as_of_expr = timestamp_literal(as_of)
    open_markets = assign(
        snapshot.filter(f"market_end_date > {as_of_expr}"), tag_text=joined("tags")
    )
    markets = open_markets.groupBy("question", "tag_text", "market_end_date").agg(
        *to_aliased_columns(tags="min(tags)")
    )
    hours_expr = f"(unix_micros(market_end_date) - unix_micros({as_of_expr})) / {SECONDS_PER_HOUR * 1_000_000} AS hours_until_close"
    return markets.selectExpr("question", "tags", "market_end_date", hours_expr)


def closing_soon(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Return `closing_markets` sorted by end date ascending."""
    return closing_markets(snapshot, as_of).orderBy(
        "market_end_date", F.asc_nulls_last("question"), "tags"
    )


def closing_by_tag(markets: DataFrame, tag: str | None = None) -> DataFrame:
    """Explode closing markets to one row per tag, sorted by hours until close. Untagged markets get a null tag.

    If `tag` is given, filter to exact matches.
    """
    exploded = markets.selectExpr(
        "explode_outer(tags) AS tag", "question", "market_end_date", "hours_until_close"
    )
    if tag is not None:
        exploded = exploded.filter(F.col("tag") == tag)
    return exploded.orderBy("hours_until_close", F.asc_nulls_last("question"), "tag")


def distinct_tags(markets: DataFrame) -> DataFrame:
    """Return the distinct tags of the closing markets, each with its market count and ordinal in binary sort order."""
    tags = markets.selectExpr("explode(array_distinct(array_compact(tags))) AS tag")
    counts = with_ordinal(
        tags.groupBy("tag").agg(*to_aliased_columns(n_markets="count(*)")), ["tag"]
    )
    return counts.selectExpr("tag", "int(ordinal) AS ordinal", "n_markets")


def last_refresh(arbitrage: DataFrame, spot_mid: DataFrame) -> DataFrame:
    """Return exactly one row with each feed's latest timestamp, the later of the two, and its formatted label."""
    spot_times = spot_mid.select(
        *to_aliased_columns(spot_time=to_timestamp("retrieve_time"))
    )
    times = arbitrage.selectExpr("retrieve_time AS market_time").unionByName(
        spot_times, allowMissingColumns=True
    )
    latest_times = times.agg(
        *to_aliased_columns(market_time="max(market_time)", spot_time="max(spot_time)")
    )
    refreshed_at = "greatest(market_time, spot_time)"
    return assign(
        latest_times,
        refreshed_at=refreshed_at,
        label=format_utc_timestamp(refreshed_at),
    )


def format_report(report: DataFrame) -> DataFrame:
    """Format a report for export: join arrays, apply `FORMATS` and rename to `HEADERS`. Row order is preserved."""
    formats = {name: expr for name, expr in FORMATS.items() if name in report.columns}
    return assign(join_lists(report), **formats).toDF(
        *(HEADERS.get(name, name) for name in report.columns)
    )
