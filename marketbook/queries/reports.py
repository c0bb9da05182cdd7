"""Report queries on the latest snapshot, available individually or as a full dashboard export."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketbook.defaults import DEFAULT_PAIR, resolve_report_time
from marketbook.functions.sql import assign
from marketbook.functions.times import to_timestamp
from marketbook.operators import reports
from marketbook.operators.flat import join_lists
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.dashboard import export_dashboard
from marketbook.plans.market_data import MarketData
from marketbook.sources.scratch import materialize, new_scratch_folder

_ARBITRAGE_SUMMARY_EXPR = " || ' ' || ".join(
    reports.FORMATS[name]
    for name in ("yes_price", "no_price", "guaranteed_profit_percentage")
)

# SQL expressions for the (title, primary value, display text) of each exported report's rows.
_HEADLINES = {
    "sentiment": ("time_frame", "score", "label"),
    "arbitrage": ("question", "guaranteed_profit_percentage", _ARBITRAGE_SUMMARY_EXPR),
    "gainers": ("question", "pct_change", "outcome"),
    "losers": ("question", "pct_change", "outcome"),
    "absolute": ("question", "price_change", "outcome"),
    "spreads": ("question", "spread_pct", "outcome"),
    "closing": ("question", "hours_until_close", reports.FORMATS["market_end_date"]),
}


def _get_token_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.token_movers(MarketData(spark, data_dir).newest_quotes(2))


def _get_quotes_with_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    data = MarketData(spark, data_dir)
    return run_concurrently(spark, data.newest_quotes, data.warn_of_far_end_dates)[0]


def _get_closing_markets(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> DataFrame:
    return reports.closing_markets(
        _get_quotes_with_end_dates(spark, data_dir), resolve_report_time(as_of)
    )


def arbitrage_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets with a guaranteed profit in the latest snapshot, ordered by profit descending."""
    return join_lists(
        reports.arbitrage_opportunities(MarketData(spark, data_dir).newest_arbitrage())
    )


def token_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's mid price change between the two latest snapshots."""
    return join_lists(_get_token_movers(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` gainers, losers and absolute movers since the previous snapshot."""
    return reports.top_movers(
        materialize(_get_token_movers(spark, data_dir).drop("question_id", "tags")), k
    )


def widest_spreads(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` quotes with the widest relative spread in the latest snapshot."""
    return join_lists(
        reports.widest_spreads(MarketData(spark, data_dir).newest_quotes(), k)
    )


def closing_soon(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return unexpired quoted markets with the hours remaining until they close."""
    return join_lists(
        reports.closing_soon(
            _get_quotes_with_end_dates(spark, data_dir), resolve_report_time(as_of)
        )
    )


def closing_by_tag(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Return closing markets by tag, optionally filtered to a single tag."""
    return reports.closing_by_tag(_get_closing_markets(spark, data_dir, as_of), tag)


def distinct_tags(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the distinct tags of closing markets, for use as tag filter options."""
    return reports.distinct_tags(_get_closing_markets(spark, data_dir, as_of))


def spot_mid(spark: SparkSession, data_dir: str, pair: str = DEFAULT_PAIR) -> DataFrame:
    """Return the mid price of a currency pair's latest spot order book."""
    latest_mids = MarketData(spark, data_dir).spot_mids([pair])
    return latest_mids.selectExpr(
        f"{to_timestamp('retrieve_time')} AS orderbook_ts",
        "bid_price",
        "ask_price",
        "price",
    )


def last_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last refresh time of the reports' source data."""
    data = MarketData(spark, data_dir)
    return reports.last_refresh(data.newest_arbitrage(), data.spot_mids())


def dashboard_export(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Export every report as CSV with readable headers, and return one headline for each exported row."""
    exported = export_dashboard(
        spark, data_dir, new_scratch_folder(spark, "export"), resolve_report_time(as_of)
    )
    columns = ("report", "title", "value", "shown", "refreshed")
    headlines = (
        assign(
            exported[name],
            report=repr(name),
            title=title,
            value=f"double({value})",
            shown=display_text,
        ).select(*columns)
        for name, (title, value, display_text) in _HEADLINES.items()
    )
    return reduce(DataFrame.unionByName, headlines)
