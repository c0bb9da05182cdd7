"""Backtest momentum and mean-reversion strategies, which buy a token after a rise or fall, at executable prices."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.depth import fill_cost
from marketbook.operators.history import (
    TOKEN_SNAPSHOT_KEY,
    resolved_markets,
    token_price_history,
    token_prices,
)
from marketbook.operators.levels import explode_tokens
from marketbook.operators.ordered import over

THRESHOLDS_CENTS = (2, 5, 10)
SHARES_PER_TRADE = 100

_STRATEGY_KEY = ("direction", "threshold_cents")


def backtest_movers(
    book_snapshots: DataFrame,
    markets: DataFrame,
    thresholds: Iterable[int] = THRESHOLDS_CENTS,
    shares: int = SHARES_PER_TRADE,
) -> DataFrame:
    """Simulate trades on the output of `newest_books`, one row per strategy and token bought. Fees are ignored.

    A strategy buys `shares` of a token once: at the first snapshot in which its mid has moved by the threshold in the
    strategy's direction and the asks can fill the order. Entries have no look-ahead bias. A token is valued at a dollar
    if it has `won` a resolved market, at zero if it has `lost` one, and at its latest mid while it is `open`.
    """
    latest_mid = (
        f"max_by(mid, IF(mid IS NULL, NULL, retrieve_time)) {over(['token_id'])}"
    )
    price_changes = assign(
        token_price_history(token_prices(book_snapshots)), latest_mid=latest_mid
    )
    fills = fill_cost(book_snapshots, [shares]).filter("side = 'ask' AND complete")
    strategies = [
        f"('{direction}', {sign}, {cents:d})"
        for cents in thresholds
        for direction, sign in (("rise", 1), ("fall", -1))
    ]
    candidates = price_changes.join(fills, TOKEN_SNAPSHOT_KEY).selectExpr(
        "*",
        f"inline(array({', '.join(strategies)})) AS (direction, sign, threshold_cents)",
    )
    signals = candidates.filter("sign * mid_change >= threshold_cents / 100").groupBy(
        *_STRATEGY_KEY, "token_id", "latest_mid"
    )
    trades = signals.agg(
        *to_aliased_columns(
            entry_time="min(retrieve_time)",
            cost=f"{shares:d} * min_by(avg_price, retrieve_time)",
        )
    )

    resolutions = (
        explode_tokens(resolved_markets(markets))
        .groupBy("token_id")
        .agg(*to_aliased_columns(won="any(winner <=> 'true')"))
    )
    valued_trades = assign(
        trades.join(resolutions, "token_id", "left"),
        status="CASE won WHEN true THEN 'won' WHEN false THEN 'lost' ELSE 'open' END",
        value=f"{shares:d} * coalesce(double(won), latest_mid)",
    )
    output_columns = (
        *_STRATEGY_KEY,
        "token_id",
        "entry_time",
        "cost",
        "status",
        "value",
    )
    return valued_trades.selectExpr(*output_columns, "round(value - cost, 6) AS profit")


def strategy_totals(trades: DataFrame) -> DataFrame:
    """Aggregate trade count, cost and profit per strategy, separately for `settled` and open trades."""
    groups = trades.groupBy(
        *_STRATEGY_KEY, *to_aliased_columns(settled="status != 'open'")
    )
    return groups.agg(
        *to_aliased_columns(
            n_trades="count(*)",
            cost="round(sum(cost), 6)",
            profit="round(sum(profit), 6)",
        )
    )
