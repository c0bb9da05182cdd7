"""Operators for exchange spot order books: parse raw depth responses and compute mid prices from stored levels."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.defaults import DEFAULT_PAIR
from marketbook.functions.casts import to_finite
from marketbook.functions.sql import assign, to_aliased_columns

SPOT_PULL_KEY = ["currency_pair", "retrieve_time"]

_BEST_PRICES = {
    "bid_price": "max(price) FILTER (WHERE side = 'bid')",
    "ask_price": "min(price) FILTER (WHERE side = 'ask')",
}

# Use decimals: a one-cent spread puts the mid on an exact half cent, which floating-point error can round the wrong way.
MID_IN_CENTS = """coalesce(
    double(round((try_cast(bid_price AS decimal(34, 18)) + try_cast(ask_price AS decimal(34, 18))) * 0.5, 2)),
    (bid_price + ask_price) / 2)"""


def _parse_levels(entries: str) -> str:
    """Build SQL that parses a raw book side into (price, volume) structs.

    An entry that is not exactly two finite numbers gets a null field.
    """
    price, volume = (to_finite(f"get(entry, {index})") for index in (0, 1))
    level = f"named_struct('price', IF(array_size(entry) = 2, {price}, NULL), 'volume', {volume})"
    return f"transform({entries}, entry -> {level})"


def depth_levels(responses: DataFrame) -> DataFrame:
    """Explode depth responses to one row per valid level, with its `side` and original 1-based `position`."""
    passthrough_columns = [
        name for name in responses.columns if name not in ("bids", "asks")
    ]
    sides = responses.selectExpr(
        *passthrough_columns, "stack(2, 'bid', bids, 'ask', asks) AS (side, entries)"
    )
    levels = sides.selectExpr(
        *passthrough_columns,
        "side",
        f"posexplode({_parse_levels('entries')}) AS (index, level)",
    )
    valid_levels = levels.filter("level.price IS NOT NULL AND level.volume IS NOT NULL")
    return valid_levels.selectExpr(
        *passthrough_columns, "side", "index + 1 AS position", "level.*"
    )


def depth_mids(responses: DataFrame) -> DataFrame:
    """Compute each depth response's `mid` from its best valid bid and ask, or null if either is missing."""
    bids, asks = (
        f"filter({_parse_levels(side)}, level -> level.volume IS NOT NULL).price"
        for side in ("bids", "asks")
    )
    return responses.selectExpr(
        *SPOT_PULL_KEY,
        "depth_id",
        f"(array_max({bids}) + array_min({asks})) / 2 AS mid",
    )


def _group_by_pull(spot: DataFrame):
    return spot.filter("retrieve_time IS NOT NULL").groupBy(*SPOT_PULL_KEY)


def spot_mid_history(spot: DataFrame) -> DataFrame:
    """Compute best prices, mid, spread in basis points and resting volume per pair and pull. `side` must be lowercase."""
    volumes = {
        f"{side}_volume": f"sum(volume) FILTER (WHERE side = '{side}' AND price IS NOT NULL)"
        for side in ("bid", "ask")
    }
    pulls = assign(
        _group_by_pull(spot).agg(*to_aliased_columns(**_BEST_PRICES, **volumes)),
        mid="(bid_price + ask_price) / 2",
    )
    spread_expr = "try_divide(ask_price - bid_price, mid) * 10000 AS spread_bps"
    return pulls.selectExpr(*SPOT_PULL_KEY, *_BEST_PRICES, "mid", spread_expr, *volumes)


def pair_prices(
    spot: DataFrame, pair: str = DEFAULT_PAIR, price_expr: str = "mid"
) -> DataFrame:
    """Return `time` and `price` for a pair's two-sided pulls, evaluating `price_expr` over `spot_mid_history`."""
    pulls = spot_mid_history(spot.filter(F.col("currency_pair") == pair)).filter(
        "mid IS NOT NULL"
    )
    return pulls.select(*to_aliased_columns(time="retrieve_time", price=price_expr))


def spot_mid(spot: DataFrame, pairs: Iterable[str] = (DEFAULT_PAIR,)) -> DataFrame:
    """Return each pair's latest pull, with its mid rounded half up to cents as `price`.

    If that pull is one-sided, the price is null rather than falling back to a stale value.
    """
    pulls = _group_by_pull(spot.filter(F.col("currency_pair").isin(*pairs))).agg(
        *to_aliased_columns(**_BEST_PRICES)
    )
    latest_pulls = pulls.groupBy("currency_pair").agg(
        *to_aliased_columns(
            retrieve_time="max(retrieve_time)",
            **{name: f"max_by({name}, retrieve_time)" for name in _BEST_PRICES},
        )
    )
    return assign(latest_pulls, price=MID_IN_CENTS)
