"""Isotonic regression of the probability that an asset finishes above each strike, which must be non-increasing."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Targets are whole dollars, so the band width also bounds the number of points per band.
BAND_DOLLARS = 10_000


def _pool_violators(points: pa.Table) -> pa.Table:
    """Pool adjacent violators until the means are non-increasing. `pool` is the lowest target in a point's pool."""
    points = points.sort_by("target")
    pools: list[tuple[float, float, int]] = []
    for total, weight in zip(
        points["total"].to_pylist(), points["n_markets"].to_pylist()
    ):
        pool = (total, weight, 1)
        while pools and pools[-1][0] * pool[1] < pool[0] * pools[-1][1]:
            pool = tuple(
                previous + current for previous, current in zip(pools.pop(), pool)
            )
        pools.append(pool)
    totals, weights, lengths = map(np.array, zip(*pools))
    pool_starts = points["target"].take(
        np.repeat(np.cumsum(lengths) - lengths, lengths)
    )
    return points.append_column("pool", pool_starts).append_column(
        "fitted", pa.array(np.repeat(totals / weights, lengths))
    )


def _pool_violators_by_key(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    schema = assign(points, pool="target", fitted="total").schema
    return points.groupBy(*keys).applyInArrow(_pool_violators, schema)


def fit_strike_curve(
    questions: DataFrame, band_dollars: int = BAND_DOLLARS
) -> DataFrame:
    """Return the mean `quoted` probability and the `fitted` one per end date and target of "greater than" questions.

    The fit is a weighted, non-increasing isotonic regression. Adjacent violators can be pooled in any order with the
    same result, so each band of targets is fitted independently and the per-date task only processes their pools.
    """
    strikes = questions.filter(
        """contains(lower(question), 'be greater than $')
           AND market_end_date IS NOT NULL AND yes_probability IS NOT NULL AND target > 0"""
    )
    points = assign(strikes, ends="unix_micros(market_end_date)").groupBy(
        "ends", "target"
    )
    points = points.agg(
        *to_aliased_columns(
            n_markets="count(*)",
            total="sum(yes_probability)",
            band=f"target DIV {band_dollars}",
        )
    )
    banded = materialize(
        _pool_violators_by_key(points, ["ends", "band"]).drop("fitted")
    )

    pools = banded.groupBy("ends", *to_aliased_columns(target="pool")).agg(
        *to_aliased_columns(n_markets="sum(n_markets)", total="sum(total)")
    )
    fitted_pools = _pool_violators_by_key(pools, ["ends"]).selectExpr(
        "ends", "target AS pool", "fitted"
    )
    return banded.join(fitted_pools, ["ends", "pool"]).selectExpr(
        "timestamp_micros(ends) AS market_end_date",
        "target",
        "n_markets",
        "total / n_markets AS quoted",
        "fitted",
    )
