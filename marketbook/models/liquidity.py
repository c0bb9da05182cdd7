"""Liquidity tiers: k-means clustering on each token's mean log depth and mean spread.

Clusters are initialised from depth quantiles and each iteration can only improve on them, so the tiers are
deterministic and at least as compact as quantile bucketing. MLlib's k-means does not accept initial centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.ordered import with_running_total
from marketbook.sources.scratch import materialize

MEASURES = ("log_depth", "mean_spread")

# The fit has converged once at most this fraction of tokens is closer to another tier's mean than to its own.
REASSIGNMENT_TOLERANCE = 0.01

Point = Sequence[float]


@dataclass(frozen=True)
class LiquidityTierModel:
    """Fitted k-means model. Tokens are assigned to the nearest of `centres`; `means` holds each tier's member mean.

    Distances are computed after subtracting `offset` and multiplying by `scale`. Tier 1 comes first and is the deepest.
    """

    offset: Point
    scale: Point
    centres: dict[int, Point]
    means: dict[int, Point]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add each token's `tier`."""
        return assign(
            profiles,
            tier=(
                f"{_nearest_centroid(self.centres, self.scale)}.id"
                if self.centres
                else "int(NULL)"
            ),
        )


def liquidity_profiles(prices: DataFrame) -> DataFrame:
    """Compute each token's mean log depth and mean spread over its two-sided books in `token_prices`."""
    aggregations = to_aliased_columns(
        log_depth="avg(ln(bid_shares + ask_shares))", mean_spread="avg(spread)"
    )
    return (
        prices.filter("mid IS NOT NULL AND bid_shares + ask_shares > 0")
        .groupBy("token_id")
        .agg(*aggregations)
    )


def _nearest_centroid(centres: dict[int, Point], scale: Point) -> str:
    """Return SQL for the nearest centroid's `id` and squared `distance`. Ties are broken by coordinates, not by id."""
    candidates = []
    for position, cluster_id in enumerate(sorted(centres, key=centres.get)):
        axes = zip(MEASURES, centres[cluster_id], scale)
        distance = " + ".join(
            f"power(({name} - {coord!r}D) * {factor!r}D, 2)"
            for name, coord, factor in axes
        )
        candidates.append(
            f"named_struct('distance', {distance}, 'place', {position}, 'id', {cluster_id})"
        )
    return f"array_min(array({', '.join(candidates)}))"


def _update_centroids(
    points: DataFrame, group: str, previous_group: str
) -> tuple[dict[int, Point], int]:
    """Return the centroid of each `group` and the number of points reassigned from their `previous_group`."""
    assignments = assign(assign(points, id=group), moved=f"id != {previous_group}")
    mean_exprs = {name: f"avg({name})" for name in MEASURES}
    clusters = (
        assignments.groupBy("id")
        .agg(*to_aliased_columns(moved="count_if(moved)", **mean_exprs))
        .collect()
    )
    return {row.id: tuple(row[name] for name in MEASURES) for row in clusters}, sum(
        row.moved for row in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, means: dict[int, Point], scale: Point, k: int
) -> dict[int, Point]:
    """Return `means` as centroids, reseeding each empty cluster at the point farthest from its nearest centroid."""
    centres = dict(means)
    for cluster_id in set(range(k)) - set(means):
        farthest_expr = f"max(struct({_nearest_centroid(centres, scale)}.distance, {', '.join(MEASURES)}))"
        distance, *point = points.selectExpr(farthest_expr).first()[0]
        if distance < 1e-18:
            break
        centres[cluster_id] = tuple(point)
    return centres


def fit_tiers(profiles: DataFrame, k: int = 4) -> LiquidityTierModel:
    """Fit `k` tiers to materialized `liquidity_profiles`, or one per distinct profile if there are fewer than `k`."""
    offset_exprs = ", ".join(f"coalesce(avg({name}), 0)" for name in MEASURES)
    scale_exprs = ", ".join(
        f"IF(stddev_pop({name}) > 1e-12, 1 / stddev_pop({name}), 0)"
        for name in MEASURES
    )
    n_tokens, offset, scale = profiles.selectExpr(
        "count(*)", f"array({offset_exprs})", f"array({scale_exprs})"
    ).first()
    if not n_tokens:
        return LiquidityTierModel(offset, scale, {}, {})

    ranked = with_running_total(profiles, [], ["log_depth", "token_id"], "1")
    points = materialize(
        ranked.selectExpr(
            *MEASURES, f"int((running - 1) * {k} DIV total) AS depth_group"
        )
    )
    centres, group = {}, "depth_group"
    means, _ = _update_centroids(points, group, group)
    while True:
        next_centres = _reseed_empty_clusters(points, means, scale, k)
        next_group = f"{_nearest_centroid(next_centres, scale)}.id"
        next_means, n_reassigned = _update_centroids(points, next_group, group)
        if (
            centres
            and next_centres == means
            and n_reassigned <= REASSIGNMENT_TOLERANCE * n_tokens
        ):
            break
        centres, group, means = next_centres, next_group, next_means

    ids_by_depth_desc = sorted(means, key=means.get, reverse=True)
    return LiquidityTierModel(
        offset,
        scale,
        centres={
            tier: centres[cluster_id]
            for tier, cluster_id in enumerate(ids_by_depth_desc, start=1)
        },
        means={
            tier: means[cluster_id]
            for tier, cluster_id in enumerate(ids_by_depth_desc, start=1)
        },
    )
