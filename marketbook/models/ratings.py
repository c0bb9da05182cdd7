"""Team ratings fitted to the prices of head-to-head markets.

The fit is a ridge regression of each match's log-odds on the difference between its teams' ratings. This gives a sparse
linear system that decomposes into leagues, the connected components of the match graph. It is solved by distributed
conjugate gradients with a block Jacobi preconditioner of bounded block size. A league that fits in one block therefore
converges in the first iteration, while a larger one is distributed across many tasks.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.statistics import log_odds
from marketbook.operators.groups import connected_components
from marketbook.operators.history import latest_mids
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.levels import explode_tokens
from marketbook.schemas import to_ddl
from marketbook.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRINGS_PER_BLOCK = 500_000
MAX_ROUNDS = 500

# The solver converges once the squared residual has shrunk by this factor. Block solves use a tighter tolerance.
_CONVERGENCE_TOLERANCE = 1e-22
_BLOCK_TOLERANCE = 1e-28


def head_to_head(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Return one row per market between two named teams, with the log-odds of the first team's latest mid price."""
    first_tokens = explode_tokens(markets).filter(
        "position = 1 AND array_size(tokens) = 2"
    )
    matches = first_tokens.selectExpr(
        "token_id", "outcome AS team", "get(tokens, 1).outcome AS opponent"
    ).filter(
        "team != opponent AND lower(team) NOT IN ('yes', 'no') AND lower(opponent) NOT IN ('yes', 'no')"
    )
    return matches.join(latest_mids(prices), "token_id").selectExpr(
        "team", "opponent", f"{log_odds('mid')} AS edge"
    )


def _solve_block(teams: pa.Table, pairings: pa.Table) -> pa.Table:
    """Add the `correction` that zeroes the block's residuals, holding the ratings outside the block fixed."""
    team_idx, opponent_idx = (
        pc.index_in(pairings[side], teams["team"].combine_chunks()).to_numpy()
        for side in ("home", "away")
    )
    match_counts = pairings["n"].to_numpy()
    diagonal = teams["diagonal"].to_numpy()
    residual = teams["residual"].to_numpy()
    correction = np.zeros_like(residual)
    direction = residual / diagonal
    error = residual @ direction
    tolerance = error * _BLOCK_TOLERANCE
    for _ in range(10 * len(teams) + 100):
        if error <= tolerance:
            return teams.append_column("correction", pa.array(correction))
        matvec = diagonal * direction - np.bincount(
            team_idx, match_counts * direction[opponent_idx], len(teams)
        )
        step = error / (direction @ matvec)
        correction = correction + step * direction
        residual = residual - step * matvec
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    raise RuntimeError("The ratings of a block did not settle.")


def _assign_team_blocks(pairings: DataFrame, pairings_per_block: int) -> DataFrame:
    """Return each team's `block`, matrix `diagonal` entry and initial `residual`. Small leagues share blocks."""
    leagues = connected_components(
        pairings.filter("team < opponent").selectExpr(
            "team AS node", "opponent AS other"
        )
    )
    teams = pairings.groupBy("team").agg(
        *to_aliased_columns(
            degree="count(*)", diagonal="sum(n) + 1", residual="sum(edge)"
        )
    )
    teams = materialize(teams.join(leagues.toDF("team", "league"), "team"))
    partition_counts = teams.groupBy("league").agg(
        *to_aliased_columns(parts=f"ceil(sum(degree) / {2 * pairings_per_block})")
    )
    n_blocks = (
        pairings.count() // pairings_per_block
        + teams.sparkSession.sparkContext.defaultParallelism
    )
    block_expr = (
        f"pmod(xxhash64(league, pmod(xxhash64(team), parts)), {n_blocks}) AS block"
    )
    return materialize(
        teams.join(prepare_for_skew_join(partition_counts), "league").selectExpr(
            "team", block_expr, "diagonal", "residual"
        )
    )


def team_ratings(
    matches: DataFrame,
    pairings_per_block: int = PAIRINGS_PER_BLOCK,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Return the match count and `strength`, exp(rating), of each team in the `head_to_head` output.

    Raises `RuntimeError` if the ratings do not converge within `max_rounds` iterations.
    """
    symmetric_matches = matches.selectExpr(
        "stack(2, team, opponent, edge, opponent, team, -edge) AS (team, opponent, edge)"
    )
    pairings = materialize(
        symmetric_matches.groupBy("team", "opponent").agg(
            *to_aliased_columns(n="count(*)", edge="sum(edge)")
        )
    )
    teams = _assign_team_blocks(pairings, pairings_per_block)
    block_pairings = pairings.selectExpr("team AS home", "opponent AS away", "n")
    for side in ("home", "away"):
        block_pairings = block_pairings.join(
            teams.selectExpr(f"team AS {side}", f"block AS {side}_block"), side
        )
    block_pairings = materialize(block_pairings)
    intra_block = block_pairings.filter("home_block = away_block")
    cross_block = block_pairings.filter("home_block != away_block")

    # For the system matrix A, `effect` is A @ `direction` and `response` is A @ `correction`.
    state = assign(teams, rating="0D", direction="0D", effect="0D")
    tolerance = None
    previous = None
    for _ in range(max_rounds + 1):
        squared_residual = state.selectExpr(
            "coalesce(sum(residual * residual / diagonal), 0)"
        ).first()[0]
        tolerance = (
            squared_residual * _CONVERGENCE_TOLERANCE
            if tolerance is None
            else tolerance
        )
        if squared_residual <= tolerance:
            return state.selectExpr(
                "team", "diagonal - 1 AS n_matches", "exp(rating) AS strength"
            )

        blocks = state.groupBy("block").cogroup(intra_block.groupBy("home_block"))
        solved = materialize(
            blocks.applyInArrow(
                _solve_block, f"{to_ddl(dict(state.dtypes))}, correction double"
            )
        )
        cross_terms = cross_block.join(
            solved.selectExpr("team AS away", "correction AS outside"), "away"
        ).groupBy("home")
        cross_terms = cross_terms.agg(
            *to_aliased_columns(pull="sum(n * outside)")
        ).withColumnRenamed("home", "team")
        solved = materialize(
            assign(
                solved.join(cross_terms, "team", "left"),
                response="residual - coalesce(pull, 0)",
            )
        )
        error, curvature = solved.selectExpr(
            "sum(residual * correction)", "sum(response * correction)"
        ).first()
        beta = error / previous[0] if previous else 0.0
        step = (
            error / (curvature - beta * error / previous[1])
            if previous
            else error / curvature
        )
        previous = (error, step)
        direction_updates = {
            "direction": f"correction + {beta!r}D * direction",
            "effect": f"response + {beta!r}D * effect",
        }
        updated = assign(solved, **direction_updates)
        updated = assign(
            updated,
            rating=f"rating + {step!r}D * direction",
            residual=f"residual - {step!r}D * effect",
        )
        state = updated.select(*state.columns)
    raise RuntimeError(f"The ratings did not settle within {max_rounds} rounds.")
