"""Exact k-nearest-neighbour search for tokens with correlated recent price changes, without an all-pairs comparison.

Each series is centred and normalised to a unit vector (the `shape` column), so a smaller distance means a higher
correlation. A k-d tree partitions the vectors into cells with roughly equal counts. Searching a vector's own cell gives
an upper bound on the distance to its neighbours, and only the cells within that radius are then probed.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketbook.functions.ladders import total
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.statistics import has_multiple_values
from marketbook.operators.history import token_price_history
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.ordered import top_k_per_key
from marketbook.operators.snapshots import last_n_snapshots
from marketbook.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VECTORS_PER_CELL = 1024

# Splits are computed from a sample of at most 2^20 vectors. Sampling affects only cell balance, never the result.
_MAX_DEPTH = 16
_SAMPLES_PER_CELL = 16

# Maximum number of correlations computed per block.
_BLOCK_SIZE = 1 << 21

# Split axis and split value per node. The root is node 1, node i has children 2i and 2i + 1, and leaves are cells.
Tree = tuple[np.ndarray, np.ndarray]

_ASSIGNMENT_SCHEMA = "token_id string, shape array<double>, twin int, cell bigint"
_PROBE_SCHEMA = "shape array<double>, cell bigint"
_MATCH_SCHEMA = "shape array<double>, other_token_id string, correlation double"


def build_price_change_vectors(prices: DataFrame, n_snapshots: int = 7) -> DataFrame:
    """Build a centred unit vector (`shape`) of recent mid-price changes for each token in `token_prices`.

    Tokens are excluded if their change is constant across the latest `n_snapshots` or missing from any of them.
    """
    history = materialize(
        token_price_history(prices).select("token_id", "retrieve_time", "mid_change")
    )
    changes = last_n_snapshots(history, n_snapshots)
    series = changes.groupBy("token_id").agg(
        *to_aliased_columns(
            steps="sort_array(collect_list(struct(retrieve_time, mid_change))).mid_change",
            mean="avg(mid_change)",
            usable=f"count(mid_change) = {n_snapshots} AND {has_multiple_values('mid_change')}",
        )
    )
    centred = assign(
        series.filter("usable"), steps="transform(steps, step -> step - mean)"
    )
    with_norm = assign(
        centred, length=f"sqrt({total('transform(steps, step -> step * step)')})"
    )
    return with_norm.selectExpr(
        "token_id",
        "transform(steps, step -> rint(step / length * 1e12) / 1e12 + 0D) AS shape",
    )


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["shape"])).reshape(rows.num_rows, -1)


def _build_tree(sample: np.ndarray, depth: int) -> Tree:
    """Build a k-d tree by splitting each node's sample points at the median of their highest-variance axis."""
    axes = np.zeros(1 << depth, int)
    splits = np.zeros(1 << depth)
    points_by_node = {1: sample}
    for node in range(1, 1 << depth):
        points = points_by_node.pop(node)
        if len(points):
            axes[node] = points.var(axis=0).argmax()
            splits[node] = np.median(points[:, axes[node]])
        is_right = points[:, axes[node]] >= splits[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_right],
            points[is_right],
        )
    return axes, splits


def _build_tree_from_sample(candidates: DataFrame, shapes_per_cell: int) -> Tree:
    n_candidates = candidates.count()
    if n_candidates <= shapes_per_cell:
        return _build_tree(np.zeros((0, 1)), depth=0)
    depth = min(_MAX_DEPTH, math.ceil(math.log2(n_candidates / shapes_per_cell)))
    fraction = min(1.0, (_SAMPLES_PER_CELL << depth) / n_candidates)
    return _build_tree(
        _to_matrix(candidates.select("shape").sample(fraction, seed=1).toArrow()), depth
    )


def _find_cells_within_radius(
    tree: Tree, points: np.ndarray, sq_radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point indices, cells) for each point's own cell and all cells at a squared distance below `sq_radius`."""
    axes, splits = tree
    index = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    sq_offsets = np.zeros_like(points)
    while node[0] < len(splits):
        offset = points[index, axes[node]] - splits[node]
        near_child = 2 * node + (offset >= 0)
        far_sq_offsets = sq_offsets.copy()
        far_sq_offsets[np.arange(len(node)), axes[node]] = offset**2
        crosses_split = far_sq_offsets.sum(axis=1) < sq_radius[index]
        index = np.concatenate([index, index[crosses_split]])
        node = np.concatenate([near_child, near_child[crosses_split] ^ 1])
        sq_offsets = np.concatenate([sq_offsets, far_sq_offsets[crosses_split]])
    return index, node


def _top_k_neighbours(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and correlations of up to `k` nearest candidates per query vector, unsorted."""
    k, block_rows = min(k, len(candidates)), max(1, _BLOCK_SIZE // len(candidates))
    blocks = (
        queries[start : start + block_rows] @ candidates.T
        for start in range(0, len(queries), block_rows)
    )
    top_indices = np.concatenate(
        [np.argpartition(block, -k, axis=1)[:, -k:].copy() for block in blocks]
    )
    return top_indices, np.einsum("sd,skd->sk", queries, candidates[top_indices])


def _assign_cells(
    tree: Tree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "cell",
            pa.array(
                _find_cells_within_radius(
                    tree, _to_matrix(batch), np.zeros(len(batch))
                )[1]
            ),
        )


def _plan_probes(tree: Tree, k: int, candidates: pa.Table) -> pa.Table:
    """Return the cells to probe for each distinct vector in this cell."""
    queries = candidates.filter(pc.field("twin") == 1)
    points = _to_matrix(queries)
    kth_correlation = _top_k_neighbours(points, _to_matrix(candidates), k)[1].min(
        axis=1
    )
    index, cells = _find_cells_within_radius(
        tree,
        points,
        (
            2 - 2 * kth_correlation
            if len(candidates) >= k
            else np.full(len(points), np.inf)
        ),
    )
    return queries.select(["shape"]).take(index).append_column("cell", pa.array(cells))


def _match(k: int, probes: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return the top `k` candidates in this cell for each vector that probes it."""
    top_indices = np.zeros((len(probes), 0), int)
    correlations = np.zeros(0)
    if len(probes) and len(candidates):
        top_indices, correlations = _top_k_neighbours(
            _to_matrix(probes), _to_matrix(candidates), k
        )
    return pa.table(
        {
            "shape": probes["shape"].take(
                np.repeat(np.arange(len(probes)), top_indices.shape[1])
            ),
            "other_token_id": candidates["token_id"].take(top_indices.ravel()),
            "correlation": correlations.ravel().clip(-1, 1),
        }
    )


def find_comoving_tokens(
    vectors: DataFrame, k: int = 3, shapes_per_cell: int = VECTORS_PER_CELL
) -> DataFrame:
    """Return the `k` most correlated other tokens for each token from `build_price_change_vectors`, ranked from 1.

    Tokens with identical vectors share one search. At most k + 1 of them are kept as candidates, which is enough to
    fill any neighbour list and prevents duplicate vectors from skewing a cell.
    """
    vectors = materialize(vectors)
    candidates = materialize(
        top_k_per_key(vectors, ["shape"], ["token_id"], k + 1, rank="twin")
    )
    tree = _build_tree_from_sample(candidates, shapes_per_cell)

    cells = candidates.mapInArrow(
        partial(_assign_cells, tree), _ASSIGNMENT_SCHEMA
    ).groupBy("cell")
    probes = cells.applyInArrow(
        lambda cell: _plan_probes(tree, k + 1, cell), _PROBE_SCHEMA
    ).groupBy("cell")
    matches = probes.cogroup(cells).applyInArrow(
        lambda queries, cell: _match(k + 1, queries, cell), _MATCH_SCHEMA
    )

    top_matches = top_k_per_key(
        matches, ["shape"], ["correlation DESC", "other_token_id"], k + 1
    ).groupBy("shape")
    neighbours = top_matches.agg(
        *to_aliased_columns(
            best="sort_array(collect_list(struct(rank, other_token_id, correlation)))"
        )
    )
    non_self_matches = (
        f"slice(filter(best, match -> match.other_token_id != token_id), 1, {k})"
    )
    ranked = vectors.join(prepare_for_skew_join(neighbours), "shape").selectExpr(
        "token_id", f"posexplode({non_self_matches}) AS (index, match)"
    )
    return ranked.selectExpr(
        "token_id", "index + 1 AS rank", "match.other_token_id", "match.correlation"
    )
