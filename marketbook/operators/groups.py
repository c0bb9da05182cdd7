"""Connected components, used to group markets that are linked directly or transitively by shared ids."""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.ordered import over
from marketbook.sources.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Use union-find to map each node to its root, the node with the lowest priority value in its component."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["other"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate(
        [edges["node_priority"].to_numpy(), edges["other_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    left, right = np.split(np.argsort(priority_order)[codes], 2)

    root = np.arange(len(priority))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    node_ids = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": node_ids, "root": node_ids.take(root)})


def _find_roots_by_chunk(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while buffer.num_rows >= chunk_size:
            yield _find_roots(buffer[:chunk_size])
            buffer = buffer[chunk_size:]
    if buffer is not None and buffer.num_rows:
        yield _find_roots(buffer)


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with its `component`, identified by a representative node.

    `edges` must have non-null ids in `node` and `other`. Each iteration splits the existing partitions into chunks and
    contracts every component within a chunk to one root. Roots that share a node form the next iteration's edges. Roots
    are chosen by a reseeded hash, which shortens paths by a constant factor per iteration. Edges are never grouped by
    node, so a high-degree node produces only one row per chunk.
    """
    label_mappings = []
    node_type = edges.schema["node"].dataType.simpleString()
    for seed in count():
        ranked = assign(
            edges,
            node_priority=f"xxhash64({seed}, node)",
            other_priority=f"xxhash64({seed}, other)",
        )
        # Chunks must be deterministic across task retries, as part of the first attempt's output may have been read.
        sorted_edges = ranked.sortWithinPartitions("node", "other")
        local_roots = sorted_edges.mapInArrow(
            partial(_find_roots_by_chunk, chunk_size),
            f"node {node_type}, root {node_type}",
        )
        window = over(["node"], [f"xxhash64({seed}, root)", "root"])
        roots = materialize(
            assign(
                local_roots,
                component=f"first(root) {window}",
                place=f"row_number() {window}",
            )
        )
        label_mappings.append(roots.filter("place = 1").select("node", "component"))
        next_edges = roots.filter("root != component").selectExpr(
            "root AS node", "component AS other"
        )
        if next_edges.isEmpty():
            break
        edges = next_edges.distinct()

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        parents = labels.selectExpr("node AS component", "component AS merged")
        labels = mapping.join(parents, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def linked_market_groups(markets: DataFrame) -> DataFrame:
    """Assign each market to a group linked transitively by shared `condition_id` and `neg_risk_market_id` values."""
    links = markets.filter("condition_id != neg_risk_market_id")
    edges = links.selectExpr(
        "concat('id ', condition_id) AS node",
        "concat('id ', neg_risk_market_id) AS other",
    )
    node_expr = "coalesce(concat('id ', coalesce(condition_id, neg_risk_market_id)), concat('market ', question_id))"
    nodes = markets.selectExpr(
        "question_id", "accepting_orders", f"{node_expr} AS node"
    )
    members = assign(
        nodes.join(connected_components(edges), "node", "left"),
        component="coalesce(component, node)",
    )
    groups = members.groupBy("component").agg(
        *to_aliased_columns(
            group_id="min(question_id)",
            group_size="count(*)",
            n_open="count_if(accepting_orders)",
        )
    )
    return members.join(prepare_for_skew_join(groups), "component").select(
        "question_id", "group_id", "group_size", "n_open"
    )
