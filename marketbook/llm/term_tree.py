"""An FP-tree of documents, searched depth first with branch and bound.

A document's path lists its terms by descending frequency, so documents with the same common terms share a path prefix.
Each node stores the maximum count of every term and the minimum length norm in its subtree. Scores increase with counts
and decrease with the norm, so these values give an upper bound on all scores in the subtree. At a leaf it is exact.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
)

# Maximum children per node. Wider nodes get intermediate nodes that each bound a subset of the branches.
FAN_OUT = 16


class QueryBatch(NamedTuple):
    """The distinct terms of each query as ragged rows, with weights multiplied by query term frequency."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class TopKResults:
    """The current top-k documents for each query, in rank order. A score of 0 marks an empty slot."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.zeros((n_queries, k), np.int64)
        self.doc_ids = np.full((n_queries, k), np.iinfo(np.int64).min)

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether each document outranks its query's k-th result. Ties go to the lower id."""
        thresholds = self.scores[query_idx, -1]
        return (scores > thresholds) | (
            (scores == thresholds) & (doc_ids < self.doc_ids[query_idx, -1])
        )

    def add(
        self, query_idx: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Insert one document per query in rank order. Queries must be distinct and documents must pass `admits`."""
        self.scores[query_idx, -1], self.doc_ids[query_idx, -1] = scores, doc_ids
        order = np.lexsort((self.doc_ids[query_idx], -self.scores[query_idx]))
        self.scores[query_idx] = self.scores[query_idx[:, None], order]
        self.doc_ids[query_idx] = self.doc_ids[query_idx[:, None], order]


def tf_saturation(term_freq: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
    """Return the saturated, length-normalized term frequency in millionths."""
    return 1_000_000_000 * term_freq // (1000 * term_freq + 8 * length_norm)


def _common_prefix_lengths(
    terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of adjacent paths."""
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        terms[concat_ranges(starts[:-1], min_lengths)]
        != terms[concat_ranges(starts[1:], min_lengths)]
    )
    remaining_lengths = np.repeat(min_lengths, min_lengths) - concat_ranges(
        np.zeros_like(min_lengths), min_lengths
    )
    return min_lengths - reduce_rows(
        np.maximum, is_mismatch * remaining_lengths, counts_to_bounds(min_lengths)
    )


class TermTree:
    """An FP-tree over one or more documents, given as ragged `terms` and `counts`. Lower term ids are more frequent.

    Unbranched paths are compressed into one node. Nodes are numbered breadth first, so siblings are consecutive.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        norms: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        bounds: np.ndarray,
        vocabulary: int,
    ):
        doc_idx = bounds_to_row_indices(bounds)
        paths = np.sort(doc_idx << 32 | terms).astype(">u4")
        path_order = pc.sort_indices(
            to_binary_array(paths.view(np.uint8), 4 * bounds)
        ).to_numpy()
        leaves = np.empty(len(doc_ids), np.int64)
        leaves[path_order] = self._branch(
            _common_prefix_lengths(
                paths, bounds[:-1][path_order], np.diff(bounds)[path_order]
            )
        )

        self.most_counts = np.zeros(
            (len(self.n_children), vocabulary),
            np.min_scalar_type(counts.max(initial=0)),
        )
        self.least_norm, self.least_id = np.zeros((2, len(self.n_children)), np.int64)
        (
            self.most_counts[leaves[doc_idx], terms],
            self.least_norm[leaves],
            self.least_id[leaves],
        ) = (counts, norms, doc_ids)
        for node in np.flatnonzero(self.n_children)[::-1]:
            children = slice(self.first_child[node], self.first_child[node + 1])
            self.most_counts[node] = self.most_counts[children].max(axis=0)
            self.least_norm[node], self.least_id[node] = (
                self.least_norm[children].min(),
                self.least_id[children].min(),
            )

    def _branch(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Build the nodes from the common prefix lengths of the sorted paths, and return each path's leaf."""
        spans = [(0, len(prefix_lengths) + 1)]
        n_children = []
        stack_sizes = [1]
        leaves = np.empty(len(prefix_lengths) + 1, np.int64)
        for node, (start, end) in enumerate(spans):
            if end - start == 1:
                leaves[start] = node
                n_children.append(0)
                continue
            depths = prefix_lengths[start : end - 1]
            splits = start + 1 + np.flatnonzero(depths == depths.min())
            if len(splits) >= FAN_OUT:
                splits = splits[np.arange(1, FAN_OUT) * len(splits) // FAN_OUT]
            spans += zip([start, *splits.tolist()], [*splits.tolist(), end])
            stack_sizes += [stack_sizes[node] + len(splits)] * (len(splits) + 1)
            n_children.append(len(splits) + 1)
        self.n_children, self._stack_size = np.array(n_children), max(stack_sizes)
        self.first_child = 1 + counts_to_bounds(self.n_children)
        return leaves

    def _ceilings(
        self, queries: QueryBatch, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the subtree's scores for each (query, node) pair."""
        lengths = queries.bounds[query_idx + 1] - queries.bounds[query_idx]
        term_idx = concat_ranges(queries.bounds[query_idx], lengths)
        nodes = np.repeat(nodes, lengths)
        counts = self.most_counts[nodes, queries.terms[term_idx]].astype(np.int64)
        term_scores = queries.weights[term_idx] * tf_saturation(
            counts, self.least_norm[nodes]
        )
        return reduce_rows(np.add, term_scores, counts_to_bounds(lengths))

    def search(self, queries: QueryBatch, top_k: TopKResults) -> int:
        """Update `top_k` in place with this tree's documents and return the number of upper bounds evaluated.

        Each query has its own stack and visits the child with the highest bound first. The stacks advance in lockstep,
        one node each per iteration, so that the work is vectorized across queries.
        """
        stack_sizes = np.zeros(len(queries.bounds) - 1, np.int64)
        node_stacks, bound_stacks = np.zeros(
            (2, len(stack_sizes), self._stack_size), np.int64
        )
        query_idx = np.arange(len(stack_sizes))
        children = np.zeros_like(stack_sizes)
        n_evaluated = 0
        while len(query_idx) or stack_sizes.any():
            upper_bounds = self._ceilings(queries, query_idx, children)
            n_evaluated = n_evaluated + len(query_idx)
            candidates = np.flatnonzero(
                top_k.admits(query_idx, upper_bounds, self.least_id[children])
            )
            candidates = candidates[
                np.lexsort(
                    (
                        ~self.least_id[children[candidates]],
                        upper_bounds[candidates],
                        query_idx[candidates],
                    )
                )
            ]
            push_counts = np.bincount(query_idx[candidates], minlength=len(stack_sizes))
            slots = query_idx[candidates], concat_ranges(stack_sizes, push_counts)
            node_stacks[slots], bound_stacks[slots] = (
                children[candidates],
                upper_bounds[candidates],
            )
            stack_sizes += push_counts

            query_idx = np.flatnonzero(stack_sizes)
            stack_sizes[query_idx] -= 1
            nodes = node_stacks[query_idx, stack_sizes[query_idx]]
            upper_bounds = bound_stacks[query_idx, stack_sizes[query_idx]]
            is_competitive = top_k.admits(query_idx, upper_bounds, self.least_id[nodes])
            if (is_hit := is_competitive & (self.n_children[nodes] == 0)).any():
                top_k.add(
                    query_idx[is_hit],
                    upper_bounds[is_hit],
                    self.least_id[nodes[is_hit]],
                )
            child_counts = is_competitive * self.n_children[nodes]
            query_idx = np.repeat(query_idx, child_counts)
            children = concat_ranges(self.first_child[nodes], child_counts)
        return n_evaluated
