"""The inverted index for the Jaccard join, with prefix filtering and block skipping.

Every set is sorted in one global order, rarest shingles first. The overlap of two sets cannot exceed the number of
shingles each has left from their first common shingle on. A posting's position therefore gives an upper bound on the
size of a matching set, called its `reach`. Each posting list is sorted into blocks of equal set size, and each block by
position. Once a posting's `reach` is below the size of the probing set, the rest of the block can be skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.llm.arrays import (
    counts_to_bounds,
    slice_by_weight,
    concat_ranges,
    bounds_to_row_indices,
    find_run_bounds,
    slice_batches,
    rebatch_by_key,
)
from marketbook.llm.corpus import stored
from marketbook.llm.occurrences import KeyFrequencies, lookup_key_counts
from marketbook.llm.shingles import shingle_sets
from marketbook.operators.joins import prepare_lookup_table

POSTINGS_PER_LIST = 50_000

_MAX_BATCH_PAIRS = 1 << 19
_INT32_MAX = (1 << 31) - 1


def _postings(
    width: int,
    percent: int,
    hot: KeyFrequencies,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a posting for each prefix shingle, meaning any that could be the first a set shares with a similar set."""
    for batch in slice_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        hot_counts = hot.of(shingles)
        sizes = np.diff(bounds)
        counts = np.where(
            hot_counts > 0,
            hot_counts,
            lookup_key_counts(batch["shared"].flatten(), shingles, buckets),
        )
        frequency_order = np.argsort(
            bounds_to_row_indices(bounds) << 32 | np.minimum(counts, _INT32_MAX),
            kind="stable",
        )
        prefix_lengths = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
        row = bounds_to_row_indices(counts_to_bounds(prefix_lengths))
        positions = concat_ranges(bounds[:-1], prefix_lengths)
        prefix_idx = frequency_order[positions]
        size = sizes[row]
        family = batch["family"].to_numpy()[row]
        reach = (bounds[row + 1] - positions) * (100 + percent) // percent - size
        yield pa.record_batch(
            {
                "shingle": shingles[prefix_idx].view(np.int64),
                "n": counts[prefix_idx],
                "family": family,
                "size": size.astype(np.int32),
                "reach": np.minimum(reach, _INT32_MAX).astype(np.int32),
            }
        )


def _probe(postings: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield the family pairs whose sizes are within each other's `reach`. The lists must be complete and sorted."""
    list_id, family, size, reach = (
        column.to_numpy().astype(np.int64) for column in postings.columns
    )
    list_idx = bounds_to_row_indices(find_run_bounds(list_id))
    block_bounds = find_run_bounds(list_id, size)
    block_idx = bounds_to_row_indices(block_bounds)
    block_keys = (list_idx << 32 | size)[block_bounds[:-1]]
    position_keys = block_idx << 32 | _INT32_MAX - reach

    n_blocks = np.maximum(
        np.searchsorted(block_keys, list_idx << 32 | reach, "right") - block_idx, 0
    )
    for probe_slice in slice_by_weight(n_blocks, _MAX_BATCH_PAIRS):
        probe_idx = probe_slice.start + bounds_to_row_indices(
            counts_to_bounds(n_blocks[probe_slice])
        )
        probed_blocks = concat_ranges(block_idx[probe_slice], n_blocks[probe_slice])
        starts = np.maximum(block_bounds[probed_blocks], probe_idx + 1)
        ends = np.searchsorted(
            position_keys, probed_blocks << 32 | _INT32_MAX - size[probe_idx], "right"
        )
        n_matches = np.maximum(ends - starts, 0)
        for chunk in slice_by_weight(n_matches, _MAX_BATCH_PAIRS):
            left = family[np.repeat(probe_idx[chunk], n_matches[chunk])]
            right = family[concat_ranges(starts[chunk], n_matches[chunk])]
            pairs = pa.table(
                {
                    "family": np.minimum(left, right),
                    "other_family": np.maximum(left, right),
                }
            )
            yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
                []
            ).to_batches()


def _probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for postings in rebatch_by_key(batches, "list_id"):
        yield from _probe(postings)


def split_posting_lists(postings: DataFrame) -> DataFrame:
    """Assign postings to lists by `list_id`, limiting each list to about twice `POSTINGS_PER_LIST`.

    A longer list is split into shards, and each pair of shards forms a list. Only a posting with `reach >= size` can be
    the smaller set of a pair. The others go into separate shards, which are not paired with each other.
    """
    shard_count_aggs = to_aliased_columns(
        probing=f"ceil(count_if(reach >= size) / {POSTINGS_PER_LIST})",
        probed=f"ceil(count_if(reach < size) / {POSTINGS_PER_LIST})",
    )
    hot_shingles = prepare_lookup_table(
        postings.filter(f"n > {POSTINGS_PER_LIST}")
        .groupBy("shingle")
        .agg(*shard_count_aggs)
    )
    shard_expr = "if(reach >= size, pmod(xxhash64(family), probing), probing + pmod(xxhash64(family), probed))"
    other_shard_expr = (
        "explode_outer(sequence(0, probing + if(reach >= size, probed, 0) - 1))"
    )
    paired = assign(
        postings.join(hot_shingles, "shingle", "left").filter(
            "probing IS DISTINCT FROM 0"
        ),
        other=other_shard_expr,
    )
    list_id_expr = f"xxhash64(shingle, least({shard_expr}, other), greatest({shard_expr}, other)) AS list_id"
    return paired.selectExpr(list_id_expr, "family", "size", "reach")


def find_candidate_family_pairs(
    sets: DataFrame, hot: KeyFrequencies, buckets: int, width: int, percent: int
) -> DataFrame:
    """Find the pairs `family` < `other_family` that could contain a link, with no false negatives.

    `sets` has the columns `family`, `text` and `shared` (its rows from `find_shared_keys`). A family's postings are
    merged into one per shingle, with their minimum size and maximum reach, so it adds no more to a list than one set.
    """
    build_postings = partial(_postings, width, percent, hot, buckets)
    postings = sets.mapInArrow(
        build_postings, "shingle bigint, n bigint, family bigint, size int, reach int"
    )
    family_postings = (
        postings.filter("n > 0")
        .groupBy("shingle", "n", "family")
        .agg(*to_aliased_columns(size="min(size)", reach="max(reach)"))
    )
    postings = split_posting_lists(stored(family_postings, "postings"))
    sorted_postings = postings.repartition("list_id").sortWithinPartitions(
        "list_id", "size", postings["reach"].desc()
    )
    return sorted_postings.mapInArrow(
        _probe_lists, "family bigint, other_family bigint"
    ).distinct()
