"""Count keys (such as shingles) across a corpus and find the ones each document shares with other documents.

Most keys occur only once, so that case dominates the cost. Keys are shuffled as 32-bit tags in one array per batch and
bucket, and unique keys produce no output. Hot keys that would skew a bucket are detected first and skip this shuffle.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.arrays import (
    to_list_array,
    reduce_rows,
    bounds_to_row_indices,
    find_run_bounds,
    slice_batches,
    rebatch_by_key,
)
from marketbook.sources.scratch import materialize

# Maps an array of texts to their flattened 64-bit keys and per-text bounds.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_FREQUENT_KEYS = 1 << 19

_KEYS_PER_BUCKET = 1_500_000
_COUNT_BATCH_BYTES = 16 << 20
_BUCKETING_BATCH_BYTES = 4 << 20


class KeyFrequencies(NamedTuple):
    """Corpus-wide occurrence counts for a set of keys."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is not found."""
        indices = pc.index_in(keys.view(np.int64), pa.array(self.keys)).fill_null(
            len(self.keys)
        )
        return np.append(self.counts, 0)[indices.to_numpy()]


def _count_repeated_keys(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", most=_COUNT_BATCH_BYTES):
        keys = np.concatenate(
            [
                keys_of(sub_batch["text"])[0]
                for sub_batch in slice_batches([batch], "text")
            ]
        ).view(np.int64)
        keys.sort()
        duplicates = keys[1:][keys[1:] == keys[:-1]]
        run_bounds = find_run_bounds(duplicates)
        yield pa.record_batch(
            {"key": duplicates[run_bounds[:-1]], "n": np.diff(run_bounds) + 1}
        )


def find_frequent_keys(
    texts: DataFrame, keys_of: KeyExtractor, min_count: int
) -> KeyFrequencies:
    """Return the keys that occur at least `min_count` times, limited to at most `MAX_FREQUENT_KEYS` of the most frequent.

    Keys that occur only once in a batch are not shuffled, so counts are lower bounds that are more accurate for more
    frequent keys. Use them only for ordering and load balancing; results must not depend on them.
    """
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_repeated_keys, keys_of), "key bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    log2_histogram = counts.groupBy(F.floor(F.log2("n"))).agg(
        F.min("n").alias("lowest"), F.count("*").alias("size")
    )
    remaining_capacity = MAX_FREQUENT_KEYS
    cutoff = None
    for count_bin in sorted(log2_histogram.collect(), reverse=True):
        remaining_capacity -= count_bin.size
        cutoff = count_bin.lowest if remaining_capacity >= 0 else cutoff
    if cutoff is None:
        return KeyFrequencies(np.zeros(0, np.int64), np.zeros(0, np.int64))
    table = counts.filter(F.col("n") >= cutoff).toArrow()
    return KeyFrequencies(table["key"].to_numpy(), table["n"].to_numpy())


def _get_shuffle_partitions(texts: DataFrame) -> int:
    return int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(texts: DataFrame, num_keys: int) -> int:
    """Return a multiple of the shuffle partition count that is large enough for each bucket to fit in memory."""
    return _get_shuffle_partitions(texts) * (
        num_keys // (_get_shuffle_partitions(texts) * _KEYS_PER_BUCKET) + 1
    )


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to a bucket based on its high 32 bits."""
    return ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)


def compute_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return each key's low 32 bits, which identify it within a bucket. Collisions can overcount but never undercount."""
    return keys.astype(np.uint32).view(np.int32)


def _bucket_keys(
    keys_of: KeyExtractor,
    hot: KeyFrequencies,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", most=_BUCKETING_BATCH_BYTES):
        keys, bounds = keys_of(batch["text"])
        is_infrequent = hot.of(keys) == 0
        keys = keys[is_infrequent]
        doc_ids = batch["doc_id"].to_numpy()[
            bounds_to_row_indices(bounds)[is_infrequent]
        ]
        bucket_ids = assign_buckets(keys, buckets)
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        run_bounds = find_run_bounds(bucket_ids[order])
        columns = {
            "tags": to_list_array(compute_key_tags(keys[order]), run_bounds),
            "doc_ids": to_list_array(doc_ids[order], run_bounds),
        }
        yield pa.record_batch({"bucket": bucket_ids[order[run_bounds[:-1]]], **columns})


def _count_bucket(table: pa.Table) -> pa.RecordBatch:
    tags, doc_ids = (
        pc.list_flatten(table[name]).to_numpy() for name in ("tags", "doc_ids")
    )
    order = np.argsort(tags)
    tags, doc_ids = tags[order], doc_ids[order]
    run_bounds = find_run_bounds(tags)
    is_shared = reduce_rows(np.minimum, doc_ids, run_bounds) != reduce_rows(
        np.maximum, doc_ids, run_bounds
    )
    counts = np.repeat(
        (is_shared * np.diff(run_bounds)).astype(np.int32), np.diff(run_bounds)
    )
    shared_indices = np.flatnonzero(counts)
    shared_indices = shared_indices[np.argsort(doc_ids[shared_indices])]
    run_bounds = find_run_bounds(doc_ids[shared_indices])
    return pa.record_batch(
        {
            "doc_id": doc_ids[shared_indices[run_bounds[:-1]]],
            "bucket": pa.repeat(table["bucket"][0], len(run_bounds) - 1),
            "tags": to_list_array(tags[shared_indices], run_bounds),
            "counts": to_list_array(counts[shared_indices], run_bounds),
        }
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "bucket"):
        for start, end in pairwise(find_run_bounds(table["bucket"].to_numpy())):
            yield _count_bucket(table[start:end])


def find_shared_keys(
    texts: DataFrame, keys_of: KeyExtractor, hot: KeyFrequencies, buckets: int
) -> DataFrame:
    """Return the `tags` and corpus-wide `counts` of keys shared with other documents, per `doc_id` and `bucket`.

    The `hot` keys are excluded because the caller already has them.
    """
    schema = "bucket int, tags array<int>, doc_ids array<bigint>"
    bucketed_df = texts.mapInArrow(partial(_bucket_keys, keys_of, hot, buckets), schema)
    bucketed_df = bucketed_df.repartitionById(
        _get_shuffle_partitions(texts), "bucket"
    ).sortWithinPartitions("bucket")
    return bucketed_df.mapInArrow(
        _count_buckets, "doc_id bigint, bucket int, tags array<int>, counts array<int>"
    )


def lookup_key_counts(
    shared: pa.StructArray, keys: np.ndarray, buckets: int
) -> np.ndarray:
    """Look up each key's count in rows from `find_shared_keys`, returning 0 if the key is not found."""
    tags = shared.field("tags")
    counts = shared.field("counts").flatten().to_numpy()
    bucket_ids = np.repeat(
        shared.field("bucket").to_numpy().astype(np.int64),
        tags.value_lengths().to_numpy(),
    )
    frequencies = KeyFrequencies((bucket_ids << 32) + tags.flatten().to_numpy(), counts)
    return frequencies.of(
        (assign_buckets(keys, buckets).astype(np.int64) << 32) + compute_key_tags(keys)
    )
