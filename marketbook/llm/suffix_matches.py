"""Resolve suffixes that share an anchor into the exact spans duplicated from an earlier document.

The text around each candidate suffix, its *fragment*, is extracted and shuffled to its anchor's shard. Each shard builds
a suffix array over all fragment windows, so that equal windows are adjacent and can be compared byte by byte.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import to_aliased_columns
from marketbook.llm import anchors
from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    to_list_array,
    merge_spans,
    mix64,
    sliding_uint64,
    slice_by_weight,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    find_run_bounds,
    slice_batches,
    to_utf8_bytes,
    rebatch_by_key,
)
from marketbook.llm.occurrences import KeyFrequencies
from marketbook.llm.suffix_levels import Suffixes, read_suffixes

SPAN_SCHEMA = "doc_id bigint, start int, end int"
WINDOWS_PER_SHARD = 1 << 19

_WINDOWS_PER_BATCH = 1 << 17
_FRAGMENT_SCHEMA = (
    "shard bigint, doc_id bigint, start int, end int, fragment binary, again array<int>"
)


def merge_spans_by_row(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row's spans into maximal intervals and return their rows, starts and ends in sorted order."""
    starts, ends = merge_spans(rows << 32 | starts, rows << 32 | ends)
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for suffixes in read_suffixes(batches):
        keys, doc_ids, offsets = suffixes.take(np.argsort(suffixes.doc_ids))
        doc_bounds = find_run_bounds(doc_ids)
        columns = {
            "keys": to_list_array(keys.view(np.int64), doc_bounds),
            "offsets": to_list_array(offsets, doc_bounds),
        }
        yield pa.record_batch({"doc_id": doc_ids[doc_bounds[:-1]], **columns})


def _extract_fragments(
    width: int, hot: KeyFrequencies, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each candidate suffix's fragment and assign it to a shard. Documents must be sorted by id.

    A very common passage would skew its shards, so fragments are deduplicated per batch. A fragment already seen in an
    earlier document is resolved here and passes through a shard as a span with a null `fragment`. One repeated within
    its document is sent once, with the relative offsets of its repeats in `again`. Hot anchors are sharded per window.
    """
    for batch in slice_batches(batches, "text"):
        (data, bounds), doc_ids = (
            to_utf8_bytes(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        keys, offsets = (
            batch[name].flatten().to_numpy() for name in ("keys", "offsets")
        )
        suffix_rows = bounds_to_row_indices(
            counts_to_bounds(batch["keys"].value_lengths().to_numpy())
        )
        uint64_view = sliding_uint64(data)
        candidates = Suffixes(
            keys.view(np.uint64), doc_ids[suffix_rows], bounds[suffix_rows] + offsets
        )
        candidates = candidates.take(np.lexsort((candidates.keys, candidates.offsets)))
        (first_window, window_counts), fingerprints = (
            candidates.windows(),
            candidates.fingerprints,
        )
        is_hot = hot.of(fingerprints) > 0
        for chunk in slice_by_weight(window_counts, _WINDOWS_PER_BATCH):
            fragment_counts = np.where(is_hot[chunk], window_counts[chunk], 1)
            suffix_idx = chunk.start + bounds_to_row_indices(
                counts_to_bounds(fragment_counts)
            )
            starts = concat_ranges(first_window[chunk], fragment_counts)
            rows = suffix_rows[suffix_idx]
            fragment_keys = fingerprints[suffix_idx]
            is_hot_window = is_hot[suffix_idx]
            fragment_keys[is_hot_window] = anchors.hash_substrings(
                uint64_view, starts[is_hot_window], width
            )
            lengths = np.where(is_hot_window, 1, window_counts[suffix_idx]) + width - 1
            fragments = to_binary_array(
                data[concat_ranges(starts, lengths)], counts_to_bounds(lengths)
            )
            starts = starts - bounds[rows]

            codes = fragments.dictionary_encode().indices.to_numpy()
            first_idx = np.unique(codes, return_index=True)[1]
            is_duplicate = rows != rows[first_idx[codes]]
            deltas = starts - starts[first_idx[codes]]
            dup_rows, dup_starts, dup_ends = merge_spans_by_row(
                rows[is_duplicate],
                starts[is_duplicate],
                (starts + lengths)[is_duplicate],
            )
            repeat_idx = np.flatnonzero(~is_duplicate & (deltas != 0))
            repeat_idx = repeat_idx[np.argsort(codes[repeat_idx])]
            repeat_bounds = counts_to_bounds(
                np.bincount(codes[repeat_idx], minlength=len(first_idx) + len(dup_rows))
            )
            shard_keys = np.concatenate(
                [fragment_keys[first_idx], mix64(doc_ids[dup_rows].view(np.uint64))]
            )
            yield pa.record_batch(
                {
                    "shard": (shard_keys % np.uint64(shards)).view(np.int64),
                    "doc_id": doc_ids[np.concatenate([rows[first_idx], dup_rows])],
                    "start": np.concatenate([starts[first_idx], dup_starts]).astype(
                        np.int32
                    ),
                    "end": np.concatenate(
                        [(starts + lengths)[first_idx], dup_ends]
                    ).astype(np.int32),
                    "fragment": pa.concat_arrays(
                        [
                            fragments.take(first_idx),
                            pa.nulls(len(dup_rows), pa.binary()),
                        ]
                    ),
                    "again": to_list_array(
                        deltas[repeat_idx].astype(np.int32), repeat_bounds
                    ),
                }
            )


def _min_by_group(group_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    order = np.argsort(group_keys)
    group_bounds = find_run_bounds(group_keys[order])
    minimums = np.empty_like(values)
    minimums[order] = np.repeat(
        reduce_rows(np.minimum, values[order], group_bounds), np.diff(group_bounds)
    )
    return minimums


def _find_shard_duplicates(width: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans in one shard's fragments whose windows also occur in a document with a smaller id."""
    doc_ids, starts, ends = (
        shard[name].to_numpy() for name in ("doc_id", "start", "end")
    )
    is_duplicate = (
        _min_by_group(shard["fragment"].dictionary_encode().indices.to_numpy(), doc_ids)
        < doc_ids
    )
    dup_rows = np.flatnonzero(is_duplicate)
    original_rows = np.flatnonzero(~is_duplicate)

    data, bounds = to_utf8_bytes(shard["fragment"])
    window_counts = np.diff(bounds)[original_rows] - width + 1
    window_rows = np.repeat(original_rows, window_counts)
    positions = concat_ranges(bounds[original_rows], window_counts)
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))[
        positions
    ]
    is_dup_window = _min_by_group(windows, doc_ids[window_rows]) < doc_ids[window_rows]
    offsets = (positions - bounds[window_rows] + starts[window_rows])[is_dup_window]
    partial_matches = merge_spans_by_row(
        window_rows[is_dup_window], offsets, offsets + width
    )
    span_rows, span_starts, span_ends = map(
        np.concatenate,
        zip(partial_matches, (dup_rows, starts[dup_rows], ends[dup_rows])),
    )

    repeat_bounds = shard["again"].offsets.to_numpy()
    repeat_counts = np.diff(repeat_bounds)[span_rows]
    span_idx = np.concatenate(
        [
            np.arange(len(span_rows)),
            bounds_to_row_indices(counts_to_bounds(repeat_counts)),
        ]
    )
    deltas = np.concatenate(
        [
            np.zeros_like(span_starts),
            shard["again"].values.to_numpy()[
                concat_ranges(repeat_bounds[span_rows], repeat_counts)
            ],
        ]
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[span_rows[span_idx]],
            "start": span_starts[span_idx] + deltas,
            "end": span_ends[span_idx] + deltas,
        }
    )


def _match_fragments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "shard"):
        yield from table.filter(table["fragment"].is_null()).select(
            ["doc_id", "start", "end"]
        ).to_batches()
        table = table.filter(table["fragment"].is_valid())
        for start, end in pairwise(find_run_bounds(table["shard"].to_numpy())):
            yield _find_shard_duplicates(
                width, table[start:end].combine_chunks().to_batches()[0]
            )


def group_candidates_by_document(pages_df: DataFrame) -> DataFrame:
    """Decode suffix pages and collect their `keys` and `offsets` into one row per `doc_id`."""
    candidates_df = pages_df.mapInArrow(
        _group_by_document, "doc_id bigint, keys array<bigint>, offsets array<int>"
    )
    agg_columns = to_aliased_columns(
        keys="flatten(collect_list(keys))", offsets="flatten(collect_list(offsets))"
    )
    return candidates_df.repartition("doc_id").groupBy("doc_id").agg(*agg_columns)


def find_duplicate_spans(
    candidates_df: DataFrame, width: int, hot: KeyFrequencies, n_suffixes: int
) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering candidate windows also found in a document with a smaller id.

    `candidates_df` is the output of `group_candidates_by_document` with each document's `text`, sorted by id within
    each partition. This ordering also keeps batch boundaries deterministic across task retries.
    """
    n_partitions = int(
        candidates_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = n_partitions * (
        n_suffixes * (width // 3) // (n_partitions * WINDOWS_PER_SHARD) + 1
    )
    fragments_df = candidates_df.mapInArrow(
        partial(_extract_fragments, width, hot, n_shards), _FRAGMENT_SCHEMA
    )
    sorted_df = fragments_df.repartitionById(
        n_partitions, F.expr(f"int(shard % {n_partitions})")
    ).sortWithinPartitions("shard")
    return sorted_df.mapInArrow(partial(_match_fragments, width), SPAN_SCHEMA)
