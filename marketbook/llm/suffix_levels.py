"""Suffix index levels: sparse suffix arrays that are built, scanned and merged per shard.

Two texts that share a window also share its anchor (see `anchors`), so only suffixes starting at an anchor are indexed.
An entry stores no text, only a document id, an offset and a sort key. The key packs 48 bits of the anchor fingerprint
followed by the relative position and count of the windows that selected the anchor. Shards are key ranges.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketbook.llm import anchors
from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    mix64,
    reduce_rows,
    find_run_bounds,
    slice_batches,
    to_utf8_bytes,
    rebatch_by_key,
)
from marketbook.llm.occurrences import KeyFrequencies

PAGE_SCHEMA = "keys binary, doc_ids binary, offsets binary"
RUN_SCHEMA = f"shard int, level int, {PAGE_SCHEMA}"

_SUFFIXES_PER_PAGE = 1 << 13
_SHARDING_BATCH_BYTES = 4 << 20


class Suffixes(NamedTuple):
    """Suffix array entries in columnar form."""

    keys: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray

    @property
    def fingerprints(self) -> np.ndarray:
        """The 48-bit anchor fingerprint of each entry."""
        return self.keys >> np.uint64(16)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window offset and the window count for each suffix."""
        window_bits = self.keys.astype(np.uint16).astype(np.int64)
        return self.offsets - (window_bits >> 8), window_bits & 255

    def take(self, selection: np.ndarray | slice) -> "Suffixes":
        """Select entries by index array, boolean mask or slice."""
        return Suffixes(*(column[selection] for column in self))


_SUFFIX_DTYPES = Suffixes(np.dtype("<u8"), np.dtype("<i8"), np.dtype("<i4"))


def _concat_suffixes(parts: Sequence[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*parts)))


def _pages(suffixes: Suffixes, role: str) -> Iterator[pa.RecordBatch]:
    """Serialize sorted entries into pages, delta-encoding keys and byte-shuffling columns for better compression."""
    for start in range(0, len(suffixes.keys), _SUFFIXES_PER_PAGE):
        page = suffixes.take(slice(start, start + _SUFFIXES_PER_PAGE))
        columns = page._replace(keys=np.diff(page.keys, prepend=np.uint64(0)))._asdict()
        byte_planes = {
            name: [values[:, None].view(np.uint8).T.tobytes()]
            for name, values in columns.items()
        }
        yield pa.record_batch({"role": [role], "n": [len(page.keys)], **byte_planes})


def _decode_page(page: pa.BinaryScalar, kind: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(page.as_buffer(), np.uint8)
        .reshape(kind.itemsize, -1)
        .T.copy()
        .view(kind)
        .ravel()
    )


def read_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
    """Decode stored pages into suffix entries, several pages at a time."""
    for batch in slice_batches(batches, "keys", most=_SHARDING_BATCH_BYTES):
        pages = [
            Suffixes(*map(_decode_page, row, _SUFFIX_DTYPES))
            for row in zip(*batch.select(Suffixes._fields).columns)
        ]
        yield _concat_suffixes(
            [page._replace(keys=np.cumsum(page.keys)) for page in pages]
        )


def stored_fingerprints(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the `keys` of stored pages into fingerprints and their per-page bounds."""
    pages = [np.cumsum(_decode_page(page, _SUFFIX_DTYPES.keys)) for page in keys]
    return np.concatenate(pages) >> np.uint64(16), counts_to_bounds(
        list(map(len, pages))
    )


def text_fingerprints(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Compute the anchor fingerprints of `texts` and their per-text bounds."""
    anchor_runs = anchors.find_anchor_runs(*to_utf8_bytes(texts), width)
    return anchor_runs.key >> np.uint64(16), np.searchsorted(
        anchor_runs.row, np.arange(len(texts) + 1)
    )


def _partition_by_shard(
    suffixes: Suffixes, level: int, hot: KeyFrequencies, shards: int
) -> pa.RecordBatch:
    """Pack entries into one row per shard. Hot anchors need no co-location, so they are spread by document id hash."""
    fingerprints = suffixes.fingerprints
    shard_ids = (
        (fingerprints >> np.uint64(16)) * np.uint64(shards) >> np.uint64(32)
    ).astype(np.int32)
    is_hot = hot.of(fingerprints) > 0
    shard_ids[is_hot] = (
        mix64(suffixes.doc_ids[is_hot].view(np.uint64)) % np.uint64(shards)
    ).astype(np.int32)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    shard_bounds = find_run_bounds(shard_ids[order])
    columns = suffixes.take(order)._asdict()
    packed = {
        name: to_binary_array(values.view(np.uint8), values.itemsize * shard_bounds)
        for name, values in columns.items()
    }
    shard_ids = shard_ids[order[shard_bounds[:-1]]]
    return pa.record_batch(
        {"shard": shard_ids, "level": np.full_like(shard_ids, level), **packed}
    )


def deal_texts(
    width: int,
    level: int,
    hot: KeyFrequencies,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Index each batch of new documents and partition its entries into one `RUN_SCHEMA` row per shard."""
    for batch in slice_batches(batches, "text", most=_SHARDING_BATCH_BYTES):
        data, bounds = to_utf8_bytes(batch["text"])
        anchor_runs = anchors.find_anchor_runs(data, bounds, width)
        window_bits = (anchor_runs.anchor - anchor_runs.start) << 8 | anchor_runs.count
        keys = anchor_runs.key & ~np.uint64(0xFFFF) | window_bits.astype(np.uint64)
        offsets = (anchor_runs.anchor - bounds[anchor_runs.row]).astype(np.int32)
        yield _partition_by_shard(
            Suffixes(keys, batch["doc_id"].to_numpy()[anchor_runs.row], offsets),
            level,
            hot,
            shards,
        )


def deal_pages(
    level: int, hot: KeyFrequencies, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each batch of a stored level into one sorted run (a `RUN_SCHEMA` row) per shard."""
    return (
        _partition_by_shard(suffixes, level, hot, shards)
        for suffixes in read_suffixes(batches)
    )


def merge_scan(
    new_level: int,
    first_merged: int,
    hot: KeyFrequencies,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sort each shard of the new level and merge it with the other levels' runs, which must precede it in the input.

    Pages with role `level` contain the merged entries of levels `first_merged` and above. Pages with role `shared`
    contain entries from any level whose anchor is hot, or occurs in a new document and at least one other document.
    """
    for table in rebatch_by_key(batches, "shard"):
        for start, end in pairwise(find_run_bounds(table["shard"].to_numpy())):
            runs = [
                to_utf8_bytes(table[name][start:end].combine_chunks())
                for name in Suffixes._fields
            ]
            entries = Suffixes(
                *(data.view(dtype) for (data, _), dtype in zip(runs, _SUFFIX_DTYPES))
            )
            levels = np.repeat(
                table["level"][start:end].to_numpy(),
                np.diff(runs[0][1]) // _SUFFIX_DTYPES.keys.itemsize,
            )
            n_existing = int(np.searchsorted(levels, new_level))
            order = np.concatenate(
                [
                    np.arange(n_existing),
                    n_existing + np.argsort(entries.keys[n_existing:]),
                ]
            )
            # The stable sort detects presorted runs, so it only has to merge them.
            order = order[np.argsort(entries.keys[order], kind="stable")]
            entries = entries.take(order)
            levels = levels[order]

            anchor_bounds = find_run_bounds(entries.fingerprints)
            is_multi_doc = reduce_rows(
                np.minimum, entries.doc_ids, anchor_bounds
            ) < reduce_rows(np.maximum, entries.doc_ids, anchor_bounds)
            is_shared = is_multi_doc & (
                reduce_rows(np.maximum, levels, anchor_bounds) == new_level
            )
            is_shared |= hot.of(entries.fingerprints[anchor_bounds[:-1]]) > 0
            yield from _pages(entries.take(levels >= first_merged), "level")
            yield from _pages(
                entries.take(np.repeat(is_shared, np.diff(anchor_bounds))), "shared"
            )
