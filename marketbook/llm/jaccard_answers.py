"""Jaccard overlaps of shingle sets that are delta-encoded against a pivot set.

A tile compares all pairs of sets from two bundles. It needs only one full intersection, between the two pivots. The
remaining work involves only the few shingles in which the members differ from their pivots.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketbook.llm.arrays import counts_to_bounds, to_list_array, slice_batches
from marketbook.llm.shingles import contains, shingle_sets_per_text

LINK_COLUMNS = ("set_id", "other_set_id", "n_shared", "n_either")
EDGE_COLUMNS = ("node", "other")
DIFFERENCE_SCHEMA = (
    "set_id bigint, pivot_id bigint, linked boolean, changed array<bigint>"
)

_MAX_BATCH_VALUES = 1 << 16


def bigint_schema(names: Sequence[str]) -> str:
    """Build a DDL schema of bigint columns, such as for `LINK_COLUMNS` or `EDGE_COLUMNS`."""
    return ", ".join(f"{name} bigint" for name in names)


def with_other_prefix(df: DataFrame) -> DataFrame:
    """Prefix every column with `other_`, for use as the right side of a self-join."""
    return df.toDF(*(f"other_{name}" for name in df.columns))


def differences(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the symmetric difference of the shingles of each `text` and its `pivot`, as `DIFFERENCE_SCHEMA` rows."""
    for batch in slice_batches(batches, "text", "pivot"):
        text_sets, pivot_sets = (
            shingle_sets_per_text(batch[name], width) for name in ("text", "pivot")
        )
        deltas = [
            np.setxor1d(left, right, assume_unique=True)
            for left, right in zip(text_sets, pivot_sets)
        ]
        size, pivot_size, n_changed = (
            np.array(list(map(len, sets))) for sets in (text_sets, pivot_sets, deltas)
        )
        n_shared = (size + pivot_size - n_changed) // 2
        columns = {
            "set_id": batch["set_id"],
            "pivot_id": batch["pivot_id"],
            "linked": 100 * n_shared >= percent * (n_shared + n_changed),
            "changed": to_list_array(
                np.concatenate(deltas).view(np.int64), counts_to_bounds(n_changed)
            ),
        }
        yield pa.record_batch(columns)


class _Bundle(NamedTuple):
    """Sets of one family. A `member` adds (`sign` 1) or removes (-1) each `changed` shingle relative to the pivot."""

    set_ids: np.ndarray
    member: np.ndarray
    changed: np.ndarray
    sign: np.ndarray

    def gain(self, mask: np.ndarray | bool) -> np.ndarray:
        """Return each member's net shingle count relative to the pivot, counting only the changes in `mask`."""
        return np.bincount(self.member, self.sign * mask, len(self.set_ids)).astype(
            np.int64
        )

    def signs_at(self, shingles: np.ndarray) -> np.ndarray:
        """Return the member-by-shingle matrix of change signs. `shingles` must be sorted."""
        signs = np.zeros((len(self.set_ids), len(shingles)))
        mask = contains(shingles, self.changed)
        signs[self.member[mask], np.searchsorted(shingles, self.changed[mask])] = (
            self.sign[mask]
        )
        return signs

    def agreement(self, other: "_Bundle") -> np.ndarray | int:
        """Count, for each pair of members, the common changes with equal signs minus those with opposite signs."""
        if (
            len(self.changed)
            and len(other.changed)
            and len(common := np.intersect1d(self.changed, other.changed))
        ):
            return (self.signs_at(common) @ other.signs_at(common).T).astype(np.int64)
        return 0


def _build_bundle(members: pa.ListScalar, pivot: np.ndarray | None = None) -> _Bundle:
    """Build a bundle from structs with the id first and the changes last. With no pivot, all changes are additions."""
    set_ids, *_, deltas = members.values.flatten()
    changed = deltas.flatten().to_numpy().view(np.uint64)
    member_idx = np.repeat(np.arange(len(deltas)), np.diff(deltas.offsets.to_numpy()))
    is_removed = (
        np.zeros(len(changed), bool) if pivot is None else contains(pivot, changed)
    )
    return _Bundle(set_ids.to_numpy(), member_idx, changed, np.where(is_removed, -1, 1))


class Tile(NamedTuple):
    """The member ids of two bundles and their pairwise comparison matrices. If `mirrored`, each pair appears twice."""

    ones: np.ndarray
    others: np.ndarray
    mirrored: bool
    linked: np.ndarray
    shared: np.ndarray
    either: np.ndarray


def every_link(tile: Tile) -> np.ndarray:
    """Return the tile's linked pairs as `LINK_COLUMNS`, deduplicating mirrored pairs."""
    row, column = np.nonzero(
        tile.linked & ((tile.ones[:, None] < tile.others) | (not tile.mirrored))
    )
    endpoints = np.sort([tile.ones[row], tile.others[column]], axis=0)
    return np.array([*endpoints, tile.shared[row, column], tile.either[row, column]])


def spanning_edges(tile: Tile) -> np.ndarray:
    """Return at most one edge per member as `EDGE_COLUMNS`, preserving the tile's connected components."""
    row_labels = tile.ones
    prev_labels = None
    sentinel = np.iinfo(np.int64).max
    while not np.array_equal(row_labels, prev_labels):
        col_labels = np.minimum(
            tile.others,
            np.where(tile.linked, row_labels[:, None], sentinel).min(axis=0),
        )
        row_labels, prev_labels = (
            np.minimum(
                row_labels, np.where(tile.linked, col_labels, sentinel).min(axis=1)
            ),
            row_labels,
        )
    edges = np.concatenate([[tile.ones, row_labels], [tile.others, col_labels]], axis=1)
    return edges[:, edges[0] != edges[1]]


def _read_tiles(
    tiles: Iterable[Tile], read: Callable, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for tile in tiles:
        if tile.linked.any():
            buffer.append(read(tile))
            n_buffered += buffer[-1].size
        if n_buffered > _MAX_BATCH_VALUES:
            yield pa.record_batch(list(np.concatenate(buffer, axis=1)), list(names))
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.record_batch(list(np.concatenate(buffer, axis=1)), list(names))


def _iter_bundle_tiles(
    width: int, percent: int, batch: pa.RecordBatch
) -> Iterator[Tile]:
    pivots = zip(
        shingle_sets_per_text(batch["pivot"], width),
        shingle_sets_per_text(batch["other_pivot"], width),
    )
    for row, (pivot, other_pivot) in enumerate(pivots):
        left = _build_bundle(batch["members"][row], pivot)
        right = _build_bundle(batch["other_members"][row], other_pivot)
        pivot_overlap = contains(pivot, other_pivot).sum() + right.gain(
            contains(pivot, right.changed)
        )
        n_shared = (
            pivot_overlap
            + left.gain(contains(other_pivot, left.changed))[:, None]
            + left.agreement(right)
        )
        n_union = (
            len(pivot)
            + len(other_pivot)
            + left.gain(True)[:, None]
            + right.gain(True)
            - n_shared
        )
        linked = 100 * n_shared >= percent * n_union
        yield Tile(
            left.set_ids,
            right.set_ids,
            batch["same"][row].as_py(),
            linked,
            n_shared,
            n_union,
        )


def _iter_shard_tiles(percent: int, batch: pa.RecordBatch) -> Iterator[Tile]:
    for members, other_members, mirrored in zip(
        batch["members"], batch["other_members"], batch["same"].to_pylist()
    ):
        left = _build_bundle(members)
        right = _build_bundle(other_members)
        size_sums = np.add.outer(
            *(
                shard.values.field("size").to_numpy()
                for shard in (members, other_members)
            )
        )
        n_shared = (
            size_sums - np.add.outer(left.gain(True), right.gain(True))
        ) // 2 + left.agreement(right)
        yield Tile(
            left.set_ids,
            right.set_ids,
            mirrored,
            100 * n_shared >= percent * (size_sums - n_shared),
            n_shared,
            size_sums - n_shared,
        )


def compare_bundles(
    width: int,
    percent: int,
    read: Callable,
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compare each row's two bundles using the overlap of their pivots, and apply `read` to the resulting tiles."""
    for batch in slice_batches(batches, "pivot", "other_pivot"):
        yield from _read_tiles(_iter_bundle_tiles(width, percent, batch), read, names)


def compare_lanes(
    percent: int,
    read: Callable,
    names: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like `compare_bundles`, for shards that share one pivot. Uses the set sizes, so the pivot is not needed."""
    for batch in batches:
        yield from _read_tiles(_iter_shard_tiles(percent, batch), read, names)
