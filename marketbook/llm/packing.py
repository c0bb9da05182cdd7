"""Bin packing of document chunks into training sequences: dominance reduction, then best-fit decreasing.

Chunks of equal length are interchangeable, so the packing plan for the whole corpus is computed from its length
histogram, which has at most `capacity` entries regardless of corpus size. Spark then ranks the chunks of each length
and joins each rank to its slot in the plan.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns, quoted
from marketbook.llm.corpus import create_literal_df, stored

CAPACITY = 1024

_PIECES_PER_SHARD = 100_000
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, first_offset bigint"


class Layout(NamedTuple):
    """A packing pattern shared by `times` sequences. `content` holds (chunk length, chunk count) pairs."""

    content: tuple[tuple[int, int], ...]
    times: int

    def used(self) -> int:
        """Return the number of tokens in one sequence with this layout."""
        return sum(length * count for length, count in self.content)


def _find_dominant_fill(available: np.ndarray, free_space: int) -> list[int] | None:
    """Return up to two chunk lengths that dominate every other fill of `free_space`, or None if that is unproven.

    One fill dominates another if the other's chunks can be grouped so that each group fits in place of one of its own
    chunks. Swapping them then turns any optimal packing into one that contains the dominant fill.
    """
    lengths = np.flatnonzero(available[: free_space + 1])
    candidates = np.repeat(lengths, np.minimum(available[lengths], 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_idx])[pair_idx >= 0].max():
        return [largest]
    if pair_idx[-1] < 0:
        return None
    second = int(candidates[pair_idx[-1]])
    longer = candidates[candidates > second]
    return (
        [largest, second] if len(longer) < 2 or longer[:2].sum() > free_space else None
    )


def reduce_by_dominance(histogram: np.ndarray) -> tuple[list[Layout], np.ndarray]:
    """Return the layouts guaranteed to be part of some optimal packing, and the histogram of the remaining chunks.

    `histogram[n]` counts the chunks of length `n`, up to the capacity. Removing chunks only removes alternatives, so a
    dominant set is repeated until its chunks run out.
    """
    available = histogram.copy()
    capacity = len(histogram) - 1
    fixed_layouts = []
    while True:
        previous_count = len(fixed_layouts)
        for length in np.flatnonzero(available)[::-1].tolist():
            while available[length]:
                available[length] -= 1
                fill_lengths = _find_dominant_fill(available, capacity - length)
                available[length] += 1
                if fill_lengths is None:
                    break
                content = tuple(Counter([length, *fill_lengths]).items())
                num_sequences = int(
                    min(
                        available[chunk_length] // count
                        for chunk_length, count in content
                    )
                )
                for chunk_length, count in content:
                    available[chunk_length] -= num_sequences * count
                fixed_layouts.append(Layout(content, num_sequences))
        if len(fixed_layouts) == previous_count:
            return fixed_layouts, available


def best_fit_decreasing(histogram: np.ndarray) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence that can hold it.

    Sequences with the same content are filled together, so each length adds at most three layouts.
    """
    capacity = len(histogram) - 1
    bins = [(capacity, Layout((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (content, num_sequences) = bins.pop(
                bisect_left(bins, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Layout((*content, (length, per_sequence)), num_filled),
                ),
            )
            if num_filled < num_sequences:
                insort(bins, (free_space, Layout(content, num_sequences - num_filled)))
            remaining -= per_sequence * num_filled
    return [layout for _, layout in bins if layout.content]


def _slots(layouts: Sequence[Layout]) -> Iterator[dict]:
    """Yield one row per layout and chunk length, mapping a range of chunk ranks to sequences and offsets."""
    ranks, sequence_id = Counter(), 0
    for content, num_sequences in layouts:
        offset = 0
        for length, count in content:
            slot = {
                "length": length,
                "first_rank": ranks[length],
                "end_rank": ranks[length] + count * num_sequences,
            }
            yield slot | {
                "first_sequence": sequence_id,
                "each": count,
                "first_offset": offset,
            }
            ranks[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences


def pack_pieces(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence. Sequences have no gaps.

    `chunks` must have `doc_id`, `piece` and a `length` from 1 to `capacity`, as produced by `tokenize_into_chunks`; any
    other length raises ValueError. Existing `sequence_id` and `offset` columns are replaced, and all others are kept.
    Ties are broken by `doc_id` and `piece`, so the result does not depend on partitioning. Duplicate rows each get
    their own slot, and empty input gives empty output.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        chunks.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity:d}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    fixed_layouts, remainder = reduce_by_dominance(histogram)
    slots = create_literal_df(
        chunks.sparkSession,
        list(_slots(fixed_layouts + best_fit_decreasing(remainder))),
        _SLOT_SCHEMA,
    )

    # Lengths can be heavily skewed, so salt the window key and rank each length in buckets of bounded size.
    num_buckets = int(histogram.max()) // _PIECES_PER_SHARD + 256
    salted = chunks.selectExpr(
        "struct(*) AS row",
        "length",
        f"pmod(xxhash64(doc_id, piece), {num_buckets}) AS lane",
    )
    bucket_sizes = salted.groupBy("length", "lane").count()
    rank_offsets = bucket_sizes.selectExpr(
        "length",
        "lane",
        "sum(count) OVER (PARTITION BY length ORDER BY lane) - count AS before",
    )
    bucket_rank_expr = "row_number() OVER (PARTITION BY length, lane ORDER BY row.doc_id, row.piece) - 1"
    ranked = assign(
        salted.join(rank_offsets, ["length", "lane"]),
        rank=f"before + {bucket_rank_expr}",
    )
    packed = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return packed.selectExpr(
        *(f"row.{quoted(name)}" for name in chunks.columns),
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids` and the ordered `doc_ids` and `offsets` of its chunks.

    Chunks with a null in a required column are dropped, and the rest are deduplicated. Other columns are ignored, and
    empty input gives empty output.
    """
    packed = packed.select("sequence_id", "offset", "doc_id", "ids").dropna()
    sorted_chunks_expr = (
        "array_distinct(sort_array(collect_list(struct(offset, doc_id, ids))))"
    )
    grouped = packed.groupBy("sequence_id").agg(
        *to_aliased_columns(pieces=sorted_chunks_expr)
    )
    ids_expr = "aggregate(pieces.ids, CAST('' AS binary), (joined, more) -> concat(joined, more))"
    return grouped.select(
        "sequence_id",
        *to_aliased_columns(
            ids=ids_expr, doc_ids="pieces.doc_id", offsets="pieces.offset"
        ),
    )
