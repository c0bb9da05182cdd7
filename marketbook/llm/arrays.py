"""NumPy helpers for the batches of text that a task holds.

Ragged data is a flat array with `bounds`: row `i` owns `flat[bounds[i]:bounds[i + 1]]`.
"""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """The bounds of rows with these numbers of elements."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each start, so many consecutive numbers, all in one array."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no column changes."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(edge)


def reduce_rows(
    operation: np.ufunc, flat: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Each row's elements combined by the operation, and 0 for an empty row. Booleans count as numbers."""
    filled = np.diff(bounds) > 0
    result = np.zeros(len(filled), np.int64 if flat.dtype == bool else flat.dtype)
    result[filled] = operation.reduceat(flat, bounds[:-1][filled], dtype=result.dtype)
    return result


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans cover, in order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    return starts[gap[:-1]], ends[gap[1:]]


def slice_by_weight(weights: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most `most`, or hold a single heavier row."""
    bounds, start = counts_to_bounds(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, and 0 for a null one."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would keep the peak of every allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def slice_batches(
    batches: Iterator[pa.RecordBatch], *texts: str, most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the named columns hold about `most` bytes. A text is never cut."""
    for batch in batches:
        release_memory()
        for rows in slice_by_weight(
            sum(byte_lengths(batch[name]) for name in texts), most
        ):
            yield batch[rows]
    release_memory()


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Batches that are sorted by a key, cut anew so that the rows of a key stay together."""
    waiting, last_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or waiting and keys[-1] != last_key:
            yield pa.Table.from_batches([*waiting, batch[:last_group]])
            waiting = []
        waiting.append(batch[last_group:])
        last_key = keys[-1]
    if waiting:
        yield pa.Table.from_batches(waiting)
    release_memory()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts and their bounds. A null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Ragged bytes as an Arrow array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Ragged values as an Arrow array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns as an Arrow array of structs."""
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a number. Bytes past the end are 0."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each run of bytes between ASCII white space, and the bounds of each text's words."""
    inside = np.concatenate([[False], ~is_space(data), [False]])
    joined = inside[:-1] & inside[1:]
    joined[bounds] = False
    starts = np.flatnonzero(inside[1:] & ~joined)
    lengths = np.flatnonzero(inside[:-1] & ~joined) - starts

    eights = sliding_uint64(data)
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    more = (lengths[long] - 1) // 8
    word = np.repeat(long, more)
    skipped = 8 * concat_ranges(np.ones_like(more), more)
    rest = (
        eights[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
    )
    hashes[long] += reduce_rows(
        np.add,
        mix64(mix64(rest) + skipped.astype(np.uint64) * HASH_MULTIPLIER),
        counts_to_bounds(more),
    )
    return mix64(hashes), np.searchsorted(starts, bounds)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every `width` consecutive unsigned numbers."""
    count = max(len(values) - width + 1, 0)
    factor = HASH_MULTIPLIER.astype(values.dtype)
    hashes = np.zeros(count, values.dtype)
    for place in range(width):
        hashes += values[place : place + count]
        hashes *= factor
    return hashes
