"""Content-defined anchors: one substring per sliding window, selected using only the window's content.

Identical windows have identical anchors, and adjacent windows usually share one. An anchor can therefore serve as the
partition key that colocates a run of windows with all their duplicates, and a run with a unique anchor cannot contain
a duplicate. Anchors are selected with the mod-minimizer of Groot Koerkamp and Pibiri (2024): 50-byte windows get
29-byte anchors, about 15 bytes apart.
"""

from typing import NamedTuple

import numpy as np

from marketbook.llm.arrays import HASH_MULTIPLIER, mix64, sliding_uint64, concat_ranges

MIN_WIDTH, MAX_WIDTH = 16, 500

_CHUNK_SIZE = 1 << 15
_NO_WINDOW = 254


class AnchorRuns(NamedTuple):
    """Runs of `count` consecutive windows in text `row`, starting at byte `start`, sharing an `anchor` with hash `key`."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def hash_substrings(
    uint64_view: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset. `length` must be at least 8."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes + HASH_MULTIPLIER + uint64_view[starts + offset])
    return hashes


def _find_anchor_offsets(
    uint64_view: np.ndarray, width: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor offset: the position of its minimum-hash t-mer, modulo `num_candidates`."""
    num_tmers = 2 * num_candidates
    multiplier = HASH_MULTIPLIER << np.uint64(8 * (8 - (width - num_tmers + 1)))
    offsets = np.full(len(uint64_view) + 1, _NO_WINDOW, np.uint8)
    index = np.arange(_CHUNK_SIZE + num_tmers, dtype=np.uint32)
    for start in range(0, len(uint64_view) - width + 1, _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, len(uint64_view) - width + 1 - start)
        minima = (
            uint64_view[start : start + count + num_tmers - 1] * multiplier
            >> np.uint64(48)
        ).astype(np.uint32) << 16
        minima |= index[: len(minima)]
        span = 1
        while span < num_tmers:
            step = min(span, num_tmers - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        min_positions = (minima - index[:count]).astype(np.uint16)
        offsets[start : start + count] = np.minimum(
            min_positions, min_positions - np.uint16(num_candidates)
        )
    return offsets


def find_anchor_runs(data: np.ndarray, bounds: np.ndarray, width: int) -> AnchorRuns:
    """Group `width`-byte windows into runs that share an anchor, excluding windows that cross a text boundary."""
    uint64_view = sliding_uint64(data)
    num_candidates = (width - 6) // 2
    offsets = _find_anchor_offsets(uint64_view, width, num_candidates)
    tail_lengths = np.minimum(np.diff(bounds), width - 1)
    offsets[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW
    run_bounds = np.flatnonzero(
        np.concatenate([[True], offsets[1:] + np.uint8(1) != offsets[:-1]])
    )
    is_valid = offsets[run_bounds[:-1]] != _NO_WINDOW
    start = run_bounds[:-1][is_valid]
    count = np.diff(run_bounds)[is_valid]
    anchor = start + offsets[start]
    key = hash_substrings(uint64_view, anchor, width - num_candidates + 1)
    return AnchorRuns(
        np.searchsorted(bounds, start, "right") - 1, start, count, anchor, key
    )
