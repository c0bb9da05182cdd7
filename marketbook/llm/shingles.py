"""Word n-gram (shingle) sets for measuring document similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from marketbook.llm.arrays import (
    counts_to_bounds,
    mix64,
    concat_ranges,
    to_utf8_bytes,
    hash_windows,
    hash_words,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text bounds.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words produces a single
    shingle, and a text with no words produces none.
    """
    data, bounds = to_utf8_bytes(texts)
    word_hashes, bounds = hash_words(
        data | ((data - np.uint8(65) < 26).view(np.uint8) << 5), bounds
    )
    word_counts = np.diff(bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(bounds[1:], padding), 0)
    word_counts = word_counts + padding

    shingle_counts = np.maximum(word_counts - width + 1, 0)
    shingles = mix64(
        hash_windows(word_hashes, width)[
            concat_ranges(counts_to_bounds(word_counts)[:-1], shingle_counts)
        ]
    )
    bounds = counts_to_bounds(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def shingle_sets_per_text(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the hashes from `shingle_sets` as one array per text."""
    shingles, bounds = shingle_sets(texts, width)
    return np.split(shingles, bounds[1:-1])


def contains(sorted_set: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the shingles present in `sorted_set`, which must be sorted and non-empty."""
    return (
        sorted_set.take(np.searchsorted(sorted_set, shingles), mode="clip") == shingles
    )
