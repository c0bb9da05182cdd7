"""Text normalisation for benchmark matching, and splitting of benchmark items into passages."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from marketbook.llm.arrays import (
    HASH_MULTIPLIER,
    counts_to_bounds,
    mix64,
    concat_ranges,
    bounds_to_row_indices,
)

SPACE = 32

_PASSAGES_PER_SEGMENT = 64
_CASEFOLD_TABLE = np.array(
    [
        ord(char.casefold()[0]) if char.isalnum() else SPACE
        for char in map(chr, range(1 << 16))
    ],
    np.uint32,
)

# Scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


class MatchTolerance(NamedTuple):
    """Settings that define a match with a benchmark item.

    An item is split into passages of `passage_chars` characters, with a stride of a quarter of that; a shorter item is
    a single passage. One edit is allowed per `chars_per_edit` characters. Fuzzy matching would give false positives for
    items shorter than `exact_under`, so they must match exactly, and on word boundaries if their script uses spaces.
    """

    passage_chars: int = 64
    chars_per_edit: int = 12
    q: int = 9
    exact_under: int = 30

    @property
    def most_edits(self) -> int:
        """The maximum edit distance for a full-length passage."""
        return self.passage_chars // self.chars_per_edit

    @property
    def step(self) -> int:
        """The stride between consecutive passages of an item, in characters."""
        return max(self.passage_chars // 4, 1)

    def check(self) -> None:
        """Raise ValueError if the q-gram lemma would not hold for these settings."""
        if (
            not 0 < self.q < self.chars_per_edit
            or self.exact_under + 2 > self.passage_chars
        ):
            raise ValueError(
                "q must be under chars_per_edit, and exact_under at least two under passage_chars."
            )
        lengths = np.arange(max(self.exact_under, self.q), self.passage_chars + 1)
        if (lengths < self.q * (lengths // self.chars_per_edit + 1)).any():
            raise ValueError(
                "With this q and edit budget, a passage could occur without sharing a q-gram."
            )


class NormalisedTexts(NamedTuple):
    """The concatenated characters of a batch of normalised texts, and the bounds of each text.

    `origin` holds each character's position in its original text plus that text's `base` offset.
    """

    chars: np.ndarray
    bounds: np.ndarray
    origin: np.ndarray
    base: np.ndarray


class Passages(NamedTuple):
    """Ordered passages as parallel arrays. A match within `budget` edits shares at least `needed` `q`-grams."""

    segment: np.ndarray
    start: np.ndarray
    length: np.ndarray
    budget: np.ndarray
    q: np.ndarray
    needed: np.ndarray
    key: np.ndarray


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, and the bounds of each text."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), counts_to_bounds(list(map(len, texts)))


def normalise(texts: Sequence[str]) -> NormalisedTexts:
    """Case-fold the texts and collapse each run of non-alphanumeric characters into one space."""
    code_points, base = to_code_points(texts)
    chars = _CASEFOLD_TABLE.take(code_points, mode="clip")
    np.copyto(chars, code_points, where=code_points >= len(_CASEFOLD_TABLE))
    keep_mask = np.append(chars != SPACE, True)
    keep_mask[1:] |= chars != SPACE
    keep_mask[base] = True
    origin = np.flatnonzero(keep_mask[:-1])
    return NormalisedTexts(chars[origin], np.searchsorted(origin, base), origin, base)


def iter_segments(
    items: Sequence[str], tolerance: MatchTolerance
) -> Iterator[tuple[int, str]]:
    """Yield (item index, normalised segment) pairs. Segments have bounded size and cover each passage exactly once.

    Items that must match on word boundaries are padded with a space on both sides. Items without letters or digits
    are skipped.
    """
    normalised = normalise(items)
    stride = tolerance.step * _PASSAGES_PER_SEGMENT
    joined = normalised.chars.tobytes().decode("utf-32-le")
    for item_idx in range(len(items)):
        text = joined[
            normalised.bounds[item_idx] : normalised.bounds[item_idx + 1]
        ].strip(" ")
        if len(text) > tolerance.passage_chars:
            max_start = len(text) - tolerance.passage_chars
            for start in range(0, max_start + tolerance.step, stride):
                yield item_idx, text[
                    min(start, max_start) : start
                    + stride
                    - tolerance.step
                    + tolerance.passage_chars
                ]
        elif text:
            yield item_idx, (
                text
                if len(text) >= tolerance.exact_under
                or _UNSPACED_SCRIPT_PATTERN.search(text)
                else f" {text} "
            )


def split_passages(
    chars: np.ndarray, bounds: np.ndarray, tolerance: MatchTolerance
) -> Passages:
    """Split segments into passages, each with a 64-bit hash of its characters as `key`."""
    length = np.minimum(np.diff(bounds), tolerance.passage_chars)
    max_start = np.diff(bounds) - length
    counts = -(-max_start // tolerance.step) + 1
    segment = bounds_to_row_indices(counts_to_bounds(counts))
    start = bounds[segment] + np.minimum(
        tolerance.step * concat_ranges(np.zeros_like(counts), counts),
        max_start[segment],
    )
    length = length[segment]
    key = np.zeros(len(start), np.uint64)
    for offset in range(length.max(initial=0)):
        key = np.where(
            offset < length,
            mix64(key + HASH_MULTIPLIER + chars.take(start + offset, mode="clip")),
            key,
        )

    is_exact = (length < tolerance.exact_under) | (
        (length < tolerance.passage_chars) & (chars[start] == SPACE)
    )
    max_edits = np.where(is_exact, 0, length // tolerance.chars_per_edit)
    q = np.minimum(length, tolerance.q)
    return Passages(
        segment,
        start,
        length,
        max_edits,
        q,
        length + 1 - q * (max_edits + 1),
        key.view(np.int64),
    )
