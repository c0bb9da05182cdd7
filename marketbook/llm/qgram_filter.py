"""Approximate matching of benchmark passages in text, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of `n` characters that matches with at most `k` edits shares at least `n + 1 - q(k + 1)`
q-grams with the matched text, all on `k + 1` adjacent diagonals. The lemma is applied twice, with no false negatives:

- A `QGramBitmap` records only which q-grams occur in the benchmark. It selects the excerpts that have enough of them.
- A `PassageIndex` counts them per passage in diagonal bands, which overlap by half, and aligns the bands that pass.

See Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length" (2006).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketbook.llm.arrays import (
    counts_to_bounds,
    merge_spans,
    slice_by_weight,
    concat_ranges,
    find_run_bounds,
    hash_windows,
)
from marketbook.llm.passages import (
    SPACE,
    NormalisedTexts,
    Passages,
    MatchTolerance,
    to_code_points,
    split_passages,
    normalise,
)

EXCERPT_CHARS = 512

_OUT_OF_BOUNDS = np.uint32(0xFFFFFFFF)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 13


class QGramBitmap(NamedTuple):
    """A bitmap of hashed `q`-grams from the passages that require at least `needed` shared q-grams to match."""

    q: int
    needed: int
    bits: np.ndarray

    def _slots(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = hash_windows(chars, self.q) >> 30 - len(self.bits).bit_length()
        return slots >> 3, np.uint8(1) << (slots.astype(np.uint8) & 7)

    def add(self, segments: Sequence[str]) -> None:
        """Set the bits for all q-grams in the segments."""
        chars, bounds = to_code_points(segments)
        (byte_idx, bit_mask), starts = self._slots(chars), concat_ranges(
            bounds[:-1], np.diff(bounds) - self.q + 1
        )
        np.bitwise_or.at(self.bits, byte_idx[starts], bit_mask[starts])

    def suspects(self, chars: np.ndarray, window_size: int) -> np.ndarray:
        """Return the hit positions that start a window of `window_size` characters with at least `needed` hits."""
        byte_idx, bit_mask = self._slots(chars)
        hits = np.flatnonzero(self.bits.take(byte_idx) & bit_mask > 0)
        last_hits = hits[self.needed - 1 :]
        return hits[: len(last_hits)][
            last_hits - hits[: len(last_hits)] <= window_size - self.q
        ]


def excerpts(
    texts: pa.Array, screens: Sequence[QGramBitmap], tolerance: MatchTolerance
) -> tuple[np.ndarray, dict]:
    """Return the row index, `offset` and `excerpt` of each text region that the bitmaps cannot rule out.

    Every passage match is fully contained in some excerpt. Excerpts are aligned to fixed-size blocks from the start of
    their text, so duplicate texts and repeated blocks within a text produce identical excerpts.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    text = normalise(padded)
    window_size = tolerance.passage_chars + tolerance.most_edits
    positions = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(bitmap.suspects(text.chars, window_size) for bitmap in screens),
        ]
    )
    row = np.searchsorted(text.bounds, positions, "right") - 1
    block_start = positions - (positions - text.bounds[row]) % EXCERPT_CHARS
    block_start = np.unique(block_start[find_run_bounds(block_start)[:-1]])
    row = np.searchsorted(text.bounds, block_start, "right") - 1
    first = (
        text.origin[np.maximum(block_start - window_size, text.bounds[row])]
        - text.base[row]
    )
    last = (
        text.origin[
            np.minimum(block_start + EXCERPT_CHARS + window_size, text.bounds[row + 1])
            - 1
        ]
        - text.base[row]
    )
    excerpt_texts = [
        padded[i][start : end + 1]
        for i, start, end in zip(row.tolist(), first.tolist(), last.tolist())
    ]
    return row, {"offset": first - 1, "excerpt": pa.array(excerpt_texts, pa.string())}


class _Postings:
    """An inverted index for one q-gram length: positions (`places`) sorted by hash and bucketed by its top bits."""

    def __init__(self, chars: np.ndarray, passages: Passages, q: int):
        has_q = passages.q == q
        starts, ends = merge_spans(
            passages.start[has_q], (passages.start + passages.length)[has_q] - q + 1
        )
        positions = concat_ranges(starts, ends - starts)
        hashes = hash_windows(chars, q)[positions]
        segments = passages.segment[
            np.searchsorted(passages.start, positions, "right") - 1
        ]
        order = np.argsort(hashes)
        num_bits = min(len(positions).bit_length() + 3, 23)
        self.q = q
        self.places = positions[order]
        self.segments = segments[order]
        self.hashes = hashes[order]
        self.shift = 32 - num_bits
        self.sizes = np.bincount(hashes >> self.shift, minlength=1 << num_bits).astype(
            np.int32
        )
        self.directory = counts_to_bounds(self.sizes).astype(np.int32)

    def hits(
        self, chars: np.ndarray, window_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text position, indexed position and segment of each shared q-gram, in bounded batches."""
        hashes = hash_windows(chars, self.q)
        counts = self.sizes[hashes >> self.shift]
        candidate_pos = np.flatnonzero(counts > 0)
        for batch in slice_by_weight(counts[candidate_pos], _HITS_AT_ONCE):
            # Overlap each batch with the next, so that every match is fully contained in some batch.
            text_pos = candidate_pos[batch.start : batch.stop + window_size]
            posting_idx = concat_ranges(
                self.directory[hashes[text_pos] >> self.shift], counts[text_pos]
            )
            text_pos = np.repeat(text_pos, counts[text_pos])
            is_match = self.hashes[posting_idx] == hashes[text_pos]
            yield text_pos[is_match], self.places[posting_idx[is_match]], self.segments[
                posting_idx[is_match]
            ]


class PassageIndex:
    """A q-gram index over the distinct passages of the given segments."""

    def __init__(self, segments: Sequence[str], tolerance: MatchTolerance):
        self._chars, bounds = to_code_points(segments)
        passages = split_passages(self._chars, bounds, tolerance)
        distinct = np.sort(np.unique(passages.key, return_index=True)[1])
        self._passages = Passages(*(field[distinct] for field in passages))
        self._postings = [
            _Postings(self._chars, self._passages, q)
            for q in np.unique(passages.q).tolist()
        ]
        self._stride = tolerance.most_edits + 1
        self._span = tolerance.passage_chars + tolerance.most_edits

    def _candidates(
        self,
        text: NormalisedTexts,
        text_pos: np.ndarray,
        place: np.ndarray,
        segment: np.ndarray,
    ) -> np.ndarray:
        """Return the passage, text row and lowest diagonal of each band whose hits reach the q-gram threshold."""
        passages, shift = self._passages, len(self._chars)
        bin_keys = segment << 32 | (text_pos - place + shift) // self._stride
        order = np.argsort(bin_keys)
        runs = find_run_bounds(bin_keys[order])
        bins = bin_keys[order[runs[:-1]]]
        hit_counts = np.diff(runs)
        hit_counts[:-1] += np.diff(runs)[1:] * (np.diff(bins) == 1)
        passing = np.flatnonzero(hit_counts >= passages.needed.min())
        passing = passing[
            hit_counts[passing]
            >= passages.needed[np.searchsorted(passages.segment, bins[passing] >> 32)]
        ]

        hit = order[concat_ranges(runs[passing], hit_counts[passing])]
        band = np.repeat(bins[passing] & 0xFFFFFFFF, hit_counts[passing])
        first = np.searchsorted(
            passages.start + passages.length - passages.q, place[hit]
        )
        num_passages = np.searchsorted(passages.start, place[hit], "right") - first
        row = np.searchsorted(text.bounds, text_pos[hit], "right") - 1
        votes = np.array(
            [
                concat_ranges(first, num_passages),
                np.repeat(row, num_passages),
                np.repeat(band, num_passages),
            ]
        )
        votes = votes[:, np.lexsort(votes)]
        runs = find_run_bounds(*votes)
        passage, row, band = votes[
            :, runs[:-1][np.diff(runs) >= passages.needed[votes[0, runs[:-1]]]]
        ]
        return np.array([passage, row, band * self._stride - shift])

    def _align(
        self,
        text: NormalisedTexts,
        passage: np.ndarray,
        row: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Run banded alignment and return the end, edit distance, passage and text row of candidates within budget."""
        start = self._passages.start[passage]
        length = self._passages.length[passage]
        # A band with no hits in its lower half is never a candidate, so the band above it covers that half too.
        width = 3 * self._stride
        window_start = start + diagonal - self._stride
        positions = window_start + np.arange(length.max() + width)[:, None]
        in_bounds = (positions >= text.bounds[row]) & (positions < text.bounds[row + 1])
        window = np.where(
            in_bounds, text.chars.take(positions, mode="clip"), _OUT_OF_BOUNDS
        )

        gap_costs = np.arange(width, dtype=np.int16)[:, None]
        costs, final_costs = np.zeros((2, width, len(passage)), np.int16)
        for i in range(length.max()):
            next_costs = costs + (
                window[i : i + width] != self._chars.take(start + i, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
            np.copyto(final_costs, costs, where=length == i + 1)
        edits = final_costs.min(axis=0)
        matches = np.array(
            [window_start + length + final_costs.argmin(axis=0), edits, passage, row]
        )
        return matches[:, edits <= self._passages.budget[passage]]

    def _occurrences(self, text: NormalisedTexts) -> np.ndarray:
        """Return the best match of each passage in each text, in the format of `_align` and ordered by text."""
        matches = [np.zeros((4, 0), np.int64)]
        for hits in (
            hits
            for postings in self._postings
            for hits in postings.hits(text.chars, self._span)
        ):
            candidates = self._candidates(text, *hits)
            for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                matches.append(
                    self._align(
                        text, *candidates[:, start : start + _ALIGNMENT_BATCH_SIZE]
                    )
                )
        matches = np.concatenate(matches, axis=1)
        matches = matches[:, np.lexsort(matches)]
        return matches[:, find_run_bounds(*matches[2:])[:-1]]

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Return the row index, `passage`, `edits`, `start` and `end` of the best match of each passage in each text.

        Duplicate texts are searched only once.
        """
        encoded = texts.dictionary_encode()
        text = normalise(encoded.dictionary.to_pylist())
        codes = encoded.indices.to_numpy()
        end, edits, passage, row = self._occurrences(text)
        start = self._passages.start[passage]
        length = self._passages.length[passage]
        endpoints = end - length + (self._chars[start] == SPACE), end - 1 - (
            self._chars[start + length - 1] == SPACE
        )
        first, last = (
            text.origin[np.clip(endpoints, text.bounds[row], text.bounds[row + 1] - 1)]
            - text.base[row]
        )
        columns = {
            "passage": self._passages.key[passage],
            "edits": edits,
            "start": first,
            "end": last + 1,
        }

        match_bounds = np.searchsorted(row, np.arange(len(text.bounds)))
        counts = np.diff(match_bounds)[codes]
        match_idx = concat_ranges(match_bounds[codes], counts)
        return np.repeat(np.arange(len(texts)), counts), {
            name: values[match_idx] for name, values in columns.items()
        }
