"""Line-level quality filtering: remove low-quality lines, then flag documents by the fraction of text removed."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketbook.llm.arrays import (
    counts_to_bounds,
    is_space,
    to_list_array,
    merge_spans,
    mix64,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    to_struct_array,
    to_utf8_bytes,
    hash_windows,
    hash_words,
)
from marketbook.llm.corpus import apply_text_udf, expand_struct

SYMBOLS = "#*$%&|<>"
LINE_RULES = (
    "punctuation",
    "symbols",
    "shouting",
    "navigation",
    "boilerplate",
    "stutter",
    "repeated",
)

# Common web boilerplate phrases: legal footers, consent banners, script warnings and calls to action.
BOILERPLATE = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "accept all cookies",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
)

# Navigation link labels, matched only when they make up a whole line.
NAVIGATION = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "log in",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "read more",
    "back to top",
    "skip to content",
)

_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟]"""
_MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/](\s|$)"
_REPEAT_WINDOW = 8
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "base_failed boolean, kept boolean, lost_share double",
        *(f"n_{rule}_lines bigint" for rule in LINE_RULES),
        "clean_text string",
    ]
)


class QualityThresholds(NamedTuple):
    """Document-level quality thresholds, followed by line-level thresholds."""

    least_words: int = 20
    most_repeated_percent: int = 30
    most_lost_share: float = 0.4
    most_symbol_share: float = 0.1
    most_capital_share: float = 0.6
    most_echo_share: float = 0.5
    most_words_per_link: int = 4
    most_boilerplate_words: int = 30


def _count_repeated_words(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_counts = np.maximum(np.diff(bounds) - _REPEAT_WINDOW + 1, 0)
    starts = concat_ranges(bounds[:-1], ngram_counts)
    text_salts = mix64(np.arange(len(ngram_counts), dtype=np.uint64))
    ngram_hashes = hash_windows(word_hashes, _REPEAT_WINDOW)[starts] + np.repeat(
        text_salts, ngram_counts
    )
    sorted_hashes = np.sort(ngram_hashes)
    is_duplicate = pc.is_in(
        ngram_hashes,
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    ).to_numpy(zero_copy_only=False)
    span_starts, span_ends = merge_spans(
        starts[is_duplicate], starts[is_duplicate] + _REPEAT_WINDOW
    )
    return np.diff(
        np.searchsorted(concat_ranges(span_starts, span_ends - span_starts), bounds)
    )


def _match_lines(lines: pa.Array, pattern: str, mask: np.ndarray) -> np.ndarray:
    """Flag the lines selected by `mask` that match the pattern, ignoring case."""
    matches = np.zeros(len(lines), bool)
    matches[mask] = pc.match_substring_regex(
        lines.filter(mask), pattern, ignore_case=True
    )
    return matches


def _clean_batch(limits: QualityThresholds, texts: pa.Array) -> pa.Array:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_bounds = lines_by_doc.offsets.to_numpy()
    data, bounds = to_utf8_bytes(lines)
    word_hashes, word_bounds = hash_words(data, bounds)
    sum_per_line = partial(reduce_rows, np.add, bounds=bounds)
    sum_per_doc = partial(reduce_rows, np.add, bounds=doc_bounds)

    n_words = np.diff(word_bounds)
    n_chars = sum_per_line(~is_space(data) & (data >> 6 != 2))
    n_symbols = sum_per_line(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS.encode()])
    )
    n_upper = sum_per_line(data - np.uint8(65) < 26)
    n_lower = sum_per_line(data - np.uint8(97) < 26)
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR_PATTERN).to_numpy()
    is_adjacent_repeat = np.concatenate(
        [[False], word_hashes[1:] == word_hashes[:-1], [False]]
    )
    is_adjacent_repeat[word_bounds] = False
    n_adjacent_repeats = reduce_rows(np.add, is_adjacent_repeat, word_bounds)
    has_words, is_duplicate = n_words > 0, n_words > 0
    is_duplicate[
        np.unique(
            bounds_to_row_indices(doc_bounds) << 32
            | lines.dictionary_encode().indices.to_numpy(),
            True,
        )[1]
    ] = False

    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= limits.most_words_per_link * (n_separators + 1)
    )
    is_link = _match_lines(
        lines,
        rf"^\W*({'|'.join(NAVIGATION)})\W*$",
        n_words <= limits.most_words_per_link,
    )
    failures = {
        "punctuation": has_words
        & ~_match_lines(lines, _SENTENCE_END_PATTERN, has_words),
        "symbols": (n_symbols >= 3) & (n_symbols > limits.most_symbol_share * n_chars),
        "shouting": (n_upper >= 10)
        & (n_upper > limits.most_capital_share * (n_upper + n_lower)),
        "navigation": is_menu | is_link,
        "boilerplate": _match_lines(
            lines, "|".join(BOILERPLATE), n_words <= limits.most_boilerplate_words
        ),
        "stutter": (n_adjacent_repeats >= 3)
        & (n_adjacent_repeats > limits.most_echo_share * n_words),
        "repeated": is_duplicate,
    }
    is_removed = np.logical_or.reduce(list(failures.values()))

    counts = (
        *map(sum_per_doc, (n_words, n_chars, n_symbols, is_duplicate)),
        _count_repeated_words(word_hashes, word_bounds[doc_bounds]),
    )
    totals = dict(zip(_COUNT_COLUMNS, counts))
    too_repetitive = (
        100 * totals["n_repeat_words"]
        > limits.most_repeated_percent * totals["n_words"]
    )
    base_failed = (totals["n_words"] < limits.least_words) | too_repetitive
    removed_fraction = sum_per_doc(n_chars * is_removed) / np.maximum(
        totals["word_chars"], 1
    )
    return to_struct_array(
        **totals,
        base_failed=base_failed,
        kept=~base_failed & (removed_fraction <= limits.most_lost_share),
        lost_share=removed_fraction,
        **{f"n_{rule}_lines": sum_per_doc(failures[rule]) for rule in LINE_RULES},
        clean_text=pc.binary_join(
            to_list_array(
                lines.filter(~is_removed).cast(pa.string()),
                counts_to_bounds(sum_per_doc(~is_removed)),
            ),
            "\n",
        ),
    )


def clean_lines(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove lines that fail a quality rule and return each row's `doc_id`, `clean_text`, `kept` flag and metrics.

    A line is removed if it has no sentence-ending punctuation (`punctuation`), has a high ratio of `SYMBOLS` or
    uppercase letters (`symbols`, `shouting`), is a menu or a standalone link (`navigation`), is short and contains a
    boilerplate phrase (`boilerplate`), consists mostly of consecutively repeated words (`stutter`), or duplicates an
    earlier line (`repeated`). `n_<rule>_lines` counts the failures per rule; blank lines are preserved. A document is
    rejected if `lost_share`, the fraction of word characters removed, is too high, or if the original text is too short
    or too repetitive (`base_failed`).

    The remaining metrics describe the original text: `n_words` (split on ASCII whitespace), `word_chars` (characters in
    those words), `n_symbols`, `n_dup_lines` and `n_repeat_words` (words covered by an 8-gram repeated within the text).

    Rows are processed independently and in full, without a shuffle, so duplicate rows and null ids are preserved.
    Null text is treated as empty and fails the length check. Other columns are ignored, and empty input returns no rows.
    """
    return expand_struct(
        docs, apply_text_udf(partial(_clean_batch, limits), _RESULT_SCHEMA)
    )
