"""Tokenize documents into chunks of token ids that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketbook.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    slice_by_weight,
    concat_ranges,
    bounds_to_row_indices,
    slice_batches,
    to_utf8_bytes,
)
from marketbook.llm.corpus import deduplicate_by_id

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

_MAX_CACHE_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 4 << 10
_SLICE_BYTES = 4 << 20


class _WordEncoder:
    """A byte-level BPE tokenizer that caches the encoding of each distinct word.

    Byte-level BPE never merges a visible character with a following space, or a letter with following punctuation.
    Splitting a text at those boundaries therefore yields the same token ids as encoding it whole.
    """

    def __init__(self, definition: str, token_bytes: np.ndarray):
        # Import lazily: only packing needs this optional dependency, and the other operators must load without it.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.token_bytes = token_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.bounds = (
            pa.array([], pa.binary()),
            np.zeros(0, "<u4"),
            np.zeros(1, np.int64),
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. Those of the form ` word` are batched, as they never merge when concatenated."""
        is_batchable = pc.match_substring_regex(
            words.cast(pa.string()), r"^ [\pL\pN\pP\pS]+$"
        )
        words = pa.concat_arrays(
            [words.filter(is_batchable), words.filter(pc.invert(is_batchable))]
        )
        data, bounds = to_utf8_bytes(words)
        weights = np.where(
            np.arange(len(words)) < is_batchable.true_count,
            np.diff(bounds),
            _ENCODE_BATCH_BYTES,
        )
        encoded_batches = [np.zeros(0, "<u4")]
        for word_slice in slice_by_weight(weights, _ENCODE_BATCH_BYTES):
            text = (
                data[bounds[word_slice.start] : bounds[word_slice.stop]]
                .tobytes()
                .decode()
            )
            encoded_batches.append(
                np.array(
                    self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    "<u4",
                )
            )
        token_ids = np.concatenate(encoded_batches)
        word_ends = np.searchsorted(
            counts_to_bounds(self.token_bytes[token_ids]), bounds[1:]
        )
        self.bounds = np.concatenate([self.bounds, len(self.ids) + word_ends])
        self.words, self.ids = pa.concat_arrays([self.words, words]), np.concatenate(
            [self.ids, token_ids]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their per-text bounds."""
        data, bounds = to_utf8_bytes(texts)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_visible = prev_bytes - np.uint8(0x21) < 0x5E
        is_visible[1:] |= data[:-2] - np.uint8(0xC3) < 0x1D
        is_letter = (prev_bytes | np.uint8(0x20)) - np.uint8(0x61) < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_visible & (next_bytes == 0x20)) | (
            is_letter & (next_bytes - np.uint8(0x21) < 15)
        )
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_bounds).dictionary_encode()
        if self.words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_idx = (
            pc.index_in(words.dictionary, self.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        new_words = words.dictionary.filter(cache_idx < 0)
        first_new_idx = len(self.words)
        self._learn(new_words)
        cache_idx[cache_idx < 0] = (
            first_new_idx
            + pc.index_in(new_words, self.words[first_new_idx:]).to_numpy()
        )

        codes = words.indices.to_numpy()
        token_counts = np.diff(self.bounds)[cache_idx][codes]
        return (
            self.ids[concat_ranges(self.bounds[cache_idx][codes], token_counts)],
            counts_to_bounds(token_counts)[np.searchsorted(word_bounds, bounds)],
        )


def _token_byte_lengths(definition: str) -> np.ndarray:
    """Validate the tokenizer definition and return each token's length in bytes, indexed by token id."""
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s|\w[!-/]", token["content"])
        for token in added_tokens
    )
    if (
        not is_plain_byte_level
        or has_cross_word_tokens
        or spec["normalizer"]
        or spec["truncation"]
        or spec["padding"]
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves the text as it is."
        )
    lengths = {
        token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
    }
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)], np.int32
    )


def _tokenize_batches(
    definition: str,
    token_bytes: np.ndarray,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark allocates one core per task, so disable the tokenizer's thread pool to avoid oversubscribing the CPU.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    for batch in slice_batches(batches, "text", most=_SLICE_BYTES):
        encoder = encoder or _WordEncoder(definition, token_bytes)
        token_ids, bounds = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = bounds_to_row_indices(counts_to_bounds(chunk_counts))
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        ends = doc_lengths[doc_idx] - capacity * (chunk_counts[doc_idx] - 1 - chunk_idx)
        starts = np.maximum(ends - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(
                    token_ids.view(np.uint8), 4 * counts_to_bounds(ends - starts)
                ),
            }
        )


def tokenize_into_chunks(
    docs_df: DataFrame,
    capacity: int,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result into chunks of at most `capacity` tokens.

    Only longer documents are split, and only their first chunk may be short. Output columns are `doc_id`, `piece`
    (zero-based chunk index), `start` (token offset in the document), `length` and `ids` (little-endian uint32). The
    tokenizer must be a byte-level BPE in the `tokenizers` JSON format, and is loaded from `TOKENIZER_DIR` by default.

    Null or empty text yields only `end_id`. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest text. Other columns are ignored, and empty input yields no rows.
    """
    definition = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    tokenize = partial(
        _tokenize_batches, definition, _token_byte_lengths(definition), capacity, end_id
    )
    texts_df = deduplicate_by_id(docs_df).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return texts_df.mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
