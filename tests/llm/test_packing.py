"""Tests that token chunks match the tokenizer's output and that sequence packing is valid and space-efficient."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketbook.llm import queries
from marketbook.llm.packing import (
    Layout,
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    reduce_by_dominance,
)
from marketbook.llm.tokens import TOKENIZER_FILE, tokenize_into_chunks
from tests.llm.documents import EDGE_CASE_ROWS, get_texts_by_id, make_documents_df


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def expected_pieces(texts: dict[int, str], capacity: int) -> dict[tuple, bytes]:
    chunks = {}
    for doc_id, text in texts.items():
        token_ids = [*tokenizer().encode(text, add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks[doc_id, chunk_index, start, end - start] = np.array(
                token_ids[start:end], "<u4"
            ).tobytes()
    return chunks


def min_bin_count(lengths: list[int], capacity: int) -> int:
    states = {()}
    for length in lengths:
        states_with_new_bin = [(*state, 0) for state in states]
        candidates = (
            (*bins[:i], bins[i] + length, *bins[i + 1 :])
            for bins in states_with_new_bin
            for i in range(len(bins))
        )
        states = {
            tuple(sorted(filter(None, bins)))
            for bins in candidates
            if max(bins) <= capacity
        }
    return min(map(len, states))


def flatten_layout_lengths(layouts: list[Layout]) -> list[int]:
    return [
        length
        for content, repeats in layouts
        for length, count in content
        for _ in range(count * repeats)
    ]


def assert_gapless(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 9).flatmap(
        lambda min_length: st.lists(st.integers(min_length, 24), max_size=9)
    )
)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_layouts, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=31)
    )
    remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
    assert Counter(
        flatten_layout_lengths(fixed_layouts) + remaining_lengths
    ) == Counter(lengths)
    assert all(layout.used() <= 30 for layout in fixed_layouts)
    assert sum(layout.times for layout in fixed_layouts) + min_bin_count(
        remaining_lengths, 30
    ) == min_bin_count(lengths, 30)


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed_layouts, remaining_counts = reduce_by_dominance(
        np.bincount([99, 70, 30, 50, 26, 23], minlength=101)
    )
    assert [flatten_layout_lengths([layout]) for layout in fixed_layouts] == [
        [99],
        [70, 30],
        [50, 26, 23],
    ] and not remaining_counts.any()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max((load for load in bins if load + length <= 20), default=0)
        if best_fit_load:
            bins.remove(best_fit_load)
        bins.append(best_fit_load + length)
    layouts = best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=21))
    assert sorted(
        layout.used() for layout in layouts for _ in range(layout.times)
    ) == sorted(bins)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = np.random.default_rng(1).integers(1, 2_000_000_000, 1025) * (
        np.arange(1025) > 0
    )
    fixed_layouts, remaining_counts = reduce_by_dominance(histogram)
    assert len(fixed_layouts + best_fit_decreasing(remaining_counts)) < 4 * 1024


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_texts):
    rows = queries.best_fit_packing(spark, sample_dir).collect()
    expected = {
        key: zlib.crc32(token_ids)
        for key, token_ids in expected_pieces(sample_texts, 1024).items()
    }
    assert (
        len(rows) == len(expected)
        and {tuple(row[:4]): row.ids_crc32 for row in rows} == expected
    )
    assert assert_gapless(rows, 1024) <= 1.01 * sum(row.length for row in rows) / 1024


def test_chunks_match_full_text_tokenization_with_irregular_whitespace(spark):
    parts = [
        *" \n\t  　\x85\x1c.,!'-é日😀7",
        " ",
        "  ",
        "'s",
        "'ll",
        "word",
        "It",
        "<|endoftext|>",
    ]
    texts = {
        seed: "".join(random.Random(seed).choices(parts, k=seed % 40))
        for seed in range(3000)
    }
    rows = tokenize_into_chunks(make_documents_df(spark, texts.items()), 16).collect()
    assert {tuple(row[:4]): row.ids for row in rows} == expected_pieces(texts, 16)


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs):
    packed_chunks = pack_pieces(tokenize_into_chunks(odd_docs, 512), 512)
    rows = packed_chunks.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_chunks).collect()
    }
    assert assert_gapless(rows, 512) == len(sequences)
    unpacked_chunks = {
        tuple(row[:4]): sequences[row.sequence_id].ids[4 * row.offset :][
            : 4 * row.length
        ]
        for row in rows
    }
    assert unpacked_chunks == expected_pieces(get_texts_by_id(EDGE_CASE_ROWS), 512)


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, id % 50 + 1, 7) AS length"
    )
    chunks = chunks.selectExpr(
        "*", "'extra' AS rank", "'extra' AS row", "'extra' AS offset"
    )
    rows, repartitioned_rows = (
        sorted(pack_pieces(chunks.repartition(num_partitions), 50).collect())
        for num_partitions in (1, 5)
    )
    assert (
        rows == repartitioned_rows
        and assert_gapless(rows, 50)
        and {(row.rank, row.row) for row in rows} == {("extra", "extra")}
    )


def test_sequence_assembly_ignores_incomplete_and_duplicate_chunks(spark):
    rows = [
        (0, 1, 8, b"bbbb"),
        (0, 0, 7, b"aaaa"),
        (0, 0, 7, b"aaaa"),
        (0, 2, 9, None),
        (None, 0, 9, b"cccc"),
    ]
    packed_chunks = spark.createDataFrame(
        rows, "sequence_id bigint, offset bigint, doc_id bigint, ids binary"
    )
    assert assemble_sequences(packed_chunks).collect() == [
        (0, b"aaaabbbb", [7, 8], [0, 1])
    ]
    assert assemble_sequences(packed_chunks.limit(0)).collect() == []


def test_empty_input_returns_empty_plan(no_docs):
    assert queries.build_packing_plan(no_docs).collect() == []


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_chunks(
            no_docs, 8, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
