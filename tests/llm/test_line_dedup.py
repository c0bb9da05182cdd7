"""Tests for content-defined chunking and chunk deduplication against a Python reference implementation."""

from itertools import pairwise

import pytest
import xxhash

from marketbook.functions.sql import assign
from marketbook.llm import line_dedup, queries
from marketbook.llm.line_dedup import (
    hash_lines,
    build_line_chunks,
    remove_repeated_chunks,
)
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_id_text_pairs,
    generate_text,
    has_python_operator,
)

BLOCK = [generate_text(seed, 6) for seed in range(100, 160)]


def chunks(lines: list[str], radius: int = 1) -> set[tuple[int, int]]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in lines]
    spans = set()
    for salt in range(1, 5):
        pairs = [
            ((left << 1 ^ right ^ salt) % 2**64).to_bytes(8, "little")
            for left, right in pairwise(hashes)
        ]
        rolling_hashes = {
            i: int.from_bytes(xxhash.xxh64_digest(pair, 42), signed=True)
            for i, pair in enumerate(pairs, 1)
        }
        boundaries = [0]
        for i in rolling_hashes:
            neighbors = [
                rolling_hashes.get(i + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
            if i - boundaries[-1] == 8 * radius or all(
                neighbor and rolling_hashes[i] < neighbor for neighbor in neighbors
            ):
                boundaries.append(i)
        spans.update(pairwise([*boundaries, len(lines)]))
    return {
        (start, end)
        for start, end in spans
        if sum(bool(line.strip(" \t\r")) for line in lines[start:end]) > 1
    }


def brute_force_dedup(texts: dict[int, str]) -> dict[int, str]:
    first_occurrences, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = dict(enumerate(text.split("\n"))), set()
        for start, end in sorted(chunks(list(lines.values()))):
            source_lines, source_start = first_occurrences.setdefault(
                tuple(map(lines.get, range(start, end))), (lines, start)
            )
            if source_lines is not lines or source_start != start:
                for scan_range in (
                    range(start, end + 10),
                    range(start, start - 11, -1),
                ):
                    for i in scan_range:
                        if i not in lines or lines[i] != source_lines.get(
                            i - start + source_start
                        ):
                            break
                        duplicate_indices.add(i)
        result[doc_id] = "\n".join(
            line for i, line in lines.items() if i not in duplicate_indices
        )
    return result


@pytest.mark.parametrize("radius", [1, 2])
def test_chunks_cover_all_lines_and_are_shift_invariant(spark, radius):
    texts = {
        shift: [generate_text(seed + 10 * shift, 5) for seed in range(shift)] + BLOCK
        for shift in range(6)
    }
    docs = make_documents_df(
        spark, [(shift, "\n".join(lines)) for shift, lines in texts.items()]
    )
    rows = build_line_chunks(hash_lines(docs), radius).collect()
    interior_spans = {
        (start, end) for start, end in chunks(BLOCK, radius) if start > 8 * radius
    }
    for shift, lines in texts.items():
        spans = {(row.start, row.end) for row in rows if row.doc_id == shift}
        assert spans == chunks(lines, radius) and {
            i for span in spans for i in range(*span)
        } == {*range(len(lines))}
        assert (
            len(interior_spans) > 8
            and {(start + shift, end + shift) for start, end in interior_spans} <= spans
        )


def test_fully_removes_short_duplicate_blocks_between_unique_lines(spark):
    def make_text(length: int, block: int, copy: int) -> str:
        unique_lines = [
            f"line {i} of copy {copy} of block {block} of {length}" for i in range(8)
        ]
        shared_lines = [f"line {i} of block {block} of {length}" for i in range(length)]
        return "\n".join(unique_lines[: 3 + copy] + shared_lines + unique_lines[5:])

    cases = [
        (length, block, copy)
        for copy in (0, 1)
        for length in (6, 10)
        for block in range(100)
    ]
    texts = {doc_id: make_text(*case) for doc_id, case in enumerate(cases)}
    rows = remove_repeated_chunks(
        make_documents_df(spark, texts.items()), count_as="lost"
    ).collect()
    assert {row.doc_id: row.text for row in rows} == brute_force_dedup(texts)
    assert all(
        row.lost in (0, cases[row.doc_id][0] * cases[row.doc_id][2]) for row in rows
    )
    assert (
        sum(row.lost == 10 for row in rows) >= 97
        and sum(row.lost == 6 for row in rows) >= 90
    )


def test_long_run_of_identical_lines_is_reduced_to_first_chunk(spark):
    texts = {
        doc_id: "\n".join([f"top {doc_id}", *["same"] * 500, f"bottom {doc_id}"])
        for doc_id in (1, 2)
    }
    result = dict(
        collect_id_text_pairs(
            remove_repeated_chunks(make_documents_df(spark, texts.items()))
        )
    )
    assert (
        result == brute_force_dedup(texts)
        and 2 <= result[1].count("same") <= 16
        and result[2] == "top 2\nbottom 2"
    )


def test_long_document_is_chunked_without_truncation(spark):
    docs = make_documents_df(spark, [(1, "\n".join(map(str, range(200_000))))])
    assert build_line_chunks(hash_lines(docs)).selectExpr(
        "max(end)", "max(size(before))"
    ).first() == (200_000, 10)


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    def hash_lines_to_zero(docs):
        return assign(hash_lines(docs), hashes="transform(hashes, hash -> 0L)")

    monkeypatch.setattr(line_dedup, "hash_lines", hash_lines_to_zero)
    rows = [(1, "a\nb"), (2, "a\nc"), (3, "a\nb")]
    assert collect_id_text_pairs(
        remove_repeated_chunks(make_documents_df(spark, rows))
    ) == [*rows[:2], (3, "")]


def test_rejects_count_column_name_collision(odd_docs):
    with pytest.raises(ValueError, match="already have"):
        remove_repeated_chunks(odd_docs, count_as="Size")


def test_removes_shifted_block_from_later_documents_and_keeps_unique_lines(spark):
    unique_lines = {
        doc_id: [generate_text(10 * doc_id + line, 5) for line in range(doc_id)]
        for doc_id in range(1, 6)
    }
    texts = {
        doc_id: "\n".join([*lines, *BLOCK, f"The end of {doc_id}."])
        for doc_id, lines in unique_lines.items()
    }
    for row in remove_repeated_chunks(
        make_documents_df(spark, texts.items()), count_as="lost"
    ).collect():
        lines = row.text.split("\n")
        assert (
            lines[: row.doc_id] == unique_lines[row.doc_id]
            and lines[-1] == f"The end of {row.doc_id}."
        )
        assert row.lost == row.doc_id + 61 - len(lines) and (
            row.lost == 0 if row.doc_id == 1 else row.lost > 48
        )


def test_keeps_single_line_duplicates(spark):
    rows = [
        (1, "Same line."),
        (2, "Same line."),
        (3, "Same line.\n"),
        (4, "Same line.\n"),
        (5, "Same line.\nOther."),
    ]
    assert (
        collect_id_text_pairs(remove_repeated_chunks(make_documents_df(spark, rows)))
        == rows
    )


def test_sample_dedup_keeps_first_occurrence_of_each_chunk(
    spark, sample_dir, sample_texts
):
    expected = brute_force_dedup(sample_texts)
    result = queries.line_dedup(spark, sample_dir)
    assert (
        {row.doc_id: row.text for row in result.collect()} == expected != sample_texts
    )
    assert not has_python_operator(result)


def test_keeps_edge_case_rows_and_empties_long_duplicate(spark):
    invalid_id_rows = [(20, "one\ntwo")] * 2 + [(None, "one\ntwo")]
    result = collect_id_text_pairs(
        remove_repeated_chunks(
            make_documents_df(
                spark, [*EDGE_CASE_ROWS, *invalid_id_rows, (21, LONG_TEXT)]
            )
        )
    )
    assert result == sorted([*EDGE_CASE_ROWS, *invalid_id_rows, (21, "")], key=repr)


def test_empty_input_returns_no_rows(no_docs):
    assert collect_id_text_pairs(remove_repeated_chunks(no_docs)) == []
