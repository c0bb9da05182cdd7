"""Test passage deduplication against a brute-force reference that indexes every byte window."""

import hashlib
import random
import re
from pathlib import Path

import pytest

from marketbook.llm import queries, suffix_dedup, suffix_levels, suffix_matches
from marketbook.llm.suffix_dedup import SuffixIndex, remove_repeated_passages
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    get_texts_by_id,
    make_documents_df,
    generate_text,
    replace_words,
)


def brute_force_dedup(texts: dict[int, str], width: int = 50) -> dict[int, tuple]:
    first_doc_by_window, result = {}, {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(data, duplicate_mask)
                if not is_duplicate
            ),
        )
    return result


def outcome(result_df) -> dict[int, tuple]:
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_bytes, [tuple(span) for span in row.removed], row.kept)
        for row in rows
    }


def removed(docs_df, width: int = 50, batches: int = 1) -> dict[int, tuple]:
    return outcome(remove_repeated_passages(docs_df, width, batches))


def test_incremental_batches_match_single_run_and_merge_equal_sized_levels(
    spark, tmp_path
):
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {replace_words(generate_text(-1 - doc_id % 23, 40), 2, doc_id)}"
        for doc_id in range(80)
    }
    texts[79] = texts[0]
    expected = brute_force_dedup(texts)
    level_dirs = []
    for batch_id, level_sizes in enumerate([[1], [2], [2, 1], [4]]):
        index, doc_ids = SuffixIndex(spark, str(tmp_path)), range(
            20 * batch_id, 20 * batch_id + 20
        )
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")
        }
        index.add(
            make_documents_df(spark, [(doc_id, texts[doc_id]) for doc_id in doc_ids])
        )
        assert outcome(index.cleaned(-1)) == {
            doc_id: expected[doc_id] for doc_id in doc_ids
        }
        assert [level["batches"] for level in index.levels()] == level_sizes
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
        )
        level_dirs.append([level["folder"] for level in index.levels()])

    assert outcome(index.cleaned()) == expected and level_dirs[2][0] == level_dirs[1][0]
    assert (
        index.levels()[0]["suffixes"]
        < sum(size for size, _, _ in expected.values()) / 10
    )
    assert index.unused_folders() == sorted(
        f"file:{tmp_path}/{name}" for name in {*level_dirs[0], *level_dirs[2]}
    )
    with pytest.raises(ValueError, match="must exceed 79"):
        index.add(make_documents_df(spark, [(79, "again")]))
    with pytest.raises(ValueError, match="made for 50"):
        SuffixIndex(spark, str(tmp_path), 60)


def test_batch_can_be_retried_after_partial_metadata_write(
    spark, tmp_path, monkeypatch
):
    def write_partial_and_interrupt(spark, path: str, text: str) -> None:
        (tmp_path / "notes").mkdir()
        (tmp_path / "notes" / Path(path).name).write_text(text[:20])
        raise KeyboardInterrupt

    texts = {1: generate_text(1, 30), 2: f"Again: {generate_text(1, 30)}"}
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(suffix_dedup.files, "write_note", write_partial_and_interrupt)
        SuffixIndex(spark, str(tmp_path)).add(make_documents_df(spark, texts.items()))
    SuffixIndex(spark, str(tmp_path)).add(make_documents_df(spark, texts.items()))
    cleaned_df = SuffixIndex(spark, str(tmp_path)).cleaned()
    assert outcome(cleaned_df) == brute_force_dedup(texts)
    assert (
        "Bucketed: true" in cleaned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=50))
    texts = {
        7: f"<{passage}>{passage}",
        8: f"({passage[:49]})",
        9: f"[{passage}]",
        3: passage[:25],
        4: passage[25:],
    }
    result = removed(make_documents_df(spark, texts.items()))
    assert {doc_id: spans for doc_id, (_, spans, _) in result.items() if spans} == {
        9: [(1, 51)]
    }
    assert result[9][2] == b"[]"


@pytest.mark.parametrize(
    ("width", "hot", "size", "batches"),
    [(50, 8192, 8192, 1), (50, 4, 16, 3), (17, 30, 64, 2)],
)
def test_overlapping_duplicates_match_brute_force(
    spark, monkeypatch, width, hot, size, batches
):
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", hot)
    monkeypatch.setattr(suffix_levels, "_SUFFIXES_PER_PAGE", size)
    monkeypatch.setattr(suffix_matches, "WINDOWS_PER_SHARD", size)
    rng = random.Random(width)
    parts = [generate_text(seed, seed) for seed in range(1, 14)] + [
        "\0" * 30,
        "ab" * 20,
        "é" * 26,
        "😀",
        "a",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(300)]
    texts += [
        replace_words(generate_text(50, 120), seed % 9, seed) for seed in range(60)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert removed(
        make_documents_df(spark, texts.items()), width, batches
    ) == brute_force_dedup(texts, width)


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_dedup(
            sample_texts
        ).items()
    ]
    assert (
        sorted(map(tuple, queries.suffix_dedup(spark, sample_dir).collect()))
        == expected
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [*EDGE_CASE_ROWS, (20, replace_words(LONG_TEXT, 500, 1)), (21, "x" * 60)]
    assert removed(make_documents_df(spark, rows), batches=2) == brute_force_dedup(
        get_texts_by_id(rows)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert removed(no_docs, batches=3) == {}
