"""Tests of the q-gram filter against brute-force alignment of every passage with every text."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketbook.llm import benchmark_index, qgram_filter, queries
from marketbook.llm.benchmark_index import BenchmarkIndex
from marketbook.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from marketbook.llm.passages import MatchTolerance, iter_segments
from marketbook.llm.qgram_filter import PassageIndex, QGramBitmap, excerpts
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_id_text_pairs,
    generate_text,
)


def normalise_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def brute_force_match(
    item: str, text: str, tolerance: MatchTolerance
) -> tuple[int, float] | None:
    item, text, size = (
        normalise_text(item),
        normalise_text(text),
        tolerance.passage_chars,
    )
    if len(item) < tolerance.exact_under:
        return (0, 1) if f" {item} " in f" {text} " else None
    last_start = max(len(item) - size, 0)
    passages = [
        item[start : start + size]
        for start in {*range(0, last_start, size // 4), last_start}
    ]
    distances = [min_edit_distance(passage, text) for passage in passages]
    match_distances = [
        distance
        for distance in distances
        if distance <= len(passages[0]) // tolerance.chars_per_edit
    ]
    return (
        (min(match_distances), len(match_distances) / len(passages))
        if match_distances
        else None
    )


def inject_typos(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply random edits to the text: only insertions, only deletions, or a mix that also includes substitutions."""
    edit_ops = rng.choice([[("q", 0)], [("", 1)], [("q", 0), ("", 1), ("q", 1)]])
    for _ in range(n_edits):
        pos, (inserted, n_deleted) = rng.randrange(len(text)), rng.choice(edit_ops)
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def make_items_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


@pytest.mark.parametrize(
    ("tolerance", "sharded"),
    [(MatchTolerance(), False), (MatchTolerance(40, 6, 4, 16), True)],
)
def test_overlaps_match_brute_force_alignment(
    spark, monkeypatch, tmp_path, tolerance, sharded
):
    monkeypatch.setattr(qgram_filter, "EXCERPT_CHARS", 50)
    if sharded:
        monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", 300)
        monkeypatch.setattr(benchmark_index, "SHARD_CHARS", 80)
        monkeypatch.setattr(benchmark_index, "SHARDS_PER_CELL", 2)
        monkeypatch.setattr(benchmark_index, "EXCERPT_BYTES_PER_CELL", 9000)
    rng = random.Random(1)
    items = [
        generate_text(1, 6),
        generate_text(2, 13),
        generate_text(3, 24),
        "ab " * 30,
        "tiny",
        "b",
        "a tiny one",
    ]
    noisy_copies = [
        inject_typos(rng.choice(items[:4]), rng.randrange(13), rng) for _ in range(120)
    ]
    texts = [
        f"{generate_text(seed, seed % 13)} {copy} {generate_text(-seed, seed % 4)}"
        for seed, copy in enumerate(noisy_copies, 10)
    ]
    texts += [items[1][:40], items[1][40:], "", "tiny", "destiny", "A tiny, one!"]

    BenchmarkIndex.build(make_items_df(spark, items), str(tmp_path), tolerance)
    index = BenchmarkIndex(spark, str(tmp_path))
    rows = find_benchmark_overlaps(
        make_documents_df(spark, enumerate(texts)), index
    ).collect()
    expected = [
        (doc_id, item_id, *result)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (result := brute_force_match(item, text, tolerance))
    ]
    assert (
        sorted((row.doc_id, row.item_id, row.edits, row.coverage) for row in rows)
        == expected
    )
    assert (
        40 < len({row.doc_id for row in rows}) < len(texts) - 5
        and (index.shards > 2) == sharded
    )


def test_rejects_tolerance_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="without sharing"):
        MatchTolerance(q=11).check()


def test_short_items_match_whole_words_in_any_script(spark):
    items = ["What is the capital of Peru?", "秘鲁的首都是哪里？", "2 + 2"]
    texts = [
        "Quiz: what is the capital of PERU",
        "请问秘鲁的首都是哪里呢",
        "So 2+2 is 4.",
    ]
    texts += ["12+23", "What is the capital of Perugia?"]
    rows = find_benchmark_overlaps(
        make_documents_df(spark, enumerate(texts)), make_items_df(spark, items)
    ).collect()
    matches = sorted(
        (row.doc_id, row.item_id, texts[row.doc_id][row.start : row.end])
        for row in rows
    )
    assert matches == [
        (0, 0, "what is the capital of PERU"),
        (1, 1, "秘鲁的首都是哪里"),
        (2, 2, "2+2"),
    ]


def test_sharded_benchmark_reads_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(benchmark_index, "SHARD_CHARS", 20_000)
    read_count = spark.sparkContext.accumulator(0)
    count_reads = F.udf(
        lambda text: read_count.add(1) or text, "string", useArrow=False
    ).asNondeterministic()
    docs = make_documents_df(
        spark, [(1, LONG_TEXT), (2, generate_text(2, 50))]
    ).withColumn("text", count_reads("text"))
    [row] = find_benchmark_overlaps(docs, make_items_df(spark, [LONG_TEXT])).collect()
    assert (row.doc_id, row.start, row.end, row.coverage, read_count.value) == (
        1,
        0,
        len(LONG_TEXT) - 1,
        1,
        2,
    )


def test_alignment_count_is_independent_of_repetitive_text_length(monkeypatch):
    segments = [
        segment for _, segment in iter_segments(["0 " * 5000], MatchTolerance())
    ]
    bitmap = QGramBitmap(9, 11, np.zeros(1 << 14, np.uint8))
    index = PassageIndex(segments, MatchTolerance())
    alignment_counts = []
    bitmap.add(segments)

    def count_and_align(text, passage, *args):
        alignment_counts[-1] += len(passage)
        return PassageIndex._align(index, text, passage, *args)

    monkeypatch.setattr(index, "_align", count_and_align)
    for repeats in (1 << 12, 1 << 19):
        alignment_counts.append(0)
        candidates = excerpts(pa.array(["0 " * repeats]), [bitmap], MatchTolerance())[
            1
        ]["excerpt"]
        assert len(set(index.find(candidates)[0])) == len(candidates) == repeats // 256
    assert 0 < alignment_counts[0] == alignment_counts[1] < 1000


def test_reformatted_item_matches_at_original_text_offsets(spark):
    item = generate_text(1, 30)
    reformatted = "!!\n".join(item.upper().replace(".", "").split())
    [hit] = find_benchmark_overlaps(
        make_documents_df(spark, [(1, f"😀 intro: {reformatted}; end")]),
        make_items_df(spark, [item]),
    ).collect()
    assert (hit.doc_id, hit.item_id, hit.start, hit.end, hit.edits, hit.coverage) == (
        1,
        0,
        9,
        9 + len(reformatted),
        0,
        1,
    )


def test_flags_contaminated_sample_documents_with_few_false_positives(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item.lower() in text.lower() for item in items)
    }
    rows = queries.decontamination(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(sample_texts)
        and expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids - expected_ids) <= 2
    )


def test_drop_contaminated_handles_edge_cases_with_sharded_benchmark(
    spark, monkeypatch, odd_docs
):
    monkeypatch.setattr(benchmark_index, "SHARD_CHARS", 300)
    leaked_items = [LONG_TEXT[-150:], generate_text(7, 40), generate_text(8, 40)]
    benchmark = make_items_df(spark, [*leaked_items, *leaked_items[:1], None, "", "?!"])
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if not any(item in (row[1] or "") for item in leaked_items)
    ]
    assert collect_id_text_pairs(drop_contaminated(odd_docs, benchmark)) == sorted(
        clean_rows, key=repr
    )


def test_empty_benchmark_or_corpus_flags_no_documents(spark, odd_docs, no_docs):
    assert [
        row.contaminated
        for row in flag_contaminated(odd_docs, make_items_df(spark, [])).collect()
    ] == [False] * 12
    assert (
        flag_contaminated(
            no_docs, make_items_df(spark, [generate_text(1, 30)])
        ).collect()
        == []
    )
