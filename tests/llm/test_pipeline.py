"""Test the effect of each corpus pipeline stage and its handling of edge-case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketbook.llm.corpus import stored
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    write_documents,
    make_documents_df,
    collect_id_text_pairs,
    generate_text,
    replace_words,
)

LEAKED_TEXT = generate_text(50, 30)


@pytest.fixture
def side_tables(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0, 1], "text": [LEAKED_TEXT, None]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, tmp_path, side_tables):
    shared_passage = "\n".join(generate_text(seed, 8) for seed in range(100, 130))
    texts = {
        1: generate_text(1, 200),
        2: f"{generate_text(2, 40)} you idiot",  # Synthetic toxic example.
        3: shared_passage,
        4: shared_passage,
        5: f"{generate_text(5, 300)}\n{shared_passage}",
        6: replace_words(generate_text(1, 200), 2, 0),
        7: f"{generate_text(7, 40)} {LEAKED_TEXT}",
    }
    rows = [(doc_id, text, None, len(text)) for doc_id, text in texts.items()]
    docs_df, stage_outputs = (
        spark.createDataFrame(
            rows, "doc_id bigint, text string, lang string, n_chars bigint"
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, side_tables)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = stored(result_df, name)
        stage_outputs.append({row.doc_id: row for row in docs_df.collect()})
    assert [sorted(rows_by_id) for rows_by_id in stage_outputs] == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 7],
        [1, 3, 5],
    ]
    assert (
        stage_outputs[-1][5].n_chars
        == len(stage_outputs[-1][5].text)
        < len(texts[5]) - len(shared_passage) / 2
    )

    packed_df = corpus_pipeline.run(spark, write_documents(tmp_path, texts.items()))
    assert sorted(packed_df.collect()) == sorted(
        corpus_pipeline.pack(spark, docs_df, side_tables).collect()
    )


def test_line_dedup_defers_near_duplicates_to_similarity_join(spark, side_tables):
    lines = [generate_text(seed, 12) for seed in range(100, 130)]
    edited = [*lines[:9], generate_text(1, 12), *lines[10:]]
    rewritten = lines[:15] + [generate_text(seed, 12) for seed in range(2, 17)]
    docs_df = make_documents_df(
        spark, enumerate(map("\n".join, [lines, edited, rewritten, lines]))
    )
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = stored(stage(spark, docs_df, side_tables), name)
    assert collect_id_text_pairs(docs_df) == [
        (0, "\n".join(lines)),
        (2, "\n".join(rewritten[15:])),
    ]


@pytest.mark.parametrize(
    ("table", "rows"),
    [("odd_docs", EDGE_CASE_ROWS), ("no_docs", [])],
    ids=["odd", "empty"],
)
def test_all_stages_handle_edge_case_and_empty_input(
    spark, request, side_tables, table, rows
):
    docs_df = request.getfixturevalue(table)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert collect_id_text_pairs(stage(spark, docs_df, side_tables)) == sorted(
            rows, key=repr
        )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack(spark, docs_df, side_tables).collect()
    } == set(get_texts_by_id(rows))


def test_all_stages_handle_invalid_utf8(spark, side_tables):
    # The text is deliberately corrupted for the test.
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'4F6E65FF2074776F2EC3' AS string) AS text"
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, side_tables), name)
    assert [row.doc_id for row in docs_df.collect()] == [1]
