"""Tests for file sources and table storage. The corrupt JSON lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbook.plans import intake
from marketbook.sources import json_lines, scratch
from marketbook.sources.staged_csv import read_csv_as_text, write_csv
from marketbook.sources.table import NULL_PARTITION, Partitioning, Table, TableSpec
from tests.folders import write_tables

NUMBERS = TableSpec(
    "numbers", {"n": "int", "note": "string"}, Partitioning("tens", "n DIV 10")
)


def make_numbers_df(spark, *rows):
    return spark.createDataFrame(rows, "n int, note string")


def content(table: Table) -> set[tuple]:
    return set(map(tuple, table.read().collect()))


@pytest.fixture
def numbers(spark, tmp_path) -> Table:
    table = NUMBERS.at(spark, str(tmp_path))
    table.replace(make_numbers_df(spark, (1, "a"), (11, "b"), (21, "c"), (None, "d")))
    return table


TEXTS = st.none() | st.text("a1 ,\"'\\\t\r\n#é文\x00\ufeff", max_size=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=60, max_size=120))
def test_csv_round_trips_arbitrary_text_and_overwrites_previous_export(
    spark, tmp_path_factory, rows
):
    rows = [
        *rows,
        ("a", "b"),
        (None, None),
        ("0" + "9" * 77, "x\r\n" * 20_000),
        ("nan", '""'),
    ]
    export_dir = str(tmp_path_factory.getbasetemp() / "export")
    path = write_csv(
        spark.createDataFrame(rows, "a string, b string"), export_dir, "texts"
    )
    actual = [tuple(row) for row in read_csv_as_text(spark, path).collect()]
    assert sorted(actual, key=repr) == sorted(
        ((a or None, b or None) for a, b in rows), key=repr
    )


def test_staged_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    path = write_csv(make_numbers_df(spark, (1, "a")), str(tmp_path), "staged")
    with pytest.raises(Exception, match="header"):
        read_csv_as_text(spark, path, ["note", "n"]).collect()


def test_scan_skips_lines_that_are_not_valid_json_objects(spark, tmp_path):
    valid_line = '{"retrieve_time": 1, "new": [], "data": [{"question_id": "q\\u00e9", "rewards": {"a": 1}}, null]}'
    (tmp_path / "pages.jsonl").write_text(
        "\n".join(
            [
                valid_line,
                valid_line[:-1],
                valid_line + "}",
                f"[{valid_line}]",
                "<html>",
                "",
                '{"data": null}',
            ]
        )
    )
    markets_df = json_lines.scan_market_pages(spark, str(tmp_path)).select(
        "retrieve_time", "question_id", "rewards", "tags"
    )
    assert [tuple(row) for row in markets_df.collect()] == [(1, "qé", '{"a":1}', None)]


def test_valid_lines_are_partitioned_by_feed_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    book = '{"retrieve_time": 1,\n"token_id": "t", "bids": []}'
    spot = (
        '{"retrieve_time": 1, "currency_pair": "X", "asks": [["2", "3"], ["2"], null]}'
    )
    lines = [
        (1, "book", book),
        (1, "book", book),
        (2, "spot", spot),
        (3, "spot", spot[:-1]),
        (4, "book", '{"bids": "[]"}'),
    ]
    landing = write_tables(
        tmp_path / "in",
        landed_json=[dict(zip(("line_id", "feed", "line"), line)) for line in lines],
    )

    quarantined_df = intake.quarantine_bad_lines(spark, landing, str(tmp_path))
    assert {row.line: row.reason for row in quarantined_df.collect()} == {
        spot[:-1]: "corrupt",
        '{"bids": "[]"}': "no_payload",
    }
    tokens_df = spark.createDataFrame([("t",), ("t",)], "token_id string")
    assert (
        json_lines.scan_token_books(
            spark, f"{tmp_path}/usable/feed=book", tokens_df
        ).count()
        == 1
    )
    levels_df = json_lines.scan_spot_depth(spark, f"{tmp_path}/usable/feed=spot", "X")
    assert [tuple(row) for row in levels_df.collect()] == [("X", 1, "ask", 2, 3)]


def test_aligned_catalog_distinguishes_missing_fields_from_nulls(spark, tmp_path):
    line = (
        '{"data": [{"b": null, "tokens": [{"won": true}, {}]}, {"a": 1, "b": "true"}]}'
    )
    landing = write_tables(
        tmp_path / "in", landed_json=[{"line_id": 1, "feed": "catalog", "line": line}]
    )
    intake.align_catalog(spark, landing, str(tmp_path))
    aligned_df = spark.read.parquet(f"{tmp_path}/aligned_catalog.parquet").orderBy("a")
    assert aligned_df.columns == ["a", "b", "token_won", "tokens"]
    assert [tuple(row) for row in aligned_df.collect()] == [
        ("1", "true", "N/A", "N/A"),
        ("N/A", None, "True, N/A", '[{"won":true},{}]'),
    ]


def test_missing_table_reads_as_empty_and_replace_overwrites_all_partitions(
    spark, tmp_path, numbers
):
    assert NUMBERS.at(spark, str(tmp_path / "elsewhere")).read().isEmpty()
    assert numbers.partitions() == ["0", "1", "2", NULL_PARTITION]
    numbers.replace(make_numbers_df(spark, (2, "new")))
    assert content(numbers) == {(2, "new")}


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, numbers):
    original_files = set(Path(numbers.path, "tens=2").iterdir())
    numbers.replace_partitions(
        numbers.read(["0"]).selectExpr("n + 1 AS n", "note"), ["0", "1", NULL_PARTITION]
    )
    assert content(numbers) == {(2, "a"), (21, "c")}
    assert set(Path(numbers.path, "tens=2").iterdir()) == original_files


def test_failed_partition_overwrite_leaves_table_unchanged(spark, numbers):
    original_rows = content(numbers)
    with pytest.raises(Exception, match="lost executor"):
        numbers.replace_partitions(
            numbers.read().selectExpr(
                "n", "string(raise_error('lost executor')) AS note"
            ),
            ["0", "1"],
        )
    numbers.finish_change()
    assert content(numbers) == original_rows


def test_interrupted_partition_overwrite_reads_consistently_and_is_recoverable(
    spark, numbers, monkeypatch
):
    original_write = Table._write

    def clear_partition_and_interrupt(table, df, path, overwrite="static"):
        if path != table.path:
            return original_write(table, df, path, overwrite)
        make_numbers_df(spark).write.mode("overwrite").parquet(f"{path}/tens=0")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_write", clear_partition_and_interrupt)
        numbers.replace_partitions(
            numbers.read(["0"]).union(make_numbers_df(spark, (2, "new"))), ["0", "1"]
        )
    expected = {(1, "a"), (2, "new"), (21, "c"), (None, "d")}
    assert (
        content(numbers)
        == set(map(tuple, numbers.scan().drop("tens").collect()))
        == expected
    )
    numbers.finish_change()
    assert content(numbers) == expected


def test_partition_read_rejects_table_with_mismatched_partitioning(spark, tmp_path):
    make_numbers_df(spark, (1, "a")).write.parquet(str(tmp_path / "numbers.parquet"))
    with pytest.raises(ValueError, match="not partitioned by tens"):
        NUMBERS.at(spark, str(tmp_path)).read(["0"])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch.new_scratch_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(scratch.get_checkpoint_folder(spark))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)
