"""Test ingestion of JSON Lines files into the warehouse. The corrupt lines are synthetic test data."""

import json
import os
from pathlib import Path

import pytest

from marketbook import cli
from marketbook.plans import intake, json_feeds, refresh
from marketbook.plans.market_data import MarketData
from marketbook.queries import feeds
from marketbook.session import with_settings
from marketbook.sources import landed_lines
from marketbook.sources import warehouse as tables
from marketbook.streaming.runner import Pace
from tests.folders import depth, make_catalog_entry, page, response, write_tables

MONDAY = 1750032000


def line(document: dict, **overrides) -> str:
    """Serialize a landed row as JSON, dropping its leading ID field and applying overrides."""
    return json.dumps(dict(list(document.items())[1:]) | overrides)


def write_feed_lines(folder: Path, name: str, **lines_by_feed: list[str]) -> str:
    for feed, lines in lines_by_feed.items():
        (folder / feed / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / feed / name).write_text("\n".join(lines))
    return str(folder)


def content(spark, warehouse: str, specs=tables.RAW_TABLES) -> list[list]:
    data = MarketData(spark, warehouse)
    return [sorted(getattr(data, spec.name).collect(), key=repr) for spec in specs]


def make_line_rows(*lines: str, feed: str = "catalog") -> list[dict]:
    return [
        {"line_id": line_id, "feed": feed, "line": text}
        for line_id, text in enumerate(lines)
    ]


FIRST_BATCH = {
    "book": [
        line(response(0, MONDAY, "y", 0.1, 0.9)),
        line(response(0, MONDAY, "n", 0.5, 0.6), venue=1),
        "<html>",
    ],
    "spot": [
        line(depth(0, MONDAY, 9, 11)),
        line(depth(0, MONDAY, 9, 11), retrieve_time="noon"),
        '{"error": "busy"}',
    ],
}
SECOND_BATCH = {
    "catalog": [
        line(
            page(
                0,
                MONDAY,
                None,
                make_catalog_entry("q", "y", "n", desk="North", position=3),
                make_catalog_entry("r", "z", closed=7),
            )
        )
    ],
    "book": [line(response(0, MONDAY, "y", 0.2, price)) for price in (0.4, 0.3)]
    + [line(response(0, 5, "y", 0, 1))],
}


def test_json_ingestion_builds_arbitrage_is_idempotent_and_matches_streaming(
    spark, tmp_path, caplog
):
    batch_dir = str(tmp_path / "batch")
    stream_dir = str(tmp_path / "stream")
    landing_dir = tmp_path / "landed lines"
    for name, lines in (("1.jsonl", FIRST_BATCH), ("2.jsonl", SECOND_BATCH)):
        cli.main(
            [
                "ingest",
                write_feed_lines(landing_dir, name, **lines),
                stream_dir,
                "--json",
            ]
        )

    cli.main(["daily-run", str(landing_dir), batch_dir, "--json"])
    [row] = MarketData(spark, batch_dir).arbitrage.collect()
    assert (row.question_id, row.yes_price, row.no_price, row.is_arbitrage) == (
        "q",
        0.3,
        0.6,
        1,
    )
    assert content(spark, batch_dir) == content(spark, stream_dir)

    before_rerun = content(
        spark, batch_dir, (*tables.RAW_TABLES, *tables.DERIVED_TABLES)
    )
    cli.main(["daily-run", str(landing_dir), batch_dir, "--keep-new-fields"])
    assert (
        content(spark, batch_dir, (*tables.RAW_TABLES, *tables.DERIVED_TABLES))
        == before_rerun
    )
    markets_table = tables.MARKETS_RAW.at(spark, batch_dir)
    desks_df = markets_table.read(columns=markets_table.stored_columns()).select(
        "question_id", "desk"
    )
    assert dict(desks_df.collect()) == {"q": "North", "r": None}

    for warehouse in (batch_dir, stream_dir):
        bad_lines = (
            json_feeds.BAD_LINES.at(spark, warehouse)
            .read()
            .select("line", "reason")
            .collect()
        )
        assert sorted(bad_lines) == [
            ("<html>", "corrupt"),
            ('{"error": "busy"}', "no_payload"),
        ]
        new_fields = (
            json_feeds.UNDECLARED_FIELDS.at(spark, warehouse)
            .read()
            .select("place", "field")
            .collect()
        )
        assert sorted(new_fields) == [
            ("document", "venue"),
            ("market", "desk"),
            ("market", "position"),
        ]
    assert "undeclared_fields.parquet, such as 'desk'" in caplog.text


def test_line_ids_follow_path_and_position_without_scanning_earlier_partitions(
    spark, tmp_path
):
    def read_lines_with_ids(folder: Path) -> list[tuple]:
        lines_df = landed_lines.read_lines(
            with_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}),
            str(folder),
        )
        return sorted(
            landed_lines.assign_line_ids(lines_df, warehouse)
            .select("line_id", "feed", "line")
            .collect()
        )

    warehouse = str(tmp_path / "warehouse")
    book_lines = [f"line {i}" for i in range(200)]
    write_feed_lines(
        tmp_path / "old",
        "date=2025-06-19/b.jsonl",
        book=book_lines[150:],
        **{"feed=spot": ["x"]},
    )
    write_feed_lines(tmp_path / "old", "2025-06-18/deep/z.jsonl", book=book_lines[:150])
    (tmp_path / "old" / "stray.jsonl").write_text("y")
    for file in (tmp_path / "old").rglob("*.jsonl"):
        os.utime(file, (MONDAY, MONDAY))
    expected = [(line_id, "book", text) for line_id, text in enumerate(book_lines)] + [
        (200, "spot", "x"),
        (201, "", "y"),
    ]
    assert (
        read_lines_with_ids(tmp_path / "old")
        == read_lines_with_ids(tmp_path / "old")
        == expected
    )

    for part_file in Path(warehouse).glob("landed_files.parquet/*=2025-06-16/part-*"):
        part_file.write_text(
            "deliberately corrupted for the test, so that reading it would fail"
        )
    write_feed_lines(tmp_path / "new", "a.jsonl", book=["z"])
    assert read_lines_with_ids(tmp_path / "new") == [(202, "book", "z")]


def test_streaming_reads_nested_files_evolves_schema_and_resumes_interrupted_refresh(
    spark, tmp_path, monkeypatch
):
    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    landing_dir = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    latest_entry = make_catalog_entry(
        "q", "y", "n", desk=None, end_month=[1], _flag=True
    )
    write_feed_lines(
        landing_dir, "day=2/a.jsonl", catalog=[line(page(0, MONDAY, latest_entry))]
    )
    # The file that sorts last has the oldest mtime, so it arrives in the first batch but must still take precedence.
    os.utime(landing_dir / "catalog/day=2/a.jsonl", (MONDAY, MONDAY))
    write_feed_lines(
        landing_dir,
        "day=1/b.jsonl",
        catalog=SECOND_BATCH["catalog"],
        book=FIRST_BATCH["book"] + SECOND_BATCH["book"],
        trades=["{}"],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(refresh, "store_levels", raise_interrupt)
        json_feeds.stream_warehouse(
            spark, str(landing_dir), warehouse, pace=Pace(files_per_batch=1)
        )

    monkeypatch.setattr(json_feeds, "fold_lines", raise_interrupt)
    cli.main(["follow", str(landing_dir), warehouse])
    data = MarketData(spark, warehouse)
    assert all(map(data.is_stored, tables.DERIVED_TABLES))
    overview = sorted(row[:5] for row in intake.market_overview(data).collect())
    assert overview == [("q", "_flag=True|end_month=[1]", 4, 2, 1), ("r", "", 0, 0, 0)]
    bad_lines = (
        json_feeds.BAD_LINES.at(spark, warehouse)
        .read()
        .select("feed", "reason")
        .collect()
    )
    assert sorted(bad_lines) == [("book", "corrupt"), ("trades", "unknown_feed")]


def test_undeclared_fields_are_distinguished_by_location_case_and_type(spark, tmp_path):
    markets = [
        {"Tags": 1, "tokens": [{"fee": None}, {"fee": [1]}], "rewards": {"rate": 1}},
        {"Tags": "1"},
        '{"x": 1}',
    ]
    valid_line = json.dumps(
        {"retrieve_time": 1, "data": markets, "é": {}, "hash": True}
    )
    lines = make_line_rows('{"data": [{"y": 1}]}', valid_line)
    assert sorted(
        feeds.undeclared_fields(
            spark, write_tables(tmp_path, landed_json=lines * 2)
        ).collect()
    ) == [
        ("catalog", "document", "hash", 1, 1, "boolean"),
        ("catalog", "document", "é", 1, 1, "object"),
        ("catalog", "market", "Tags", 2, 1, "number|string"),
        ("catalog", "token", "fee", 2, 1, "array|null"),
    ]


def test_json_encoded_string_is_not_parsed_as_a_record(spark, tmp_path):
    text = json.dumps(
        {"data": ['{"question_id": "ghost"}', {"question_id": "q", "note": "{kept}"}]}
    )
    landing_dir = write_tables(
        tmp_path / "in",
        landed_json=make_line_rows(text, text.replace('"{\\"', '"\\u007b\\"')),
    )
    loaded, _ = intake.load_new_fields(spark, landing_dir, str(tmp_path))
    assert loaded.merged_table().select("question_id", "note").collect() == [
        ("q", "{kept}")
    ]


def test_aligns_and_loads_record_with_over_ten_thousand_fields(spark, tmp_path):
    wide_record = {"question_id": "wide", **{f"k{i}": i for i in range(10_001)}}
    landing_dir = write_tables(
        tmp_path / "in",
        landed_json=make_line_rows(
            json.dumps({"data": [wide_record, {"question_id": "q"}]})
        ),
    )
    assert (
        intake.align_catalog(spark, landing_dir, str(tmp_path))
        .filter("n_absent = 1")
        .count()
        == 10_001
    )
    assert len(intake.load_new_fields(spark, landing_dir, str(tmp_path))[1]) == 10_001
    stored_df = tables.MARKETS_RAW.at(spark, str(tmp_path)).read(
        columns={"question_id": "string", "k10000": "string"}
    )
    assert dict(stored_df.collect()) == {"wide": "10000", "q": None}
