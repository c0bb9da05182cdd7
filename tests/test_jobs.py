"""Tests of the warehouse batch jobs: initial loads, reruns, interruptions and preservation of existing data."""

import json
from pathlib import Path

import pytest

from marketbook import cli, schemas
from marketbook.operators.flat import join_lists
from marketbook.operators.merge import upsert
from marketbook.operators.snapshots import last_n_snapshots
from marketbook.plans import daily, extract, incremental, intake, load, refresh
from marketbook.plans.market_data import MarketData
from marketbook.queries.crosscheck import build_query_sql
from marketbook.sources import warehouse as tables
from marketbook.sources.table import Table
from tests.compare import assert_same_rows, run_sql
from tests.folders import (
    depth,
    make_catalog_entry,
    page,
    make_raw_book,
    make_raw_market,
    make_raw_spot,
    response,
    write_tables,
)

DAY = 86400
MONDAY, TUESDAY = 1750032000, 1750032000 + DAY


def write_pull(base_dir: Path, time: int, *entries: dict, responses=()) -> str:
    return write_tables(
        base_dir / f"pull-{time}",
        catalog_pages=[page(time, time, *entries)],
        token_books=responses,
        spot_depth=[depth(time, time, 9, 11)],
    )


def list_current_tables(spark, warehouse: str) -> list[str]:
    return [
        spec.name
        for spec in tables.DERIVED_TABLES
        if tables.is_current(spark, warehouse, spec)
    ]


def stop(*_):
    raise KeyboardInterrupt


def test_upsert_overwrites_with_nulls_adds_columns_and_drops_null_key_source_rows(
    spark,
):
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 0)], "key string, value int"
    )
    source_df = spark.createDataFrame(
        [("b", 9, 1), ("b", None, 2), ("c", 3, 1), (None, 4, 1)],
        "key string, value int, version int",
    )
    assert set(
        map(tuple, upsert(target_df, source_df, ["key"], ["version"]).collect())
    ) == {
        ("a", 1, None, "kept"),
        (None, 0, None, "kept"),
        ("b", None, 2, "updated"),
        ("c", 3, 1, "inserted"),
    }


def test_staged_catalog_has_all_raw_columns_and_excludes_expired_markets_by_default(
    spark, tmp_path
):
    landing = write_pull(
        tmp_path,
        MONDAY,
        make_catalog_entry("q", "y", "n"),
        make_catalog_entry("ended", "e", end_date_iso="2025-01-01T00:00:00Z"),
    )
    assert (
        extract.extract_catalog(
            spark, landing, str(tmp_path), keep_expired=True
        ).count()
        == 2
    )
    (staged,) = (
        extract.extract_catalog(spark, landing, str(tmp_path))
        .select(*schemas.MARKETS_RAW)
        .collect()
    )
    assert (staged.tags, staged.rewards, staged.accepting_orders) == (
        '{"Sports"}',
        "{}",
        "True",
    )
    assert (staged.token_outcome, staged.token_price, staged.token_winner) == (
        "Yes, No",
        "N/A, N/A",
        "False, False",
    )
    assert json.loads(staged.tokens)[0] == {
        "token_id": "y",
        "outcome": "Yes",
        "price": None,
        "winner": False,
    }


def test_consecutive_daily_runs_from_empty_warehouse(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    books = [
        response(1, MONDAY, "y", 0.2, 0.3),
        response(2, MONDAY, "n", 0.5, 0.6),
        response(3, MONDAY, "g", 0.1, 0.2),
    ]
    daily.daily_run(
        spark,
        write_pull(
            tmp_path,
            MONDAY,
            make_catalog_entry("q", "y", "n", question="Old?"),
            make_catalog_entry("gone", "g"),
            responses=books,
        ),
        warehouse,
    )

    books = [
        response(4, TUESDAY, "y", 0.3, 0.35),
        response(5, TUESDAY, "n", 0.5, 0.6, time=MONDAY),
    ]
    result = daily.daily_run(
        spark,
        write_pull(
            tmp_path,
            TUESDAY,
            make_catalog_entry("q", "y", "n", question="New?"),
            responses=books,
        ),
        warehouse,
    )

    # The unchanged book gets Tuesday's retrieve_time, Monday's quote shows the updated question,
    # and the quote for the market that is no longer in the feed is retained.
    quotes_df = result.quotes.selectExpr(
        "token_id", "unix_seconds(retrieve_time)", "question"
    )
    assert set(map(tuple, quotes_df.collect())) == {
        ("y", MONDAY, "New?"),
        ("g", MONDAY, None),
        ("y", TUESDAY, "New?"),
        ("n", TUESDAY, "New?"),
    }


def test_load_rewrites_only_affected_partitions_and_marks_warehouse_stale(
    spark, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    source = write_tables(
        tmp_path / "source",
        books_raw=make_raw_book("y", MONDAY, {}, {})
        + make_raw_book("y", TUESDAY, {}, {}),
    )
    load.import_raw_table(spark, source, warehouse, tables.BOOKS_RAW)
    tables.mark_current(spark, warehouse, tables.QUOTES)
    original_files = set(Path(warehouse, "books_raw.parquet").glob("*/part-*"))

    landing = write_pull(
        tmp_path,
        TUESDAY,
        make_catalog_entry("q", "y"),
        responses=[response(1, TUESDAY, "y", 0.2, 0.3)],
    )
    result = load.load_books(
        extract.extract_books(spark, landing, str(tmp_path)), warehouse
    )
    assert result.partitions == ["2025-06-17"]
    assert {file.parent.name for file in original_files if file.exists()} == {
        "book_date=2025-06-16"
    }
    assert not list_current_tables(spark, warehouse)
    with pytest.raises(FileExistsError):
        load.import_raw_table(spark, source, warehouse, tables.BOOKS_RAW)


def test_interrupted_load_leaves_all_raw_tables_fully_updated(
    spark, tmp_path, monkeypatch
):
    warehouse = str(tmp_path / "warehouse")
    original_write = Table._write
    initial_tables = {
        "markets_raw": [make_raw_market("old", {}, end_date_iso="1893456")],
        "books_raw": make_raw_book("o", MONDAY, {}, {}),
        "spot_raw": make_raw_spot(MONDAY, {1: 1}, {2: 1}),
    }
    cli.import_raw(
        spark, write_tables(tmp_path / "source", **initial_tables), warehouse
    )

    def truncate_partition_and_interrupt(table, df, path, overwrite="static"):
        if path != table.path:
            return original_write(table, df, path, overwrite)
        table.read([]).write.mode("overwrite").parquet(
            str(next(Path(path).glob("*=*")))
        )
        raise KeyboardInterrupt

    monkeypatch.setattr(Table, "_write", truncate_partition_and_interrupt)
    landing = write_pull(
        tmp_path,
        MONDAY,
        make_catalog_entry("q", "y"),
        responses=[response(1, MONDAY, "y", 0.2, 0.3)],
    )
    with pytest.raises(KeyboardInterrupt):
        daily.daily_run(spark, landing, warehouse)
    data = MarketData(spark, warehouse)
    assert [df.count() for df in (data.markets, data.books, data.spot)] == [2, 4, 4]


def test_postponed_market_changes_partition_and_ended_markets_are_not_rewritten(
    spark, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    markets = [
        make_raw_market("ended", {}, end_date_iso="1700000"),
        make_raw_market("q", {}, end_date_iso="1750100"),
    ]
    load.import_raw_table(
        spark,
        write_tables(tmp_path / "source", markets_raw=markets),
        warehouse,
        tables.MARKETS_RAW,
    )
    original_files = set(Path(warehouse, "markets_raw.parquet").glob("*/part-*"))
    load.load_markets(
        extract.extract_catalog(
            spark,
            write_pull(tmp_path, MONDAY, make_catalog_entry("q", "y")),
            str(tmp_path),
        ),
        warehouse,
    )
    end_dates = (
        MarketData(spark, warehouse)
        .markets.select("question_id", "end_date_iso")
        .collect()
    )
    assert sorted(end_dates) == [("ended", 1700000), ("q", 1893456)]
    assert {file.parent.name for file in original_files if file.exists()} == {
        "end_month=2023-11-01"
    }


def test_integer_overflow_is_logged_loaded_and_counted_as_cast_failure(
    spark, tmp_path, caplog
):
    schema = "retrieve_time string, page_id string, position string, question_id string, seconds_delay string"
    staged_df = spark.createDataFrame(
        [("1", "1", "1", "big", str(2**63)), ("1", "1", "2", "none", "nan")], schema
    )
    load.load_markets(staged_df, str(tmp_path))
    assert "seconds_delay has 1 values beyond 64 bits" in caplog.text
    assert refresh.store_typed(
        spark, str(tmp_path), str(tmp_path), refresh.MARKET_CAST_STEP
    ) == {"seconds_delay": 1}


def test_loading_new_fields_is_idempotent_and_regular_loads_preserve_added_columns(
    spark, tmp_path
):
    warehouse = str(tmp_path / "warehouse")
    records = [
        make_catalog_entry(
            "q", "y", question="Kept?", Question="Other case", _action="Reserved"
        ),
        make_catalog_entry("r", "z", desk="North"),
    ]
    line = {"line_id": 1, "feed": "catalog", "line": json.dumps({"data": records})}
    landing = write_tables(
        tmp_path / "lines", landed_json=[line], markets_raw=[make_raw_market("old", {})]
    )
    load.import_raw_table(spark, landing, warehouse, tables.MARKETS_RAW)

    column_mappings = [
        intake.load_new_fields(spark, landing, warehouse)[1] for _ in range(2)
    ]
    load.load_markets(
        extract.extract_catalog(
            spark,
            write_pull(tmp_path, MONDAY, make_catalog_entry("r", "z")),
            str(tmp_path),
        ),
        warehouse,
    )

    assert column_mappings[0] == column_mappings[1] and set(column_mappings[0]) == {
        "Question",
        "_action",
        "desk",
    }
    table = tables.MARKETS_RAW.at(spark, warehouse)
    stored_df = table.read(columns=table.stored_columns()).select(
        "question_id", "question", "tags", *column_mappings[0].values()
    )
    assert set(map(tuple, stored_df.collect())) == {
        ("old", None, None, None, None, None),
        ("q", "Kept?", '{"Sports"}', "Other case", "Reserved", None),
        ("r", None, '{"Sports"}', None, None, None),
    }


def test_incremental_update_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = str(tmp_path)
    cli.import_raw(spark, awkward_dir, warehouse)
    refresh.replace_table(MarketData(spark, warehouse).quotes, warehouse, tables.QUOTES)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "update_quotes", stop)
        incremental.incremental_price_tracker(spark, awkward_dir, warehouse)

    expected = run_sql(build_query_sql("incremental_price_tracker"), awkward_dir)
    for _ in range(2):
        quotes_df = incremental.incremental_price_tracker(spark, awkward_dir, warehouse)
        assert_same_rows(join_lists(quotes_df.drop("market_end_date")), expected)
        assert list_current_tables(spark, warehouse) == ["quotes"]


def test_incremental_update_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    markets = [make_raw_market("q", {"y": "Yes"}), make_raw_market("old", {"o": "Yes"})]
    books = make_raw_book("o", MONDAY - DAY, {0.1: 1}, {}) + make_raw_book(
        "y", MONDAY, {0.2: 1}, {0.3: 1}
    )
    cli.import_raw(
        spark,
        write_tables(tmp_path / "source", markets_raw=markets, books_raw=books),
        warehouse,
    )
    refresh.replace_table(MarketData(spark, warehouse).quotes, warehouse, tables.QUOTES)
    original_files = set(Path(warehouse, "quotes.parquet").glob("*/part-*"))

    landing = write_pull(
        tmp_path,
        TUESDAY,
        make_catalog_entry("q", "y"),
        responses=[response(1, TUESDAY, "y", 0.2, 0.3, time=MONDAY)],
    )
    quotes_df = incremental.incremental_price_tracker(spark, landing, warehouse)
    actual = quotes_df.selectExpr("token_id", "unix_seconds(retrieve_time)").collect()
    assert sorted(map(tuple, actual)) == [("o", MONDAY - DAY), ("y", TUESDAY)]
    assert {file.parent.name for file in original_files if file.exists()} == {
        "retrieve_date=2025-06-15"
    }


def test_incremental_update_reads_only_required_book_partitions(
    spark, tmp_path, monkeypatch
):
    warehouse = str(tmp_path / "warehouse")
    original_plan_update = incremental.plan_update
    partitions_read = []
    books = [
        side
        for days in (1, 2, 3)
        for side in make_raw_book("y", MONDAY - days * DAY, {0.2: 1}, {0.3: 1})
    ]
    books += make_raw_book("late", MONDAY - 9 * DAY, {0.1: 1}, {}, pull=MONDAY - DAY)
    source = write_tables(
        tmp_path / "source",
        markets_raw=[make_raw_market("q", {"y": "Yes"})],
        books_raw=books,
    )
    cli.import_raw(spark, source, warehouse)
    refresh.replace_table(MarketData(spark, warehouse).quotes, warehouse, tables.QUOTES)

    def spy_on_plan_update(*args):
        update = original_plan_update(*args)
        partitions_read.append(
            {
                Path(file).parent.name
                for file in update.quotes.inputFiles()
                if "books_raw" in file
            }
        )
        return update

    monkeypatch.setattr(incremental, "plan_update", spy_on_plan_update)
    updated_entry = make_catalog_entry("q", "y", question="New?")
    for landing in (
        write_pull(tmp_path, MONDAY, updated_entry),
        write_pull(
            tmp_path,
            TUESDAY,
            updated_entry,
            responses=[response(1, TUESDAY, "y", 0.4, 0.5)],
        ),
        write_pull(
            tmp_path,
            TUESDAY + DAY,
            updated_entry,
            make_catalog_entry("newly known", "late"),
        ),
    ):
        quotes_df = incremental.incremental_price_tracker(spark, landing, warehouse)
    assert partitions_read == [
        set(),
        {"book_date=2025-06-17"},
        {"book_date=2025-06-07"},
    ]
    tables.mark_stale(spark, warehouse)
    assert quotes_df.count() == 5
    assert_same_rows(quotes_df, MarketData(spark, warehouse).quotes)


@pytest.mark.parametrize("barren_pulls", [0, 5, 200])
def test_newest_quotes_skips_pulls_without_quotes(spark, tmp_path, barren_pulls):
    books = [
        side for time in (1, 2, 3) for side in make_raw_book("y", time, {0.1: 1}, {})
    ]
    books += [
        side
        for time in range(barren_pulls)
        for side in make_raw_book("unlisted", 10 + time, {0.1: 1}, {})
    ]
    data = MarketData(
        spark,
        write_tables(
            tmp_path, markets_raw=[make_raw_market("q", {"y": "Yes"})], books_raw=books
        ),
    )
    assert sorted(
        row[0]
        for row in data.newest_quotes(2)
        .selectExpr("unix_seconds(retrieve_time)")
        .collect()
    ) == [2, 3]


def test_cli_end_to_end(spark, tmp_path, capsys):
    warehouse = str(tmp_path / "warehouse")
    output_path = str(tmp_path / "answer")
    books = [response(1, MONDAY, "y", 0.2, 0.3), response(2, MONDAY, "n", 0.5, 0.6)]
    cli.main(
        [
            "daily-run",
            write_pull(
                tmp_path,
                MONDAY,
                make_catalog_entry("q", "y", "n", tags=["Chess"]),
                responses=books,
            ),
            warehouse,
            "--tags",
            "CHESS",
        ]
    )

    table_names = [spec.name for spec in (*tables.RAW_TABLES, *tables.DERIVED_TABLES)]
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}" for name in table_names
    )
    cli.main(["sql", warehouse, f"SELECT {count_subqueries}", "--output", output_path])
    assert tuple(spark.read.parquet(output_path).first()) == (1, 4, 2, 1, 4, 2, 4, 2, 1)

    cli.main(
        [
            "query",
            "closing_by_tag",
            warehouse,
            "--as-of",
            "2029-12-31T00:00:00Z",
            "--tag",
            "Chess",
        ]
    )
    assert "|24.0|" in capsys.readouterr().out.replace(" ", "")
