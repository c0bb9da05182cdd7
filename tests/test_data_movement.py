"""Test that large-table loads and rebuilds limit shuffles, compress output and match the small-table results."""

import pyarrow.parquet as pq
import pytest

from marketbook import cli
from marketbook.operators import joins, merge, quotes
from marketbook.operators.flat import join_lists
from marketbook.plans import daily, json_feeds, refresh, validate
from marketbook.plans.market_data import MarketData
from marketbook.queries.crosscheck import build_query_sql
from marketbook.session import with_settings
from marketbook.sources import table
from marketbook.streaming import ingest
from tests.compare import assert_same_rows, run_sql
from tests.folders import (
    make_catalog_entry,
    page,
    make_raw_book,
    make_raw_market,
    make_raw_spot,
    response,
    write_tables,
)

MONDAY = 1750032000


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[str]]:
    """Force the large-table code paths and record each write's physical plan, keyed by table name."""
    plans, original_write = {}, table.Table._write

    def record_plan_and_write(target, df, *args, **kwargs):
        plans.setdefault(target.spec.name, []).append(
            df._jdf.queryExecution().executedPlan().toString()
        )
        original_write(target, df, *args, **kwargs)

    monkeypatch.setattr(table.Table, "_write", record_plan_and_write)
    monkeypatch.setattr(table, "MANY_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(quotes, "BUSY_SIDES", 10)
    return plans


def get_rebalanced_tables(write_plans: dict[str, list[str]]) -> set[str]:
    return {
        name
        for name, plans in write_plans.items()
        if any("REBALANCE" in plan for plan in plans)
    }


def assert_query_matches_its_sql(spark, query_name: str, data_dir: str) -> None:
    assert_same_rows(
        cli.discover_queries()[query_name](spark, data_dir),
        run_sql(build_query_sql(query_name), data_dir),
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_upsert_in_place_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    target_df = spark.range(200).selectExpr("nullif(id % 195, 7) AS key", "id AS value")
    batch_df = spark.range(60).selectExpr(
        "nullif(185 + id % 55, 190) AS key", "-id AS value", "id AS version"
    )
    merged = merge.upsert_in_place(target_df, batch_df, ["key"], ["version"])
    assert (
        "Exchange hash"
        not in merged.in_place._jdf.queryExecution().executedPlan().toString()
    )
    assert merged.in_place.count() > 100
    assert_same_rows(
        merged.in_place.union(merged.others),
        merge.upsert(target_df, batch_df, ["key"], ["version"]),
    )


def test_repartitions_only_if_a_task_would_open_too_many_files(spark):
    df = spark.range(0, table.MANY_ROWS, 1, 4)
    clustered = table.Partitioning("part", "id DIV 1000")
    interleaved = table.Partitioning("part", "id % 100")
    assert not clustered.needs_arranging(df)
    assert clustered.needs_arranging(df, shuffled=True) and interleaved.needs_arranging(
        df
    )


def test_daily_job_compresses_all_output_without_rebalancing(spark, tmp_path, writes):
    feeds = {
        "catalog_pages": [page(1, MONDAY, make_catalog_entry("q", "y"))],
        "token_books": [response(1, MONDAY, "y", 0.2, 0.3)],
    }
    warehouse_dir = tmp_path / "warehouse"
    assert (
        daily.daily_run(
            spark, write_tables(tmp_path / "landing", **feeds), str(warehouse_dir)
        ).quotes.count()
        == 1
    )
    assert not get_rebalanced_tables(writes)
    assert {file.suffix for file in warehouse_dir.glob("staging/*/part-*")} == {".gz"}
    parquet_files = warehouse_dir.glob("*.parquet/*=*/part-*")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in parquet_files
    } == {"ZSTD"}


def test_incremental_update_does_not_shuffle_unaffected_quotes(
    spark, awkward_dir, writes
):
    assert_query_matches_its_sql(spark, "incremental_price_tracker", awkward_dir)
    above_first_scan = writes["quotes"][1].partition("FileScan")[0]
    assert "Union" in above_first_scan and "Exchange" not in above_first_scan


@pytest.fixture
def landed_lines(spark, tmp_path) -> tuple[str, str]:
    """Return a landing directory with one synthetic JSONL spot record and a warehouse with minimal raw tables."""
    raw_tables = {
        "markets_raw": [make_raw_market("q", {"y": "Yes"})],
        "books_raw": make_raw_book("y", MONDAY, {0.25: 1}, {0.75: 1}),
        "spot_raw": make_raw_spot(MONDAY, {1: 1}, {2: 1}),
    }
    cli.import_raw(
        spark,
        write_tables(tmp_path / "source", **raw_tables),
        str(tmp_path / "warehouse"),
    )
    (tmp_path / "landing/spot").mkdir(parents=True)
    line = f'{{"retrieve_time": {MONDAY}, "currency_pair": "BTCUSDC", "asks": [["2", "5"], ["3", "7"]]}}'
    (tmp_path / "landing/spot/pull.jsonl").write_text(line)
    return str(tmp_path / "landing"), str(tmp_path / "warehouse")


def test_json_batch_load_does_not_rebalance_history_tables(spark, landed_lines, writes):
    market_data = json_feeds.load_json_feeds(spark, *landed_lines)
    assert sorted(market_data.spot.select("price", "volume").collect()) == [
        (1, 1),
        (2, 5),
        (3, 7),
    ]
    assert get_rebalanced_tables(writes) == {"landed_files"}


def test_json_streaming_load_does_not_rebalance_history_tables(
    spark, landed_lines, writes
):
    market_data = json_feeds.stream_warehouse(spark, *landed_lines)
    assert sorted(market_data.spot.select("price", "volume").collect()) == [
        (1, 1),
        (2, 5),
        (3, 7),
    ]
    assert "arbitrage" in writes and get_rebalanced_tables(writes) == {
        "landed_files",
        "wanted_tokens",
        "held_responses",
    }


def test_validation_uses_small_input_partitions(spark, landed_lines):
    refresh.refresh_tables(spark, landed_lines[1])
    summary_df = validate.validate_warehouse(spark, landed_lines[1])
    assert (
        summary_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    )
    assert summary_df.filter("n_failed > 0").collect() == [
        ("arbitrage", "bad_instances", 1, 1)
    ]


def test_large_refresh_shuffles_books_only_for_joins(
    spark, awkward_dir, tmp_path, writes
):
    actual = refresh.refresh_tables(spark, str(tmp_path), awkward_dir)
    expected = MarketData(spark, awkward_dir)
    shuffle_counts = {
        name: plan.count("Exchange hash") for name, (plan,) in writes.items()
    }
    assert shuffle_counts == {
        "markets": 0,
        "books": 0,
        "spot": 0,
        "levels": 2,
        "quotes": 3,
        "arbitrage": 1,
    }
    for name in ("levels", "quotes", "arbitrage"):
        assert_same_rows(
            join_lists(getattr(actual, name)), join_lists(getattr(expected, name))
        )


def test_sql_reads_tables_written_without_rebalancing(spark, awkward_dir, writes):
    assert_query_matches_its_sql(spark, "query_tables", awkward_dir)
    assert len(writes) == 6 and not get_rebalanced_tables(writes)


def test_ingest_does_not_rebalance_raw_tables(spark, awkward_dir, writes):
    assert_query_matches_its_sql(spark, "ingest_snapshots", awkward_dir)
    assert get_rebalanced_tables(writes) == {"wanted_tokens", "held_responses"}


def test_load_books_does_not_shuffle_unmatched_rows(spark, awkward_dir, writes):
    assert_query_matches_its_sql(spark, "load_books", awkward_dir)
    assert not get_rebalanced_tables(writes)
    assert not any(
        "Exchange" in plan.partition("FileScan")[0] for plan in writes["books_raw"]
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_split_by_keys_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(200).selectExpr("nullif(id % 190, 7) AS key", "id AS value")
    keys_df = spark.range(20, 300).selectExpr("nullif(20 + id % 250, 90) AS key")
    matched_df, unmatched_df = joins.split_by_keys(df, keys_df, ["key"])
    assert_same_rows(matched_df, df.join(keys_df, "key", "left_semi"))
    assert_same_rows(unmatched_df, df.join(keys_df, "key", "left_anti"))


def test_ingest_does_not_shuffle_responses_for_requested_tokens(
    spark, tmp_path, monkeypatch
):
    plans, original_flatten = [], ingest.flatten_books

    def record_plan_and_flatten(responses_df):
        plans.append(responses_df._jdf.queryExecution().executedPlan().toString())
        return original_flatten(responses_df)

    monkeypatch.setattr(ingest, "flatten_books", record_plan_and_flatten)
    books = [
        response(1, MONDAY, "y", 0.2, 0.3),
        response(2, MONDAY, "unasked", 0.2, 0.3),
    ]
    landing_dir = write_tables(
        tmp_path / "landing",
        catalog_pages=[page(1, MONDAY, make_catalog_entry("q", "y"))],
        token_books=books,
    )
    warehouse_dir = str(tmp_path / "warehouse")
    ingest.ingest_snapshots(
        with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        landing_dir,
        warehouse_dir,
    )
    assert ["Exchange" in plan.partition("Scan")[0] for plan in plans] == [False]
    assert MarketData(spark, warehouse_dir).books_raw.select("token_id").collect() == [
        ("y",),
        ("y",),
    ]
    assert ingest.PENDING_RESPONSES.at(spark, warehouse_dir).read().select(
        "token_id"
    ).collect() == [("unasked",)]


def test_stale_market_versions_are_dropped_before_upsert(spark, tmp_path, monkeypatch):
    batch_sizes = []
    original_upsert = merge.upsert_in_place

    def count_and_upsert(target_df, batch_df, *args):
        batch_sizes.append(batch_df.count())
        return original_upsert(target_df, batch_df, *args)

    monkeypatch.setattr(merge, "upsert_in_place", count_and_upsert)
    pages = [
        page(
            9 - version,
            MONDAY + version,
            make_catalog_entry("q", "y", question=f"wording {version}"),
        )
        for version in range(5)
    ]
    landing_dir = write_tables(tmp_path / "landing", catalog_pages=pages)
    warehouse_dir = str(tmp_path / "warehouse")
    ingest.fold_pages(
        spark.read.parquet(f"{landing_dir}/catalog_pages.parquet"), warehouse_dir
    )
    assert batch_sizes == [1]
    assert MarketData(spark, warehouse_dir).markets_raw.select(
        "question"
    ).collect() == [("wording 4",)]
