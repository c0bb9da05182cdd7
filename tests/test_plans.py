"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from marketbook import cli
from marketbook.operators import joins
from marketbook.operators.levels import (
    explode_levels,
    join_books_by_day,
    join_books_to_markets,
)
from marketbook.plans.market_data import MarketData
from marketbook.plans.refresh import refresh_tables
from marketbook.session import with_settings
from marketbook.sources.table import Table
from tests.compare import assert_same_rows

# Maximum shuffle count for each query that builds a single lazy plan, with broadcast joins disabled.
SHUFFLE_BUDGETS = {
    "token_price_history": 2,
    "token_volatility": 2,
    "daily_closing_quotes": 2,
    "depth_curve": 1,
    "fill_cost": 1,
    "spot_mid_history": 1,
    "top_of_book": 4,
    "flag_arbitrage": 5,
    "executable_arbitrage": 4,
    "all_outcome_arbitrage": 4,
    "book_quality_audit": 3,
    "widest_spreads_by_tag": 5,
    "explode_tokens": 0,
    "extract_price_target": 0,
}


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session that plans queries as if the tables were too large to broadcast."""
    return with_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        },
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_plan_meets_shuffle_budget_without_python_udfs_or_single_partition_stages(
    large_spark, sample_dir, name, budget
):
    plan = get_executed_plan(cli.discover_queries()[name](large_spark, sample_dir))
    assert plan.count("Exchange ") <= budget
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Broadcast", plan)
    assert plan.count("from_json(MapType(StringType,DoubleType") <= 1


def test_quotes_prune_columns_and_do_not_explode_levels(large_spark, sample_dir):
    plan = get_executed_plan(MarketData(large_spark, sample_dir).quotes)
    assert "explode(orderbook" not in plan
    assert not re.search(r"ReadSchema: .*\b(description|hash):", plan)


def test_older_books_are_dropped_before_the_shuffle(large_spark, sample_dir):
    plan = get_executed_plan(MarketData(large_spark, sample_dir).prices)
    assert re.search(r"(?s)from_json.*Exchange.*WindowGroupLimit[^\n]*Partial", plan)


def test_scans_push_down_currency_pair_filter_and_prune_catalog_fields(
    large_spark, sample_dir
):
    queries = cli.discover_queries()
    assert "EqualTo(currency_pair,BTCUSDC)" in get_executed_plan(
        queries["spot_mid"](large_spark, sample_dir)
    )
    assert "description" not in get_executed_plan(
        queries["open_token_ids"](large_spark, sample_dir)
    )


def test_level_join_splits_skewed_token_partition(large_spark, sample_dir):
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    spark = with_settings(large_spark, skew_settings)
    books_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS token_id",
        "id AS timestamp_unix",
        "id AS retrieve_time",
        "map(rand(1), 1D) AS orderbook",
    )
    joined_df = join_books_to_markets(books_df, MarketData(spark, sample_dir).tokens)
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_join_by_day_colocates_small_day_and_spreads_hot_token_across_partitions(
    large_spark, sample_dir
):
    settings = {
        "requireAllClusterKeysForCoPartition": "false",
        "adaptive.coalescePartitions.enabled": "false",
    }
    spark = with_settings(
        large_spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    )
    tokens_df = MarketData(spark, sample_dir).tokens
    books_df = spark.range(0, 3000, 1, 8).selectExpr(
        f"'{tokens_df.filter('length(token_id) > 9').first().token_id}' AS token_id",
        "id AS timestamp_unix",
        "IF(id % 60 = 0, NULL, 86400L) AS retrieve_time",
        "map(0.5D, 1D) AS orderbook",
    )
    joined_df = join_books_by_day(books_df, tokens_df, sides_per_slot=100)
    day_partitions = set(
        joined_df.selectExpr("retrieve_time IS NULL", "spark_partition_id()").collect()
    )
    assert (
        sum(is_small_day for is_small_day, _ in day_partitions) == 1
        and len(day_partitions) > 5
    )
    assert_same_rows(
        explode_levels(joined_df),
        explode_levels(join_books_to_markets(books_df, tokens_df)),
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "level_shuffles", "ladder_shuffles"),
    [(joins.MAX_BROADCAST_BYTES, 0, 0), (1000, 5, 1)],
)
def test_refresh_shuffles_large_tables_only_when_catalog_exceeds_broadcast_threshold(
    large_spark,
    awkward_dir,
    tmp_path,
    monkeypatch,
    capsys,
    broadcast_bytes,
    level_shuffles,
    ladder_shuffles,
):
    cli.import_raw(large_spark, awkward_dir, str(tmp_path))
    shuffle_counts, original_write = {}, Table._write

    def spy_write(table, df, path):
        shuffle_counts[table.spec.name] = get_executed_plan(df).count(
            "Exchange hashpartitioning"
        )
        df.explain("formatted")
        original_write(table, df, path)

    monkeypatch.setattr(Table, "_write", spy_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    stored = refresh_tables(large_spark, str(tmp_path))
    assert [
        shuffle_counts[name] for name in ("markets", "books", "spot", "levels")
    ] == [0, 0, 0, level_shuffles]
    assert (
        len(re.findall(r"\) Exchange\nInput.*orderbook", capsys.readouterr().out))
        == ladder_shuffles
    )
    assert_same_rows(stored.levels, MarketData(large_spark, awkward_dir).levels)


@pytest.mark.parametrize("name", ["type_spot", "stream_spot_candles"])
def test_jobs_and_streams_do_not_modify_caller_session_config(spark, sample_dir, name):
    caller_session = with_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    )
    original_conf = caller_session.conf.getAll
    cli.discover_queries()[name](caller_session, sample_dir)
    assert caller_session.conf.getAll == original_conf
