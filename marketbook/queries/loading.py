"""Queries that load the landed feeds into a copy of the raw tables and return the result."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, quoted
from marketbook.operators.audits import daily_totals
from marketbook.operators.flat import join_lists
from marketbook.operators.merge import ACTION
from marketbook.operators.typed import (
    type_books,
    type_markets,
    type_spot,
    with_ladder_totals,
)
from marketbook.plans import daily, extract, incremental, intake, load, refresh
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.market_data import MarketData
from marketbook.session import with_settings
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.table import TableSpec
from marketbook.sources.warehouse import (
    BOOKS_RAW,
    MARKETS_RAW,
    QUOTES,
    RAW_TABLES,
    SPOT_RAW,
    mark_current,
)
from marketbook.streaming import ingest

_ACTION_EXPR = f"{ACTION} AS action"


def _build_import_tasks(
    spark: SparkSession, data_dir: str, warehouse: str, *specs: TableSpec
) -> list[Callable]:
    return [
        partial(load.import_raw_table, spark, data_dir, warehouse, spec)
        for spec in specs
    ]


def _stage_and_upsert(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    stage: Callable,
    upsert: Callable,
) -> DataFrame:
    warehouse = new_scratch_folder(spark, "warehouse")
    staging_task = partial(
        stage, with_settings(spark), data_dir, daily.staging_folder(warehouse)
    )
    staged_df, _ = run_concurrently(
        spark, staging_task, *_build_import_tasks(spark, data_dir, warehouse, spec)
    )
    return upsert(staged_df, warehouse).merged_table()


def load_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged catalog into the raw markets table and return each market with its merge action."""
    merged_df = type_markets(
        _stage_and_upsert(
            spark, data_dir, MARKETS_RAW, extract.extract_catalog, load.load_markets
        )
    )
    columns = (
        "question",
        "description",
        "accepting_orders",
        "closed",
        "end_date_iso",
        "minimum_order_size",
        "tags",
    )
    return join_lists(
        merged_df.selectExpr(
            "question_id", _ACTION_EXPR, *columns, "array_size(tokens) AS n_tokens"
        )
    )


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged ladders into the raw book history and return each book side with its merge action."""
    merged_df = _stage_and_upsert(
        spark, data_dir, BOOKS_RAW, extract.extract_books, load.load_books
    )
    books = with_ladder_totals(
        type_books(assign(merged_df, time_text="timestamp_unix"))
    )
    columns = ("retrieve_time", "market_id", "hash", "n_levels", "shares")
    return books.selectExpr(
        "token_id", "time_text AS timestamp_unix", "side", _ACTION_EXPR, *columns
    )


def load_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged levels into the raw spot history and return each level with its merge action."""
    merged_df = _stage_and_upsert(
        spark, data_dir, SPOT_RAW, extract.extract_spot, load.load_spot
    )
    return type_spot(merged_df).withColumnRenamed(ACTION, "action")


def load_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog with schema evolution and return one row per market and new field."""
    warehouse = new_scratch_folder(spark, "warehouse")
    load.import_raw_table(spark, data_dir, warehouse, MARKETS_RAW)
    load_result, field_to_column = intake.load_new_fields(spark, data_dir, warehouse)
    keys = F.from_json(F.lit(json.dumps(list(field_to_column))), "array<string>")
    values = F.expr(
        f"CAST(array({', '.join(map(quoted, field_to_column.values()))}) AS array<string>)"
    )
    exploded_fields = F.explode(F.map_from_arrays(keys, values)).alias("field", "value")
    unpivoted_df = load_result.merged_table().select(
        "question_id", ACTION, exploded_fields
    )
    return unpivoted_df.selectExpr("question_id", "field", _ACTION_EXPR, "value")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end and return the resulting arbitrage table."""
    warehouse = new_scratch_folder(spark, "warehouse")
    run_concurrently(
        spark, *_build_import_tasks(spark, data_dir, warehouse, *RAW_TABLES)
    )
    return join_lists(daily.daily_run(spark, data_dir, warehouse).arbitrage)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pulls into the three raw tables and return each table's daily totals."""
    warehouse = new_scratch_folder(spark, "warehouse")
    run_concurrently(
        spark, *_build_import_tasks(spark, data_dir, warehouse, *RAW_TABLES)
    )
    ingest.ingest_snapshots(spark, data_dir, warehouse)
    data = MarketData(spark, warehouse)
    return daily_totals(
        {"markets_raw": data.markets, "books_raw": data.books, "spot_raw": data.spot}
    )


def incremental_price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the quote history, load the landed pulls and incrementally update only the affected quotes."""
    warehouse = new_scratch_folder(spark, "warehouse")
    source_data = MarketData(with_settings(spark), data_dir)
    run_concurrently(
        spark,
        lambda: refresh.store_quotes(
            source_data, warehouse, refresh.needs_shuffle_by_day(source_data)
        ),
        *_build_import_tasks(spark, data_dir, warehouse, MARKETS_RAW, BOOKS_RAW),
    )
    mark_current(spark, warehouse, QUOTES)
    return join_lists(
        incremental.incremental_price_tracker(spark, data_dir, warehouse).drop(
            "market_end_date"
        )
    )
