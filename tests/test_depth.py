"""Tests that depth curves and fill costs are computed per ladder row, without buffering exploded levels."""

import re

import pytest

from marketbook.queries import liquidity
from marketbook.session import with_settings
from tests.folders import make_raw_book, write_tables


@pytest.fixture(scope="module")
def books_dir(spark, tmp_path_factory) -> str:
    bids, asks = make_raw_book("y", 100, {0.25: 60, 0.5: 30, 0.75: 0}, {0.875: 0})
    mixed_case_bids = {
        **bids,
        "side": "Bid",
        "orderbook": '{"0.5": 10, "0.125": 8, "0.25": -5}',
    }
    return write_tables(
        tmp_path_factory.mktemp("depth"), books_raw=[bids, asks, mixed_case_bids]
    )


def buffers_exploded_rows(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(
        re.search(r"(?s)(Sort|Aggregate|Window)\b.*Generate (pos)?explode", plan)
    )


def test_depth_curve_merges_side_case_variants_without_buffering_levels(
    spark, books_dir
):
    curve_df = liquidity.depth_curve(spark, books_dir)
    assert not buffers_exploded_rows(curve_df)
    assert sorted(curve_df.drop("token_id", "retrieve_time").collect()) == [
        ("bid", 1, 0.5, 40, 40, 20),
        ("bid", 2, 0.25, 60, 100, 35),
        ("bid", 3, 0.125, 8, 108, 36),
    ]


@pytest.mark.parametrize("query", [liquidity.depth_curve, liquidity.fill_cost])
def test_queries_preserve_session_output_timestamp_type(spark, books_dir, query):
    config_key = "spark.sql.parquet.outputTimestampType"
    assert (
        query(
            with_settings(spark, {config_key: "INT96"}), books_dir
        ).sparkSession.conf.get(config_key)
        == "INT96"
    )


def test_fill_cost_is_computed_without_buffering_levels(spark, books_dir):
    fills_df = liquidity.fill_cost(spark, books_dir)
    assert not buffers_exploded_rows(fills_df)
    assert sorted(fills_df.drop("token_id", "retrieve_time").collect()) == [
        ("bid", 100, 100, 0.35, 0.5, 0.25, True),
        ("bid", 1000, 108, 36 / 108, 0.5, 0.125, False),
        ("bid", 10000, 108, 36 / 108, 0.5, 0.125, False),
    ]
