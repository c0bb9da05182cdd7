"""Tests that compare sketch-based approximate queries with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from marketbook.operators import depth, topics
from marketbook.queries import liquidity
from marketbook.queries.crosscheck import build_query_sql
from tests.compare import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_spread_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    spreads_by_tag = defaultdict(list)
    for quote in run_sql(build_query_sql("topic_quotes"), data_dir).to_pylist():
        if quote["market_spread"] is not None:
            spreads_by_tag[quote["tag"]].append(quote["market_spread"])
    actual = liquidity.approx_spread_quantiles(spark, data_dir).collect()
    assert {row.tag: row.n_quotes for row in actual} == {
        tag: len(values) for tag, values in spreads_by_tag.items()
    }
    for row in actual:
        values = sorted(spreads_by_tag[row.tag])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = math.floor((quantile - 0.01) * len(values))
            high = math.ceil((quantile + 0.01) * len(values))
            assert (
                values[max(low, 1) - 1]
                <= estimate
                <= values[min(high, len(values)) - 1]
            )


def test_active_token_estimates_are_close_to_exact_counts(spark, data_dir):
    tokens = defaultdict(set)
    for quote in run_sql(build_query_sql("topic_quotes"), data_dir).to_pylist():
        if quote["day"]:
            tokens[quote["tag"], quote["day"]].add(quote["token_id"])
    actual = liquidity.approx_active_tokens(spark, data_dir).collect()
    assert sorted((row.tag, row.day) for row in actual) == sorted(tokens)
    for row in actual:
        week_tokens = set().union(
            *(tokens[row.tag, row.day - timedelta(days_ago)] for days_ago in range(7))
        )
        assert (row.day_tokens, row.week_tokens) == pytest.approx(
            (len(tokens[row.tag, row.day]), len(week_tokens)), rel=0.03
        )


def test_token_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    quotes_df = spark.range(600_000).selectExpr(
        "string(id % 250000) AS token_id",
        "array('Hot') AS tags",
        "timestamp_seconds(id DIV 200000 * 86400) AS retrieve_time",
    )
    sketches_df = topics.daily_token_sketches(quotes_df)
    assert sketches_df.selectExpr("max(length(sketch))").first()[0] < 20_000
    latest_row = topics.approx_active_tokens(sketches_df).orderBy("day").collect()[-1]
    assert (latest_row.day_tokens, latest_row.week_tokens) == pytest.approx(
        (200_000, 250_000), rel=0.03
    )


def assert_frequent(actual: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row.shares: row.n_levels for row in actual}
    assert {row.n_total for row in actual} == {total}
    assert {size for size, n in exact_counts.items() if n >= 0.005 * total} <= set(
        estimates
    )
    assert all(
        exact_counts[size] >= 0.004 * total
        and abs(n - exact_counts[size]) <= 0.001 * total
        for size, n in estimates.items()
    )


def test_common_order_sizes_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        run_sql(build_query_sql("book_entries"), data_dir)["size"].to_pylist()
    )
    assert_frequent(
        liquidity.approx_common_order_sizes(spark, data_dir).collect(), exact_counts
    )


def test_common_order_sizes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    size_expr = "CASE WHEN id % 200 = 0 THEN 0.5 WHEN id % 260 = 1 THEN 1.5 ELSE id END"
    books_df = spark.range(400_000).selectExpr(
        f"map(0.5D, double({size_expr})) AS orderbook"
    )
    exact_counts = Counter(
        0.5 if n % 200 == 0 else 1.5 if n % 260 == 1 else n for n in range(400_000)
    )
    assert_frequent(depth.common_order_sizes(books_df).collect(), exact_counts)
