"""Compare the chunked, order-dependent operators with plain Python on data skewed towards one hot key."""

import statistics
from collections import Counter, defaultdict
from random import Random

import pytest

from marketbook.operators import ordered
from marketbook.operators.groups import connected_components
from marketbook.operators.topics import exact_medians
from marketbook.session import with_settings


@pytest.fixture(scope="module")
def split_spark(spark):
    """Return a session with AQE coalescing disabled, so small shuffles span many partitions as large ones would."""
    return with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = Random(1)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), time, rng.randrange(30))
        for time in rng.sample(range(2000), 400)
    ]


def group_by_key(events) -> dict:
    series = defaultdict(list)
    for key, time, value in sorted(events, key=lambda event: event[1]):
        series[key].append((time, value))
    return series


def test_previous_values_cross_chunk_boundaries(split_spark, events):
    events_df = split_spark.createDataFrame(events, "key string, time int, value int")
    actual = ordered.with_previous_value(
        events_df, ["key"], ["time"], "time DIV 25", "value"
    ).collect()
    expected = {
        time: previous_value
        for series in group_by_key(events).values()
        for (_, previous_value), (time, _) in zip([(0, None), *series], series)
    }
    assert len(actual) == len(events)
    assert {row.time: row.previous for row in actual} == expected


def test_running_totals_cross_range_boundaries(split_spark, events):
    events_df = split_spark.createDataFrame(events, "key string, time int, value int")
    actual = ordered.with_running_total(events_df, ["key"], ["time"], "value").collect()
    series = group_by_key(events)
    assert len(actual) == len(events)
    for row in actual:
        assert row.running == sum(
            value for time, value in series[row.key] if time <= row.time
        )
        assert row.total == sum(value for _, value in series[row.key])


def test_medians_are_exact(split_spark, events):
    events = [*events, ("pair", 0, 1), ("pair", 1, 4), ("single", 0, 7)]
    counts = [
        (*pair, n)
        for pair, n in Counter((key, value) for key, _, value in events).items()
    ]
    medians_df = exact_medians(
        split_spark.createDataFrame(counts, "key string, value int, n bigint"),
        ["key"],
        "value",
        "n",
    )
    expected = {
        key: statistics.median(value for _, value in series)
        for key, series in group_by_key(events).items()
    }
    assert dict(medians_df.collect()) == expected


def test_price_as_of_forward_fills_across_days_without_prices(split_spark):
    rng = Random(2)
    prices = {
        time: rng.random() for time in rng.sample(range(-9_000_000, 9_000_000), 40)
    }
    times = [*rng.sample(range(-10_000_000, 10_000_000), 300), *prices, *prices]
    actual_df = ordered.price_as_of(
        split_spark.createDataFrame(zip(times), "time bigint"),
        split_spark.createDataFrame(prices.items(), "time bigint, price double"),
    )
    as_of_times = {
        time: max((ts for ts in prices if ts <= time), default=None) for time in times
    }
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        (time, ts, prices.get(ts)) for time, ts in as_of_times.items()
    )


@pytest.mark.parametrize("chunk_size", [3, 10_000])
def test_connected_components_on_long_chain_star_and_cycle_graphs(
    split_spark, chunk_size
):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [("hub 0", f"hub {n}") for n in range(300)] + [
        (f"ring {n}", f"ring {(n + 1) % 7}") for n in range(7)
    ]
    edges_df = split_spark.createDataFrame(
        Random(3).sample(edges, len(edges)), "node string, other string"
    )
    labels = connected_components(edges_df, chunk_size).collect()
    assert sorted(row.node for row in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({row.component for row in labels}) == 3
    assert all(row.node.split()[0] == row.component.split()[0] for row in labels)
