"""Test that IDs are packed to half their size for large shuffles and unpacked losslessly. All IDs are synthetic."""

from collections.abc import Iterator

import pytest

from marketbook.functions import ids
from marketbook.operators import audits, joins
from marketbook.operators.flat import join_lists
from marketbook.plans import refresh
from marketbook.plans.market_data import MarketData
from marketbook.sources import warehouse
from marketbook.sources.table import Table
from tests.compare import assert_same_rows
from tests.folders import make_raw_book, make_raw_market, write_tables

MONDAY = 1750032000
LONG_IDS = ["7" * 77, "7" * 78, "0x" + "ab" * 32, "0x" + "0" * 63]
ODD_IDS = [
    "",
    "0",
    "00",
    "1",
    "01",
    "10",
    "2",
    "0x",
    "0x0",
    "0x1",
    "10x",
    "0x0x",
    "0X1",
    "ab",
    "AB",
    "1\n",
    "\0",
    "é٣",
]


def iter_shuffled_id_types(plan) -> Iterator[str]:
    """Yield the data type of each ID column in every shuffle of a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if plan.nodeName() == "Exchange":
        id_fields = (
            field
            for field in plan.schema().fields()
            if field.name() in ("id", *ids.ID_COLUMNS)
        )
        yield from (field.dataType().simpleString() for field in id_fields)
    for index in range(plan.children().size()):
        yield from iter_shuffled_id_types(plan.children().apply(index))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> MarketData:
    """Build one market with one quoted token per test ID, using it as the question, market and token ID."""
    raw_ids = LONG_IDS + ODD_IDS
    markets = [make_raw_market(raw_id, {raw_id: "Yes"}) for raw_id in raw_ids]
    books = [
        side | {"market": raw_id}
        for raw_id in raw_ids
        for side in make_raw_book(raw_id, MONDAY, {0.25: 1}, {0.75: 2})
    ]
    return MarketData(
        spark,
        write_tables(
            tmp_path_factory.mktemp("ids"), markets_raw=markets, books_raw=books
        ),
    )


@pytest.fixture
def id_types(monkeypatch) -> set[str]:
    """Record the data types of the ID columns shuffled during table writes."""
    types, original_write = set(), Table._write

    def spy_write(table, df, path):
        types.update(iter_shuffled_id_types(df._jdf.queryExecution().executedPlan()))
        original_write(table, df, path)

    monkeypatch.setattr(Table, "_write", spy_write)
    return types


def assert_stored_matches_derived(data: MarketData, warehouse_dir, spec) -> None:
    stored_df = spec.at(data.spark, str(warehouse_dir)).read()
    assert stored_df.count() >= len(ODD_IDS)
    assert_same_rows(join_lists(stored_df), join_lists(getattr(data, spec.name)))


def test_packing_halves_long_ids_and_round_trips_losslessly(spark):
    raw_ids = [*LONG_IDS, *ODD_IDS, None]
    packed_df = ids.pack_ids(
        spark.createDataFrame(
            [(raw_id, raw_id) for raw_id in raw_ids], "text string, token_id string"
        )
    )
    packed_ids = {
        raw_id: value and bytes(value) for raw_id, value in packed_df.collect()
    }
    assert len(set(packed_ids.values())) == len(raw_ids) and packed_ids[None] is None
    assert all(len(packed_ids[raw_id]) <= len(raw_id) // 2 + 1 for raw_id in LONG_IDS)
    assert dict(ids.unpack_ids(packed_df).collect()) == {
        raw_id: raw_id for raw_id in raw_ids
    }


@pytest.mark.parametrize("gather", [False, True])
def test_joining_books_to_large_catalog_shuffles_packed_ids(
    data, tmp_path, monkeypatch, id_types, gather
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    refresh.store_levels(data, str(tmp_path), gather)
    assert id_types == {"binary"}
    assert_stored_matches_derived(data, tmp_path, warehouse.LEVELS)


def test_quote_aggregation_shuffles_packed_ids(data, tmp_path, id_types):
    refresh.store_quotes(data, str(tmp_path), gather=False)
    assert id_types == {"binary"}
    assert_stored_matches_derived(data, tmp_path, warehouse.QUOTES)


def test_daily_totals_count_packed_ids_exactly(spark):
    raw_ids = LONG_IDS + ODD_IDS
    levels = [(raw_id, MONDAY, 0.5) for raw_id in [*raw_ids, *raw_ids, None]]
    spot_df = spark.createDataFrame(
        levels, "currency_pair string, retrieve_time bigint, volume double"
    )
    totals_df = audits.daily_totals({"spot": spot_df})
    assert set(
        iter_shuffled_id_types(totals_df._jdf.queryExecution().executedPlan())
    ) == {"binary"}
    assert totals_df.select("n_rows", "n_ids", "amount").collect() == [
        (len(levels), len(raw_ids), len(levels) / 2)
    ]


def test_outcome_pairing_shuffles_packed_ids(spark, data, tmp_path, id_types):
    refresh.store_quotes(data, str(tmp_path))
    id_types.clear()
    refresh.store_arbitrage(
        MarketData(spark, str(tmp_path)), str(tmp_path), gather=False
    )
    assert id_types == {"binary"}
    assert_stored_matches_derived(data, tmp_path, warehouse.ARBITRAGE)
