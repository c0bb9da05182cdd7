"""The streams must end with the same tables however their input is cut, ordered, interrupted or replayed."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from marketbook.operators.audits import daily_totals
from marketbook.operators.flat import join_lists
from marketbook.plans.market_data import MarketData
from marketbook.queries.crosscheck import build_query_sql
from marketbook.sources.landed import read_feed
from marketbook.sources.table import Table
from marketbook.streaming import books, ingest, runner, spot
from tests.compare import assert_same_rows, run_sql
from tests.folders import (
    depth,
    make_catalog_entry,
    append_feed_files,
    page,
    make_raw_market,
    response,
    write_tables,
)

SECONDS_PER_DAY = 86400
MONDAY_EPOCH_SECONDS = 1750032000

STREAMING_QUERIES = (
    books.stream_latest_quotes,
    books.stream_arbitrage_alerts,
    books.stream_price_jumps,
    books.stream_distinct_books,
    spot.stream_spot_candles,
    spot.stream_spot_sessions,
    spot.stream_books_with_spot,
)


def split_feeds_out_of_order(rows: dict, *feeds: str, parts: int = 3) -> list[dict]:
    """The feeds cut by pull time, the middle stretch arriving last."""
    ordered = {
        feed: sorted(rows[feed], key=lambda row: row["retrieve_time"]) for feed in feeds
    }
    cuts = [
        {
            feed: items[len(items) * part // parts : len(items) * (part + 1) // parts]
            for feed, items in ordered.items()
        }
        for part in range(parts)
    ]
    return [cuts[0], *cuts[2:], cuts[1]]


def table(rows) -> set[tuple]:
    return set(map(tuple, rows.collect()))


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_rows, awkward_dir, tmp_path_factory):
    """Every stream's result after three batches, the first of which was applied but not recorded, and so replayed."""
    interrupted = set()

    def follow_and_fail_once(rows, store, name, apply, pace):
        def apply_batch(batch, folder):
            apply(batch, folder)
            if folder not in interrupted:
                interrupted.add(folder)
                raise RuntimeError("stopped before the batch was recorded")

        runner.follow(rows, store, name, apply_batch, pace)

    def run(stream, store: str):
        markets = (
            {"warehouse": awkward_dir}
            if stream is books.stream_arbitrage_alerts
            else {}
        )
        start = partial(
            stream,
            spark,
            str(landing),
            store,
            pace=runner.Pace(files_per_batch=1),
            **markets,
        )
        with pytest.raises(StreamingQueryException, match="stopped before"):
            start()
        return start()

    landing = tmp_path_factory.mktemp("landing")
    for part in split_feeds_out_of_order(awkward_rows, "token_books", "spot_depth"):
        append_feed_files(landing, **part)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        for module in (books, spot):
            patch.setattr(module, "follow", follow_and_fail_once)
        return {
            stream: pool.submit(run, stream, str(tmp_path_factory.mktemp("store")))
            for stream in STREAMING_QUERIES
        }


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_batches_late_rows_and_a_replay_change_nothing(
    interrupted_runs, awkward_dir, stream
):
    assert_same_rows(
        interrupted_runs[stream].result(),
        run_sql(build_query_sql(stream.__name__), awkward_dir),
    )


def test_a_restart_reads_only_new_files(spark, tmp_path):
    feeds = {
        "catalog_pages": [page(1, MONDAY_EPOCH_SECONDS, make_catalog_entry("q", "y"))],
        "token_books": [response(1, MONDAY_EPOCH_SECONDS, "y", 0.2, 0.3)],
        "spot_depth": [depth(1, MONDAY_EPOCH_SECONDS, 9, 11)],
    }
    landing = append_feed_files(tmp_path / "landing", **feeds)
    warehouse = tmp_path / "warehouse"
    ingest.ingest_snapshots(spark, landing, str(warehouse))
    written = set(warehouse.rglob("part-*"))
    ingest.ingest_snapshots(spark, landing, str(warehouse))
    assert set(warehouse.rglob("part-*")) == written
    assert MarketData(spark, str(warehouse)).quotes.count() == 1


def test_an_alert_is_raised_across_batches_and_withdrawn_by_a_newer_book(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path / "data", markets_raw=[make_raw_market("q", {"y": "Yes", "n": "No"})]
    )

    def alerts_after(arrival: dict) -> set[tuple]:
        landing = append_feed_files(tmp_path / "landing", token_books=[arrival])
        alerts = books.stream_arbitrage_alerts(
            spark, landing, str(tmp_path / "store"), folder
        )
        return table(alerts.select("first_ask", "second_ask"))

    assert alerts_after(response(1, MONDAY_EPOCH_SECONDS, "y", 0.2, 0.3)) == set()
    assert alerts_after(response(2, MONDAY_EPOCH_SECONDS, "n", 0.5, 0.6)) == {
        (0.3, 0.6)
    }
    assert alerts_after(response(3, MONDAY_EPOCH_SECONDS, "n", 0.5, 0.7)) == set()


def test_a_market_that_is_loaded_after_its_books_gets_its_alert(spark, tmp_path):
    arrivals = [
        response(1, MONDAY_EPOCH_SECONDS, "y", 0.2, 0.3),
        response(2, MONDAY_EPOCH_SECONDS, "n", 0.5, 0.6),
    ]
    landing = append_feed_files(tmp_path / "landing", token_books=arrivals)

    def alerts_with(*markets: dict) -> int:
        warehouse = write_tables(
            tmp_path / f"markets-{len(markets)}", markets_raw=markets
        )
        return books.stream_arbitrage_alerts(
            spark, landing, str(tmp_path / "store"), warehouse
        ).count()

    assert [
        alerts_with(),
        alerts_with(make_raw_market("q", {"y": "Yes", "n": "No"})),
        alerts_with(),
    ] == [0, 1, 0]


def test_alerts_parse_only_the_markets_that_the_listing_log_names(
    spark, tmp_path, monkeypatch
):
    def load(*markets: dict) -> None:
        landed = write_tables(
            tmp_path / f"pages-{len(markets)}",
            catalog_pages=[page(len(markets), MONDAY_EPOCH_SECONDS, *markets)],
        )
        ingest.fold_pages(read_feed(spark, landed, "catalog_pages"), warehouse)

    def count_and_parse(markets):
        parsed.append(markets.count())
        return binary_legs(markets)

    def alerts_after(*arrivals: dict) -> set[tuple]:
        landing = append_feed_files(tmp_path / "landing", token_books=arrivals)
        return table(
            books.stream_arbitrage_alerts(
                spark, landing, str(tmp_path / "store"), warehouse
            )[["question_id"]]
        )

    warehouse = str(tmp_path / "warehouse")
    parsed = []
    binary_legs = books.binary_legs
    monkeypatch.setattr(books, "binary_legs", count_and_parse)
    load(make_catalog_entry("q", "y", "n"), make_catalog_entry("r", "a", "b"))
    assert (
        alerts_after(
            *(
                response(number, MONDAY_EPOCH_SECONDS, token, 0.2, 0.3)
                for number, token in enumerate("yac")
            )
        )
        == set()
    )
    assert alerts_after(response(5, MONDAY_EPOCH_SECONDS, "n", 0.2, 0.3)) == {
        ("q",)
    } and parsed == [2]
    load(
        make_catalog_entry("q", "y", "n", question="Reworded?"),
        make_catalog_entry("r", "a", "b"),
        make_catalog_entry("r", "a", "c"),
    )
    assert alerts_after(response(6, MONDAY_EPOCH_SECONDS, "z", 0.2, 0.3)) == {
        ("q",),
        ("r",),
    } and parsed == [2, 1]


@pytest.mark.parametrize(
    "stream",
    [books.stream_latest_quotes, books.stream_price_jumps, books.stream_distinct_books],
)
def test_a_batch_on_time_leaves_settled_days_unread_and_unwritten(
    spark, tmp_path, monkeypatch, stream
):
    def arrival(day: int, token: str) -> dict:
        return response(
            10 * day + len(token),
            MONDAY_EPOCH_SECONDS + day * SECONDS_PER_DAY,
            token,
            day / 10,
            day / 10,
            hash=token,
        )

    history = [arrival(0, "idle"), *(arrival(day, "y") for day in range(4))]
    store = tmp_path / "store"
    read = Table.read
    opened = set()
    stream(
        spark, append_feed_files(tmp_path / "landing", token_books=history), str(store)
    )
    settled = set(store.glob("*.parquet/*=2025-06-1[678]/part-*"))

    def note_and_read(table, *arguments, **options):
        rows = read(table, *arguments, **options)
        if table.spark is not spark and table.spec is not books.MIDS_BEFORE_GAPS:
            opened.update(rows.inputFiles())
        return rows

    monkeypatch.setattr(Table, "read", note_and_read)
    landing = append_feed_files(
        tmp_path / "landing",
        token_books=[arrival(4, "y"), arrival(4, "idle"), arrival(4, "new")],
    )
    assert_same_rows(
        stream(spark, landing, str(store)),
        run_sql(build_query_sql(stream.__name__), landing),
    )
    assert settled and settled == set(store.glob("*.parquet/*=2025-06-1[678]/part-*"))
    assert opened and all(
        "=2025-06-19/" in file or "=2025-06-20/" in file for file in opened
    )


def test_a_held_response_is_released_once_it_is_loaded(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    arrivals = [
        response(1, MONDAY_EPOCH_SECONDS, "y", 0, 1),
        response(2, MONDAY_EPOCH_SECONDS, "z", 0, 1),
    ]
    for feeds in (
        {"token_books": arrivals},
        {
            "catalog_pages": [
                page(1, MONDAY_EPOCH_SECONDS, make_catalog_entry("q", "y"))
            ]
        },
    ):
        ingest.ingest_snapshots(
            spark, append_feed_files(tmp_path / "landing", **feeds), warehouse
        )
    assert table(
        ingest.PENDING_RESPONSES.at(spark, warehouse).read().select("token_id")
    ) == {("z",)}
    assert table(MarketData(spark, warehouse).books.select("token_id")) == {("y",)}


def test_a_late_pull_joins_two_sessions_across_midnight(spark, tmp_path):
    def sessions_after(*times: int) -> set[tuple]:
        landing = append_feed_files(
            tmp_path / "landing",
            spot_depth=[depth(time, time, 9, 11) for time in times],
        )
        return table(
            spot.stream_spot_sessions(spark, landing, str(tmp_path / "store")).select(
                "n_pulls", "outage_seconds"
            )
        )

    assert sessions_after(MONDAY_EPOCH_SECONDS - 1800, MONDAY_EPOCH_SECONDS + 1800) == {
        (1, 3600),
        (1, None),
    }
    assert sessions_after(MONDAY_EPOCH_SECONDS - 1799) == {(3, None)}


def test_a_late_spot_pull_stamps_the_next_days_books_for_exactly_a_day(spark, tmp_path):
    def stamps_after(**feeds: list[dict]) -> set[tuple]:
        stamped = spot.stream_books_with_spot(
            spark,
            append_feed_files(tmp_path / "landing", **feeds),
            str(tmp_path / "store"),
        )
        return table(stamped.select("response_id", "spot_price"))

    arrivals = [
        response(1, MONDAY_EPOCH_SECONDS + SECONDS_PER_DAY, "y", 0.2, 0.3),
        response(2, MONDAY_EPOCH_SECONDS + SECONDS_PER_DAY + 1, "y", 0.2, 0.3),
    ]
    assert stamps_after(token_books=arrivals) == {(1, None), (2, None)}
    assert stamps_after(spot_depth=[depth(1, MONDAY_EPOCH_SECONDS, 9, 11)]) == {
        (1, 10),
        (2, None),
    }
