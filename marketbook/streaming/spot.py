"""Streaming tables built from spot depth responses. Each job writes its tables to its own `store` directory."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.defaults import DEFAULT_PAIR
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_date,
    period_number,
    to_timestamp,
    utc_date,
)
from marketbook.operators.ordered import CUMULATIVE_FRAME, over, price_as_of
from marketbook.operators.responses import filter_valid_responses
from marketbook.operators.spot import SPOT_PULL_KEY, depth_mids
from marketbook.sources.landed import stream_feed
from marketbook.sources.scratch import materialize
from marketbook.sources.table import NULL_PARTITION, Partitioning, TableSpec
from marketbook.sources.warehouse import BY_PULL_DAY
from marketbook.streaming.runner import AVAILABLE_NOW, Pace, follow, upsert_latest

# A gap of at least this many seconds between consecutive pulls counts as an outage.
OUTAGE_SECONDS = SECONDS_PER_HOUR

_PULL_COLUMNS = {"currency_pair": "string", "retrieve_time": "bigint"}
_SESSION_COLUMNS = {
    "currency_pair": "string",
    "first_pull": "bigint",
    "last_pull": "bigint",
    "n_pulls": "bigint",
}
_TIMED_BOOK_COLUMNS = {
    "response_id": "bigint",
    "token_id": "string",
    "timestamp_unix": "bigint",
}

PULL_TIMES = TableSpec("spot_pull_times", _PULL_COLUMNS, BY_PULL_DAY)
PULL_MIDS = TableSpec(
    "spot_pull_mids",
    {**_PULL_COLUMNS, "depth_id": "bigint", "mid": "double"},
    BY_PULL_DAY,
)
CANDLES = TableSpec(
    "spot_candles",
    {
        "currency_pair": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(("open", "high", "low", "close"), "double"),
        "n_pulls": "bigint",
    },
    Partitioning("retrieve_date", utc_date("hour_start")),
)
PULL_INTERVALS = TableSpec(
    "spot_stretches",
    _SESSION_COLUMNS,
    Partitioning("retrieve_date", epoch_date("first_pull")),
)
SESSIONS = TableSpec("spot_sessions", {**_SESSION_COLUMNS, "outage_seconds": "bigint"})
BOOKS_WITH_SPOT = TableSpec(
    "books_with_spot",
    {**_TIMED_BOOK_COLUMNS, "spot_time": "bigint", "spot_price": "double"},
    Partitioning("book_date", epoch_date("timestamp_unix")),
)


def compute_hourly_candles(pulls: DataFrame) -> DataFrame:
    """Compute OHLC candles of the mid price per currency pair and UTC hour."""
    hour_start = to_timestamp(
        f"{period_number('retrieve_time', SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR}"
    )
    pulls_with_hour = assign(pulls.filter("mid IS NOT NULL"), hour_start=hour_start)
    return pulls_with_hour.groupBy("currency_pair", "hour_start").agg(
        *to_aliased_columns(
            open="min_by(mid, retrieve_time)",
            high="max(mid)",
            low="min(mid)",
            close="max_by(mid, retrieve_time)",
            n_pulls="count(*)",
        )
    )


def update_candles(responses: DataFrame, store: str) -> None:
    """Upsert the latest mid price per pull and recompute candles for days with new or corrected pulls."""
    spark = responses.sparkSession
    pulls_table = PULL_MIDS.at(spark, store)
    affected_days = upsert_latest(
        pulls_table, depth_mids(responses), SPOT_PULL_KEY, ["depth_id"]
    )
    CANDLES.at(spark, store).replace_partitions(
        compute_hourly_candles(pulls_table.read(affected_days)), affected_days
    )


def compute_hourly_intervals(pulls: DataFrame) -> DataFrame:
    """Aggregate deduplicated pulls into one interval per pair and hour. An interval is too short to contain an outage."""
    by_hour = pulls.groupBy(
        "currency_pair",
        *to_aliased_columns(hour=period_number("retrieve_time", OUTAGE_SECONDS)),
    )
    aggregates = to_aliased_columns(
        first_pull="min(retrieve_time)",
        last_pull="max(retrieve_time)",
        n_pulls="count(*)",
    )
    return by_hour.agg(*aggregates).drop("hour")


def sessionize_intervals(intervals: DataFrame) -> DataFrame:
    """Merge the output of `compute_hourly_intervals` into sessions separated by outages.

    Each pair's window partition has at most 24 rows per day, regardless of pull frequency.
    """
    window_spec = (["currency_pair"], ["first_pull"])
    flagged = assign(
        intervals,
        after_outage=f"first_pull - lag(last_pull) {over(*window_spec)} >= {OUTAGE_SECONDS}",
    )
    sessions = (
        assign(
            flagged,
            session=f"count_if(after_outage) {over(*window_spec, CUMULATIVE_FRAME)}",
        )
        .groupBy("currency_pair", "session")
        .agg(
            *to_aliased_columns(
                first_pull="min(first_pull)",
                last_pull="max(last_pull)",
                n_pulls="sum(n_pulls)",
            )
        )
    )
    return assign(
        sessions.drop("session"),
        outage_seconds=f"lead(first_pull) {over(*window_spec)} - last_pull",
    )


def update_sessions(responses: DataFrame, store: str) -> None:
    """Upsert the batch's pulls, recompute hourly intervals for the affected days, and rebuild all sessions."""
    spark = responses.sparkSession
    pulls_table = PULL_TIMES.at(spark, store)
    intervals_table = PULL_INTERVALS.at(spark, store)
    affected_days = upsert_latest(pulls_table, responses, SPOT_PULL_KEY)
    intervals_table.replace_partitions(
        compute_hourly_intervals(pulls_table.read(affected_days)), affected_days
    )
    SESSIONS.at(spark, store).replace(sessionize_intervals(intervals_table.read()))


def asof_join_spot(books: DataFrame, pulls: DataFrame) -> DataFrame:
    """As-of join each book to the time and mid price of the latest two-sided pull, with a one-day lookback.

    `pulls` must contain a single currency pair.
    """
    prices = pulls.filter("mid IS NOT NULL").selectExpr(
        "retrieve_time AS time", "mid AS price"
    )
    recent = price_as_of(books.selectExpr("timestamp_unix AS time"), prices).filter(
        f"time - price_time <= {SECONDS_PER_DAY}"
    )
    spot_prices = recent.selectExpr(
        "time AS timestamp_unix", "price_time AS spot_time", "price AS spot_price"
    )
    return books.join(spot_prices, "timestamp_unix", "left").selectExpr(
        *BOOKS_WITH_SPOT.columns
    )


def _with_adjacent_days(days: Iterable[str], offset_days: int) -> set[str]:
    adjacent_days = (
        str(date.fromisoformat(day) + timedelta(offset_days))
        for day in days
        if day != NULL_PARTITION
    )
    return {*days, *adjacent_days}


def update_stamped_books(batch: DataFrame, store: str) -> None:
    """Process a micro-batch of books and spot pulls.

    The as-of join is recomputed for days with new books, days with new pulls, and the day after each new pull.
    """
    spark = batch.sparkSession
    pulls_table = PULL_MIDS.at(spark, store)
    books_table = BOOKS_WITH_SPOT.at(spark, store)
    books_table.finish_change()
    batch = materialize(batch)
    new_books = batch.filter("response_id IS NOT NULL").selectExpr(*_TIMED_BOOK_COLUMNS)
    pull_days = upsert_latest(
        pulls_table, batch.filter("depth_id IS NOT NULL"), SPOT_PULL_KEY, ["depth_id"]
    )
    days = _with_adjacent_days(pull_days, +1).union(
        books_table.partitions_of(new_books)
    )
    books = (
        books_table.read(days, _TIMED_BOOK_COLUMNS).unionByName(new_books).distinct()
    )
    books_table.replace_partitions(
        asof_join_spot(books, pulls_table.read(_with_adjacent_days(days, -1))), days
    )


def stream_spot_candles(
    spark: SparkSession, landing: str, store: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return hourly mid-price candles per pair. A redelivered pull replaces its earlier version."""
    responses = stream_feed(spark, landing, "spot_depth", pace.files_per_batch)
    follow(responses, store, CANDLES.name, update_candles, pace)
    return CANDLES.at(spark, store).read()


def stream_spot_sessions(
    spark: SparkSession, landing: str, store: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return pull sessions per pair, with the outage after each. A late pull can merge two sessions."""
    responses = stream_feed(spark, landing, "spot_depth", pace.files_per_batch)
    follow(
        responses.select(*SPOT_PULL_KEY), store, SESSIONS.name, update_sessions, pace
    )
    return SESSIONS.at(spark, store).read()


def stream_books_with_spot(
    spark: SparkSession,
    landing: str,
    store: str,
    pair: str = DEFAULT_PAIR,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return every valid book with the spot price as of its event time, regardless of feed arrival order."""
    responses = stream_feed(spark, landing, "token_books", pace.files_per_batch)
    depths = stream_feed(spark, landing, "spot_depth", pace.files_per_batch)
    books = filter_valid_responses(responses).selectExpr(*_TIMED_BOOK_COLUMNS)
    pulls = depth_mids(depths.filter(F.col("currency_pair") == pair))
    follow(
        books.unionByName(pulls, allowMissingColumns=True),
        store,
        BOOKS_WITH_SPOT.name,
        update_stamped_books,
        pace,
    )
    return BOOKS_WITH_SPOT.at(spark, store).read()
