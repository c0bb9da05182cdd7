"""Live tables built from the stream of order book responses. Each job keeps its tables in its own `store` directory.

All history is partitioned by pull day. An on-time batch rewrites only its own partition and at most the previous one.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import SECONDS_PER_HOUR, epoch_date, period_number
from marketbook.operators.arbitrage import MARKET_SNAPSHOT_KEY, binary_legs
from marketbook.operators.joins import build_key_lookup
from marketbook.operators.ordered import latest_per_key, over, with_previous_value
from marketbook.operators.responses import (
    HAS_BOOK_SIDE,
    PULL_TOKEN_KEY,
    RESPONSE_ORDER,
    best_prices,
)
from marketbook.operators.typed import type_markets
from marketbook.plans.market_data import MarketData
from marketbook.sources import files, listing_log
from marketbook.sources.landed import repartition_responses, stream_feed
from marketbook.sources.scratch import materialize
from marketbook.sources.table import Partitioning, TableSpec
from marketbook.sources.warehouse import BY_PULL_DAY
from marketbook.streaming.runner import AVAILABLE_NOW, Pace, follow, upsert_latest

MIN_PRICE_JUMP = 0.05

_DISTINCT_BOOK_KEY = ["token_id", "hash"]
_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "token_id": "string",
    "retrieve_time": "bigint",
}
_TIMED_RESPONSE_COLUMNS = {**_RESPONSE_COLUMNS, "timestamp_unix": "bigint"}

# State tables built from the responses.
PULL_ASKS = TableSpec(
    "pull_asks", {**_TIMED_RESPONSE_COLUMNS, "ask_price": "double"}, BY_PULL_DAY
)
MIDS = TableSpec(
    "response_mids", {**_TIMED_RESPONSE_COLUMNS, "mid": "double"}, BY_PULL_DAY
)
MIDS_BEFORE_GAPS = TableSpec("parting_mids", MIDS.columns, BY_PULL_DAY)
BOOK_OBSERVATIONS = TableSpec(
    "book_sightings", {**_RESPONSE_COLUMNS, "hash": "string"}, BY_PULL_DAY
)

# Snapshot of the listings used to compute the stored alerts.
CHECKED_LEGS = TableSpec(
    "checked_legs", {"question_id": "string", "position": "int", "token_id": "string"}
)

# Output tables.
LATEST_QUOTES = TableSpec(
    "latest_quotes",
    {
        "token_id": "string",
        **_TIMED_RESPONSE_COLUMNS,
        "bid_price": "double",
        "ask_price": "double",
        "mid": "double",
    },
    BY_PULL_DAY,
)
ALERTS = TableSpec(
    "arbitrage_alerts",
    {
        "question_id": "string",
        "retrieve_time": "bigint",
        "first_ask": "double",
        "second_ask": "double",
        "profit_pct": "double",
    },
    BY_PULL_DAY,
)
JUMPS = TableSpec(
    "price_jumps",
    {
        **_TIMED_RESPONSE_COLUMNS,
        "prev_mid": "double",
        "mid": "double",
        "mid_change": "double",
    },
    BY_PULL_DAY,
)
DAILY_BOOKS = TableSpec(
    "daily_distinct_books",
    {
        "token_id": "string",
        "hash": "string",
        "first_response_id": "bigint",
        "first_seen": "bigint",
        "last_seen": "bigint",
        "n_pulls": "bigint",
        "n_responses": "bigint",
    },
    Partitioning("first_seen_date", epoch_date("first_seen")),
)


def _read_price_stream(spark: SparkSession, landing: str, pace: Pace) -> DataFrame:
    return best_prices(
        repartition_responses(
            stream_feed(spark, landing, "token_books", pace.files_per_batch), landing
        )
    )


def update_latest_quotes(prices: DataFrame, store: str) -> None:
    """Upsert the latest valid response per token. Late or failed responses never overwrite or delete a newer quote.

    A token's row moves to the next daily partition while the token is active and stays put once it goes idle. If it is
    quoted again after a gap, the stale row is not removed: `latest_quotes` deduplicates on read.
    """
    table = LATEST_QUOTES.at(prices.sparkSession, store)
    table.finish_change()
    updates = materialize(
        latest_per_key(
            prices.selectExpr(*LATEST_QUOTES.columns), ["token_id"], RESPONSE_ORDER
        )
    )
    if affected_days := table.partitions_of(updates):
        days = [day for day in table.partitions() if day < affected_days[0]][
            -1:
        ] + affected_days
        table.replace_partitions(
            latest_per_key(
                table.read(days).unionByName(updates), ["token_id"], RESPONSE_ORDER
            ),
            days,
        )


def latest_quotes(spark: SparkSession, store: str) -> DataFrame:
    """Read each token's current best bid and ask from the store written by `stream_latest_quotes`."""
    return latest_per_key(
        LATEST_QUOTES.at(spark, store).read(), ["token_id"], RESPONSE_ORDER
    )


def stream_latest_quotes(
    spark: SparkSession, landing: str, store: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of each token's current best bid and ask."""
    follow(
        _read_price_stream(spark, landing, pace),
        store,
        LATEST_QUOTES.name,
        update_latest_quotes,
        pace,
    )
    return latest_quotes(spark, store)


def arbitrage_alerts(asks: DataFrame, legs: DataFrame) -> DataFrame:
    """Return pulls where the asks of a market's `binary_legs` sum to under $1. Expects one ask per token and pull."""
    ask_aggs = to_aliased_columns(
        first_ask="max(ask_price) FILTER (WHERE position = 1)",
        second_ask="max(ask_price) FILTER (WHERE position = 2)",
    )
    ask_pairs = asks.join(legs, "token_id").groupBy(*MARKET_SNAPSHOT_KEY).agg(*ask_aggs)
    opportunities = ask_pairs.filter("round(first_ask + second_ask, 6) < 1")
    return assign(opportunities, profit_pct="(1 - (first_ask + second_ask)) * 100")


def _get_current_legs(
    previous_legs: DataFrame, warehouse: str, since: str, until: str
) -> DataFrame:
    """Materialize the `binary_legs` of all markets, parsing only changed markets if the listing log identifies them."""
    data = MarketData(previous_legs.sparkSession, warehouse)
    listing_changes = listing_log.changes(data.spark, warehouse, since, until)
    if listing_changes is None:
        return materialize(binary_legs(data.markets))
    changed_ids = build_key_lookup(listing_changes)
    markets = type_markets(
        materialize(data.markets_raw.join(changed_ids, "question_id", "left_semi"))
    )
    return materialize(
        previous_legs.join(changed_ids, "question_id", "left_anti").unionByName(
            binary_legs(markets)
        )
    )


def update_alerts(
    spark: SparkSession, store: str, warehouse: str, touched: Iterable[str] = ()
) -> None:
    """Recompute alerts for the `touched` days and for days with asks for a token whose listing has changed.

    The store tracks its last processed position in the listing log. No markets are read unless the log has advanced.
    """
    asks_table = PULL_ASKS.at(spark, store)
    legs_table = CHECKED_LEGS.at(spark, store)
    marker_path = f"{store}/_status/listing_log"
    if not asks_table.exists():
        return
    since = files.read_marker(spark, marker_path)
    until = listing_log.position(spark, warehouse)
    legs, days = legs_table.read(), set(touched)
    if since != until:
        legs = _get_current_legs(legs, warehouse, since, until)
        if not since:
            days.update(asks_table.partitions())
        else:
            changed_legs = (
                legs.unionByName(legs_table.read())
                .groupBy(*legs.columns)
                .count()
                .filter("count = 1")
            )
            if not (
                changed_tokens := build_key_lookup(changed_legs.select("token_id"))
            ).isEmpty():
                days.update(
                    asks_table.partitions_of(
                        asks_table.read().join(changed_tokens, "token_id", "left_semi")
                    )
                )
        files.write_note(spark, marker_path, "")
    if days:
        ALERTS.at(spark, store).replace_partitions(
            arbitrage_alerts(asks_table.read(days), legs), days
        )
    if since != until:
        legs_table.replace(legs)
        files.write_note(spark, marker_path, until)


def stream_arbitrage_alerts(
    spark: SparkSession,
    landing: str,
    store: str,
    warehouse: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of pulls where the asks of a binary market's two tokens sum to under $1.

    The two books may arrive in different batches, and a newer response for the same pull can retract an alert. Listing
    changes are checked at startup and on every batch, so alerts are backfilled for markets loaded after their books.
    """

    def process_batch(prices: DataFrame, store_path: str) -> None:
        affected_days = upsert_latest(
            PULL_ASKS.at(prices.sparkSession, store_path),
            prices,
            PULL_TOKEN_KEY,
            RESPONSE_ORDER,
        )
        update_alerts(prices.sparkSession, store_path, warehouse, affected_days)

    update_alerts(spark, store, warehouse)
    follow(
        _read_price_stream(spark, landing, pace),
        store,
        ALERTS.name,
        process_batch,
        pace,
    )
    return ALERTS.at(spark, store).read()


def price_jumps(mids: DataFrame, smallest: float = MIN_PRICE_JUMP) -> DataFrame:
    """Return responses whose mid price differs from the token's previous mid by at least `smallest`."""
    time_bucket = (
        f"struct(retrieve_time, {period_number('timestamp_unix', SECONDS_PER_HOUR)})"
    )
    lagged_mids = with_previous_value(
        mids, ["token_id"], RESPONSE_ORDER, time_bucket, "mid"
    )
    changes = assign(
        lagged_mids.withColumnRenamed("previous", "prev_mid"),
        mid_change="round(mid - prev_mid, 6)",
    )
    return changes.filter(F.abs("mid_change") >= smallest)


def _get_mids_before_gaps(mids: DataFrame, days: list[str]) -> DataFrame:
    """Return each token's daily closing mid where it has none on the next of the sorted `days` (last day excluded)."""
    indexed_mids = mids.withColumn(
        "day", F.array_position(F.lit(days), F.expr(BY_PULL_DAY.name))
    )
    closing_mids = latest_per_key(indexed_mids, ["token_id", "day"], RESPONSE_ORDER)
    closing_mids = assign(
        closing_mids, next_day=f"lead(day) {over(['token_id'], ['day'])}"
    )
    return closing_mids.filter(
        f"day < {len(days)} AND next_day IS DISTINCT FROM day + 1"
    ).selectExpr(*MIDS.columns)


def update_jumps(
    prices: DataFrame, store: str, smallest: float = MIN_PRICE_JUMP
) -> None:
    """Upsert the batch's mid prices and recompute jumps from the earliest affected day onward.

    That is normally just today. A token's previous mid is in either the previous partition or `MIDS_BEFORE_GAPS`, which
    holds the closing mids of tokens missing from the next partition, one per token and gap. Older mids are not read.
    """
    spark = prices.sparkSession
    mids_table = MIDS.at(spark, store)
    gap_mids_table = MIDS_BEFORE_GAPS.at(spark, store)
    affected_days = upsert_latest(
        mids_table, prices.filter("mid IS NOT NULL"), ["response_id"]
    )
    if not affected_days:
        return
    days = mids_table.partitions()
    prior_days = [day for day in days if day < affected_days[0]]
    recompute_days = [day for day in days if day >= affected_days[0]]
    recent_days = prior_days[-1:] + recompute_days
    if len(recent_days) > 1:
        gap_mids_table.replace_partitions(
            _get_mids_before_gaps(mids_table.read(recent_days), recent_days),
            recent_days[:-1],
        )

    prior_mids = mids_table.read(prior_days[-1:]).unionByName(
        gap_mids_table.read(prior_days[:-1])
    )
    baseline_mids = assign(
        latest_per_key(prior_mids, ["token_id"], RESPONSE_ORDER), reopened="false"
    )
    mids = assign(mids_table.read(recompute_days), reopened="true").unionByName(
        baseline_mids
    )
    jumps = price_jumps(mids, smallest).filter("reopened").selectExpr(*JUMPS.columns)
    JUMPS.at(spark, store).replace_partitions(jumps, recompute_days)


def stream_price_jumps(
    spark: SparkSession,
    landing: str,
    store: str,
    smallest: float = MIN_PRICE_JUMP,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a table of mid price jumps. Late responses are ordered by event time, not arrival time."""
    follow(
        _read_price_stream(spark, landing, pace),
        store,
        JUMPS.name,
        partial(update_jumps, smallest=smallest),
        pace,
    )
    return JUMPS.at(spark, store).read()


def update_distinct_books(seen: DataFrame, store: str) -> None:
    """Upsert the batch's book observations and recompute the daily aggregates for the affected days only."""
    observations_table = BOOK_OBSERVATIONS.at(seen.sparkSession, store)
    daily_aggs = to_aliased_columns(
        first_response_id="min(response_id)",
        first_seen="min(retrieve_time)",
        last_seen="max(retrieve_time)",
        n_pulls="count(DISTINCT retrieve_time)",
        n_responses="count(*)",
    )
    if days := upsert_latest(observations_table, seen, ["response_id"]):
        books = (
            observations_table.read(days)
            .groupBy(*_DISTINCT_BOOK_KEY, F.expr(BY_PULL_DAY.expression))
            .agg(*daily_aggs)
        )
        DAILY_BOOKS.at(seen.sparkSession, store).replace_partitions(
            books.selectExpr(*DAILY_BOOKS.columns), days
        )


def distinct_books(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per token and hash from the store written by `stream_distinct_books`.

    Each pull belongs to a single day, so the daily counts are additive.
    """
    total_aggs = to_aliased_columns(
        first_response_id="min(first_response_id)",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        n_pulls="sum(n_pulls)",
        n_responses="sum(n_responses)",
    )
    return (
        DAILY_BOOKS.at(spark, store)
        .read()
        .groupBy(*_DISTINCT_BOOK_KEY)
        .agg(*total_aggs)
    )


def stream_distinct_books(
    spark: SparkSession, landing: str, store: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of books deduplicated by the venue's hash, with how long each stayed unchanged."""
    observations = stream_feed(
        spark, landing, "token_books", pace.files_per_batch
    ).filter(f"hash != '' AND {HAS_BOOK_SIDE}")
    follow(
        observations.selectExpr(*BOOK_OBSERVATIONS.columns),
        store,
        DAILY_BOOKS.name,
        update_distinct_books,
        pace,
    )
    return distinct_books(spark, store)
