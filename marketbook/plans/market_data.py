"""Lazy access to a folder's tables, either read from storage or computed from the raw data."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from functools import cached_property, partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook.defaults import DEFAULT_PAIR
from marketbook.functions.casts import to_epoch_seconds
from marketbook.functions.sql import assign
from marketbook.operators.arbitrage import arbitrage_table
from marketbook.operators.history import newest_books, token_prices
from marketbook.operators.levels import (
    explode_levels,
    explode_tokens,
    join_books_to_markets,
)
from marketbook.operators.quotes import with_spread_and_mid, top_of_book
from marketbook.operators.snapshots import last_n_snapshots, latest_snapshot_times
from marketbook.operators.spot import spot_mid
from marketbook.operators.typed import (
    out_of_range_time_counts,
    cast_book_columns,
    type_books,
    cast_ladders,
    type_markets,
    type_spot,
)
from marketbook.plans.concurrent import run_concurrently
from marketbook.sources import warehouse
from marketbook.sources.scratch import materialize
from marketbook.sources.spread import spread
from marketbook.sources.table import NULL_PARTITION, TableSpec

log = logging.getLogger(__name__)

# To find n snapshots, try the latest n * factor pulls or days before falling back to a full scan.
_LOOKBACK_FACTORS = (1, 8, 64)


def read_raw(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a raw table's string columns from either a warehouse table or a single Parquet file."""
    return (
        spec.at(spark, folder).scan().drop(warehouse.DELIVERY, spec.partitioning.column)
    )


def repartition_for_parsing(
    raw_df: DataFrame, folder: str, spec: TableSpec
) -> DataFrame:
    """Repartition raw rows across the cores if they contain JSON and come from too few row groups."""
    return (
        raw_df
        if spec is warehouse.SPOT_RAW
        else spread(raw_df, spec.at(raw_df.sparkSession, folder).path)
    )


def log_out_of_range_times(counts: Mapping[str, int]) -> None:
    """Log a warning for each nonzero `out_of_range_time_counts` metric. The usual cause is a wrong time unit."""
    for name, count in counts.items():
        if count and name.startswith("far_"):
            log.warning(
                "%s: %d values lie after the year 9999 and get no date",
                name.removeprefix("far_"),
                count,
            )


def _stored_or_derived(spec: TableSpec):
    """Wrap a method that derives a table as a cached property that reads the stored table if it is up to date."""

    def decorator(derive: Callable[["MarketData"], DataFrame]) -> cached_property:
        @wraps(derive)
        def wrapper(data: "MarketData") -> DataFrame:
            return (
                spec.at(data.spark, data.folder).read()
                if data.is_stored(spec)
                else derive(data)
            )

        return cached_property(wrapper)

    return decorator


class MarketData:
    """A folder's raw and derived tables, exposed as lazy DataFrames.

    A derived table is read from the folder if an up-to-date copy exists, and is computed otherwise. The same queries
    therefore work on a refreshed warehouse, on one made stale by a later load, and on three plain Parquet files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def markets_raw(self) -> DataFrame:
        """The current row of each market, with string columns."""
        return read_raw(self.spark, self.folder, warehouse.MARKETS_RAW)

    @cached_property
    def books_raw(self) -> DataFrame:
        """One row per order book side, with string columns."""
        return read_raw(self.spark, self.folder, warehouse.BOOKS_RAW)

    @cached_property
    def spot_raw(self) -> DataFrame:
        """One row per price level of each spot pull, with string columns."""
        return read_raw(self.spark, self.folder, warehouse.SPOT_RAW)

    @_stored_or_derived(warehouse.MARKETS)
    def markets(self) -> DataFrame:
        """The typed markets."""
        return type_markets(
            repartition_for_parsing(
                self.markets_raw, self.folder, warehouse.MARKETS_RAW
            )
        )

    @_stored_or_derived(warehouse.BOOKS)
    def books(self) -> DataFrame:
        """The typed order book sides."""
        return type_books(
            repartition_for_parsing(self.books_raw, self.folder, warehouse.BOOKS_RAW)
        )

    @_stored_or_derived(warehouse.SPOT)
    def spot(self) -> DataFrame:
        """The typed spot price levels."""
        return type_spot(self.spot_raw)

    @_stored_or_derived(warehouse.LEVELS)
    def levels(self) -> DataFrame:
        """One row per price level of each listed token's order books."""
        return explode_levels(
            join_books_to_markets(self.books, self.tokens)
        ).selectExpr(*warehouse.LEVELS.columns)

    @_stored_or_derived(warehouse.QUOTES)
    def quotes(self) -> DataFrame:
        """One row per listed token and snapshot."""
        return with_spread_and_mid(top_of_book(self.books, self.tokens))

    @_stored_or_derived(warehouse.ARBITRAGE)
    def arbitrage(self) -> DataFrame:
        """One row per binary market and snapshot."""
        return arbitrage_table(self.quotes)

    @cached_property
    def tokens(self) -> DataFrame:
        """One row per outcome token of each market."""
        return explode_tokens(self.markets)

    @cached_property
    def pulled_books(self) -> DataFrame:
        """The sides of the latest order book per token and pull."""
        return self._picked_books(newest_books)

    @cached_property
    def prices(self) -> DataFrame:
        """The best prices from `pulled_books`, including tokens not listed by any market."""
        return token_prices(self.pulled_books)

    def prices_of(self, markets: DataFrame) -> DataFrame:
        """Return `prices` for only the tokens listed by the given markets."""
        tokens = explode_tokens(markets)
        return token_prices(
            self._picked_books(
                lambda books: newest_books(books.join(tokens, "token_id", "left_semi"))
            )
        )

    def newest_quotes(self, n: int = 1) -> DataFrame:
        """Materialize and return the latest `n` snapshots of `quotes`."""
        return self._newest(warehouse.QUOTES, n)

    def newest_arbitrage(self, n: int = 1) -> DataFrame:
        """Materialize and return the latest `n` snapshots of `arbitrage`."""
        return self._newest(warehouse.ARBITRAGE, n)

    def spot_mids(self, pairs: Collection[str] = (DEFAULT_PAIR,)) -> DataFrame:
        """Return the `spot_mid` of each pair, trying a stored table's latest partitions before a full scan."""
        lookback_dfs = (
            self._stored_tails(warehouse.SPOT, 1)
            if self.is_stored(warehouse.SPOT)
            else ()
        )
        for lookback_df in lookback_dfs:
            mids = materialize(spot_mid(lookback_df, pairs))
            if mids.count() == len(set(pairs)):
                return mids
        return spot_mid(self.spot, pairs)

    def with_partition_column(self, spec: TableSpec) -> DataFrame:
        """Return a derived table with its date partition column, if any, so filters can prune stored partitions."""
        if spec.partitioning and self.is_stored(spec):
            return spec.at(self.spark, self.folder).scan(
                {**spec.columns, spec.partitioning.column: "date"}
            )
        return spec.with_partition_column(getattr(self, spec.name))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the requested tables by name, listing their files concurrently."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *(partial(getattr, self, name) for name in names)
                ),
            )
        )

    def is_stored(self, spec: TableSpec) -> bool:
        """Return whether the folder contains an up-to-date copy of a derived table."""
        return warehouse.is_current(self.spark, self.folder, spec)

    def warn_of_far_end_dates(self) -> None:
        """Log the number of market end dates beyond the timestamp range. These are treated as missing."""
        log_out_of_range_times(
            type_markets(self.markets_raw)
            .agg(*out_of_range_time_counts(["end_date_iso"]))
            .first()
            .asDict()
        )

    def warn_of_far_book_times(self, *columns: str) -> None:
        """Log the number of book sides with a value beyond the timestamp range, for each given column."""
        log_out_of_range_times(
            cast_book_columns(self.books_raw)
            .agg(*out_of_range_time_counts(columns))
            .first()
            .asDict()
        )

    def _picked_books(
        self, filter_books: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter books before parsing, so discarded ones are never parsed. The filter must not use the ladders."""
        if self.is_stored(warehouse.BOOKS):
            return filter_books(self.books)
        # A refresh counts out-of-range times while writing the typed books, so only raw books need this check.
        self.warn_of_far_book_times("retrieve_time")
        return cast_ladders(filter_books(cast_book_columns(self.books_raw)))

    def _newest(self, spec: TableSpec, n: int) -> DataFrame:
        """Return the same rows as `last_n_snapshots` on the whole table, avoiding a full scan where possible.

        The latest pull is almost always the latest snapshot, but it may have produced no rows. The lookback window
        is therefore widened until it contains `n` snapshots.
        """
        iter_lookbacks = (
            self._stored_tails if self.is_stored(spec) else self._derived_tails
        )
        for lookback_df in iter_lookbacks(spec, n):
            df = materialize(lookback_df)
            times = [
                row[0]
                for row in latest_snapshot_times(df, n)
                .selectExpr("unix_seconds(retrieve_time)")
                .collect()
            ]
            if len(times) == n:
                return df.filter(f"retrieve_time >= timestamp_seconds({min(times)})")
        return materialize(last_n_snapshots(getattr(self, spec.name), n))

    def _stored_tails(self, spec: TableSpec, n: int) -> Iterator[DataFrame]:
        table = spec.at(self.spark, self.folder)
        days = [day for day in table.partitions() if day != NULL_PARTITION]
        return (
            table.read(days[-lookback:])
            for lookback in _get_lookback_sizes(n, len(days))
        )

    def _derived_tails(self, spec: TableSpec, n: int) -> Iterator[DataFrame]:
        pulls = _get_latest_pull_times(self.books_raw, n * _LOOKBACK_FACTORS[-1] + 1)
        for lookback in _get_lookback_sizes(n, len(pulls)):
            # Filter on the raw strings so Parquet predicate pushdown can skip the row groups of other pulls.
            raw_df = self.books_raw.filter(
                F.col("retrieve_time").isin(
                    [raw_time for pull in pulls[:lookback] for raw_time in pull]
                )
            )
            books = type_books(
                repartition_for_parsing(raw_df, self.folder, warehouse.BOOKS_RAW)
            )
            quotes = with_spread_and_mid(top_of_book(books, self.tokens))
            yield quotes if spec is warehouse.QUOTES else arbitrage_table(quotes)


def _get_latest_pull_times(books_raw: DataFrame, limit: int) -> list[list[str]]:
    """Return fewer than `limit` pull times, latest first, each as a list of all its raw string representations."""
    distinct_times = assign(
        books_raw.select("retrieve_time").distinct(),
        seconds=to_epoch_seconds("retrieve_time"),
    )
    latest_rows = distinct_times.orderBy(F.desc("seconds")).take(limit)
    # If the limit was reached, other representations of the last timestamp may have been truncated.
    boundary_seconds = latest_rows[-1].seconds if len(latest_rows) == limit else None
    raw_times_by_epoch: dict[int, list[str]] = {}
    for raw_time, seconds in latest_rows:
        if seconds not in (None, boundary_seconds):
            raw_times_by_epoch.setdefault(seconds, []).append(raw_time)
    return list(raw_times_by_epoch.values())


def _get_lookback_sizes(n: int, max_size: int) -> list[int]:
    return sorted({min(n * factor, max_size) for factor in _LOOKBACK_FACTORS} - {0})
