"""Warehouse layout: a directory with three incrementally loaded raw tables and six tables derived from them."""

import threading
from collections.abc import Iterable

from pyspark.sql import SparkSession

from marketbook import schemas
from marketbook.functions.casts import to_epoch_seconds, to_rounded_epoch
from marketbook.functions.times import epoch_date, market_time, utc_date
from marketbook.sources import files
from marketbook.sources.table import Partitioning, TableSpec

# Sequence numbers identifying a raw row's source delivery; later deliveries sort last. Not set for imported rows.
DELIVERY = "_delivery"
_METADATA_COLUMNS = {DELIVERY: "array<bigint>"}

BY_PULL_DAY = Partitioning("retrieve_date", epoch_date("retrieve_time"))
BY_SNAPSHOT_DAY = Partitioning("retrieve_date", utc_date("retrieve_time"))

# Loads contain only unexpired markets, so partitions for past months are not rewritten.
_END_MONTH = (
    f"trunc({utc_date(market_time(to_rounded_epoch('end_date_iso')))}, 'MONTH')"
)
MARKETS_RAW = TableSpec(
    "markets_raw",
    schemas.MARKETS_RAW | _METADATA_COLUMNS,
    Partitioning("end_month", _END_MONTH),
)

# These partitions are derived from the key, so rows never change partition and a load rewrites only the affected days.
BOOKS_RAW = TableSpec(
    "books_raw",
    schemas.BOOKS_RAW | _METADATA_COLUMNS,
    Partitioning("book_date", epoch_date(to_epoch_seconds("timestamp_unix"))),
)
SPOT_RAW = TableSpec(
    "spot_raw",
    schemas.SPOT_RAW | _METADATA_COLUMNS,
    Partitioning("retrieve_date", epoch_date(to_epoch_seconds("retrieve_time"))),
)

MARKETS = TableSpec("markets", schemas.MARKETS)
BOOKS = TableSpec(
    "books", schemas.BOOKS, Partitioning("book_date", epoch_date("timestamp_unix"))
)
SPOT = TableSpec("spot", schemas.SPOT, BY_PULL_DAY)
LEVELS = TableSpec("levels", schemas.LEVELS, BY_SNAPSHOT_DAY)
QUOTES = TableSpec("quotes", schemas.QUOTES, BY_SNAPSHOT_DAY)
ARBITRAGE = TableSpec("arbitrage", schemas.ARBITRAGE, BY_SNAPSHOT_DAY)

# Index from token and pull day to the candidate `books_raw` partitions. Costs a few bytes per token and day.
BOOK_DAYS = TableSpec(
    "book_days", {"token_hash": "bigint", "pull_day": "string", "book_day": "string"}
)

RAW_TABLES = (MARKETS_RAW, BOOKS_RAW, SPOT_RAW)
DERIVED_TABLES = (MARKETS, BOOKS, SPOT, LEVELS, QUOTES, ARBITRAGE)

# Guards the status markers, since concurrent loads all mark the same tables as stale.
_marker_lock = threading.RLock()


def is_current(spark: SparkSession, warehouse: str, spec: TableSpec) -> bool:
    """Return whether a derived table is fully written and no data has been loaded since."""
    with _marker_lock:
        return files.read_marker(spark, f"{warehouse}/_status/{spec.name}") == "current"


def mark_current(spark: SparkSession, warehouse: str, spec: TableSpec) -> None:
    """Mark a derived table as up to date with the raw tables."""
    with _marker_lock:
        files.write_note(spark, f"{warehouse}/_status/{spec.name}", "current")


def mark_stale(
    spark: SparkSession,
    warehouse: str,
    specs: Iterable[TableSpec] = (*DERIVED_TABLES, BOOK_DAYS),
) -> None:
    """Mark derived tables as stale so they are not read. Call this before modifying them or the raw tables."""
    with _marker_lock:
        for spec in specs:
            if is_current(spark, warehouse, spec):
                files.write_note(spark, f"{warehouse}/_status/{spec.name}", "stale")
