"""Cast the all-string raw tables to typed tables. Unparseable values become null, and no rows are dropped."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from marketbook import schemas
from marketbook.functions.casts import (
    present,
    to_boolean,
    to_epoch_seconds,
    to_finite,
    to_int,
    to_rounded_epoch,
)
from marketbook.functions.json_text import parse_json
from marketbook.functions.ladders import (
    has_distinct_prices,
    level_count,
    parse_ladder,
    parse_plain_ladder,
    total_notional,
    total_shares,
)
from marketbook.functions.sql import assign, assign_once, to_aliased_columns
from marketbook.functions.tags import parse_tags
from marketbook.functions.times import LAST_SECOND

Parsers = Mapping[str, Callable[[str], str]]

_PARSER_BY_TYPE = {
    "boolean": to_boolean,
    "int": to_int,
    "bigint": to_rounded_epoch,
    "float": partial(to_finite, kind="float"),
    "array<string>": parse_tags,
    schemas.TOKEN_LIST: partial(parse_json, kind=schemas.TOKEN_LIST),
}
_BOOK_TIME_PARSERS = {
    "timestamp_unix": to_epoch_seconds,
    "retrieve_time": to_epoch_seconds,
}

# Parsers for the columns of each raw table that need a type conversion.
MARKET_PARSERS = {
    name: _PARSER_BY_TYPE[dtype]
    for name, dtype in schemas.MARKETS.items()
    if dtype != "string"
}
BOOK_PARSERS = {**_BOOK_TIME_PARSERS, "orderbook": parse_ladder}
SPOT_PARSERS = {
    "retrieve_time": to_epoch_seconds,
    "price": to_finite,
    "volume": to_finite,
}


def _read(parsers: Parsers) -> dict[str, str]:
    return {name: parser(name) for name, parser in parsers.items()}


def type_markets(markets_raw: DataFrame) -> DataFrame:
    """Cast markets to `schemas.MARKETS`. As in the other casts, extra columns pass through unchanged."""
    string_parsers = {
        name: present for name in schemas.MARKETS if name != "question_id"
    }
    return assign(markets_raw, **_read(string_parsers | MARKET_PARSERS))


def cast_ladders(df: DataFrame) -> DataFrame:
    """Parse the `orderbook` JSON string into a ladder. Only the few irregular ladders are parsed level by level."""
    ladder_expr = parse_ladder("orderbook")
    if df.sparkSession.conf.get("spark.sql.ansi.enabled").lower() == "true":
        df = assign(df, _plain=parse_plain_ladder("orderbook"))
        ladder_expr = f"IF({has_distinct_prices('_plain')}, _plain, {ladder_expr})"
    return assign_once(df, orderbook=ladder_expr).drop("_plain")


def cast_book_columns(books_raw: DataFrame) -> DataFrame:
    """Cast all book columns except the ladder."""
    cast_exprs = _read(
        dict.fromkeys(("market", "asset_id", "hash"), present) | _BOOK_TIME_PARSERS
    )
    return assign(books_raw, **cast_exprs).withColumnRenamed("market", "market_id")


def type_books(books_raw: DataFrame) -> DataFrame:
    """Cast book sides to `schemas.BOOKS`, with each ladder as a map from price to size."""
    return cast_ladders(cast_book_columns(books_raw))


def type_spot(spot_raw: DataFrame) -> DataFrame:
    """Cast spot levels to `schemas.SPOT`. The result contains no NaN or infinite values."""
    return assign(spot_raw, **_read(SPOT_PARSERS))


def with_ladder_totals(books: DataFrame) -> DataFrame:
    """Add each ladder's `n_levels`, `shares` and `notional`: 0 for an empty ladder and null for an unparseable one."""
    return assign(
        books,
        n_levels=level_count("orderbook"),
        shares=total_shares("orderbook"),
        notional=total_notional("orderbook"),
    )


def with_raw_text(raw_df: DataFrame, parsers: Parsers) -> DataFrame:
    """Add a `text` struct that preserves the raw values of the columns to be cast."""
    return assign(raw_df, text=f"struct({', '.join(parsers)})")


def _cast_failed(column: str) -> str:
    return f"{column} IS NULL AND {present(f'text.{column}')} IS NOT NULL"


def cast_failure_counts(parsers: Parsers) -> list[Column]:
    """Build per-column counts of values that were present but cast to null. Requires typed rows with the `text` struct."""
    return to_aliased_columns(
        **{name: f"count_if({_cast_failed(name)})" for name in parsers}
    )


def out_of_range_time_counts(columns: Iterable[str]) -> list[Column]:
    """Build a `far_<column>` count of values after the year 9999 for each typed time column in `columns`."""
    limits = {
        "end_date_iso": LAST_SECOND // 1000,
        "timestamp_unix": LAST_SECOND,
        "retrieve_time": LAST_SECOND,
    }
    return to_aliased_columns(
        **{
            f"far_{name}": f"count_if({name} > {limits[name]})"
            for name in columns
            if name in limits
        }
    )


def market_cast_failures(markets_raw: DataFrame) -> DataFrame:
    """Return one row per market and column whose value is present but fails to cast, including the raw value."""
    markets = type_markets(with_raw_text(markets_raw, MARKET_PARSERS))
    stack_args = ", ".join(
        f"'{name}', IF({_cast_failed(name)}, text.{name}, NULL)"
        for name in MARKET_PARSERS
    )
    unpivoted = markets.selectExpr(
        "question_id",
        f"stack({len(MARKET_PARSERS)}, {stack_args}) AS (column_name, raw_value)",
    )
    return unpivoted.filter("raw_value IS NOT NULL")
