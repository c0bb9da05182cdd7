"""Data quality checks on stored tables. They report issues without failing the job."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from marketbook.functions.casts import to_epoch_seconds
from marketbook.functions.ids import pack_id
from marketbook.functions.ladders import highest_price, lowest_price, total_shares
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import (
    SECONDS_PER_HOUR,
    epoch_date,
    market_time,
    period_number,
    to_timestamp,
    utc_date,
)
from marketbook.operators.history import IS_KNOWN_SIDE
from marketbook.operators.merge import BOOK_KEY
from marketbook.operators.ordered import over, with_previous_value
from marketbook.operators.quotes import with_side_quotes
from marketbook.operators.typed import type_books

MAX_BIGINT = str(2**63 - 1)

# The integer-like columns of each raw table.
INTEGER_COLUMNS = {
    "markets_raw": (
        "accepting_order_timestamp",
        "end_date_iso",
        "maker_base_fee",
        "taker_base_fee",
        "minimum_order_size",
        "seconds_delay",
    ),
    "books_raw": ("token_id", "asset_id", "timestamp_unix", "retrieve_time"),
    "spot_raw": ("retrieve_time",),
}

# Control total expressions over each table's typed rows: (day to group by, id to count, amount to sum).
_BOOK_TOTALS = (epoch_date("retrieve_time"), "token_id", total_shares("orderbook"))
_SPOT_TOTALS = (epoch_date("retrieve_time"), "currency_pair", "volume")
_TOTALS = {
    "markets_raw": (
        utc_date(market_time("end_date_iso")),
        "question_id",
        "int(accepting_orders)",
    ),
    "books_raw": _BOOK_TOTALS,
    "spot_raw": _SPOT_TOTALS,
    "markets": ("date(NULL)", "question_id", "int(accepting_orders)"),
    "books": _BOOK_TOTALS,
    "spot": _SPOT_TOTALS,
    "levels": (utc_date("retrieve_time"), "token_id", "shares"),
    "quotes": (utc_date("retrieve_time"), "token_id", "list_price"),
    "arbitrage": (utc_date("retrieve_time"), "question_id", "is_arbitrage"),
}


def daily_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for reconciling a run: row count, distinct id count and total amount per table and day."""

    def select_audit_columns(name: str) -> DataFrame:
        day, key, amount = _TOTALS[name]
        return tables[name].select(
            *to_aliased_columns(
                table_name=repr(name),
                day=day,
                id=pack_id(key),
                amount=f"double({amount})",
            )
        )

    daily_groups = reduce(
        DataFrame.unionByName, map(select_audit_columns, tables)
    ).groupBy("table_name", "day")
    return daily_groups.agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_ids="count(DISTINCT id)",
            amount="coalesce(sum(amount), 0D)",
        )
    )


def audit_bigint_range(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's largest all-digit value and how many such values overflow BIGINT, in a single pass.

    Token ids have 78 digits, too many for any numeric type, so values are compared by length and then as strings.
    """
    digits = {
        name: rf"IF({name} RLIKE r'^[0-9]++\z', trim(LEADING '0' FROM {name}), NULL)"
        for name in columns
    }

    def build_stats_expr(name: str) -> str:
        sort_key = f"struct(length({name}) AS length, {name} AS digits)"
        limit = f"struct({len(MAX_BIGINT)} AS length, '{MAX_BIGINT}' AS digits)"
        return f"""named_struct('column_name', '{name}', 'n_values', count({name}),
                                'max_value', max({sort_key}).digits, 'n_over', count_if({sort_key} > {limit}))"""

    summary = raw.select(*to_aliased_columns(**digits)).agg(
        *to_aliased_columns(
            findings=f"array({', '.join(map(build_stats_expr, columns))})"
        )
    )
    report = summary.selectExpr("inline(findings)")
    return assign(
        report, max_value="IF(max_value = '', '0', max_value)", overflows="n_over > 0"
    )


def book_quality_audit(books_raw: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per raw book row and `problem` that would exclude it from the derived tables or distort them."""
    checks = {
        "bad_time": "timestamp_unix IS NULL OR retrieve_time IS NULL",
        "bad_side": f"NOT {IS_KNOWN_SIDE}",
        "bad_ladder": "orderbook IS NULL",
        "bad_price": f"{lowest_price('orderbook')} <= 0 OR {highest_price('orderbook')} >= 1",
        "bad_size": "array_min(map_values(orderbook)) <= 0",
    }
    sides = with_side_quotes(type_books(assign(books_raw, time_text="timestamp_unix")))
    checked = sides.select(
        "token_id",
        "side",
        "bid_price",
        "ask_price",
        *to_aliased_columns(timestamp_unix="time_text", **checks),
    )
    flagged = assign(
        checked,
        crossed=f"bid_price >= min(ask_price) {over(['token_id', 'timestamp_unix'])}",
    )
    problems = ", ".join(
        f"IF({problem}, '{problem}', NULL)" for problem in (*checks, "crossed")
    )
    violations = flagged.selectExpr(
        *BOOK_KEY, f"explode(array({problems})) AS problem"
    ).filter("problem IS NOT NULL")
    orphans = books_raw.join(tokens, "token_id", "left_anti").selectExpr(
        *BOOK_KEY, "'orphan' AS problem"
    )
    return violations.unionByName(orphans)


def pull_health(books_raw: DataFrame, hours_between_pulls: float = 24.0) -> DataFrame:
    """Compare each stored pull's size with the previous pull's, and count the scheduled pulls missed in between."""
    sides = books_raw.selectExpr(
        "token_id", f"{to_epoch_seconds('retrieve_time')} AS time"
    ).filter("time IS NOT NULL")
    pulls = sides.groupBy("time").agg(
        *to_aliased_columns(n_sides="count(*)", n_tokens="count(DISTINCT token_id)")
    )
    with_previous = with_previous_value(
        pulls, [], ["time"], period_number("time"), "struct(time, n_tokens)"
    )
    return assign(
        with_previous, hours=f"(time - previous.time) / {SECONDS_PER_HOUR}"
    ).selectExpr(
        f"{to_timestamp('time')} AS retrieve_time",
        "n_sides",
        "n_tokens",
        "(n_tokens / previous.n_tokens - 1) * 100 AS token_change_pct",
        "hours AS hours_since_previous",
        f"greatest(0, bigint(round(hours / {float(hours_between_pulls)}D)) - 1) AS n_missed",
    )
