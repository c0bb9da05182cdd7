"""Order-dependent operations that stay parallel under key skew.

A plain window sends all rows of a key to one task. These helpers split a key's rows into consecutive chunks, process
each chunk independently, and exchange only one or two rows per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import period_number
from marketbook.sources.scratch import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build the `OVER` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `k` rows per key, ranked from 1.

    Spark applies the limit in every task before the shuffle, so each task emits at most `k` rows per key.
    """
    return assign(df, **{rank: f"row_number() {over(keys, order_by)}"}).filter(
        f"{rank} <= {int(k)}"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version`."""
    return top_k_per_key(
        df, keys, [f"{column} DESC" for column in version], 1, rank="_rank"
    ).drop("_rank")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk_expr: str,
    value_expr: str,
) -> DataFrame:
    """Add `previous`, the `value_expr` of the key's preceding row, or null for its first row.

    `value_expr` must never be null. `chunk_expr` must be non-decreasing along `order_by`, such as the day. Only the
    first and last rows of each chunk are shuffled across chunks.
    """
    chunk_window = over([*keys, "_chunk"], order_by)
    chunked = assign(df, _chunk=chunk_expr)
    chunked = assign(
        chunked,
        previous=f"lag({value_expr}) {chunk_window}",
        _last=f"lead(true) {chunk_window} IS NULL",
    )
    boundary_rows = assign(chunked, _first="previous IS NULL").filter("_first OR _last")
    first_rows = (
        assign(boundary_rows, previous=f"lag({value_expr}) {over(keys, order_by)}")
        .filter("_first")
        .drop("_first")
    )
    return (
        chunked.filter("previous IS NOT NULL")
        .unionByName(first_rows)
        .drop("_chunk", "_last")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_expr: str
) -> DataFrame:
    """Add `running`, the cumulative sum of `value_expr` in ascending `order_by` order, and `total`, the sum per key.

    Chunks are range partitions of roughly equal size, whose boundaries Spark samples from the data. They are
    materialized because resampling would produce different boundaries.
    """
    partitioned = df.repartitionByRange(*map(F.expr, [*keys, *order_by]))
    chunked = materialize(
        assign(
            partitioned,
            _chunk=f"struct({', '.join([*keys, 'spark_partition_id() AS _range'])})",
        )
    )
    key_fields = [f"_chunk.{key}" for key in keys]
    chunk_totals = chunked.groupBy("_chunk").agg(
        *to_aliased_columns(amount=f"sum({value_expr})")
    )
    offsets = chunk_totals.select(
        "_chunk",
        *to_aliased_columns(
            _offset=f"coalesce(sum(amount) {over(key_fields, ['_chunk._range'], PRECEDING_ROWS_FRAME)}, 0)",
            total=f"sum(amount) {over(key_fields)}",
        ),
    )
    local_sums = assign(
        chunked,
        running=f"sum({value_expr}) {over(['_chunk'], order_by, CUMULATIVE_FRAME)}",
    )
    return assign(local_sums.join(offsets, "_chunk"), running="_offset + running").drop(
        "_chunk", "_offset"
    )


def with_ordinal(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `ordinal`, a 1-based global row number in ascending `order_by` order, without a single-partition sort."""
    return (
        with_running_total(df, [], order_by, "1")
        .withColumnRenamed("running", "ordinal")
        .drop("total")
    )


def price_as_of(times: DataFrame, prices: DataFrame) -> DataFrame:
    """As-of join each distinct `time` to the latest price at or before it, returned as `price_time` and `price`.

    Both inputs have `time` in epoch seconds, and `prices` has one row per time. Times before the first price get
    nulls. Each window partition covers one day (at most 86,400 rows), and one row per day forward-fills the closing
    price into later days.
    """
    lookup_times = times.selectExpr("time", "true AS asked")
    quotes = prices.selectExpr("time", "struct(time, price) AS quote")
    timeline = materialize(
        assign(
            lookup_times.unionByName(quotes, allowMissingColumns=True),
            day=period_number("time"),
        )
        .groupBy("day", "time")
        .agg(*to_aliased_columns(asked="any(asked)", quote="max(quote)"))
    )
    closes = timeline.groupBy("day").agg(*to_aliased_columns(close="max(quote)"))
    prev_closes = closes.select(
        "day",
        *to_aliased_columns(
            carried=f"max(close) {over([], ['day'], PRECEDING_ROWS_FRAME)}"
        ),
    )
    intraday = assign(
        timeline, quote=f"max(quote) {over(['day'], ['time'], CUMULATIVE_FRAME)}"
    ).filter("asked")
    latest = assign(intraday.join(prev_closes, "day"), quote="coalesce(quote, carried)")
    return latest.selectExpr("time", "quote.time AS price_time", "quote.price")
