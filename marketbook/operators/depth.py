"""Order book depth analytics: cumulative depth, order fill cost and level changes between snapshots."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.ladders import filter_tradable_levels, total
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import SECONDS_PER_DAY, period_number
from marketbook.operators.history import IS_KNOWN_SIDE, TOKEN_SNAPSHOT_KEY
from marketbook.operators.ordered import with_previous_value

BOOK_SIDE_KEY = [*TOKEN_SNAPSHOT_KEY, "side"]
ORDER_SIZES = (100, 1000, 10000)
MAX_TRACKED_SIZES = 10_000


def _non_empty_sides(snapshots: DataFrame) -> DataFrame:
    """Return one row per non-empty book side, with its `levels` merged by price and sorted best price first."""
    sides = assign(
        snapshots.filter("array_max(map_values(orderbook)) > 0"), side="lower(side)"
    )
    # Duplicate keys only come from differently formatted side or time values, so there are few rows to merge.
    merged_ladder = f"""aggregate(collect_list({filter_tradable_levels("orderbook")}), cast(map() AS map<double, double>),
        (so_far, next) -> IF(cardinality(so_far) = 0, next,
                             map_zip_with(so_far, next, (price, one, other) -> coalesce(one + other, one, other))))"""
    sorted_levels = f"cast(sort_array(map_entries({merged_ladder})) AS array<struct<price: double, shares: double>>)"
    ladders = sides.groupBy(*BOOK_SIDE_KEY).agg(
        *to_aliased_columns(rising=sorted_levels)
    )
    return ladders.selectExpr(
        *BOOK_SIDE_KEY, "IF(side = 'bid', reverse(rising), rising) AS levels"
    )


def depth_curve(snapshots: DataFrame) -> DataFrame:
    """Return cumulative shares and notional per level of each book in `newest_books`, numbered from the best price.

    Levels without a positive size are excluded. Totals are computed within each ladder's row, so no task has to buffer
    one row per level.
    """
    curve = """aggregate(levels,
        cast(array() AS array<struct<price: double, shares: double, cum_shares: double, cum_notional: double>>),
        (curve, next) -> array_append(curve, named_struct(
            'price', next.price,
            'shares', next.shares,
            'cum_shares', coalesce(get(curve, size(curve) - 1).cum_shares, 0) + next.shares,
            'cum_notional', coalesce(get(curve, size(curve) - 1).cum_notional, 0) + next.price * next.shares)))"""
    points = _non_empty_sides(snapshots).selectExpr(
        *BOOK_SIDE_KEY, f"posexplode({curve}) AS (index, point)"
    )
    return points.selectExpr(*BOOK_SIDE_KEY, "index + 1 AS level", "point.*")


def fill_cost(
    snapshots: DataFrame, order_sizes: Iterable[int] = ORDER_SIZES
) -> DataFrame:
    """Simulate a market order of each size against each book side in `newest_books`, consuming levels until filled.

    Running totals are compared to 6 decimals, so an order that exactly exhausts a level does not consume the next.
    """

    def build_fill_expr(order_size: int) -> str:
        fill_threshold = f"({order_size} - 0.0000005D)"
        fill_qty = f"least(next.shares, {order_size} - so_far.ahead)"
        return f"""aggregate(levels,
            named_struct('ahead', 0D, 'filled', double(NULL), 'cost', 0D, 'worst_price', double(NULL)),
            (so_far, next) -> IF(so_far.ahead >= {fill_threshold}, so_far, named_struct(
                'ahead', so_far.ahead + next.shares,
                'filled', coalesce(so_far.filled, 0) + {fill_qty},
                'cost', so_far.cost + {fill_qty} * next.price,
                'worst_price', next.price)),
            done -> named_struct(
                'order_size', {order_size},
                'filled', done.filled,
                'avg_price', done.cost / done.filled,
                'best_price', levels[0].price,
                'worst_price', done.worst_price,
                'complete', done.ahead >= {fill_threshold}))"""

    fill_exprs = ", ".join(
        build_fill_expr(int(order_size)) for order_size in order_sizes
    )
    return _non_empty_sides(snapshots).selectExpr(
        *BOOK_SIDE_KEY, f"inline(array({fill_exprs}))"
    )


def book_level_changes(books: DataFrame) -> DataFrame:
    """Summarize the levels added, removed and resized between consecutive ladders of the same token and side.

    Ladders are also partitioned by week, which spreads a frequently captured token across many tasks.
    """
    sides = books.filter(
        f"timestamp_unix IS NOT NULL AND orderbook IS NOT NULL AND {IS_KNOWN_SIDE}"
    )
    series_key = ["token_id", "side"]
    # Duplicate keys only come from differently formatted side or time values, so there are few rows to merge.
    merged_ladder = """aggregate(collect_list(orderbook), cast(map() AS map<double, double>),
        (so_far, next) -> IF(cardinality(so_far) = 0, next,
                             map_zip_with(so_far, next, (price, one, other) -> greatest(one, other))))"""
    with_week = assign(
        sides,
        side="lower(side)",
        week=period_number("timestamp_unix", 7 * SECONDS_PER_DAY),
    )
    ladders = (
        with_week.repartition(*series_key, "week")
        .groupBy(*series_key, "week", "timestamp_unix")
        .agg(*to_aliased_columns(ladder=merged_ladder))
    )
    pairs = with_previous_value(
        ladders,
        series_key,
        ["timestamp_unix"],
        "week",
        "struct(timestamp_unix, ladder)",
    )
    pairs = pairs.filter("previous IS NOT NULL")
    sizes_by_price = (
        "map_zip_with(previous.ladder, ladder, (price, old, new) -> struct(old, new))"
    )
    with_sizes = assign(pairs, sizes=f"map_values({sizes_by_price})")
    size_deltas = (
        "transform(sizes, size -> coalesce(size.new, 0) - coalesce(size.old, 0))"
    )
    return assign(with_sizes, growth=size_deltas).select(
        "token_id",
        "side",
        "timestamp_unix",
        *to_aliased_columns(
            prev_timestamp_unix="previous.timestamp_unix",
            n_added="array_size(sizes) - cardinality(previous.ladder)",
            n_removed="array_size(sizes) - cardinality(ladder)",
            n_resized="array_size(filter(sizes, size -> size.old != size.new))",
            shares_added=total("filter(growth, step -> step > 0)"),
            shares_removed=f"abs({total('filter(growth, step -> step < 0)')})",
        ),
    )


def common_order_sizes(books: DataFrame, min_support: float = 0.0045) -> DataFrame:
    """Return the sizes that make up roughly `min_support` or more of all ladder entries, with approximate counts.

    Each task builds a fixed-size frequent-items sketch, with a count error below 0.03% of `n_total`. Sketches are
    merged in two stages, so the final stage does not receive one from every task.
    """
    sizes = books.selectExpr("explode(map_values(orderbook)) AS size")
    partial_sketches = sizes.groupBy(F.spark_partition_id() % 256).agg(
        *to_aliased_columns(
            sketch=f"approx_top_k_accumulate(size + 0D, {MAX_TRACKED_SIZES})",
            n="count(*)",
        )
    )
    top_k = f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_SIZES}), {int(1 / min_support) + 1})"
    # Grouping by a constant returns no rows for empty input, where a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        *to_aliased_columns(top=top_k, n_total="sum(n)")
    )
    frequent_sizes = merged.selectExpr("inline(top) AS (shares, n_levels)", "n_total")
    return frequent_sizes.filter(F.col("n_levels") >= F.col("n_total") * min_support)
