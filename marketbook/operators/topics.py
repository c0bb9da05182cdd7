"""Liquidity metrics by topic. A topic is a lowercased tag, and a quote counts once under each topic of its market.

The data is skewed toward a few topics, so these operators avoid shuffling all of a topic's quotes to one partition.
They use partial aggregation, sketches or a per-partition top-k instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.tags import topics
from marketbook.functions.times import utc_date
from marketbook.operators.ordered import top_k_per_key, with_running_total
from marketbook.sources.scratch import materialize

# Bounds the quantile rank error to 1/2,000 of a topic's quote count.
QUANTILE_ACCURACY = 2000

# Each HyperLogLog sketch has 2^14 registers: at most about 16 kB, with a standard error under 1%.
SKETCH_BITS = 14


def _explode_topics(quotes: DataFrame, *columns: str) -> DataFrame:
    return quotes.selectExpr(f"explode({topics('tags')}) AS tag", *columns)


def _with_day(quotes: DataFrame) -> DataFrame:
    return assign(
        quotes.filter("retrieve_time IS NOT NULL"), day=utc_date("retrieve_time")
    )


def exact_medians(
    value_counts: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Compute the exact `median` per key from a frequency table of its distinct values."""
    cumulative_counts = with_running_total(
        value_counts, keys, [value_column], count_column
    )
    median_rows = cumulative_counts.filter(
        f"running >= (total + 1) DIV 2 AND running - {count_column} <= total DIV 2"
    )
    return median_rows.groupBy(*keys).agg(
        *to_aliased_columns(median=f"(min({value_column}) + max({value_column})) / 2")
    )


def liquidity_by_tag(quotes: DataFrame) -> DataFrame:
    """Compute quote and market counts, depth and exact median spread at the `tag_day`, `tag`, `day` and `total` grains.

    Untagged markets are grouped under a null tag. At the `day` and `total` grains, each quote counts once regardless
    of how many tags it has.
    """
    tagged = assign(
        _with_day(quotes),
        topics=f"IF(array_size(tags) > 0, {topics('tags')}, array(string(NULL)))",
    )
    shares_expr = "coalesce(bid_shares, 0) + coalesce(ask_shares, 0) AS shares"
    facts = materialize(
        tagged.selectExpr("question_id", "topics", "day", "market_spread", shares_expr)
    )

    def build_group_key(
        grain: str, tag: str = "string(NULL)", day: str = "date(NULL)"
    ) -> str:
        return f"named_struct('grain', '{grain}', 'tag', {tag}, 'day', {day})"

    group_keys = f"""concat(transform(topics, tag -> {build_group_key("tag_day", "tag", "day")}),
                        transform(topics, tag -> {build_group_key("tag", "tag")}),
                        array({build_group_key("day", day="day")}, {build_group_key("total")}))"""
    exploded = assign(facts, scope=f"explode({group_keys})")
    totals = exploded.groupBy("scope").agg(
        *to_aliased_columns(
            n_quotes="count(*)",
            n_markets="count(DISTINCT question_id)",
            n_one_sided="count_if(market_spread IS NULL)",
            shares="sum(shares)",
        )
    )
    spread_counts = (
        exploded.filter("market_spread IS NOT NULL")
        .groupBy("scope", "market_spread")
        .agg(*to_aliased_columns(n="count(*)"))
    )
    medians = exact_medians(spread_counts, ["scope"], "market_spread", "n")
    return totals.join(medians, "scope", "left").selectExpr(
        "scope.*", *totals.columns[1:], "median AS median_spread"
    )


def widest_spreads_by_tag(quotes: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` tokens with the widest spread relative to the mid price, per topic and snapshot."""
    valid_quotes = quotes.filter("retrieve_time IS NOT NULL AND list_price != 0")
    spreads = _explode_topics(
        valid_quotes,
        "retrieve_time",
        "token_id",
        "market_spread / list_price * 100 AS spread_pct",
    )
    token_spreads = spreads.groupBy("tag", "retrieve_time", "token_id").agg(
        *to_aliased_columns(spread_pct="max(spread_pct)")
    )
    rounded_spreads = assign(token_spreads, width="round(spread_pct, 9)")
    ranked = top_k_per_key(
        rounded_spreads, ["tag", "retrieve_time"], ["width DESC", "token_id"], k
    )
    return ranked.select("tag", "retrieve_time", "rank", "token_id", "spread_pct")


def approx_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute the two-sided quote count and approximate p50, p90 and p99 spread per topic."""
    quantiles = f"percentile_approx(market_spread, array(0.5D, 0.9D, 0.99D), {QUANTILE_ACCURACY})"
    spreads = _explode_topics(
        quotes.filter("market_spread IS NOT NULL"), "market_spread"
    )
    return spreads.groupBy("tag").agg(
        *to_aliased_columns(
            n_quotes="count(*)",
            p50=f"{quantiles}[0]",
            p90=f"{quantiles}[1]",
            p99=f"{quantiles}[2]",
        )
    )


def daily_token_sketches(quotes: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of quoted tokens per topic and day."""
    tokens = _explode_topics(_with_day(quotes), "day", "xxhash64(token_id) AS token")
    return tokens.groupBy("tag", "day").agg(
        *to_aliased_columns(sketch=f"hll_sketch_agg(token, {SKETCH_BITS})")
    )


def approx_active_tokens(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct token counts per topic and day."""
    offset_sketches = sketches.selectExpr(
        "tag", "sketch", "day", "explode(sequence(0, 6)) AS days_later"
    )
    estimates = (
        assign(offset_sketches, day="date_add(day, days_later)")
        .groupBy("tag", "day")
        .agg(
            *to_aliased_columns(
                day_tokens="max(IF(days_later = 0, hll_sketch_estimate(sketch), NULL))",
                week_tokens="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
    return estimates.filter("day_tokens IS NOT NULL")
