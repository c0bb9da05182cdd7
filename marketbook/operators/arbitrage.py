"""Arbitrage detection: sets of outcomes that guarantee a one-dollar payout but cost less in total."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketbook import schemas
from marketbook.functions.ladders import lowest_price
from marketbook.functions.questions import parse_dollar_amount
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.operators.history import token_prices
from marketbook.operators.joins import prepare_for_skew_join
from marketbook.operators.levels import explode_tokens
from marketbook.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    over,
    with_running_total,
)
from marketbook.operators.quotes import top_of_book, drop_empty_levels
from marketbook.sources.scratch import materialize

MARKET_SNAPSHOT_KEY = ["question_id", "retrieve_time"]

# Profit from buying both outcomes, as a percentage of the payout rather than the stake.
PROFIT_PCT = "(1 - (yes_price + no_price)) * 100"


def best_ask_per_outcome(quotes: DataFrame) -> DataFrame:
    """Return the lowest ask per outcome and snapshot, or null if the book has only bids."""
    market_columns = ("market_id", "question", "tags", "market_end_date")
    return quotes.filter("retrieve_time IS NOT NULL").select(
        *MARKET_SNAPSHOT_KEY, *market_columns, "outcome", "ask_price"
    )


def _sorted_outcomes(outcomes_expr: str, collation: str | None) -> str:
    if collation is None:
        return f"sort_array({outcomes_expr})"
    with_sort_keys = f"transform({outcomes_expr}, name -> struct(collate(name, '{collation}') AS sort_key, name AS outcome))"
    return f"sort_array({with_sort_keys}).outcome"


def outcome_sets(asks: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the sorted, distinct quoted `outcomes` per market and snapshot.

    Sorting uses binary order unless a `collation` such as `UNICODE` is given.
    """
    return asks.groupBy(*MARKET_SNAPSHOT_KEY).agg(
        *to_aliased_columns(
            outcomes=_sorted_outcomes("collect_set(outcome)", collation)
        )
    )


def attach_outcomes(asks: DataFrame, collation: str | None = None) -> DataFrame:
    """Add the `outcomes` column, as defined by `outcome_sets`, to each row.

    Using a window reuses the shuffle that the pivot already needs. Each window partition holds one market's quotes
    for one snapshot, roughly one row per token.
    """
    return assign(
        asks,
        outcomes=_sorted_outcomes(
            f"collect_set(outcome) {over(MARKET_SNAPSHOT_KEY)}", collation
        ),
    )


def pivot_binary_outcomes(asks: DataFrame) -> DataFrame:
    """Pivot each market snapshot with at most two quoted outcomes to one row: the first as `no`, the second as `yes`.

    Outcomes are mapped by position, not by name. A lone Yes ends up in `no_price`, and a three-way market with one
    empty book is treated as binary; `all_outcome_arbitrage` uses the catalog instead.
    """
    side_conditions = {
        side: f"lower(outcome) = lower(get(outcomes, {index}))"
        for side, index in (("yes", 1), ("no", 0))
    }
    prices = {
        f"{side}_price": f"max(ask_price) FILTER (WHERE {condition})"
        for side, condition in side_conditions.items()
    }
    counts = {
        f"{side}_instances": f"count_if({condition})"
        for side, condition in side_conditions.items()
    }
    group_columns = [
        name for name in asks.columns if name not in ("outcome", "ask_price")
    ]
    return (
        asks.filter("array_size(outcomes) <= 2")
        .groupBy(*group_columns)
        .agg(*to_aliased_columns(**prices, **counts))
    )


def flag_arbitrage(pairs: DataFrame) -> DataFrame:
    """Add `is_arbitrage`: 1 if both outcomes together cost under a dollar, otherwise 0. Fees and depth are ignored."""
    return assign(pairs, is_arbitrage="IF(yes_price + no_price < 1, 1, 0)")


def arbitrage_table(quotes: DataFrame, collation: str | None = None) -> DataFrame:
    """Build the history of binary markets, flagging the snapshots that offered an arbitrage."""
    pairs = pivot_binary_outcomes(
        attach_outcomes(best_ask_per_outcome(quotes), collation)
    )
    return flag_arbitrage(pairs).selectExpr(*schemas.ARBITRAGE)


def arbitrage_episodes(arbitrage: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a market stayed flagged (gaps and islands).

    A snapshot in which the market is unflagged or absent ends the run; a day without any snapshot does not.
    """
    # Collapse each snapshot's unflagged rows into one, which is enough to record that the snapshot exists.
    masked = assign(arbitrage, question_id="IF(is_arbitrage = 1, question_id, NULL)")
    observations = materialize(
        masked.groupBy(*MARKET_SNAPSHOT_KEY).agg(
            *to_aliased_columns(profit_pct=f"max({PROFIT_PCT})")
        )
    )
    snapshots = with_running_total(
        observations.select("retrieve_time").distinct(), [], ["retrieve_time"], "1"
    )
    flagged = observations.filter("question_id IS NOT NULL").join(
        snapshots, "retrieve_time"
    )
    runs = assign(
        flagged,
        run=f"running - row_number() {over(['question_id'], ['retrieve_time'])}",
    )
    episodes = runs.groupBy("question_id", "run").agg(
        *to_aliased_columns(
            start_time="min(retrieve_time)",
            end_time="max(retrieve_time)",
            n_snapshots="count(*)",
            best_profit_pct="max(profit_pct)",
            ongoing="any(running = total)",
        )
    )
    return episodes.drop("run")


def binary_legs(markets: DataFrame) -> DataFrame:
    """Return the tokens, at `position` 1 and 2, of each market that lists exactly two tokens with distinct ids."""
    is_binary = (
        "array_size(tokens) = 2 AND get(tokens, 0).token_id != get(tokens, 1).token_id"
    )
    tokens = explode_tokens(markets).filter(is_binary)
    return tokens.select("question_id", "position", "token_id")


def executable_arbitrage(book_snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the quantity, cost and profit of token pairs offered under a dollar, per binary market and snapshot.

    Expects the output of `newest_books`. Both ask ladders are aligned on cumulative shares. Both prices are constant
    between consecutive level starts, so each segment is either bought in full or skipped. This takes a single pass
    over the two ladders instead of a cross join of their levels.
    """
    asks = book_snapshots.filter("lower(side) = 'ask'").join(
        binary_legs(markets), "token_id"
    )

    def aggregate_per_leg(aggregate: str, value: str, window: str) -> list[str]:
        return [
            f"{aggregate}(IF(position = {leg}, {value}, NULL)) {window}"
            for leg in (1, 2)
        ]

    # Filter before exploding the ladders, since few markets have best asks that sum to under a dollar.
    best_sum = " + ".join(
        aggregate_per_leg("min", lowest_price("orderbook"), over(MARKET_SNAPSHOT_KEY))
    )
    candidates = assign(asks, best_sum=best_sum).filter("best_sum < 1")
    levels = candidates.selectExpr(
        *MARKET_SNAPSHOT_KEY, "position", "explode(orderbook) AS (price, size)"
    ).filter("size > 0")

    ladder_window = ([*MARKET_SNAPSHOT_KEY, "position"], ["price", "size"])
    level_ranges = assign(
        levels,
        start=f"coalesce(sum(size) {over(*ladder_window, PRECEDING_ROWS_FRAME)}, 0)",
        finish=f"sum(size) {over(*ladder_window, CUMULATIVE_FRAME)}",
    )
    depth_window = over(
        MARKET_SNAPSHOT_KEY, ["start", "position", "price"], CUMULATIVE_FRAME
    )
    segments = assign(
        level_ranges,
        pair_price=" + ".join(aggregate_per_leg("max", "price", depth_window)),
        bought=f"least({', '.join(aggregate_per_leg('max', 'finish', depth_window))}) - start",
    )

    profitable_segments = segments.filter(
        "round(pair_price, 6) < 1 AND bought > 0"
    ).groupBy(*MARKET_SNAPSHOT_KEY)
    totals = profitable_segments.agg(
        *to_aliased_columns(
            best_sum="min(pair_price)",
            pairs="sum(bought)",
            cost="sum(bought * pair_price)",
        )
    )
    return assign(totals, profit="pairs - cost")


def _price_baskets(
    offers: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Compute the total ask of each fully quoted basket. Rounding keeps 0.7 + 0.2 + 0.1 from comparing below 1."""
    baskets = offers.groupBy(*keys, size_column).agg(
        *to_aliased_columns(
            n_offered="count(ask_price)",
            total_ask=f"IF(count(ask_price) = {size_column}, round(sum(ask_price), 6), NULL)",
        )
    )
    return assign(baskets, is_arbitrage="(total_ask < 1) IS TRUE")


def complete_market_legs(markets: DataFrame) -> DataFrame:
    """Return the tokens and `n_outcomes` of markets with two or more outcomes, each with a distinct, non-empty id."""
    n_distinct_ids = (
        "array_size(array_distinct(filter(tokens.token_id, id -> id != '')))"
    )
    tokens = assign(explode_tokens(markets), n_outcomes="array_size(tokens)")
    complete = tokens.filter(f"n_outcomes >= 2 AND {n_distinct_ids} = n_outcomes")
    return complete.select("question_id", "n_outcomes", "token_id")


def all_outcome_arbitrage(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the cost of all listed outcomes, however many there are, per market and snapshot of `token_prices`.

    The cost is null unless every outcome has an ask, so an empty book cannot cause a false positive.
    """
    baskets = _price_baskets(
        prices.join(complete_market_legs(markets), "token_id"),
        MARKET_SNAPSHOT_KEY,
        "n_outcomes",
    )
    return assign(baskets, n_offered="int(n_offered)")


def sell_side_arbitrage(book_snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Find the `newest_books` snapshots in which the best bids for all of a market's outcomes sum to over a dollar.

    A set of one token per outcome is worth exactly a dollar, so selling it into those bids is a risk-free profit.
    Zero-size bids are not executable and are ignored.
    """
    prices = token_prices(drop_empty_levels(book_snapshots))
    bids = prices.join(complete_market_legs(markets), "token_id").groupBy(
        *MARKET_SNAPSHOT_KEY, "n_outcomes"
    )
    baskets = bids.agg(
        *to_aliased_columns(
            n_bid="count(bid_price)", total_bid="round(sum(bid_price), 6)"
        )
    )
    opportunities = baskets.filter("n_bid = n_outcomes AND total_bid > 1").drop("n_bid")
    return assign(opportunities, profit_pct="(total_bid - 1) * 100")


def strike_ladder_arbitrage(books: DataFrame, tokens: DataFrame) -> DataFrame:
    """Find "be greater than" market pairs where Yes on a lower strike plus No on a higher one costs under a dollar.

    Paired markets share an end date and differ only in the strike, so at least one of the tokens pays out. Each strike
    is paired with the cheapest Yes below it, using a running minimum over one row per strike. Amounts with decimals or
    an unknown suffix are excluded, since a misparsed strike would cause a false positive. Zero-size asks are excluded
    for the same reason.
    """
    amount_pattern = r"r'be greater than \$[0-9,]++k?+(?![a-z]|\.[0-9])'"
    quotes = top_of_book(
        drop_empty_levels(books),
        tokens.filter(f"lower(question) RLIKE {amount_pattern}"),
    )
    markets = arbitrage_table(quotes).filter("outcomes = array('No', 'Yes')")
    markets = assign(
        markets.filter("market_end_date IS NOT NULL"),
        wording=f"regexp_replace(lower(question), {amount_pattern}, '')",
        strike=parse_dollar_amount(
            f"substring_index(regexp_extract(lower(question), {amount_pattern}, 0), '$', -1)"
        ),
    )
    best_asks = {
        side: f"min(struct({side}_price AS price, strike, question_id)) FILTER (WHERE {side}_price IS NOT NULL)"
        for side in ("yes", "no")
    }
    ladder_key = ["retrieve_time", "market_end_date", "wording"]
    strikes = (
        markets.filter("strike > 0")
        .groupBy(*ladder_key, "strike")
        .agg(*to_aliased_columns(**best_asks))
    )
    pairs = assign(
        strikes, yes=f"min(yes) {over(ladder_key, ['strike'], PRECEDING_ROWS_FRAME)}"
    )
    leg_columns = [
        f"{side}.{field} AS {side}_{field}"
        for side in best_asks
        for field in ("question_id", "strike", "price")
    ]
    opportunities = pairs.selectExpr(
        "retrieve_time", "market_end_date", *leg_columns
    ).filter("round(yes_price + no_price, 6) < 1")
    return assign(opportunities, profit_pct=PROFIT_PCT)


def exclusive_markets(markets: DataFrame) -> DataFrame:
    """Keep markets in a mutually exclusive group, keyed by `neg_risk_market_id`, where exactly one resolves to Yes."""
    return markets.filter("neg_risk AND neg_risk_market_id IS NOT NULL")


def linked_market_arbitrage(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Compute the cost of buying every Yes, per group of mutually exclusive markets and snapshot of `token_prices`."""
    members = exclusive_markets(markets)
    group_sizes = (
        members.groupBy("neg_risk_market_id")
        .agg(*to_aliased_columns(n_markets="count(*)"))
        .filter("n_markets >= 2")
    )
    yes_tokens = explode_tokens(members).filter("lower(outcome) = 'yes'")
    legs = yes_tokens.select("neg_risk_market_id", "question_id", "token_id")
    asks = prices.filter("ask_price IS NOT NULL").join(
        legs.join(prepare_for_skew_join(group_sizes), "neg_risk_market_id"), "token_id"
    )
    offers = asks.groupBy("neg_risk_market_id", "n_markets", *MARKET_SNAPSHOT_KEY).agg(
        *to_aliased_columns(ask_price="min(ask_price)")
    )
    return _price_baskets(offers, ["neg_risk_market_id", "retrieve_time"], "n_markets")
