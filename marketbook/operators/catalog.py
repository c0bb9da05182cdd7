"""Extract entries from the landed market catalog, and select which markets to store and fetch order books for."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook import schemas
from marketbook.defaults import DEFAULT_TAGS
from marketbook.functions.casts import format_boolean, format_plain_decimal
from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.tags import format_tags, has_any_tag, joined
from marketbook.functions.times import parse_iso_seconds, parse_strict_iso_seconds
from marketbook.operators.flat import clean_nulls, nested_to_json
from marketbook.operators.ordered import CUMULATIVE_FRAME, latest_per_key, over

# When a market has several entries, the last in this sort order is the current one.
ENTRY_ORDER = ("retrieve_time", "page_id", "position")

# The entry fields that determine whether a market's books are fetched, and those tracked for changes.
SELECTION_FIELDS = ("question_id", "end_date_iso", "accepting_orders", "tags", "tokens")
VERSIONED_FIELDS = ("question", "tags", "end_date_iso", "accepting_orders", "closed")

# The entry fields stored as JSON, with their defaults for missing values.
JSON_DEFAULTS = {"tokens": "[]", "rewards": "{}"}

_END_SECONDS = parse_strict_iso_seconds("end_date_iso")
_HAS_TOKENS = "exists(tokens.token_id, id -> id IS DISTINCT FROM '') IS TRUE"


def explode_market_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per non-null entry, with the page-level columns and a 1-based `position`."""
    page_columns = [
        name for name in pages.columns if name not in ("data", "next_cursor")
    ]
    entries = pages.selectExpr(
        *page_columns, "posexplode_outer(data) AS (index, market)"
    ).filter("market IS NOT NULL")
    return entries.selectExpr(*page_columns, "index + 1 AS position", "market.*")


def filter_unexpired(catalog: DataFrame, as_of: str = "retrieve_time") -> DataFrame:
    """Keep entries that end at or after `as_of`, an expression in epoch seconds that defaults to the pull time.

    Entries whose end date is missing or not in `YYYY-MM-DDTHH:MM:SSZ` format are dropped.
    """
    return catalog.filter(f"{_END_SECONDS} >= {as_of}")


def drop_tokenless(catalog: DataFrame) -> DataFrame:
    """Drop entries that cannot be traded yet, because they list no token or only tokens with an empty id."""
    return catalog.filter(_HAS_TOKENS)


def filter_open(catalog: DataFrame) -> DataFrame:
    """Keep markets that accept orders. The `active`, `closed` and `archived` flags are ignored."""
    return catalog.filter("accepting_orders")


def filter_by_tags(catalog: DataFrame, tags: Iterable[str] = DEFAULT_TAGS) -> DataFrame:
    """Keep markets with any of the tags. Whole tags are matched case-insensitively, without trimming."""
    return catalog.filter(has_any_tag("tags", tags))


def listed_token_ids(catalog: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per non-empty `token_id` of each market, along with `passthrough_columns`."""
    return catalog.selectExpr(
        *passthrough_columns, "explode(tokens.token_id) AS token_id"
    ).filter("token_id != ''")


def open_token_ids(catalog: DataFrame, tags: Iterable[str] = DEFAULT_TAGS) -> DataFrame:
    """Return each pull's tokens from unexpired, open markets with any of the tags, with a market count per token."""
    selected_markets = filter_by_tags(filter_open(filter_unexpired(catalog)), tags)
    listings = listed_token_ids(selected_markets, "retrieve_time", "question_id")
    aggregations = to_aliased_columns(
        n_markets="count(DISTINCT nullif(question_id, ''))"
    )
    return listings.groupBy("retrieve_time", "token_id").agg(*aggregations)


def summarize_tokens(catalog: DataFrame) -> DataFrame:
    """Add `token_<field>` for each token field: its comma-separated values in token order, with `N/A` for nulls."""
    field_exprs = {
        "token_token_id": "token.token_id",
        "token_outcome": "token.outcome",
        "token_price": format_plain_decimal("token.price"),
        "token_winner": format_boolean("token.winner"),
    }
    summaries = {
        name: f"coalesce(array_join(transform(tokens, token -> {expr}), ', ', 'N/A'), '')"
        for name, expr in field_exprs.items()
    }
    return assign(catalog, **summaries)


def encode_market_times(catalog: DataFrame) -> DataFrame:
    """Encode both ISO timestamps as whole thousands of epoch seconds, so a market can appear to end 999 s early."""
    time_columns = ("accepting_order_timestamp", "end_date_iso")
    return assign(
        catalog,
        **{name: f"floor({parse_iso_seconds(name)} / 1000)" for name in time_columns},
    )


def flatten_markets(catalog: DataFrame) -> DataFrame:
    """Flatten entries that have tokens to the raw market schema, plus the `ENTRY_ORDER` columns."""
    encoded = encode_market_times(summarize_tokens(drop_tokenless(catalog)))
    flags = {
        name: format_boolean(name)
        for name, dtype in schemas.MARKETS.items()
        if dtype == "boolean"
    }
    flattened = nested_to_json(clean_nulls(encoded), JSON_DEFAULTS)
    return assign(flattened, tags=format_tags("tags"), **flags).select(
        *ENTRY_ORDER, *schemas.MARKETS_RAW
    )


def full_catalog(catalog: DataFrame, tags: Iterable[str] = DEFAULT_TAGS) -> DataFrame:
    """Return every market ever listed, with the first reason, if any, that its latest entry has no books fetched."""
    status = (
        F.when(F.expr("ends IS NULL"), "bad_date")
        .when(F.expr("ends < retrieve_time"), "expired")
        .when(~F.expr(_HAS_TOKENS), "tokenless")
        .when(F.expr("accepting_orders IS NOT TRUE"), "not_open")
        .when(~has_any_tag("tags", tags), "off_topic")
        .otherwise("wanted")
    )
    entries = assign(catalog.filter("question_id != ''"), ends=_END_SECONDS).withColumn(
        "status", status
    )
    latest_per_pull = entries.groupBy("question_id", "retrieve_time").agg(
        *to_aliased_columns(
            entry=f"max(struct({', '.join(ENTRY_ORDER)}, question, status))"
        )
    )
    return latest_per_pull.groupBy("question_id").agg(
        *to_aliased_columns(
            question="max(entry).question",
            first_seen="min(retrieve_time)",
            last_seen="max(retrieve_time)",
            n_pulls="count(*)",
            status="max(entry).status",
        )
    )


def market_versions(catalog: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of pulls in which a market's `VERSIONED_FIELDS` were unchanged.

    A version is valid from its first pull until the next version's. Entries are first deduplicated to one per market
    and pull, so each window partition has at most one row per pull.
    """
    entries = assign(catalog.filter("question_id != ''"), tags=joined("tags"))
    entries = entries.selectExpr(
        "question_id", *ENTRY_ORDER, f"struct({', '.join(VERSIONED_FIELDS)}) AS state"
    )
    latest_per_pull = latest_per_key(
        entries, ["question_id", "retrieve_time"], ENTRY_ORDER
    )
    market_window = (["question_id"], ["retrieve_time"])
    changes = assign(
        latest_per_pull,
        changed=f"state IS DISTINCT FROM lag(state) {over(*market_window)}",
    )
    numbered = assign(
        changes,
        version=f"int(count_if(changed) {over(*market_window, CUMULATIVE_FRAME)})",
    )
    versions = numbered.groupBy("question_id", "version", "state").agg(
        *to_aliased_columns(valid_from="min(retrieve_time)", n_pulls="count(*)")
    )
    valid_to = f"lead(valid_from) {over(['question_id'], ['version'])} AS valid_to"
    return versions.selectExpr(
        "question_id", "version", "valid_from", valid_to, "n_pulls", "state.*"
    )


def catalog_prices(catalog: DataFrame) -> DataFrame:
    """Return the last non-null catalog price per pull and token."""
    listings = catalog.selectExpr(*ENTRY_ORDER, "posexplode(tokens) AS (index, token)")
    prices = listings.selectExpr(
        *ENTRY_ORDER, "index", "token.token_id", "token.price AS catalog_price"
    )
    non_null_prices = prices.filter(
        "token_id IS NOT NULL AND catalog_price IS NOT NULL"
    )
    latest_prices = latest_per_key(
        non_null_prices, ["retrieve_time", "token_id"], ["page_id", "position", "index"]
    )
    return latest_prices.select("retrieve_time", "token_id", "catalog_price")
