"""Schemas of the landed feeds, raw tables and derived tables, as mappings from column name to Spark type."""

from collections.abc import Iterable, Mapping

from marketbook.functions.sql import quoted

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def to_struct_type(columns: Columns) -> str:
    """Format the columns as a struct type string."""
    return f"struct<{to_ddl(columns)}>"


def string_columns(names: Iterable[str]) -> dict[str, str]:
    """Build an all-string schema with the given column names."""
    return dict.fromkeys(names, "string")


TOKEN = {
    "token_id": "string",
    "outcome": "string",
    "price": "double",
    "winner": "boolean",
}
TOKEN_LIST = f"array<{to_struct_type(TOKEN)}>"
TOKEN_SUMMARIES = tuple(f"token_{field}" for field in TOKEN)

# Derived tables. Bigint timestamps are epoch seconds, except the two in MARKETS, which are epoch seconds / 1000.

MARKETS = {
    "question_id": "string",
    "accepting_order_timestamp": "bigint",
    "accepting_orders": "boolean",
    "active": "boolean",
    "archived": "boolean",
    "closed": "boolean",
    "condition_id": "string",
    "description": "string",
    "enable_order_book": "boolean",
    "end_date_iso": "bigint",
    "fpmm": "string",
    "game_start_time": "string",
    "icon": "string",
    "image": "string",
    "is_50_50_outcome": "boolean",
    "maker_base_fee": "int",
    "market_slug": "string",
    "minimum_order_size": "int",
    "minimum_tick_size": "float",
    "neg_risk": "boolean",
    "neg_risk_market_id": "string",
    "neg_risk_request_id": "string",
    "notifications_enabled": "boolean",
    "question": "string",
    "rewards": "string",
    "seconds_delay": "int",
    "tags": "array<string>",
    "taker_base_fee": "int",
    "token_outcome": "string",
    "token_price": "string",
    "token_token_id": "string",
    "token_winner": "string",
    "tokens": TOKEN_LIST,
}

BOOKS = {
    "token_id": "string",
    "market_id": "string",
    "asset_id": "string",
    "timestamp_unix": "bigint",
    "retrieve_time": "bigint",
    "side": "string",
    "orderbook": "map<double, double>",
    "hash": "string",
}

SPOT = {
    "currency_pair": "string",
    "retrieve_time": "bigint",
    "side": "string",
    "price": "double",
    "volume": "double",
}

_QUOTED_TOKEN = {
    "question_id": "string",
    "question": "string",
    "tags": "array<string>",
    "outcome": "string",
    "winner": "string",
    "token_id": "string",
    "market_id": "string",
    "asset_id": "string",
}

LEVELS = {
    **_QUOTED_TOKEN,
    "orderbook_timestamp": "timestamp",
    "retrieve_time": "timestamp",
    "market_end_date": "timestamp",
    "side": "string",
    "price": "double",
    "shares": "double",
}

QUOTES = {
    **_QUOTED_TOKEN,
    "retrieve_time": "timestamp",
    "market_end_date": "timestamp",
    "ask_price": "double",
    "bid_price": "double",
    "market_spread": "double",
    "bid_shares": "double",
    "ask_shares": "double",
    "list_price": "double",
}

ARBITRAGE = {
    "question_id": "string",
    "market_id": "string",
    "retrieve_time": "timestamp",
    "question": "string",
    "tags": "array<string>",
    "market_end_date": "timestamp",
    "outcomes": "array<string>",
    "yes_price": "double",
    "no_price": "double",
    "yes_instances": "bigint",
    "no_instances": "bigint",
    "is_arbitrage": "int",
}

# Raw tables use only string columns, so a malformed source value cannot fail a load.

MARKETS_RAW = string_columns(MARKETS)
BOOKS_RAW = string_columns(
    (
        "token_id",
        "market",
        "asset_id",
        "timestamp_unix",
        "retrieve_time",
        "side",
        "orderbook",
        "hash",
    )
)
SPOT_RAW = string_columns(SPOT)

# Landed documents, as sent by the venue and the exchange. Timestamps inside an order book are epoch milliseconds.

CATALOG_ENTRY = {
    **{
        name: data_type
        for name, data_type in MARKETS.items()
        if name not in TOKEN_SUMMARIES
    },
    "accepting_order_timestamp": "string",
    "end_date_iso": "string",
}

BOOK_LEVEL = string_columns(("price", "size", "timestamp"))
_BOOK_SIDE = f"array<{to_struct_type(BOOK_LEVEL)}>"

BOOK_DOCUMENT = {
    "retrieve_time": "bigint",
    **string_columns(("token_id", "market", "asset_id", "timestamp", "hash")),
    "bids": _BOOK_SIDE,
    "asks": _BOOK_SIDE,
}

DEPTH_DOCUMENT = {
    "retrieve_time": "bigint",
    "currency_pair": "string",
    "bids": "array<array<string>>",
    "asks": "array<array<string>>",
}


def build_page_schema(fields: Iterable[str] = CATALOG_ENTRY) -> dict[str, str]:
    """Build the schema of a catalog page whose entries have the given fields.

    Spark cannot prune nested fields of an exploded array, so jobs should request only the fields they need.
    """
    entry_type = to_struct_type({name: CATALOG_ENTRY[name] for name in fields})
    return {
        "retrieve_time": "bigint",
        "next_cursor": "string",
        "data": f"array<{entry_type}>",
    }


# Landed feeds. Each document has an ID assigned at fetch time; a repeated ID indicates a duplicate delivery.

FEEDS = {
    "catalog_pages": {"page_id": "bigint", **build_page_schema()},
    "token_books": {"response_id": "bigint", **BOOK_DOCUMENT},
    "spot_depth": {"depth_id": "bigint", **DEPTH_DOCUMENT},
    "landed_json": {"line_id": "bigint", "feed": "string", "line": "string"},
}

# Maps each feed of unparsed JSON lines to the corresponding parsed feed.
LINE_FEEDS = {"catalog": "catalog_pages", "book": "token_books", "spot": "spot_depth"}
