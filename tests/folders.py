"""Helpers for writing small input tables. All markets, teams, IDs and prices in the tests are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbook import schemas

COLUMNS = {
    "markets_raw": schemas.MARKETS_RAW,
    "books_raw": schemas.BOOKS_RAW,
    "spot_raw": schemas.SPOT_RAW,
    **schemas.FEEDS,
}

# End timestamp of the sample data.
AS_OF = datetime(2025, 6, 15, 12, tzinfo=timezone.utc)

Rows = Sequence[Mapping]


def _write(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(schemas.to_ddl(COLUMNS[table_name])))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write each input table as a single Parquet file. Omitted tables are empty, and missing fields are null."""
    for name in COLUMNS:
        _write(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def append_feed_files(folder: Path, **feeds: Rows) -> str:
    """Append one Parquet file to each given feed in a landing directory."""
    for name, rows in feeds.items():
        feed_dir = folder / f"{name}.parquet"
        _write(
            feed_dir / f"{len(list(feed_dir.glob('*.parquet'))):04}.parquet", name, rows
        )
    return str(folder)


def make_raw_market(
    question_id: str,
    outcomes: Mapping[str, str],
    winner: str | None = None,
    **columns: str,
) -> dict:
    """Build a `markets_raw` row. `outcomes` maps token IDs to outcome names."""
    tokens = [
        {
            "token_id": token_id,
            "outcome": outcome,
            "price": 0.5,
            "winner": token_id == winner,
        }
        for token_id, outcome in outcomes.items()
    ]
    return {"question_id": question_id, "tokens": json.dumps(tokens), **columns}


def make_raw_book(
    token_id: str,
    time: int,
    bids: Mapping[float, float],
    asks: Mapping[float, float],
    pull: int = 0,
) -> list[dict]:
    """Build the bid and ask `books_raw` rows for one book. The retrieval time `pull` defaults to `time`."""
    common_fields = {
        "token_id": token_id,
        "asset_id": token_id,
        "timestamp_unix": str(time),
        "retrieve_time": str(pull or time),
    }
    return [
        {**common_fields, "side": side, "orderbook": json.dumps(ladder)}
        for side, ladder in (("bid", bids), ("ask", asks))
    ]


def make_raw_spot(
    time: int,
    bids: Mapping[float, float],
    asks: Mapping[float, float],
    pair: str = "BTCUSDC",
) -> list[dict]:
    """Build the `spot_raw` rows for one pull, one per price level."""
    return [
        {
            "currency_pair": pair,
            "retrieve_time": str(time),
            "side": side,
            "price": str(price),
            "volume": str(volume),
        }
        for side, ladder in (("bid", bids), ("ask", asks))
        for price, volume in ladder.items()
    ]


def make_catalog_entry(question_id: str, *token_ids: str, **fields) -> dict:
    """Build a catalog entry that is open, on topic and unexpired unless overridden by `fields`."""
    tokens = [
        {"token_id": token_id, "outcome": outcome, "winner": False}
        for token_id, outcome in zip(token_ids, ("Yes", "No"))
    ]
    defaults = {
        "end_date_iso": "2030-01-01T00:00:00Z",
        "accepting_orders": True,
        "tags": ["Sports"],
        "tokens": tokens,
    }
    return {"question_id": question_id, **defaults, **fields}


def page(page_id: int, pull: int, *entries: Mapping) -> dict:
    """Build a `catalog_pages` row."""
    return {"page_id": page_id, "retrieve_time": pull, "data": list(entries)}


def response(
    response_id: int,
    pull: int,
    token_id: str,
    bid: float,
    ask: float,
    time: int = 0,
    **fields,
) -> dict:
    """Build a `token_books` row with one level on each side."""
    sides = {
        side: [{"price": str(price), "size": "10"}]
        for side, price in (("bids", bid), ("asks", ask))
    }
    timestamp_ms = str((time or pull) * 1000)
    return {
        "response_id": response_id,
        "retrieve_time": pull,
        "token_id": token_id,
        "timestamp": timestamp_ms,
        **sides,
        **fields,
    }


def depth(
    depth_id: int, pull: int, bid: float, ask: float, pair: str = "BTCUSDC"
) -> dict:
    """Build a `spot_depth` row with one level on each side."""
    sides = {"bids": [[str(bid), "1"]], "asks": [[str(ask), "1"]]}
    return {"depth_id": depth_id, "retrieve_time": pull, "currency_pair": pair, **sides}
