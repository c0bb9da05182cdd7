"""Readers for landed JSON Lines files.

Missing fields are read as null and unknown fields are ignored. A line that is not a single complete JSON object is
dropped entirely rather than partially parsed, and never fails the read.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbook import schemas
from marketbook.defaults import DEFAULT_PAIR
from marketbook.functions.json_text import parse_json
from marketbook.functions.sql import assign_once
from marketbook.operators.catalog import explode_market_entries
from marketbook.operators.responses import HAS_BOOK_SIDE
from marketbook.operators.spot import depth_levels


def read_documents(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> DataFrame:
    """Read one row per complete JSON object, using the given schema."""
    lines = spark.read.text(path, lineSep="\n")
    documents = assign_once(
        lines, document=parse_json("value", schemas.to_struct_type(columns))
    )
    return documents.filter("document IS NOT NULL").select("document.*")


def scan_market_pages(
    spark: SparkSession, path: str, fields: Iterable[str] = schemas.CATALOG_ENTRY
) -> DataFrame:
    """Read catalog pages into one row per market, with the page's `retrieve_time` and the given fields."""
    return explode_market_entries(
        read_documents(spark, path, schemas.build_page_schema(fields))
    )


def scan_token_books(spark: SparkSession, path: str, token_ids: DataFrame) -> DataFrame:
    """Read one row per successful order book response whose `token_id` is in `token_ids`."""
    return (
        read_documents(spark, path, schemas.BOOK_DOCUMENT)
        .filter(HAS_BOOK_SIDE)
        .join(token_ids, "token_id", "left_semi")
    )


def scan_spot_depth(
    spark: SparkSession, path: str, pair: str = DEFAULT_PAIR
) -> DataFrame:
    """Read a currency pair's depth responses into one row per valid bid or ask level."""
    responses = read_documents(spark, path, schemas.DEPTH_DOCUMENT).filter(
        F.col("currency_pair") == pair
    )
    return depth_levels(responses).select(*schemas.SPOT)
