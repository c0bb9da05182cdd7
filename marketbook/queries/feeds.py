"""Queries on the landed feeds: staging, token selection and data quality."""

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.defaults import DEFAULT_TAGS
from marketbook.functions.tags import joined, parse_tags
from marketbook.operators import catalog, ragged, responses
from marketbook.operators.typed import cast_ladders, with_ladder_totals
from marketbook.plans import extract, intake
from marketbook.sources.landed import (
    read_catalog_fields,
    read_feed,
    repartition_responses,
)
from marketbook.sources.scratch import new_scratch_folder
from marketbook.sources.table import store_result


def _read_catalog_entries(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    return catalog.explode_market_entries(read_catalog_fields(spark, data_dir, fields))


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the unexpired markets that have tokens and return the main staged columns."""
    return extract.extract_catalog(
        spark, data_dir, new_scratch_folder(spark, "staging")
    ).selectExpr(
        "bigint(page_id)",
        "int(position)",
        "bigint(retrieve_time)",
        "question_id",
        "condition_id",
        "question",
        "boolean(accepting_orders)",
        "bigint(accepting_order_timestamp)",
        "bigint(end_date_iso)",
        f"{joined(parse_tags('tags'))} AS tags",
        "json_array_length(tokens) AS n_tokens",
    )


def extract_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the bid and ask ladders of the selected tokens and return each staged row with its ladder totals."""
    staged_df = extract.extract_books(
        spark, data_dir, new_scratch_folder(spark, "staging")
    )
    return with_ladder_totals(cast_ladders(staged_df)).selectExpr(
        "bigint(response_id)",
        *("side", "token_id", "market", "asset_id"),
        "bigint(timestamp_unix)",
        "bigint(retrieve_time)",
        *("hash", "n_levels", "shares", "notional"),
    )


def extract_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid price levels from the spot depth responses and return the staged rows."""
    return extract.extract_spot(
        spark, data_dir, new_scratch_folder(spark, "staging")
    ).selectExpr(
        "bigint(depth_id)",
        "side",
        "int(position)",
        "currency_pair",
        "bigint(retrieve_time)",
        "double(price)",
        "double(volume)",
    )


def open_token_ids(
    spark: SparkSession, data_dir: str, tags: tuple[str, ...] = DEFAULT_TAGS
) -> DataFrame:
    """Return the tokens to fetch order books for in each pull: those of open markets with any of the given tags."""
    return extract.wanted_tokens(spark, data_dir, tags)


def full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every market seen in the catalog, with the reason its order books are fetched or skipped."""
    return catalog.full_catalog(
        _read_catalog_entries(spark, data_dir, *catalog.SELECTION_FIELDS, "question")
    )


def summarize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each catalog entry's tokens in four human-readable string columns."""
    pages = read_catalog_fields(
        spark, data_dir, ["question_id", "tokens"]
    ).dropDuplicates(["page_id"])
    entries = catalog.summarize_tokens(catalog.explode_market_entries(pages))
    return entries.select(
        "page_id", "position", "question_id", *schemas.TOKEN_SUMMARIES
    )


def market_versions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store the version history of each market's text, tags, end date and status, which the raw table overwrites."""
    versions = catalog.market_versions(
        _read_catalog_entries(spark, data_dir, "question_id", *catalog.VERSIONED_FIELDS)
    )
    return store_result(
        versions, store or new_scratch_folder(spark, "warehouse"), "market_versions"
    )


def book_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the expected order books were received in each pull."""
    return responses.book_coverage(
        read_feed(spark, data_dir, "token_books"),
        extract.wanted_tokens(spark, data_dir),
    )


def catalog_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each token's catalog price with its order book from the same pull."""
    prices = catalog.catalog_prices(_read_catalog_entries(spark, data_dir, "tokens"))
    return responses.catalog_price_gaps(
        prices,
        repartition_responses(read_feed(spark, data_dir, "token_books"), data_dir),
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed lines that cannot be loaded and list them with their rejection reasons."""
    return intake.quarantine_bad_lines(
        spark, data_dir, new_scratch_folder(spark, "intake")
    ).drop("line")


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store catalog records with the sorted union of their keys as the schema, and report column completeness."""
    return intake.align_catalog(spark, data_dir, new_scratch_folder(spark, "intake"))


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: list feed keys missing from the declared schemas, which a load would silently drop."""
    lines = ragged.classify_lines(read_feed(spark, data_dir, "landed_json"))
    return ragged.undeclared_fields(lines.filter("reason IS NULL"))
