"""Extract the landed feeds into staged CSV files with the columns of the raw tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.defaults import DEFAULT_TAGS
from marketbook.operators.catalog import (
    ENTRY_ORDER,
    SELECTION_FIELDS,
    filter_unexpired,
    flatten_markets,
    explode_market_entries,
    open_token_ids,
)
from marketbook.operators.joins import (
    Sieve,
    drop_sparse_duplicates,
    prepare_for_skew_join,
)
from marketbook.operators.responses import PULL_TOKEN_KEY, flatten_books
from marketbook.operators.spot import depth_levels
from marketbook.sources.landed import read_catalog_fields, read_feed
from marketbook.sources.scratch import materialize
from marketbook.sources.staged_csv import read_csv_as_text, write_csv


@dataclass(frozen=True)
class StagedFile:
    """A staging file layout: lineage columns identifying each row's source delivery, then the raw table's columns."""

    name: str
    columns: tuple[str, ...]

    def write(self, df: DataFrame, staging: str) -> DataFrame:
        """Overwrite the staged data with `df` and return a DataFrame that reads it back."""
        path = write_csv(
            df.selectExpr(*self.columns), staging, self.name, compression="gzip"
        )
        return read_csv_as_text(df.sparkSession, path, self.columns)


STAGED_MARKETS = StagedFile("markets", (*ENTRY_ORDER, *schemas.MARKETS_RAW))
STAGED_BOOKS = StagedFile("books", ("response_id", *schemas.BOOKS_RAW))
STAGED_SPOT = StagedFile("spot", ("depth_id", "position", *schemas.SPOT_RAW))


def wanted_tokens(
    spark: SparkSession, landing: str, tags: Iterable[str] = DEFAULT_TAGS
) -> DataFrame:
    """Return the tokens selected for book extraction in each landed pull."""
    return open_token_ids(
        explode_market_entries(read_catalog_fields(spark, landing, SELECTION_FIELDS)),
        tags,
    )


def extract_catalog(
    spark: SparkSession, landing: str, staging: str, keep_expired: bool = False
) -> DataFrame:
    """Stage every unexpired market entry that has tokens, regardless of tags. Pages are deduplicated.

    Set `keep_expired` for backfills to also stage entries that have expired or have no valid end date.
    """
    entries = explode_market_entries(
        drop_sparse_duplicates(read_feed(spark, landing, "catalog_pages"), ["page_id"])
    )
    return STAGED_MARKETS.write(
        flatten_markets(entries if keep_expired else filter_unexpired(entries)), staging
    )


def extract_books(
    spark: SparkSession, landing: str, staging: str, tags: Iterable[str] = DEFAULT_TAGS
) -> DataFrame:
    """Stage the bid and ask ladders of every valid response whose token was selected in the same pull."""
    responses = read_feed(spark, landing, "token_books")
    tokens = materialize(
        prepare_for_skew_join(
            wanted_tokens(spark, landing, tags).select(*PULL_TOKEN_KEY)
        )
    )
    # Count unselected responses twice, so rows that pass the filter are both selected and unique and need no shuffle.
    duplicate_filter = Sieve.of_repeats(
        [responses, responses.join(tokens, PULL_TOKEN_KEY, "left_anti")],
        ["response_id"],
    )
    deduplicated = (
        duplicate_filter.caught(responses)
        .join(tokens, PULL_TOKEN_KEY, "left_semi")
        .dropDuplicates(["response_id"])
    )
    return STAGED_BOOKS.write(
        flatten_books(duplicate_filter.passed(responses).unionByName(deduplicated)),
        staging,
    )


def extract_spot(spark: SparkSession, landing: str, staging: str) -> DataFrame:
    """Stage the valid levels from the depth responses of all currency pairs."""
    responses = (
        read_feed(spark, landing, "spot_depth")
        .filter("currency_pair IS NOT NULL")
        .dropDuplicates(["depth_id"])
    )
    # The CSV reader turns empty strings into nulls. Restore them, since the currency pair is part of the key.
    return STAGED_SPOT.write(depth_levels(responses), staging).fillna(
        {"currency_pair": ""}
    )
