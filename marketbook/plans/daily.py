"""Daily job that loads the landed feeds into the raw tables, then rebuilds all derived tables."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from marketbook.defaults import DEFAULT_TAGS
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.extract import extract_books, extract_catalog, extract_spot
from marketbook.plans.load import ExtraMarketFields, load_books, load_markets, load_spot
from marketbook.plans.market_data import MarketData
from marketbook.plans.refresh import refresh_tables
from marketbook.session import with_settings


def staging_folder(warehouse: str) -> str:
    """Return the path of the warehouse's staging directory."""
    return f"{warehouse}/staging"


def daily_run(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    more_fields: ExtraMarketFields | None = None,
) -> MarketData:
    """Stage and load the three feeds concurrently, then rebuild and return the derived tables.

    The rebuild runs only if all three loads succeed. Every step is idempotent, so rerun the job to recover from an
    interruption.
    """
    session = with_settings(spark)
    staging = staging_folder(warehouse)
    run_concurrently(
        spark,
        lambda: load_markets(
            extract_catalog(session, landing, staging),
            warehouse,
            more_fields=more_fields,
        ),
        lambda: load_books(extract_books(session, landing, staging, tags), warehouse),
        lambda: load_spot(extract_spot(session, landing, staging), warehouse),
    )
    return refresh_tables(spark, warehouse)
