"""Landing zone readers. Each feed is a `<feed>.parquet` file or directory, always read with an explicit schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.sources.spread import spread


def read_feed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read all landed records for one of `schemas.FEEDS`, including duplicate deliveries."""
    return spark.read.schema(schemas.to_ddl(schemas.FEEDS[feed])).parquet(
        f"{landing_dir}/{feed}.parquet"
    )


def read_catalog_fields(
    spark: SparkSession, landing_dir: str, fields: Iterable[str]
) -> DataFrame:
    """Read the landed catalog pages, pruning their entries to the given fields."""
    columns = {**schemas.FEEDS["catalog_pages"], **schemas.build_page_schema(fields)}
    return spark.read.schema(schemas.to_ddl(columns)).parquet(
        f"{landing_dir}/catalog_pages.parquet"
    )


def stream_feed(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream, picking up files regardless of their age."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.FEEDS[feed])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only through a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{landing_dir}/{{{feed}.parquet}}")


def repartition_responses(responses: DataFrame, landing_dir: str) -> DataFrame:
    """Repartition order book responses across cores if the source has too few row groups to parse in parallel."""
    return spread(responses, f"{landing_dir}/token_books.parquet")
