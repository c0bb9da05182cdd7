"""Bucketed text tables for co-located joins: only the other side of the join is shuffled, never the texts.

The rows written by one task form a `block`, which is the bucketing column. Spark reads bucketing metadata only from
its catalog, so the folder is registered as an external table just long enough to write or open it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lets a join on block and id reuse the bucketing by block instead of shuffling.
COLOCATED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"marketbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_blocks(texts: DataFrame, path: str, num_buckets: int) -> None:
    """Write rows with distinct `doc_id`s to a new folder as a bucketed table, without a shuffle."""
    writer = texts.withColumn("block", F.spark_partition_id()).write.bucketBy(
        num_buckets, "block"
    )
    with _temp_table(texts.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")


def join_blocks(df: DataFrame, path: str, num_buckets: int, how: str) -> DataFrame:
    """Join the stored `doc_id` and `text` with `df` on `doc_id`, sorted by that key within each partition."""
    spark = df.sparkSession
    schema = "doc_id bigint, block int, text string"
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table(spark) as table_name:
        storage_clause = f"CLUSTERED BY (block) INTO {num_buckets:d} BUCKETS LOCATION '{escaped_path}'"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        texts = spark.table(table_name)
    block_lookup = spark.read.schema("doc_id bigint, block int").parquet(path)
    copartitioned = (
        df.hint("merge").join(block_lookup, "doc_id").repartition(num_buckets, "block")
    )
    return (
        texts.join(copartitioned.hint("merge"), ["doc_id", "block"], how)
        .drop("block")
        .sortWithinPartitions("doc_id")
    )
