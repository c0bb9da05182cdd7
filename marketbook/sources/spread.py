"""Repartition single-file tables to increase parallelism."""

from pyspark.sql import DataFrame

from marketbook.sources import files

_MIN_REPARTITION_BYTES = 1 << 20
_TYPICAL_ROW_GROUP_BYTES = 64 << 20


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` across all cores if scanning its Parquet table at `path` would leave most of them idle.

    Each row group is read by a single task, and parsing its rows costs far more than shuffling them. Directories and
    large files already have enough row groups and are never repartitioned here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    should_repartition = (
        _MIN_REPARTITION_BYTES
        <= files.size_in_bytes(df.sparkSession, path)
        < parallelism * _TYPICAL_ROW_GROUP_BYTES
    )
    return df.repartition(parallelism) if should_repartition else df
