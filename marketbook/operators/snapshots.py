"""Select a table's latest snapshots. A snapshot is all rows sharing a `retrieve_time`, not the latest row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot_times(df: DataFrame, n: int) -> DataFrame:
    """Return the `n` latest distinct non-null values of `retrieve_time`."""
    times = df.select("retrieve_time").filter("retrieve_time IS NOT NULL").distinct()
    return times.orderBy(F.desc("retrieve_time")).limit(n)


def last_n_snapshots(df: DataFrame, n: int = 2) -> DataFrame:
    """Return the rows of the `n` latest snapshots. Only those `n` timestamps are broadcast."""
    return df.join(
        F.broadcast(latest_snapshot_times(df, n)), "retrieve_time", "left_semi"
    ).select(*df.columns)


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return df.filter(
        F.col("retrieve_time") == df.selectExpr("max(retrieve_time)").scalar()
    )
