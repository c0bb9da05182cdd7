"""Run streaming queries and upsert their micro-batches into tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketbook.operators.ordered import latest_per_key
from marketbook.session import MARKET_SETTINGS
from marketbook.sources.scratch import materialize
from marketbook.sources.table import Table


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a file stream. By default, the query processes all available files in one batch and stops.

    If `every` is set, e.g. to `"5 minutes"`, the query keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = Pace()


def follow(
    stream_df: DataFrame,
    store: str,
    name: str,
    batch_handler: Callable[[DataFrame, str], None],
    pace: Pace,
) -> None:
    """Call `batch_handler(batch_df, store)` for each micro-batch.

    Progress is checkpointed under `store`, so a restart reads only new files.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Micro-batches run in a cloned session, so these settings do not affect the caller's session.
        for key, value in MARKET_SETTINGS.items():
            batch_df.sparkSession.conf.set(key, value)
        batch_handler(batch_df, store)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store}/_progress/{name}"
    ).trigger(**trigger)
    query = writer.foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_latest(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str] = (),
) -> list[str]:
    """Upsert a batch into a table with one row per key and return the affected partitions.

    The row with the highest `version_columns` is kept; if none are given, rows with the same key are treated as
    duplicates. A key's partition must not depend on its version.
    """
    updates = batch_df.selectExpr(*table.spec.columns)
    version_columns = version_columns or keys
    if not table.exists():
        table.replace(latest_per_key(updates, keys, version_columns))
        return table.partitions()
    table.finish_change()
    updates = materialize(updates)
    affected_partitions = table.partitions_of(updates)
    if affected_partitions:
        table.replace_partitions(
            latest_per_key(
                table.read(affected_partitions).unionByName(updates),
                keys,
                version_columns,
            ),
            affected_partitions,
        )
    return affected_partitions
