"""Change log of markets whose token list was modified by a load, so downstream jobs can avoid a full catalog scan.

A log position is the string `<log_id>/<entry>`. The log ID changes whenever the market table is fully overwritten.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketbook.sources import files
from marketbook.sources.scratch import materialize
from marketbook.sources.warehouse import MARKETS_RAW


def _get_entry_path(warehouse: str, position: str = "position") -> str:
    return f"{warehouse}/listing_log/{position}"


def reset(spark: SparkSession, warehouse: str) -> None:
    """Start a new log. Consumers of the previous log will do one full catalog scan."""
    files.write_note(spark, _get_entry_path(warehouse), f"{uuid.uuid4().hex}/0")


def position(spark: SparkSession, warehouse: str) -> str:
    """Return the latest log position. Plain file directories have no log, so their position is a file fingerprint."""
    stored_position = files.read_marker(spark, _get_entry_path(warehouse))
    return (
        stored_position
        or f"{files.fingerprint_files(spark, MARKETS_RAW.at(spark, warehouse).path)}/0"
    )


@contextmanager
def recording(relisted: DataFrame, warehouse: str) -> Iterator[None]:
    """Log the `question_id`s whose listings are changed inside the `with` block.

    The entry is written before the block and committed after it. If the block fails, the next commit includes its IDs.
    """
    spark = relisted.sparkSession
    relisted = materialize(relisted.select("question_id"))
    if not files.read_marker(spark, _get_entry_path(warehouse)):
        reset(spark, warehouse)
    log_id, entry = position(spark, warehouse).split("/")
    next_position = f"{log_id}/{int(entry) + 1}"
    if not relisted.isEmpty():
        relisted.hint("rebalance").write.mode("append").parquet(
            _get_entry_path(warehouse, next_position)
        )
    yield
    if files.exists(spark, _get_entry_path(warehouse, next_position)):
        files.write_note(spark, _get_entry_path(warehouse), next_position)


def changes(
    spark: SparkSession, warehouse: str, since: str, until: str
) -> DataFrame | None:
    """Return the `question_id`s logged in (`since`, `until`], or None if that is not a valid range within one log."""
    (since_log_id, _, start), (log_id, _, end) = since.partition("/"), until.partition(
        "/"
    )
    if since_log_id != log_id or int(start) > int(end):
        return None
    entry_paths = (
        _get_entry_path(warehouse, f"{log_id}/{entry}")
        for entry in range(int(start) + 1, int(end) + 1)
    )
    return spark.read.schema("question_id string").parquet(*entry_paths)
