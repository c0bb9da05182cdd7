"""Read text lines from all files under a landing directory, tagged with their feed and a sequential line ID.

The feed is the first subdirectory in the file's path, such as `book` or `feed=book`. When a warehouse first ingests a
set of files, they get line IDs in path order, after all previously ingested files. IDs are stable across re-reads.
The file registry is partitioned by landing date, so registering new files does not scan earlier partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from marketbook.functions.sql import assign, to_aliased_columns
from marketbook.functions.times import utc_date
from marketbook.operators.joins import prepare_lookup_table
from marketbook.operators.ordered import over, with_running_total
from marketbook.sources import files
from marketbook.sources.scratch import materialize
from marketbook.sources.table import Partitioning, Table, TableSpec

# A file overwritten at the same path is treated as a new file.
LANDED_FILE = {"file": "string", "landed_at": "timestamp"}
BY_LANDING_DAY = Partitioning("landed_date", utc_date("landed_at"))
FILE_REGISTRY = TableSpec(
    "landed_files",
    {**LANDED_FILE, "n_lines": "bigint", "first_line_id": "bigint"},
    BY_LANDING_DAY,
)

_FILE_KEY = list(LANDED_FILE)


def _with_file_metadata(text_df: DataFrame, landing: str) -> DataFrame:
    """Return each `line` with its `feed`, `LANDED_FILE` columns and `block` (the start offset of its input split)."""
    feed_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{files.depth(text_df.sparkSession, landing)}}}/(?:feed=)?([^/]*)/"
    metadata_columns = to_aliased_columns(
        feed=f"regexp_extract(_metadata.file_path, r'{feed_pattern}', 1)",
        file="replace(_metadata.file_path, ':///', ':/')",
        landed_at="_metadata.file_modification_time",
        block="_metadata.file_block_start",
    )
    return text_df.select(*to_aliased_columns(line="value"), *metadata_columns)


def read_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Recursively read all lines under the landing directory."""
    return _with_file_metadata(
        spark.read.text(landing, lineSep="\n", recursiveFileLookup=True), landing
    )


def stream_lines(
    spark: SparkSession, landing: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the streaming equivalent of `read_lines`. Files are picked up regardless of age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(landing, lineSep="\n", recursiveFileLookup=True), landing
    )


def _reserve_line_ids(registry: Table, warehouse: str, count: int) -> int:
    """Reserve `count` consecutive unused line IDs and return the first one."""
    path = f"{warehouse}/_status/next_line_id"
    if marker := files.read_marker(registry.spark, path):
        first_id = int(marker)
    else:
        first_id = (
            registry.read()
            .selectExpr("coalesce(max(first_line_id + n_lines), 0)")
            .first()[0]
        )
    files.write_note(registry.spark, path, str(first_id + count))
    return first_id


def register_files(lines: DataFrame, warehouse: str) -> DataFrame:
    """Assign line ID ranges to unregistered files and return the registry rows for all files in `lines`."""
    registry = FILE_REGISTRY.at(lines.sparkSession, warehouse)
    registry.finish_change()
    landed_files = materialize(
        lines.groupBy(*_FILE_KEY).agg(*to_aliased_columns(n_lines="count(*)"))
    )
    days = registry.partitions_of(landed_files)
    new_files = materialize(
        landed_files.join(registry.read(days), landed_files.columns, "left_anti")
    )
    if line_count := new_files.selectExpr("sum(n_lines)").first()[0]:
        first_line_id = f"{_reserve_line_ids(registry, warehouse, line_count)} + running - n_lines AS first_line_id"
        new_entries = with_running_total(new_files, [], ["file"], "n_lines").selectExpr(
            *new_files.columns, first_line_id
        )
        registry.replace_partitions(registry.read(days).unionByName(new_entries), days)
    return registry.read(days).join(landed_files, landed_files.columns, "left_semi")


def assign_line_ids(lines: DataFrame, warehouse: str) -> DataFrame:
    """Materialize the scanned lines and add a `line_id` ordered by file and position within the file.

    A task assigns consecutive IDs within an input split, so one offset per split is enough and no lines are sorted.
    """
    lines = materialize(assign(lines, order="monotonically_increasing_id()"))
    blocks = lines.groupBy("file", "block").agg(
        *to_aliased_columns(opening="min(order)", n="count(*)")
    )
    offset_expr = (
        f"first_line_id + sum(n) {over(['file'], ['block'])} - n - opening AS shift"
    )
    offsets = prepare_lookup_table(
        blocks.join(register_files(lines, warehouse), "file").selectExpr(
            "file", "block", offset_expr
        )
    )
    return assign(lines.join(offsets, ["file", "block"]), line_id="order + shift").drop(
        "block", "order", "shift"
    )
