"""Plain Parquet tables that support full and per-partition overwrites.

Each table supports one writer at a time. A partition overwrite is committed once it is fully staged: from then on,
readers see the entire change even if the writer crashes. In-flight reads can fail while files are being replaced.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.functions.sql import assign, to_aliased_columns, quoted
from marketbook.session import MAX_FILES_PER_TASK
from marketbook.sources import files

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Below this row count, a shuffle is cheaper than writing one file per task and partition.
MANY_ROWS = 100_000

# Long decimal and hex IDs make up much of each table. Even Zstandard level 1 halves them; Snappy gains nothing.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Projects a DataFrame to its final schema. Applied last, so the steps before a write are planned on fewer columns.
Widen = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def should_rebalance(n_rows: int, partitions_per_task: int) -> bool:
    """Return whether to rebalance before a write: either the shuffle is cheap or a task would open too many files."""
    return n_rows < MANY_ROWS or partitions_per_task > MAX_FILES_PER_TASK


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and the SQL expression that derives it."""

    column: str
    expression: str

    @property
    def name(self) -> str:
        """SQL expression for a row's partition value as a non-null string."""
        return f"coalesce(string({self.expression}), '{NULL_PARTITION}')"

    def needs_arranging(self, rows: DataFrame, shuffled: bool = False) -> bool:
        """Return whether `rows` would produce too many small files, as is or once `shuffled` by another key."""
        task_partitions = rows.select(
            *to_aliased_columns(
                task="0L" if shuffled else "spark_partition_id()", part=self.name
            )
        )
        task_stats = task_partitions.groupBy("task").agg(
            *to_aliased_columns(n_rows="count(*)", n_files="size(collect_set(part))")
        )
        return should_rebalance(
            *task_stats.selectExpr(
                "coalesce(sum(n_rows), 0)", "coalesce(max(n_files), 0)"
            ).first()
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning."""

    name: str
    columns: schemas.Columns
    partitioning: Partitioning | None = None

    def at(self, spark: SparkSession, folder: str) -> "Table":
        """Return the table for this spec under `folder`."""
        return Table(spark, folder, self)

    def with_partition_column(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to `rows` if the table is partitioned."""
        partitioning = self.partitioning
        return (
            assign(rows, **{partitioning.column: partitioning.expression})
            if partitioning
            else rows
        )


class Table:
    """A Parquet table at `<folder>/<name>.parquet`. It reads as empty until the first write."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{folder}/{spec.name}.parquet"
        self._change_path = f"{folder}/_changes/{spec.name}.parquet"
        self._unfinished_note = f"{folder}/_changes/{spec.name}.unfinished"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return files.exists(self.spark, self.path)

    def has_files(self) -> bool:
        """Return whether any data files or partitions exist. An empty partitioned table has none."""
        return bool(files.list_visible_names(self.spark, self.path))

    def is_partitioned(self) -> bool:
        """Return whether the table is stored in partition directories rather than as externally written flat files."""
        return any(
            "=" in name for name in files.list_visible_names(self.spark, self.path)
        )

    def partitions(self) -> list[str]:
        """Return the stored partition values as sorted strings."""
        return sorted(self._folders())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`. There is at most one per day or month."""
        return sorted(
            row[0]
            for row in rows.selectExpr(self.spec.partitioning.name).distinct().collect()
        )

    def partition_sizes(self, rows: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in `rows`."""
        return dict(
            rows.groupBy(*to_aliased_columns(part=self.spec.partitioning.name))
            .count()
            .collect()
        )

    def scan(self, columns: schemas.Columns | None = None) -> DataFrame:
        """Read the full table, including the partition column if it is stored partitioned. The table must exist."""
        if self._unfinished_change():
            data_columns = dict(columns or self.spec.columns)
            data_columns.pop(self.spec.partitioning.column, None)
            return self.spec.with_partition_column(self.read(columns=data_columns))
        return self.spark.read.schema(
            schemas.to_ddl(columns or self.spec.columns)
        ).parquet(self.path)

    def read(
        self,
        partitions: Iterable[str] | None = None,
        columns: schemas.Columns | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of other partitions."""
        columns = columns or self.spec.columns
        if partitions is None and not self._unfinished_change():
            paths = [self.path] if self.exists() else []
        else:
            partition_dirs = self._folders()
            paths = [
                partition_dirs[value]
                for value in sorted(
                    partition_dirs
                    if partitions is None
                    else partition_dirs.keys() & partitions
                )
            ]
        return (
            self.spark.read.schema(schemas.to_ddl(columns))
            .parquet(*paths)
            .selectExpr(*map(quoted, columns))
        )

    def stored_columns(self) -> dict[str, str]:
        """Return the declared columns, followed by any added through schema evolution."""
        columns = dict(self.spec.columns)
        if self.has_files():
            stored_df = self.spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            ).parquet(self.path)
            columns |= {
                name: dtype for name, dtype in stored_df.dtypes if name not in columns
            }
        return columns

    def replace(
        self, rows: DataFrame, arranged: bool = False, widen: Widen = _identity
    ) -> None:
        """Overwrite the entire table with `rows`, which must not be read from this table.

        Set `arranged` to skip the shuffle when each task already holds rows for only a few partitions: after `arrange`,
        or when reading directly from a table with the same partitioning.
        """
        self.finish_change()
        self._write(widen(self._placed(rows, arranged)), self.path)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. Spark splits large partitions across tasks."""
        partitioning = self.spec.partitioning
        return (
            self.spec.with_partition_column(rows).hint("rebalance", partitioning.column)
            if partitioning
            else rows
        )

    def arrange_beside(self, rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
        """Rebalance `rows` and union them with `existing_rows` for an `arranged` write.

        `existing_rows` come directly from this table's partitions and are not shuffled.
        """
        return existing_rows.unionByName(
            self.arrange(rows).drop(self.spec.partitioning.column)
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[str],
        transient_columns: Iterable[str] = (),
        widen: Widen = _identity,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the given partitions with `rows` and return the written rows.

        `rows` may be read from this table: they are fully staged before the table is modified, so a failed job leaves
        it unchanged. If the process crashes while applying staged data, `finish_change` completes the overwrite; call
        it before reading the rows that a change depends on. `transient_columns` are returned but not stored in the
        table. See `replace` for `arranged`.
        """
        output_df = rows.drop(*transient_columns)
        if not self.exists():
            self.replace(output_df, arranged, widen)
            return widen(rows)
        self.finish_change()
        self._write(widen(self._placed(rows, arranged)), self._change_path)
        manifest = {
            "partitions": sorted(partitions),
            "columns": dict(widen(output_df).dtypes),
        }
        files.write_note(self.spark, self._unfinished_note, json.dumps(manifest))
        self.finish_change()
        return (
            self.spark.read.schema(widen(rows).schema)
            .parquet(self._change_path)
            .drop(self.spec.partitioning.column)
        )

    def finish_change(self) -> None:
        """Apply the staged change to the table, if one is pending."""
        manifest = self._unfinished_change()
        if not manifest:
            return
        staged_partitions = self._partitions_in(self._change_path)
        if staged_partitions:
            staged_df = self.spark.read.schema(
                schemas.to_ddl(manifest["columns"])
            ).parquet(self._change_path)
            self._write(staged_df, self.path, overwrite="dynamic")
        for empty_partition in (
            set(manifest["partitions"])
            .intersection(self._partitions_in(self.path))
            .difference(staged_partitions)
        ):
            self.read([], manifest["columns"]).write.mode("overwrite").parquet(
                self._folder(self.path, empty_partition)
            )
        files.write_note(self.spark, self._unfinished_note, "")

    def _placed(self, rows: DataFrame, arranged: bool) -> DataFrame:
        return self.spec.with_partition_column(rows) if arranged else self.arrange(rows)

    def _write(self, rows: DataFrame, path: str, overwrite: str = "static") -> None:
        writer = rows.write.mode("overwrite").options(
            partitionOverwriteMode=overwrite, **_COMPRESSION
        )
        partitioning = self.spec.partitioning
        (writer.partitionBy(partitioning.column) if partitioning else writer).parquet(
            path
        )

    def _unfinished_change(self) -> dict | None:
        return json.loads(
            files.read_marker(self.spark, self._unfinished_note) or "null"
        )

    def _folders(self) -> dict[str, str]:
        """Map each partition value to its directory, using the staging directory for partitions in a pending change."""
        base_paths = dict.fromkeys(self._partitions_in(self.path), self.path)
        if manifest := self._unfinished_change():
            base_paths = {
                value: path
                for value, path in base_paths.items()
                if value not in manifest["partitions"]
            }
            base_paths |= dict.fromkeys(
                self._partitions_in(self._change_path), self._change_path
            )
        return {value: self._folder(path, value) for value, path in base_paths.items()}

    def _folder(self, path: str, partition: str) -> str:
        return f"{path}/{self.spec.partitioning.column}={partition}"

    def _partitions_in(self, path: str) -> list[str]:
        prefix = f"{self.spec.partitioning.column}="
        names = files.list_visible_names(self.spark, path)
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{path} is not partitioned by {prefix[:-1]}. Import it into a warehouse first."
            )
        return [name.removeprefix(prefix) for name in names]


def store_result(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the unpartitioned table `name` with `rows` and read it back."""
    table = TableSpec(name, dict(rows.dtypes)).at(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()
