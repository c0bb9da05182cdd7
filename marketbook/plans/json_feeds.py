"""Ingest JSON Lines responses into the warehouse, in batch or streaming mode.

The landing directory has one subdirectory per feed (`catalog`, `book` and `spot`), with files at any depth. Lines from
any other directory are quarantined. When two lines conflict and their pulls do not break the tie, the later line takes
precedence, ordered by ingestion run, then file path, then position in the file.
"""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.defaults import DEFAULT_TAGS
from marketbook.functions.sql import assign_once, to_aliased_columns
from marketbook.operators import ragged
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.daily import daily_run
from marketbook.plans.intake import map_new_columns
from marketbook.plans.load import ExtraMarketFields
from marketbook.plans.market_data import MarketData
from marketbook.plans.refresh import refresh_if_stale
from marketbook.sources import landed_lines
from marketbook.sources.landed_lines import BY_LANDING_DAY, LANDED_FILE
from marketbook.sources.scratch import materialize, new_scratch_folder
from marketbook.sources.table import TableSpec
from marketbook.streaming.ingest import fold_depth, fold_pages, fold_responses
from marketbook.streaming.runner import AVAILABLE_NOW, Pace, follow

log = logging.getLogger(__name__)

# Rejected lines and schema drift for each landed file. Reprocessing a file replaces its rows.
BAD_LINES = TableSpec(
    "bad_lines",
    {**LANDED_FILE, **schemas.FEEDS["landed_json"], "reason": "string"},
    BY_LANDING_DAY,
)
UNDECLARED_FIELDS = TableSpec(
    "undeclared_fields",
    {
        **LANDED_FILE,
        **schemas.string_columns(("feed", "place", "field")),
        "n_objects": "bigint",
        "first_line_id": "bigint",
        "json_types": "string",
    },
    BY_LANDING_DAY,
)


def _write_findings(
    findings: DataFrame, warehouse: str, spec: TableSpec, example_column: str
) -> None:
    """Write validation findings, replacing earlier findings for the same files, and log a warning."""
    table = spec.at(findings.sparkSession, warehouse)
    findings = materialize(findings.select(*spec.columns))
    table.finish_change()
    if days := table.partitions_of(findings):
        table.replace_partitions(
            table.read(days)
            .join(findings, list(LANDED_FILE), "left_anti")
            .unionByName(findings),
            days,
        )
        count, example = findings.select(
            *to_aliased_columns(count="count(*)", example=f"min({example_column})")
        ).first()
        log.warning("%d findings went to %s, such as %r", count, table.path, example)


def validate_lines(lines: DataFrame, warehouse: str) -> DataFrame:
    """Assign IDs to the landed lines and return the valid ones.

    Invalid lines are written unchanged to the warehouse's `bad_lines` table with a rejection reason. Keys missing from
    the declared schemas are recorded in its `undeclared_fields` table.
    """
    lines = landed_lines.assign_line_ids(ragged.with_rejection_reason(lines), warehouse)
    valid_lines = lines.filter("reason IS NULL")
    run_concurrently(
        lines.sparkSession,
        lambda: _write_findings(
            lines.filter("reason IS NOT NULL"), warehouse, BAD_LINES, "reason"
        ),
        lambda: _write_findings(
            ragged.undeclared_fields(valid_lines, list(LANDED_FILE)),
            warehouse,
            UNDECLARED_FIELDS,
            "field",
        ),
    )
    return valid_lines


def _parse_feed(usable: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's lines into its typed schema, using `line_id` as the ID column."""
    (id_column, _), *fields = schemas.FEEDS[schemas.LINE_FEEDS[feed]].items()
    parse_expr = f"from_json(line, '{schemas.to_struct_type(dict(fields))}')"
    parsed = assign_once(usable.filter(f"feed = '{feed}'"), document=parse_expr)
    return parsed.selectExpr(f"line_id AS {id_column}", "document.*")


def _extract_new_fields(usable: DataFrame, warehouse: str) -> ExtraMarketFields:
    """Extract the market fields that are not in the raw market table's declared schema."""
    records = materialize(
        ragged.parse_catalog_records(usable)
        .filter("fields['question_id'] != ''")
        .drop("record")
    )
    column_map = map_new_columns(records, warehouse)
    entries = records.withColumnRenamed("line_id", "page_id")
    return ExtraMarketFields(
        list(column_map.values()), ragged.with_cells(entries, column_map)
    )


def load_json_feeds(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    keep_new_fields: bool = False,
) -> MarketData:
    """Parse all lines in the landing directory, load them with `daily_run`, and return the rebuilt tables.

    With `keep_new_fields`, a string column is added to the raw market table for each new market key. Rerun the job to
    recover from an interruption.
    """
    valid_lines = validate_lines(landed_lines.read_lines(spark, landing), warehouse)
    typed_dir = new_scratch_folder(spark, "feeds")
    writers = {
        name: _parse_feed(valid_lines, feed).write
        for feed, name in schemas.LINE_FEEDS.items()
    }
    run_concurrently(
        spark,
        *(
            partial(writer.parquet, f"{typed_dir}/{name}.parquet")
            for name, writer in writers.items()
        ),
    )
    return daily_run(
        spark,
        typed_dir,
        warehouse,
        tags,
        _extract_new_fields(valid_lines, warehouse) if keep_new_fields else None,
    )


def fold_lines(
    lines: DataFrame, warehouse: str, tags: Iterable[str], keep_new_fields: bool
) -> None:
    """Idempotently load a batch of landed files into the raw tables. The catalog is loaded before the books."""
    valid_lines = validate_lines(lines, warehouse)

    def load_venue_feeds() -> None:
        extra_fields = (
            _extract_new_fields(valid_lines, warehouse) if keep_new_fields else None
        )
        fold_pages(
            materialize(_parse_feed(valid_lines, "catalog")),
            warehouse,
            tags,
            extra_fields,
        )
        fold_responses(materialize(_parse_feed(valid_lines, "book")), warehouse)

    run_concurrently(
        lines.sparkSession,
        load_venue_feeds,
        lambda: fold_depth(materialize(_parse_feed(valid_lines, "spot")), warehouse),
    )


def _read_new_lines_stream(
    spark: SparkSession, landing: str, warehouse: str, files_per_batch: int | None
) -> DataFrame:
    """Return a stream of lines from files that have not been ingested yet.

    Spark assigns files to micro-batches by modification time, not by path. When the batch size is limited, all pending
    files are therefore numbered first, so that line order does not depend on batch boundaries.
    """
    if files_per_batch:
        pending_lines = landed_lines.stream_lines(spark, landing)
        follow(
            pending_lines,
            warehouse,
            "json_files",
            landed_lines.register_files,
            AVAILABLE_NOW,
        )
    return landed_lines.stream_lines(spark, landing, files_per_batch)


def ingest_json_feeds(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    files_per_batch: int | None = None,
    keep_new_fields: bool = False,
) -> None:
    """Ingest files that have landed since the last call into the raw tables, like `ingest_snapshots`, then stop."""
    process_batch = partial(
        fold_lines, tags=tuple(tags), keep_new_fields=keep_new_fields
    )
    follow(
        _read_new_lines_stream(spark, landing, warehouse, files_per_batch),
        warehouse,
        "json_lines",
        process_batch,
        AVAILABLE_NOW,
    )


def stream_warehouse(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    tags: Iterable[str] = DEFAULT_TAGS,
    pace: Pace = AVAILABLE_NOW,
) -> MarketData:
    """Keep all nine tables up to date as files land, and return them. New market keys become columns.

    A long-running job rebuilds the derived tables after every micro-batch, while an available-now job rebuilds them once
    at the end. A restart reads only new files and completes any interrupted rebuild, even if there are no new files.
    """
    selected_tags = tuple(tags)

    def process_batch(lines: DataFrame, warehouse_dir: str) -> None:
        fold_lines(lines, warehouse_dir, selected_tags, keep_new_fields=True)
        if pace.every:
            refresh_if_stale(spark, warehouse_dir)

    if pace.every:
        refresh_if_stale(spark, warehouse)
    follow(
        _read_new_lines_stream(spark, landing, warehouse, pace.files_per_batch),
        warehouse,
        "json_lines",
        process_batch,
        pace,
    )
    return refresh_if_stale(spark, warehouse)
