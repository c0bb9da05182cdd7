"""Upserts into the warehouse's raw tables. Only partitions that contain keys from the batch are rewritten."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from marketbook.functions.sql import assign, quoted
from marketbook.operators import merge
from marketbook.operators.audits import INTEGER_COLUMNS, audit_bigint_range
from marketbook.operators.catalog import ENTRY_ORDER
from marketbook.operators.flat import CELLS, pack_cells, unpack_cells
from marketbook.plans.concurrent import run_concurrently
from marketbook.session import with_settings
from marketbook.sources import listing_log
from marketbook.sources.table import Table, TableSpec, should_rebalance
from marketbook.sources.warehouse import (
    BOOKS_RAW,
    DELIVERY,
    MARKETS_RAW,
    SPOT_RAW,
    mark_stale,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadRule:
    """Upsert settings for a raw table. `delivery` lists the columns that order row versions; see `merge.upsert` for the rest.

    Set `moves` if an update can move a row to another partition; the old version is then looked up by key.
    Set `resent` if every pull resends the row; its superseded versions in a batch are then pruned before the shuffle.
    """

    table: TableSpec
    keys: tuple[str, ...]
    delivery: tuple[str, ...]
    keep_stored_if: str = "false"
    unchanged: tuple[str, ...] = ()
    widens: bool = False
    moves: bool = False
    resent: bool = False


MARKET_RULE = LoadRule(
    MARKETS_RAW, merge.MARKET_KEY, ENTRY_ORDER, widens=True, moves=True, resent=True
)
BOOK_RULE = LoadRule(
    BOOKS_RAW,
    merge.BOOK_KEY,
    ("retrieve_time", "response_id"),
    merge.STORED_BOOK_IS_NEWER,
)
SPOT_RULE = LoadRule(
    SPOT_RAW,
    merge.SPOT_KEY,
    ("depth_id", "position"),
    unchanged=("retrieve_time", "price"),
)


class ExtraMarketFields(NamedTuple):
    """Extra `columns` for the raw market table, with their values in `cells`, keyed by `page_id` and `position`."""

    columns: Sequence[str]
    cells: DataFrame


@dataclass(frozen=True)
class LoadResult:
    """The result of a load, valid until the table is next modified."""

    table: Table
    partitions: list[str]
    rewritten: DataFrame

    def merged_table(self) -> DataFrame:
        """Return the full table, with `_action` indicating whether the load inserted, updated or kept each row."""
        untouched_partitions = set(self.table.partitions()) - set(self.partitions)
        untouched_rows = self.table.read(
            untouched_partitions, dict(self.rewritten.drop(merge.ACTION).dtypes)
        )
        merged = self.rewritten.unionByName(
            assign(untouched_rows, **{merge.ACTION: repr(merge.KEPT)})
        )
        return merged.drop(DELIVERY)


def import_raw_table(
    spark: SparkSession, source: str, warehouse: str, spec: TableSpec
) -> None:
    """Initialize a raw warehouse table by copying the Parquet table of the same name from `source`."""
    table = spec.at(spark, warehouse)
    if table.partitions():
        raise FileExistsError(
            f"{table.path} already holds rows, which an import would replace."
        )
    mark_stale(spark, warehouse)
    source_df = spec.at(with_settings(spark), source).scan()
    table.replace(source_df, arranged=not spec.partitioning.needs_arranging(source_df))
    if spec is MARKETS_RAW:
        listing_log.reset(spark, warehouse)


def _to_raw_rows(df: DataFrame, rule: LoadRule) -> DataFrame:
    """Cast the data columns to strings and combine the delivery sequence numbers into one array column."""
    data_columns = [
        name
        for name in df.columns
        if name in rule.table.columns or name not in rule.delivery
    ]
    string_exprs = (
        name if name == CELLS else f"string({quoted(name)}) AS {quoted(name)}"
        for name in data_columns
    )
    sequence_sql = ", ".join(f"bigint({name})" for name in rule.delivery)
    return df.selectExpr(*string_exprs, f"array({sequence_sql}) AS {DELIVERY}")


def _find_changed_listings(
    stored: DataFrame, batch: DataFrame, keep_stored_if: str
) -> DataFrame:
    """Return the IDs of markets that the batch inserts or whose token list it changes. Lists are compared by hash."""

    def hash_token_lists(df: DataFrame) -> DataFrame:
        tokens_expr = "tokens" if "tokens" in df.columns else "string(NULL)"
        return df.selectExpr(
            "question_id", f"unhex(sha2({tokens_expr}, 256)) AS tokens", DELIVERY
        )

    keep_condition = f"{keep_stored_if} OR stored.tokens <=> staged.tokens"
    merged = merge.upsert(
        hash_token_lists(stored),
        hash_token_lists(batch),
        merge.MARKET_KEY,
        [DELIVERY],
        keep_condition,
    )
    return (
        merged.filter(f"{merge.ACTION} != '{merge.KEPT}'")
        .select("question_id")
        .distinct()
    )


def load(
    df: DataFrame,
    warehouse: str,
    rule: LoadRule,
    any_order: bool = False,
    added: Sequence[str] = (),
) -> LoadResult:
    """Upsert flattened rows into a raw table, creating it on first use. The load is idempotent.

    By default, a batch overwrites matching rows from earlier batches. With `any_order`, stored rows from later
    deliveries are retained, so the result does not depend on how deliveries were batched. `added` lists string columns
    to add to the table, with their values supplied in the `CELLS` array column.
    """
    spark = df.sparkSession
    table = rule.table.at(spark, warehouse)
    table.finish_change()

    batch = _to_raw_rows(df, rule)
    affected_rows = batch
    if rule.moves:
        replaced = table.read().join(
            batch.select(*rule.keys), list(rule.keys), "left_semi"
        )
        declared_columns = [
            name for name in batch.columns if name in rule.table.columns
        ]
        affected_rows = batch.select(*declared_columns).unionByName(
            replaced, allowMissingColumns=True
        )
    if rule.resent:
        batch = merge.prune_superseded_versions(batch, rule.keys, DELIVERY)
    partition_sizes = table.partition_sizes(affected_rows)
    partitions = sorted(partition_sizes)
    stored = table.read(partitions, table.stored_columns() if rule.widens else None)
    extra_columns = [
        name
        for name in dict.fromkeys([*added, *stored.columns])
        if name not in rule.table.columns
    ]
    if extra_columns:
        stored = pack_cells(stored, extra_columns)
        batch = batch if CELLS in batch.columns else pack_cells(batch, extra_columns)

    keep_stored_if = rule.keep_stored_if
    if any_order:
        keep_stored_if += f" OR stored.{DELIVERY} > staged.{DELIVERY}"
    merged = merge.upsert_in_place(
        stored, batch, rule.keys, [DELIVERY], keep_stored_if, rule.unchanged
    )
    if should_rebalance(sum(partition_sizes.values()), len(partitions)):
        output_df = table.arrange_beside(merged.others, merged.in_place)
    else:
        output_df = merged.in_place.union(merged.others)
    unpack_extra_columns = partial(unpack_cells, names=extra_columns)
    mark_stale(spark, warehouse)
    track_listings = rule.table is MARKETS_RAW
    with (
        listing_log.recording(
            _find_changed_listings(stored, batch, keep_stored_if), warehouse
        )
        if track_listings
        else nullcontext()
    ):
        rewritten = table.replace_partitions(
            output_df, partitions, [merge.ACTION], unpack_extra_columns, arranged=True
        )
    return LoadResult(table, partitions, rewritten)


def log_bigint_overflows(staged_markets: DataFrame) -> None:
    """Log each integer column with values that overflow 64 bits. Such values are loaded, but later cast to null."""
    columns = [
        name
        for name in INTEGER_COLUMNS[MARKETS_RAW.name]
        if name in staged_markets.columns
    ]
    if not columns:
        return
    for finding in (
        audit_bigint_range(staged_markets, columns).filter("overflows").collect()
    ):
        log.warning(
            "%s has %d values beyond 64 bits, up to %s",
            finding.column_name,
            finding.n_over,
            finding.max_value,
        )


def load_markets(
    staged: DataFrame,
    warehouse: str,
    any_order: bool = False,
    more_fields: ExtraMarketFields | None = None,
) -> LoadResult:
    """Upsert the latest row per staged market and record changes in `listing_log`. Markets absent from the feed are retained."""
    markets, added = staged, ()
    if more_fields:
        markets, added = (
            staged.join(more_fields.cells, ["page_id", "position"], "left"),
            more_fields.columns,
        )
    steps = (
        lambda: load(markets, warehouse, MARKET_RULE, any_order, added),
        lambda: log_bigint_overflows(staged),
    )
    return run_concurrently(staged.sparkSession, *steps)[0]


def load_books(
    staged: DataFrame, warehouse: str, any_order: bool = False
) -> LoadResult:
    """Upsert the staged book sides. An unchanged book that is pulled again moves to the newer snapshot."""
    return load(staged, warehouse, BOOK_RULE, any_order)


def load_spot(staged: DataFrame, warehouse: str, any_order: bool = False) -> LoadResult:
    """Upsert the staged spot levels, updating the volume of existing levels."""
    return load(staged, warehouse, SPOT_RULE, any_order)
