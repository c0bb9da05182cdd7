"""Keyed upserts and the rules for merging staged rows into each raw table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketbook.functions.casts import to_epoch_seconds, to_finite
from marketbook.functions.sql import assign, to_aliased_columns, quoted
from marketbook.operators.joins import Sieve
from marketbook.operators.ordered import latest_per_key

ACTION = "_action"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

# Merge keys for each raw table. Market and book keys compare as strings; a spot level's time and price as numbers.
MARKET_KEY = ("question_id",)
BOOK_KEY = ("token_id", "timestamp_unix", "side")
SPOT_KEY = (
    "currency_pair",
    to_epoch_seconds("retrieve_time"),
    "side",
    to_finite("price"),
)

# An unchanged book takes the latest `retrieve_time` it was seen at and is never overwritten by an older snapshot.
STORED_BOOK_IS_NEWER = (
    f"{to_finite('stored.retrieve_time')} > {to_finite('staged.retrieve_time')}"
)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    keep_stored_if: str = "false",
    unchanged: Sequence[str] = (),
) -> DataFrame:
    """Merge `batch` into `target`, adding `_action` to mark each row as inserted, updated or kept.

    `keys` are expressions evaluated on both inputs. The batch is deduplicated to the highest `version` per key, and
    batch rows with a null key are dropped. Batch values, including nulls, overwrite matching target rows except in the
    `unchanged` columns. The update is skipped when `keep_stored_if`, a predicate over the `stored` and `staged`
    structs, is true. Columns missing from either input are filled with nulls.

    Deduplication shares the join's shuffle, so duplicate batch keys cannot skew the join.
    """
    dtypes = dict(target.dtypes) | {
        name: dtype for name, dtype in batch.dtypes if name not in target.columns
    }
    key_columns = {f"_key{i}": key for i, key in enumerate(keys)}

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        missing_columns = {
            name: f"cast(NULL AS {dtypes[name]})" for name in dtypes.keys() - df.columns
        }
        aligned = assign(df, **missing_columns) if missing_columns else df
        return aligned.selectExpr(
            *key_columns, f"struct({', '.join(map(quoted, dtypes))}) AS {alias}"
        )

    deduplicated = latest_per_key(
        assign(batch, **key_columns).dropna(subset=list(key_columns)),
        list(key_columns),
        version,
    )
    joined = pack_as_struct(assign(target, **key_columns), "stored").join(
        pack_as_struct(deduplicated, "staged"), list(key_columns), "full"
    )
    action_expr = f"""CASE WHEN stored IS NULL THEN '{INSERTED}'
                      WHEN staged IS NULL OR ({keep_stored_if}) THEN '{KEPT}'
                      ELSE '{UPDATED}' END"""

    def build_merge_expr(name: str) -> str:
        use_stored = (
            f"{ACTION} != '{INSERTED}'" if name in unchanged else f"{ACTION} = '{KEPT}'"
        )
        return f"IF({use_stored}, stored.{quoted(name)}, staged.{quoted(name)}) AS {quoted(name)}"

    return assign(joined, **{ACTION: action_expr}).selectExpr(
        *map(build_merge_expr, dtypes), ACTION
    )


def prune_superseded_versions(
    batch: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Drop most rows superseded by a higher `version` of their key, shuffling only the key and version columns.

    Every row that `upsert` could select is kept, so pruning does not change its result.
    """
    latest_versions = batch.groupBy(*keys).agg(
        *to_aliased_columns(**{version: f"max({version})"})
    )
    return Sieve.of(latest_versions, [*keys, version]).caught(batch)


class UpsertResult(NamedTuple):
    """The output of an upsert, split into unshuffled target rows (`in_place`) and all remaining rows (`others`)."""

    in_place: DataFrame
    others: DataFrame


def upsert_in_place(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    keep_stored_if: str = "false",
    unchanged: Sequence[str] = (),
) -> UpsertResult:
    """Run an `upsert` that shuffles only rows whose key may be duplicated. Eagerly scans the keys of both inputs."""
    batch = batch.filter(" AND ".join(f"({key}) IS NOT NULL" for key in keys))
    duplicate_filter = Sieve.of_repeats([target, batch], keys)
    merged = upsert(
        duplicate_filter.caught(target),
        duplicate_filter.caught(batch),
        keys,
        version,
        keep_stored_if,
        unchanged,
    )

    def select_unique_rows(df: DataFrame, action: str) -> DataFrame:
        missing_columns = {
            name: f"cast(NULL AS {dtype})"
            for name, dtype in merged.dtypes
            if name not in df.columns
        }
        aligned = assign(
            duplicate_filter.passed(df), **missing_columns | {ACTION: repr(action)}
        )
        return aligned.selectExpr(*map(quoted, merged.columns))

    return UpsertResult(
        select_unique_rows(target, KEPT),
        merged.union(select_unique_rows(batch, INSERTED)),
    )
