"""Helpers for building SQL expressions and applying them to DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an `IN` predicate over string constants. Use `lit` instead for values that come from users or data."""
    return f"{value} IN ({', '.join(map(repr, choices))})"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for `select` or `agg`, each aliased to its keyword."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def assign_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `assign`, but evaluate expensive expressions only once. The new columns come last.

    Predicate pushdown inlines projected expressions into filters, which would reparse a ladder for every
    predicate on it. A single-row generator blocks pushdown for the new columns, while filters on the other
    columns are still pushed down to the scan.
    """
    passthrough_cols = [quoted(name) for name in df.columns if name not in expressions]
    return assign(df, **expressions).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(expressions)})))"
    )
