"""Transformations that prepare DataFrames for flat-file export."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.functions.sql import quoted
from marketbook.functions.tags import joined

# Spark's join planning time is quadratic in the number of columns. String columns that may number in the thousands are
# therefore packed into a single array column with this name for the duration of a job.
CELLS = "_cells"


def clean_nulls(rows: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Convert empty strings to null, then drop rows with a null in any `required` column."""
    cleaned = _transform_columns_of_type(
        rows, "string", lambda column: f"nullif({column}, '')"
    )
    return cleaned.dropna(subset=list(required)) if required else cleaned


def join_lists(rows: DataFrame) -> DataFrame:
    """Convert every string array column, such as tags and outcomes, to a `|`-delimited string."""
    return _transform_columns_of_type(rows, "array<string>", joined)


def nested_to_json(rows: DataFrame, defaults: Mapping[str, str | None]) -> DataFrame:
    """Serialize the given columns to JSON and fill nulls from `defaults`. Strings are assumed to be JSON already."""
    dtypes = dict(rows.dtypes)
    json_columns = {
        name: (
            F.col(name)
            if dtypes[name] == "string"
            else F.to_json(name, {"ignoreNullFields": "false"})
        )
        for name in defaults
    }
    return rows.withColumns(
        {
            name: F.coalesce(column, F.lit(defaults[name]))
            for name, column in json_columns.items()
        }
    )


def _transform_columns_of_type(
    rows: DataFrame, column_type: str, transform
) -> DataFrame:
    columns = [(quoted(name), dtype) for name, dtype in rows.dtypes]
    return rows.selectExpr(
        *(
            f"{transform(name)} AS {name}" if dtype == column_type else name
            for name, dtype in columns
        )
    )


def pack_cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the named string columns with the `CELLS` array. Missing columns become null elements."""
    columns = dict.fromkeys(rows.columns)
    packed_names = set(names)
    cells = ", ".join(quoted(name) if name in columns else "NULL" for name in names)
    other_columns = (quoted(name) for name in columns if name not in packed_names)
    return rows.selectExpr(
        *other_columns, f"CAST(array({cells}) AS array<string>) AS {CELLS}"
    )


def unpack_cells(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the `CELLS` array with one column per name. Columns past the end of the array are null."""
    other_columns = (quoted(name) for name in rows.columns if name != CELLS)
    return rows.selectExpr(
        *other_columns,
        *(f"get({CELLS}, {i}) AS {quoted(name)}" for i, name in enumerate(names)),
    )
