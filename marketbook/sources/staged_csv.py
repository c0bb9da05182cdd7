"""CSV I/O for staging and export, using a dialect that round-trips JSON, long IDs and line breaks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the rows per file to preserve read parallelism.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str, name: str, compression: str = "none") -> str:
    """Write `df` to `<folder>/<name>.csv`, overwriting any previous export, and return the path."""
    path = f"{folder}/{name}.csv"
    writer = df.write.mode("overwrite").options(
        **_DIALECT, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, compression=compression)
    return path


def read_csv_as_text(
    spark: SparkSession, path: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read a CSV export with all columns as strings. Empty strings become null; other values are unchanged.

    Column names come from the header. If `columns` is given, a file with a mismatched header is rejected.
    """
    reader = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)
    if columns is not None:
        reader = reader.schema(schemas.to_ddl(schemas.string_columns(columns)))
    return reader.csv(path)
