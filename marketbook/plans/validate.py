"""Validate a warehouse's derived tables with key constraints and sanity checks."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.operators.validation import RULES
from marketbook.plans.concurrent import run_concurrently
from marketbook.session import with_settings
from marketbook.sources.table import TableSpec
from marketbook.sources.warehouse import DERIVED_TABLES, is_current

log = logging.getLogger(__name__)

FAILED_ROWS = TableSpec(
    "failed_rows", schemas.string_columns(("table_name", "rule", "row"))
)

_ROW_JSON_EXPR = (
    "to_json(struct(*), map('timeZone', 'UTC', 'ignoreNullFields', 'false')) AS row"
)


def _read_stored_table(
    spark: SparkSession, warehouse: str, spec: TableSpec
) -> DataFrame:
    table = spec.at(spark, warehouse)
    if not table.exists():
        raise FileNotFoundError(
            f"{table.path} has not been built. Refresh the warehouse first."
        )
    if not is_current(spark, warehouse, spec):
        log.warning(
            "%s is checked as it is stored, though it is not current", table.path
        )
    return table.read()


def validate_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the total and failed row counts for each `table_name` and `rule` in `validation.RULES`.

    Tables are validated as stored and are not modified. Failing rows are written as JSON, once per violated rule, to
    the warehouse's `failed_rows` table, overwriting the previous run's results.
    """
    spark = with_settings(spark)
    tables = {
        spec.name: _read_stored_table(spark, warehouse, spec) for spec in DERIVED_TABLES
    }

    def find_failed_rows(name: str, rule: str) -> DataFrame:
        return RULES[name, rule](tables[name]).selectExpr(
            f"'{name}' AS table_name", f"'{rule}' AS rule", _ROW_JSON_EXPR
        )

    def count_checked_rows(name: str) -> DataFrame:
        rules_sql = ", ".join(repr(rule) for table, rule in RULES if table == name)
        count_df = tables[name].selectExpr("count(*) AS n_rows")
        return count_df.selectExpr(
            f"'{name}' AS table_name", f"explode(array({rules_sql})) AS rule", "n_rows"
        )

    failures_table = FAILED_ROWS.at(spark, warehouse)
    failures_table.replace(
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(find_failed_rows, *rule_key) for rule_key in RULES)
            ),
        )
    )
    failure_counts = failures_table.read().groupBy("table_name", "rule").count()
    summary = reduce(DataFrame.union, map(count_checked_rows, tables)).join(
        failure_counts, ["table_name", "rule"], "left"
    )
    return summary.selectExpr(
        "table_name", "rule", "n_rows", "coalesce(count, 0) AS n_failed"
    )
