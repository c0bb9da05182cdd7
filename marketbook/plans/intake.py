"""Jobs for feeds that landed as unparsed JSON lines: quarantine, schema alignment and schema evolution."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketbook import schemas
from marketbook.functions.sql import to_aliased_columns
from marketbook.operators import ragged
from marketbook.plans.concurrent import run_concurrently
from marketbook.plans.load import MARKET_RULE, LoadResult, load
from marketbook.plans.market_data import MarketData
from marketbook.sources.landed import read_feed
from marketbook.sources.scratch import materialize
from marketbook.sources.table import TableSpec, store_result
from marketbook.sources.warehouse import MARKETS_RAW

QUARANTINE = TableSpec(
    "quarantine",
    schemas.FEEDS["landed_json"] | {"reason": "string", "n_deliveries": "bigint"},
)


def quarantine_bad_lines(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Split the landed lines into valid and invalid lines, and return the invalid ones.

    Invalid lines are written unchanged to `<target>/quarantine.parquet` with a rejection reason. Valid lines are
    deduplicated and written to `<target>/usable/feed=<feed>`, where the JSON Lines scans can read them.
    """
    lines = materialize(ragged.classify_lines(read_feed(spark, landing, "landed_json")))
    # Valid JSON only allows newlines between tokens, so replacing them with spaces is safe.
    valid_lines = lines.filter("reason IS NULL").selectExpr(
        "feed", r"replace(line, '\n', ' ')"
    )
    run_concurrently(
        spark,
        lambda: QUARANTINE.at(spark, target).replace(
            lines.filter("reason IS NOT NULL")
        ),
        lambda: valid_lines.write.mode("overwrite")
        .partitionBy("feed")
        .text(f"{target}/usable"),
    )
    return QUARANTINE.at(spark, target).read()


def align_catalog(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Write the catalog records under one sorted schema to `<target>/aligned_catalog.parquet`, and report its fill."""
    records = materialize(
        ragged.with_token_fields(
            ragged.parse_catalog_records(read_feed(spark, landing, "landed_json"))
        )
    )

    def write_aligned_catalog() -> None:
        aligned = ragged.align_schema(
            records,
            ragged.column_names(ragged.collect_record_keys(records) or ["question_id"]),
        )
        store_result(aligned, target, "aligned_catalog")

    return run_concurrently(
        spark,
        lambda: ragged.profile_column_completeness(records),
        write_aligned_catalog,
    )[0]


def map_new_columns(records: DataFrame, warehouse: str) -> dict[str, str]:
    """Map each record key missing from the raw market table's declared schema to a column name."""
    table = MARKETS_RAW.at(records.sparkSession, warehouse)
    table.finish_change()
    undeclared_keys = [
        key
        for key in ragged.collect_record_keys(records)
        if key not in schemas.MARKETS_RAW
    ]
    return ragged.column_names(
        undeclared_keys, table.stored_columns(), [MARKETS_RAW.partitioning.column]
    )


def load_new_fields(
    spark: SparkSession, landing: str, warehouse: str
) -> tuple[LoadResult, dict[str, str]]:
    """Upsert the landed catalog records, expired or not, adding a string column to the raw market table per undeclared key.

    Returns the load result and a mapping from those keys to their column names.
    """
    records = ragged.parse_catalog_records(read_feed(spark, landing, "landed_json"))
    records = materialize(records.filter("fields['question_id'] != ''").drop("record"))
    column_map = map_new_columns(records, warehouse)
    rule = replace(MARKET_RULE, delivery=ragged.RECORD_LINEAGE_COLUMNS)
    return (
        load(
            ragged.flatten_records(records, column_map),
            warehouse,
            rule,
            added=list(column_map.values()),
        ),
        column_map,
    )


def market_overview(data: MarketData) -> DataFrame:
    """Return each market's `new_fields` values and summary statistics from the derived tables."""
    table = MARKETS_RAW.at(data.spark, data.folder)
    extra_columns = [
        name for name in table.stored_columns() if name not in MARKETS_RAW.columns
    ]
    markets = ragged.concat_key_value_pairs(
        table.read(columns=schemas.string_columns(["question_id", *extra_columns])),
        extra_columns,
        "new_fields",
    )
    aggregations = (
        (data.levels, to_aliased_columns(n_levels="count(*)")),
        (
            data.quotes,
            to_aliased_columns(n_quotes="count(*)", last_quoted="max(retrieve_time)"),
        ),
        (data.arbitrage, to_aliased_columns(n_flagged="count_if(is_arbitrage = 1)")),
    )
    for df, agg_exprs in aggregations:
        markets = markets.join(
            df.groupBy("question_id").agg(*agg_exprs), "question_id", "left"
        )
    return markets.select(
        "question_id", "new_fields", "n_levels", "n_quotes", "n_flagged", "last_quoted"
    ).fillna(0)
