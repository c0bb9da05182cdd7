"""Command-line interface. Run with `python -m marketbook <command>` or through spark-submit."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from marketbook import queries
from marketbook.defaults import (
    DEFAULT_ASSET,
    DEFAULT_PAIR,
    DEFAULT_TAGS,
    resolve_report_time,
)
from marketbook.plans import (
    daily,
    dashboard,
    incremental,
    intake,
    json_feeds,
    load,
    refresh,
    validate,
)
from marketbook.session import build_session
from marketbook.sources.warehouse import RAW_TABLES
from marketbook.streaming import books, ingest, spot
from marketbook.streaming.runner import Pace

STREAMS = {
    "latest-quotes": books.stream_latest_quotes,
    "price-jumps": books.stream_price_jumps,
    "distinct-books": books.stream_distinct_books,
    "spot-candles": spot.stream_spot_candles,
    "spot-sessions": spot.stream_spot_sessions,
    "books-with-spot": spot.stream_books_with_spot,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `marketbook.queries` that take `(spark, data_dir, ...)`, keyed by name."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def import_raw(spark: SparkSession, source: str, warehouse: str) -> None:
    """Initialize a warehouse from the three raw Parquet tables in the source directory."""
    for spec in RAW_TABLES:
        load.import_raw_table(spark, source, warehouse, spec)


def run_daily(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    json: bool,
    keep_new_fields: bool,
    **options,
) -> None:
    """Load all files in the landing directory, then rebuild the derived tables. Rerun to resume an interrupted job."""
    if json or keep_new_fields:
        json_feeds.load_json_feeds(
            spark, landing, warehouse, keep_new_fields=keep_new_fields, **options
        )
    else:
        daily.daily_run(spark, landing, warehouse, **options)


def run_ingest(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    json: bool,
    keep_new_fields: bool,
    **options,
) -> None:
    """Ingest files that have landed since the last run into the raw tables."""
    if json or keep_new_fields:
        json_feeds.ingest_json_feeds(
            spark, landing, warehouse, keep_new_fields=keep_new_fields, **options
        )
    else:
        ingest.ingest_snapshots(spark, landing, warehouse, **options)


def run_follow(
    spark: SparkSession, landing: str, warehouse: str, tags: Sequence[str], **pace
) -> None:
    """Ingest new JSON Lines files, add new market fields as columns, and rebuild the derived tables."""
    json_feeds.stream_warehouse(spark, landing, warehouse, tags, Pace(**pace))


def run_stream(
    spark: SparkSession, table: str, landing: str, store: str, **pace
) -> None:
    """Update a streaming table as new files arrive."""
    STREAMS[table](spark, landing, store, pace=Pace(**pace))


def run_alerts(
    spark: SparkSession, landing: str, store: str, warehouse: str, **pace
) -> None:
    """Update the arbitrage alerts table for the warehouse's markets as new order books arrive."""
    books.stream_arbitrage_alerts(spark, landing, store, warehouse, Pace(**pace))


def run_query(spark: SparkSession, name: str, data_dir: str, **options) -> DataFrame:
    """Run a named query. Unsupported options raise an error, except for an unsupported `as_of`, which is ignored."""
    query = discover_queries()[name]
    if "as_of" not in inspect.signature(query).parameters:
        del options["as_of"]
    return query(
        spark,
        data_dir,
        **{option: value for option, value in options.items() if value is not None},
    )


def _moment(text: str) -> datetime:
    return resolve_report_time() if text == "now" else datetime.fromisoformat(text)


# Command name -> (job function, arguments passed by keyword, help text).
COMMANDS = {
    "import-raw": (
        import_raw,
        "source warehouse",
        "start a warehouse from existing raw tables",
    ),
    "daily-run": (
        run_daily,
        "landing warehouse --tags --json --keep-new-fields",
        "load the feeds, rebuild the rest",
    ),
    "ingest": (
        run_ingest,
        "landing warehouse --tags --json --keep-new-fields --files-per-batch",
        "load new files",
    ),
    "follow": (
        run_follow,
        "landing warehouse --tags --files-per-batch --every",
        "keep all tables current from JSON",
    ),
    "refresh": (refresh.refresh_tables, "warehouse", "rebuild the derived tables"),
    "validate": (
        validate.validate_warehouse,
        "warehouse --output",
        "check the keys of the derived tables",
    ),
    "update-quotes": (
        incremental.incremental_price_tracker,
        "landing warehouse --tags",
        "load and update the quotes",
    ),
    "quarantine": (
        intake.quarantine_bad_lines,
        "landing target",
        "sort JSON lines into usable and unusable ones",
    ),
    "load-new-fields": (
        intake.load_new_fields,
        "landing warehouse",
        "load catalog lines that have gained fields",
    ),
    "export": (
        dashboard.export_dashboard,
        "warehouse export --as-of --asset --pair",
        "write all reports as CSV",
    ),
    "stream": (
        run_stream,
        "table landing store --files-per-batch --every",
        "keep a live table current",
    ),
    "alerts": (
        run_alerts,
        "landing store warehouse --files-per-batch --every",
        "keep arbitrage alerts current",
    ),
    "sql": (
        refresh.query_tables,
        "warehouse statement --output",
        "run SQL over the nine tables",
    ),
    "query": (
        run_query,
        "name data_dir --as-of --tag -k --store --no-refit --output",
        "run a named query",
    ),
}

ARGUMENTS = {
    "landing": {"help": "folder with the landed feeds"},
    "warehouse": {"help": "folder with the raw and derived tables"},
    "source": {"help": "folder with markets_raw, books_raw and spot_raw as Parquet"},
    "target": {"help": "folder to write into"},
    "export": {"help": "folder to write the reports into"},
    "store": {"help": "folder for this stream's tables and progress"},
    "data_dir": {"help": "folder with the tables and feeds that the query reads"},
    "statement": {"help": "Spark SQL over the nine tables"},
    "table": {"choices": STREAMS},
    "name": {"help": "one of the names that the command `list` shows"},
    "--tags": {
        "nargs": "+",
        "default": DEFAULT_TAGS,
        "help": "load books of markets with one of these tags",
    },
    "--as-of": {
        "type": _moment,
        "default": "now",
        "help": "ISO time to report on, UTC by default (default: now)",
    },
    "--asset": {
        "default": DEFAULT_ASSET,
        "help": "the asset to score (default: %(default)s)",
    },
    "--pair": {
        "default": DEFAULT_PAIR,
        "help": "the spot pair that prices it (default: %(default)s)",
    },
    "--tag": {"help": "for closing_by_tag: keep only this tag"},
    "-k": {"type": int, "help": "for rankings: how many rows to rank"},
    "--store": {
        "help": "for models, versions, sketches and backtests: the folder to keep them in"
    },
    "--no-refit": {
        "dest": "refit",
        "action": "store_const",
        "const": False,
        "help": "score with the model in --store",
    },
    "--json": {
        "action": "store_true",
        "help": "the feeds are JSON Lines, in the subfolders catalog, book and spot",
    },
    "--keep-new-fields": {
        "action": "store_true",
        "help": "like --json, and store unknown market keys as columns",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take in at most this many files at a time",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, such as '5 minutes'"
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder, instead of showing its start"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketbook", description="Prediction-market and order-book analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the named queries").set_defaults(job=None)
    for command, (job, arg_names, summary) in COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for name in arg_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    if job is None:
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in discover_queries().items()
        }
        print(
            "".join(f"{name:28}{summaries[name]}\n" for name in sorted(summaries)),
            end="",
        )
        return
    if job is run_query and options["name"] not in discover_queries():
        parser.error(
            f"there is no query named {options['name']}; `marketbook list` shows them all"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketbook").setLevel(logging.INFO)
    has_result = "output" in options
    output_path = options.pop("output", None)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    elif has_result:
        result.show(50, truncate=60)
