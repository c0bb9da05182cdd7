"""Run one corpus query from the command line: `python -m marketbook.llm <query> <data folder> <output folder>`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketbook.llm import queries
from marketbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on the tables in the data directory and write the result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
    summaries = "".join(
        f"  {name:21}{inspect.getdoc(query)}\n"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "marketbook.llm",
        epilog=f"queries:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of the queries below",
    )
    parser.add_argument(
        "data_dir",
        help="folder with what it reads of documents, labels, benchmark and embeddings",
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
