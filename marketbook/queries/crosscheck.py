"""DuckDB SQL reference implementations of the named queries, run against views of the same tables.

The statements share no logic with the Spark code and favour clarity over performance, so they provide an independent
check of its results. A statement can reference any other statement by its file name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    paths = (*sql_dir.iterdir(), *(sql_dir / "shared").iterdir())
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in paths
        if path.name.endswith(".sql")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has a SQL implementation."""
    return name in _load_sql_statements()


def build_query_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[cte_name]
        ):
            if has_sql(dependency) and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
