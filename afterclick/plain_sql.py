"""Reference SQL implementations of the queries, for validating results with DuckDB on small datasets.

A query's SQL is in ``sql/<function name>.sql`` next to its module. It reads the input tables as views of the same name,
and may use the CTEs in ``shared_relations.sql``. The SQL favours clear correctness over scalability: it replicates each
row into every lookback window and partitions window functions by user alone, which the Spark code never does.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement so that it is self-contained."""
    ctes = (files("afterclick") / "shared_relations.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def plain_sql(query: Callable, name: str | None = None) -> str | None:
    """Return the reference SQL for a query function with its default arguments, or None if it has no SQL equivalent.

    Approximate queries and models have none. Their exact counterparts are in the same folder; select one by ``name``.
    """
    sql_file = (
        files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{name or query.__name__}.sql"
    )
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
