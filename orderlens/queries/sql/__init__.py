"""Independent DuckDB SQL reference implementations of the queries, over views named after the input tables.

A ``{{name}}`` placeholder includes another SQL file from this directory or ``shared``. Spark never runs these
statements; the tests compare their results with those of the Spark queries.
"""

import re
from importlib.resources import files


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Load a SQL statement by name, recursively expanding its includes."""
    file = files(__name__) / f"{name}.sql"
    if not file.is_file():
        file = files(__name__) / "shared" / f"{name}.sql"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: statement(match[1]),
        file.read_text(encoding="utf-8"),
    )
