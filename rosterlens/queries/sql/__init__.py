"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over scalability, and the tests check the Spark jobs against them.
Each file is named after its query and reads the standard tables as views. A ``{{name}}``
placeholder includes another file as a subquery; files with a leading underscore are only used
as such fragments.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (
        entry.name for entry in _SQL_DIR.iterdir() if not entry.name.startswith("_")
    )
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a query's SQL with its placeholders recursively expanded into subqueries."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
