"""Load the ``.sql`` files stored alongside the jobs.

Each file defines a job's result in plain, unoptimized DuckDB SQL over the input tables, serving as
documentation and as an independent reference for tests. ``$name`` in a file expands to the full
contents of ``name.sql``.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def sql_files() -> dict[str, Path]:
    """Return every SQL file in the package, keyed by file name without the extension."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the statement in ``name.sql`` with all includes expanded."""
    return expand_includes(sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the contents of ``name.sql``."""
    template = Template(sql)
    return template.substitute(
        {name: load_sql_definition(name) for name in template.get_identifiers()}
    )
