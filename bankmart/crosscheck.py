"""DuckDB reference queries that define each job's expected output independently of Spark.

The queries are stored in each package's ``sql`` directory, and the tests compare job results
against them. In a SQL file, ``{{name}}`` expands to the query in ``name.sql``, and ``{{name(x)}}``
expands to the expression in ``name.sql`` with ``x`` as its argument.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str, argument: str | None = None) -> str:
    """Load ``name.sql`` and expand its includes. The result references the raw tables by name."""
    template = (
        _files()[name]
        .read_text(encoding="utf-8")
        .strip()
        .replace("$x", f"({argument})")
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(*match.groups())}\n)", template
    )


def has_sql(name: str) -> bool:
    """Return whether ``name.sql`` exists. Estimates and trained models have no reference query."""
    return name in _files()
