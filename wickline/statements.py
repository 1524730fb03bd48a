"""Reference SQL (DuckDB dialect) that the tests compare the jobs' results against.

Each statement is a file `<name>.sql` in the `sql` folder next to the jobs. It reads the raw tables
by name, and can include another statement as a subquery with a `{{name}}` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("wickline.plans", "wickline.streaming")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_sql_files()


def render_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_statement(match[1])})",
        _load_sql_files()[name],
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }
