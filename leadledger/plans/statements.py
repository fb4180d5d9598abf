"""Load the DuckDB reference statements stored alongside the queries.

A statement can include another with `{{name}}`, or with `{{name: first; second}}` to substitute
its `$1` and `$2` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?::((?:(?!\{\{).)*?))?\}\}", re.DOTALL)


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement that queries views named after the input tables."""
    return expand_includes(_SQL_FILES[name].read_text())


def expand_includes(sql: str) -> str:
    """Expand all includes in the SQL, innermost first."""
    replaced = True
    while replaced:
        sql, replaced = _INCLUDE_PATTERN.subn(_render_include, sql)
    return sql


def _render_include(include_match: re.Match[str]) -> str:
    name, arguments = include_match.groups("")
    template = _SQL_FILES[name].read_text().strip()
    return (
        "("
        + re.sub(
            r"\$(\d)",
            lambda placeholder: arguments.split(";")[int(placeholder[1]) - 1],
            template,
        )
        + ")"
    )
