"""Reference SQL that defines the expected result of each query, in DuckDB's dialect.

Each statement is in the `sql` folder next to its query's code. The statements favour clarity over
performance, and the tests compare the Spark jobs against them. `{{name}}` includes another file in
parentheses; `{{name a | b}}` also substitutes `a` and `b` for its `$1` and `$2` placeholders.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INNERMOST_INCLUDE = re.compile(r"\{\{(\w+) ?((?:(?!\{\{).)*?)\}\}", re.DOTALL)


def load_statement(name: str) -> str:
    """Load the SQL statement `name` with all includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def expand_includes(sql: str) -> str:
    """Expand all includes in `sql`, including nested ones."""
    while _INNERMOST_INCLUDE.search(sql):
        sql = _INNERMOST_INCLUDE.sub(_render_include, sql)
    return sql


def _render_include(include: re.Match) -> str:
    arguments = include[2].split(" | ")
    template = _SQL_FILES[include[1]].read_text(encoding="utf-8").strip()
    return (
        "("
        + re.sub(
            r"\$(\d)", lambda placeholder: arguments[int(placeholder[1]) - 1], template
        )
        + ")"
    )
