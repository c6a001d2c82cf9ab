"""Reference SQL definitions of the queries, in DuckDB's dialect, that the tests compare against.

Each definition is stored in the `sql` folder of the package that implements it. A `${name}`
placeholder refers to the result of the definition with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[1].glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Replace each `${name}` placeholder with its definition as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", statement
    )
