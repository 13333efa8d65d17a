"""DuckDB SQL specifications of the expected results of the built-in queries.

Each specification is stored as ``sql/<query>.sql`` next to the query's module. It references tables
in the data directory by name. Other files listed in its ``-- uses:`` line are included as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether query ``name`` has a SQL specification. Approximate queries and models do not."""
    return name in _SQL_FILES


def load_sql_spec(name: str) -> str:
    """Return the SQL for query ``name`` as a single statement, with its dependencies as CTEs."""
    statement = _SQL_FILES[name].read_text()
    ctes = [
        f"{dep} AS (\n{_SQL_FILES[dep].read_text()})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name``, each listed after its own dependencies."""
    uses_match = re.search(
        r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE
    )
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep
        for direct_dep in direct_deps
        for dep in (*_resolve_dependencies(direct_dep), direct_dep)
    ]
