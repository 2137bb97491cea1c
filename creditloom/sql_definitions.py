"""Load the ``.sql`` files stored alongside the jobs, which define their results in DuckDB SQL.

Each is an independent reference implementation, written for clarity rather than scale. A file can
declare dependencies on other files with a ``-- uses: first, second`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a single query for ``name`` over the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
