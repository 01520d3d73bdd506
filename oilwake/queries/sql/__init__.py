"""DuckDB SQL reference implementations, one file per query, for independent verification.

A file can declare dependencies on other files in a ``-- uses:`` comment. These are prepended as
CTEs, so a statement requires only the source tables, registered as views with the same names.
"""

import re
from importlib import resources

_SQL_FILES = resources.files(__name__)
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def names() -> set[str]:
    file_names = (file.name for file in _SQL_FILES.iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def load_statement(name: str) -> str:
    """Load the SQL file ``name`` with its dependencies inlined."""
    return inline_dependencies(_text(name))


def inline_dependencies(sql: str) -> str:
    """Return ``sql`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS (\n{_text(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> list[str]:
    """List direct and transitive dependencies, each after its own dependencies."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_text(dep)), dep)
    ]


def _text(name: str) -> str:
    return _SQL_FILES.joinpath(f"{name}.sql").read_text(encoding="utf-8")
