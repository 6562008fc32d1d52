"""Build complete DuckDB statements over views of the input tables from the ``.sql`` files next to the queries.

A file can reference other files' results as tables by declaring them as dependencies: ``-- uses: a, b``.
"""

from functools import cache
from importlib import resources

_USES_PREFIX = "-- uses:"


@cache
def _read_sql_files() -> dict[str, str]:
    folders = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    sql_files = [
        entry
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order."""
    declarations = [
        line.removeprefix(_USES_PREFIX)
        for line in _read_sql_files()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [
        dep.strip() for declaration in declarations for dep in declaration.split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def names() -> list[str]:
    return sorted(_read_sql_files())


def statement(name: str) -> str:
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql_files()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
