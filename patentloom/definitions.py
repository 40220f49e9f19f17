"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is in the ``sql`` directory next to its query and is written for clarity, not speed. The tests validate
the Spark jobs against them. A ``-- needs:`` line lists the other definitions that a statement depends on.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from patentloom.errors import UnknownQueryError

_PACKAGES = ("sources", "warehouse", "plans", "streaming")
_DEPENDENCY_PREFIX = "-- needs:"


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        files("patentloom") / package / "sql" / f"{name}.sql" for package in _PACKAGES
    )
    return next((path for path in candidates if path.is_file()), None)


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return _find_sql_file(name) is not None


def _load_statement(name: str) -> str:
    if path := _find_sql_file(name):
        return path.read_text(encoding="utf-8")
    raise UnknownQueryError(f"There is no SQL definition named {name!r}.")


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in statement.splitlines():
        if line.startswith(_DEPENDENCY_PREFIX):
            for name in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
                dependency_sql = _load_statement(name)
                dependencies |= _resolve_dependencies(dependency_sql) | {
                    name: dependency_sql
                }
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs, so that it requires only the source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def get_sql_definition(name: str) -> str:
    """Return the named definition as one statement over the source tables."""
    return inline_dependencies(_load_statement(name))
