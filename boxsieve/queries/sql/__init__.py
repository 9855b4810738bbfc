"""Independent DuckDB SQL reference implementations of the queries, used to verify results in tests.

A file may start with ``-- uses: a, b`` to depend on the common table expressions (CTEs) in ``parts``.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Return a query's complete SQL statement, which expects views named after the standard tables."""
    return prepend_sql_parts(_read(f"{name}.sql"))


def prepend_sql_parts(query: str) -> str:
    """Prepend the CTEs that ``query`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}
    _collect_sql_parts(query, ctes)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query


def _collect_sql_parts(sql: str, ctes: dict[str, str]) -> None:
    header = sql.partition("\n")[0]
    dependencies = (
        header.removeprefix(_USES_DIRECTIVE).split(",")
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    for name in map(str.strip, dependencies):
        definition = _read(f"parts/{name}.sql")
        _collect_sql_parts(definition, ctes)
        ctes.setdefault(name, definition)


def _read(path: str) -> str:
    return files(__name__).joinpath(path).read_text(encoding="utf-8")
