"""Reference implementations of the queries in DuckDB SQL, used to test the Spark jobs.

A file can reference other files' results as tables by listing them in a ``-- uses:`` line, and can
call the ``readable_date(column)`` macro. Input tables must be registered under their own names.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READABLE_DATE_PATTERN = re.compile(r"readable_date\(([\w.]+)\)")
_READABLE_DATE_SQL = (
    r"(CASE WHEN regexp_full_match(\1, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND \1 NOT LIKE '0000%' "
    r"THEN try_cast(\1 AS DATE) END)"
)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and render it as an executable statement."""
    return render_statement(_read_sql_file(name))


def render_statement(query: str) -> str:
    """Inline a SELECT query's dependencies as CTEs and expand its ``readable_date`` macros."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in dependencies:
                resolve_dependencies(_read_sql_file(name))
                dependencies[name] = _read_sql_file(name)

    resolve_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    statement = f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query
    return _READABLE_DATE_PATTERN.sub(_READABLE_DATE_SQL, statement)


def _read_sql_file(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
