"""DuckDB SQL reference implementations of the queries, using the default date and settings.

These statements favour readability over performance: range joins instead of Spark's running totals,
and single windows instead of distributed ranking. The tests compare the two implementations. A file's
`-- needs:` line lists the other files it depends on as tables.
"""

import re
from importlib.resources import files

from ebbwatch.functions.text import WHITE_SPACE

_PLACEHOLDERS = {
    "$series": "customer, business_unit, category, zipcode",
    "$account": "customer, business_unit, zipcode",
    "$white_space": f"({' || '.join(f'chr({ord(character)})' for character in WHITE_SPACE)})",
}


def names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the named statement as self-contained SQL that needs only the source tables."""
    return prepend_ctes(_read_sql(name))


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions and expand its placeholders."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body}\n)"
        for name, body in _resolve_dependencies(sql).items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_expand_placeholders(sql)}\n)"
        if ctes
        else _expand_placeholders(sql)
    )


def steps(name: str) -> dict[str, str]:
    """Return the SQL of each dependency and then the named statement, for callers that materialize them as tables."""
    return _resolve_dependencies(_read_sql(name)) | {
        name: _expand_placeholders(_read_sql(name))
    }


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- needs: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in dependencies:
                dependencies |= steps(name)
    return dependencies


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _expand_placeholders(sql: str) -> str:
    for placeholder, value in _PLACEHOLDERS.items():
        sql = sql.replace(placeholder, value)
    return sql.strip()
