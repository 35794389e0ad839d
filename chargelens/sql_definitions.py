"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its `sql` directory, and tests compare the Spark results against them.
A statement whose first line is `-- uses: a, b` can reference those statements as CTEs.
"""

from pathlib import Path

_USES_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a statement with its dependencies inlined as CTEs, so it needs only the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, body = sql.split("\n", 1)
    dependencies = [dep.strip() for dep in header.removeprefix(_USES_PREFIX).split(",")]
    ctes = ",\n".join(f"{dep} AS (\n{load_definition(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
