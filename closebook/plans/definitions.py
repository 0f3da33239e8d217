"""Reference SQL definitions of the queries, in DuckDB's dialect.

The files in ``sql/`` define each result as simply as possible and are not optimized for scale. They
document the business rules, and tests compare the Spark plans against them. A file can declare
dependencies on its first line as ``-- uses: a, b``, where ``a as c`` substitutes a for c.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_DIRECTIVE = "-- uses:"


def list_definitions() -> list[str]:
    """Return the names of all SQL definitions, including shared dependencies."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query(name: str) -> str:
    """Build a single query with its dependencies as CTEs. Input tables must exist as views."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" as ")
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(alias or name, sql)
