"""Reference queries, in DuckDB's dialect, for the corpus reports that can be expressed in SQL.

They use brute-force all-pairs comparisons, so they only suit validating the operators on small data.
"""

from pathlib import Path


def get_sql_definition(name: str) -> str:
    """Return the named report's SQL statement. Its input tables must exist as views."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")
