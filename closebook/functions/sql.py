"""Helpers for generating SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | date) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def literals(values: Iterable[str | int | date]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def build_select_list(columns: Iterable[str], derived: Mapping[str, str]) -> list[str]:
    """Build a select list that computes the columns in ``derived`` and passes the rest through."""
    return [
        f"{derived[name]} AS {name}" if name in derived else name for name in columns
    ]


def pairwise_sum(terms: Sequence[str]) -> str:
    """Sum the terms pairwise as a balanced expression tree.

    Each decimal addition adds one digit of precision. A chain of thirty would reach the maximum
    precision and reduce the scale of a later division; a balanced tree adds only five digits.
    """
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({pairwise_sum(terms[:mid])} + {pairwise_sum(terms[mid:])})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless the denominator is positive."""
    return f"CASE WHEN {denominator} > 0 THEN double({numerator}) / double({denominator}) END"
