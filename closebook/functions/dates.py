"""Date arithmetic on columns."""

from datetime import date

from closebook.functions.sql import literal


def period_of(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def month_index(date_expr: str) -> str:
    """Return a sequential month index, for range windows and age calculations."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def month_range(start: str | date, end: str | date) -> str:
    """Build the array of periods between inclusive bounds, given as dates or SQL expressions."""
    start, end = (
        literal(bound) if isinstance(bound, date) else bound for bound in (start, end)
    )
    month_diff = f"{month_index(end)} - {month_index(start)}"
    return f"""CASE WHEN {month_diff} >= 0
        THEN transform(sequence(0, {month_diff}), step -> add_months({period_of(start)}, step))
        ELSE array() END"""


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
