"""The reporting calendar. A period is a calendar month, identified by its first day."""

from calendar import monthrange
from datetime import date

# Default run date for named queries, fixed to keep their results reproducible.
# The CLI defaults to today's date instead.
RUN_DATE = date(2026, 6, 15)

# The first month shown on the dashboard.
FIRST_REPORTED_MONTH = date(2024, 1, 1)

# Deals closing later than this many months after the open month are not yet bookings.
HORIZON_MONTHS = 2


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month ``offset`` months after the month of ``day``."""
    first_day = month_start(day, offset)
    return first_day.replace(day=monthrange(first_day.year, first_day.month)[1])


def year_start(day: date) -> date:
    """Return the first day of the calendar year containing ``day``."""
    return date(day.year, 1, 1)


def last_closed_month(run_date: date) -> date:
    """Return the period before the open month, which is the month containing ``run_date``."""
    return month_start(run_date, -1)


def horizon(run_date: date) -> date:
    """Return the latest close date that counts as a booking on the run date."""
    return month_end(run_date, HORIZON_MONTHS)
