"""Exact decimal arithmetic on monetary amounts."""

from collections.abc import Sequence

from closebook.catalog import AMOUNTS
from closebook.functions.sql import pairwise_sum

CENTS = "DECIMAL(18,2)"
CENTS_TOTAL = "DECIMAL(28,2)"
USD = "DECIMAL(18,6)"
USD_TOTAL = "DECIMAL(28,6)"
RATE = "DECIMAL(18,6)"

_OVERFLOW_MESSAGE = """format_string(
    'Deal %s in %s comes to a trillion dollars or more. Check its amounts and its rate.',
    opportunity_id, currency)"""


def row_total(amount_columns: Sequence[str] = AMOUNTS) -> str:
    """Sum a row's amount columns, treating null as 0."""
    return pairwise_sum([f"coalesce({column}, 0)" for column in amount_columns])


def to_usd(amount: str, fx_rate: str) -> str:
    """Convert a deal's native amount to USD, rounded half away from zero to cents; null becomes 0.

    Decimal division is expensive, so it is skipped for the majority of amounts, which are null,
    zero or already in USD. Overflow fails the job with the deal's ID and currency.
    """
    converted = f"IF({fx_rate} = 1, {amount}, round({amount} / {fx_rate}, 2))"
    checked_cast = (
        f"coalesce(try_cast({converted} AS {USD}), raise_error({_OVERFLOW_MESSAGE}))"
    )
    return f"IF({amount} <> 0, {checked_cast}, 0)"


def usd_sum(amount: str, where: str | None = None) -> str:
    """Sum over rows matching ``where``, to six decimal places; 0 if no rows match."""
    return _sum_as(USD_TOTAL, amount, where)


def cents_sum(amount: str, where: str | None = None) -> str:
    """Sum over rows matching ``where``, to two decimal places; 0 if no rows match."""
    return _sum_as(CENTS_TOTAL, amount, where)


def _sum_as(result_type: str, amount: str, where: str | None) -> str:
    term = f"CASE WHEN {where} THEN {amount} END" if where else amount
    return f"CAST(coalesce(sum({term}), 0) AS {result_type})"
