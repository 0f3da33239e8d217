"""Lenient parsing of spreadsheet cells staged as strings. Invalid values never raise an error."""

from closebook.functions.money import USD
from closebook.functions.sql import literal
from closebook.functions.text import strip

_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = literal(rf"^{_YEAR}-\d\d?-\d\d?\z")
_MONTH_FIRST = literal(rf"^(\d\d?)/(\d\d?)/({_YEAR})\z")

_BARE_NUMBER = literal(r"^-?\d++\.?+\d*+\z")
_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"(?:\d++\.?+\d*+|\.\d++)"
# Longer exponents overflow or underflow, and rounding 1e-9999999 would stall a task for seconds.
_NUMBER = literal(rf"^{_PADDING}[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,5}})?{_PADDING}\z")
# Numbers that round to 0 at six decimal places, regardless of exponent length.
_ZERO_WITH_EXPONENT = literal(
    rf"^{_PADDING}[+-]?(?:(?:0++\.?+0*+|\.0++)[eE]\+?|{_DIGITS}[eE]-)\d++{_PADDING}\z"
)


def parse_text(cell: str) -> str:
    """Trim a cell. Empty cells become null; whitespace-only cells become the empty string.

    Most cells start and end with a visible ASCII character, and checking is cheaper than trimming.
    """
    is_trimmed = (
        f"{cell} >= '!' AND {cell} < '~' AND right({cell}, 1) BETWEEN '!' AND '~'"
    )
    return (
        f"CASE WHEN {is_trimmed} THEN {cell} WHEN {cell} <> '' THEN {strip(cell)} END"
    )


def parse_date(cell: str) -> str:
    """Parse the first ten characters as year-month-day or month/day/year; null if invalid."""
    prefix = f"left({cell}, 10)"
    return f"""try_cast(CASE
        WHEN {prefix} RLIKE {_YEAR_FIRST} THEN {prefix}
        WHEN {prefix} RLIKE {_MONTH_FIRST} THEN regexp_replace({prefix}, {_MONTH_FIRST}, '$3-$1-$2')
    END AS DATE)"""


def parse_amount(cell: str) -> str:
    """Parse an unformatted number to six decimal places, defaulting to 0 for any other value."""
    return f"IF({cell} <> '0', coalesce({_parse_number(cell)}, 0), 0)"


def is_invalid_amount(cell: str) -> str:
    """Check for a non-blank value that ``parse_amount`` cannot parse and replaces with 0."""
    return f"({_parse_number(cell)} IS NULL AND {strip(cell)} <> '' AND {cell} NOT RLIKE {_ZERO_WITH_EXPONENT})"


def is_invalid_date(cell: str) -> str:
    """Check for a non-blank value that ``parse_date`` cannot parse and replaces with null."""
    return f"({parse_date(cell)} IS NULL AND {strip(cell)} <> '')"


def _parse_number(cell: str) -> str:
    """Parse a number, or return null. Nearly all values are plain digits and take the fast path."""
    return f"""try_cast(CASE
        WHEN {cell} RLIKE {_BARE_NUMBER} THEN {cell}
        WHEN {cell} RLIKE {_NUMBER} THEN {strip(cell)}
    END AS {USD})"""
