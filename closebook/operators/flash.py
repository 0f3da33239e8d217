"""Transform staged text cells of Finance's approved workbook (the "flash") into bookings facts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from closebook.catalog import (
    BOOKED_STAGES,
    FACT_COLUMNS,
    PENDING_STAGES,
    RETIRED_TIERS,
    SHEET_COLUMNS,
    SHEET_DATE_COLUMNS,
    SHEET_HEADERS,
    SHEET_TEXT_COLUMNS,
    WON_STAGES,
)
from closebook.errors import SchemaError
from closebook.functions.cells import parse_amount, parse_date, parse_text
from closebook.functions.sql import literal, literals, build_select_list
from closebook.functions.text import WHITE_SPACE
from closebook.sources.schemas import require_columns

# Lineage columns that identify the source of a staged row.
ROW_KEY = ("upload_id", "source_file", "row_no")


def bind_headers(export: DataFrame) -> DataFrame:
    """Map the headers of a CSV or table export of the sheet to the staging columns.

    Headers are trimmed and matched exactly. For duplicate headers the rightmost column is used,
    and all other columns are dropped. Raises a single ``SchemaError`` listing all missing headers.
    """
    header_index = {
        header.strip(WHITE_SPACE): index for index, header in enumerate(export.columns)
    }
    if missing := [
        header for header in SHEET_HEADERS.values() if header not in header_index
    ]:
        raise SchemaError(f"Headers missing from the export: {', '.join(missing)}")
    indexed = export.toDF(*(f"c{index}" for index in range(len(export.columns))))
    return indexed.selectExpr(
        [
            f"string(c{header_index[header]}) AS {name}"
            for name, header in SHEET_HEADERS.items()
        ]
    )


def cleanse_cells(staged: DataFrame, keep: Sequence[str] = ROW_KEY) -> DataFrame:
    """Parse each sheet column as trimmed text, a date (default null) or an amount (default 0)."""
    require_columns(staged, [*keep, *SHEET_COLUMNS], "the staged rows")
    return staged.selectExpr(
        *keep, *(f"{_cast_cell(name)} AS {name}" for name in SHEET_COLUMNS)
    )


def flash_facts(
    staged: DataFrame, cutoff: date | None = None, keep: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Convert won and pending rows up to the cutoff into facts, without deduplicating deals.

    The cutoff defaults to each row's ``uploaded_on``, as an upload cannot approve a month that has
    not ended. The total is taken from the sheet and never recomputed. No shuffle is required.
    """
    require_columns(staged, [*keep, *SHEET_COLUMNS], "the staged rows")
    tier_cases = (
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in RETIRED_TIERS.items()
    )
    derived = {
        "tier": f"CASE tier {' '.join(tier_cases)} WHEN '' THEN NULL ELSE tier END",
        "fulfillment_channel": "IF(fulfillment_channel = '#N/A', 'Unknown', fulfillment_channel)",
        "is_closed_won": f"stage IN ({literals(WON_STAGES)})",
        "is_closed_pending": f"stage IN ({literals(PENDING_STAGES)})",
        "data_source": "'flash'",
    }
    typed = cleanse_cells(staged.filter(is_fact_row(cutoff)), keep)
    return typed.selectExpr(build_select_list([*keep, *FACT_COLUMNS], derived))


def with_fact_eom(staged: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Add ``kept_eom``: the month end for staged rows that qualify as facts, otherwise null."""
    with_date = staged.selectExpr(
        "*", f"IF({has_stage(BOOKED_STAGES)}, {parse_date('eom')}, NULL) AS day"
    )
    return with_date.selectExpr(
        "*", f"IF(day <= {cutoff_date(cutoff)}, day, NULL) AS kept_eom"
    )


def has_stage(stages: Sequence[str]) -> str:
    """Return a SQL predicate for staged rows whose trimmed stage is exactly one of ``stages``."""
    return f"({parse_text('stage')} IN ({literals(stages)}))"


def cutoff_date(cutoff: date | None) -> str:
    """Return a SQL expression for the latest month end that a staged row may report."""
    return literal(cutoff) if cutoff else "uploaded_on"


def is_fact_row(cutoff: date | None) -> str:
    """Return a SQL predicate for staged rows that qualify as facts. Treat null as false."""
    return (
        f"({has_stage(BOOKED_STAGES)} AND {parse_date('eom')} <= {cutoff_date(cutoff)})"
    )


def _cast_cell(name: str) -> str:
    if name in SHEET_TEXT_COLUMNS:
        return parse_text(name)
    return parse_date(name) if name in SHEET_DATE_COLUMNS else parse_amount(name)
