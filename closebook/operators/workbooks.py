"""Schema validation, header mappings, staged rows, facts and reports for decoded workbooks.

``decoded`` is the output of ``sources.workbooks.decode``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from closebook.catalog import SHEET_COLUMNS, SHEET_HEADERS
from closebook.functions.money import USD_TOTAL, usd_sum
from closebook.functions.sql import literals, aliased_columns
from closebook.operators import reports
from closebook.operators.flash import cutoff_date, flash_facts

_FILE_COLUMNS = ("workbook_id", "source_file", "uploaded_on")


def schema_check(decoded: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one row per file with its validation ``status``, ``sheets`` and ``missing_headers``."""
    required_headers = f"array({literals(sorted(SHEET_HEADERS.values()))})"
    missing_headers = (
        f"array_except({required_headers}, headers.header) AS missing_headers"
    )
    files = decoded.filter("row_no IS NULL").selectExpr(
        *extra_columns, *_FILE_COLUMNS, "rows_in", "sheets", missing_headers
    )
    status_expr = """CASE
        WHEN sheets IS NULL THEN 'unreadable'
        WHEN missing_headers IS NULL THEN 'no_sheet'
        WHEN size(missing_headers) > 0 THEN 'missing_headers'
        ELSE 'ok'
    END"""
    return files.selectExpr("*", f"{status_expr} AS status")


def field_map(decoded: DataFrame) -> DataFrame:
    """Map each header cell to its target field. For duplicate headers, the rightmost is used."""
    map_entries = (literals([header, field]) for field, header in SHEET_HEADERS.items())
    header_to_field = f"map({', '.join(map_entries)})"
    header_cells = decoded.selectExpr("workbook_id", "headers", "inline(headers)")
    binding_expr = """CASE
        WHEN field IS NULL THEN 'extra'
        WHEN exists(headers, h -> h.header = header AND h.column_no > column_no) THEN 'shadowed'
        ELSE 'bound'
    END"""
    return header_cells.selectExpr(
        "*", f"{header_to_field}[header] AS field"
    ).selectExpr(
        "workbook_id", "column_no", "header", "field", f"{binding_expr} AS binding"
    )


def staged_rows(decoded: DataFrame) -> DataFrame:
    """Return the non-blank sheet rows of accepted files, with every cell as a string."""
    return decoded.filter("row_no IS NOT NULL").selectExpr(
        *_FILE_COLUMNS, "row_no", *SHEET_COLUMNS
    )


def workbook_facts(decoded: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Build facts from accepted files. ``cutoff`` defaults to each file's upload date."""
    return flash_facts(
        staged_rows(decoded), cutoff, keep=("workbook_id", "source_file", "row_no")
    )


def ingest_audit(
    decoded: DataFrame,
    facts: DataFrame,
    cutoff: date | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the validation status and fact totals for each file, including rejected files."""
    fact_totals = facts.groupBy("workbook_id").agg(
        *aliased_columns(
            won_rows="count_if(is_closed_won)",
            pending_rows="count_if(is_closed_pending)",
            won_acv_usd=usd_sum("total_acv_usd", where="is_closed_won"),
            periods="sort_array(collect_set(eom))",
        )
    )
    return (
        schema_check(decoded, extra_columns)
        .join(fact_totals, "workbook_id", "left")
        .selectExpr(
            *extra_columns,
            *_FILE_COLUMNS,
            "status",
            "sheets",
            "missing_headers",
            f"{cutoff_date(cutoff)} AS cutoff",
            "rows_in",
            "coalesce(won_rows + pending_rows, 0) AS rows_out",
            "coalesce(won_rows, 0) AS won_rows",
            "coalesce(pending_rows, 0) AS pending_rows",
            f"CAST(coalesce(won_acv_usd, 0) AS {USD_TOTAL}) AS won_acv_usd",
            "coalesce(periods, array()) AS periods",
        )
    )


def standard_reports(
    facts: DataFrame, include_pending: bool = False
) -> dict[str, DataFrame]:
    """Build the three standard reports per workbook, keyed by report name."""
    period_facts = reports.with_period(facts)
    group_keys = ["workbook_id"]
    product_acv = reports.acv_by_product(period_facts, include_pending, group_keys)
    return {
        "geo": reports.acv_by_geo(period_facts, include_pending, group_keys),
        "product": reports.product_ranking(product_acv, group_keys),
        "new_existing": reports.acv_by_new_existing(
            period_facts, include_pending, group_keys
        ),
    }


def union_reports(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """Union the standard reports into one table, filling missing columns with null."""
    geo, product, new_existing = (
        reports_by_name[name].selectExpr("*", f"'{name}' AS report")
        for name in ("geo", "product", "new_existing")
    )
    combined = geo.unionByName(new_existing, allowMissingColumns=True).unionByName(
        product.withColumnRenamed("total", "total_acv_usd"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "workbook_id",
        "report",
        "period",
        "geo",
        "new_vs_existing",
        "product",
        "total_acv_usd",
        "nacv_usd",
        "deal_count",
        "sales_led",
        "cpi",
    )
