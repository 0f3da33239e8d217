"""Schema definitions for all input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from closebook.catalog import AMOUNTS, SHEET_COLUMNS
from closebook.errors import SchemaError
from closebook.functions.money import CENTS, RATE, USD

_DEAL_COLUMNS = {
    "opportunity_id": "BIGINT",
    "account_id": "BIGINT",
    "uoid": "STRING",
    "sfdc_opp_id": "STRING",
    "close_date": "DATE",
    "stage": "STRING",
    "deal_type": "STRING",
    "via_reseller": "BOOLEAN",
    "lead_source": "STRING",
    "currency": "STRING",
    "is_deleted": "BOOLEAN",
    "booking_team": "STRING",
    "created_at": "TIMESTAMP",
    "modified_at": "TIMESTAMP",
    **dict.fromkeys(AMOUNTS, CENTS),
}

TABLE_SCHEMAS = {
    "crm_accounts": {
        "account_id": "BIGINT",
        "ucid": "STRING",
        "account_name": "STRING",
        "geo": "STRING",
        "tier": "STRING",
        "parent_account_id": "BIGINT",
    },
    "crm_opportunities": _DEAL_COLUMNS,
    "crm_opportunity_changes": {
        "change_id": "BIGINT",
        "published_at": "TIMESTAMP",
        **_DEAL_COLUMNS,
    },
    "crm_nacv": {
        "opportunity_id": "BIGINT",
        "period_number": "INT",
        "nacv": CENTS,
        "uplift": CENTS,
    },
    "fx_rates": {
        "currency": "STRING",
        "start_date": "DATE",
        "rate": RATE,
        "loaded_at": "TIMESTAMP",
    },
    "flash_rows": {
        "upload_id": "BIGINT",
        "source_file": "STRING",
        "row_no": "BIGINT",
        "uploaded_on": "DATE",
        **dict.fromkeys(SHEET_COLUMNS, "STRING"),
    },
    "flash_workbooks": {
        "workbook_id": "BIGINT",
        "source_file": "STRING",
        "uploaded_on": "DATE",
        "file_bytes": "BINARY",
    },
    "upload_workbooks": {
        "workbook_id": "BIGINT",
        "upload_id": "BIGINT",
        "source_file": "STRING",
        "uploaded_on": "DATE",
        "file_bytes": "BINARY",
    },
    "finance_approvals": {
        "decision_id": "BIGINT",
        "opportunity_id": "BIGINT",
        "decided_at": "TIMESTAMP",
        "approved_acv_usd": CENTS,
    },
    "finance_overwrites": {
        "decision_id": "BIGINT",
        "opportunity_id": "BIGINT",
        "decided_at": "TIMESTAMP",
        "geo": "STRING",
        "segment": "STRING",
        "fulfillment_channel": "STRING",
        "new_vs_existing": "STRING",
        "excluded": "BOOLEAN",
    },
    "arr_balances": {
        "ucid": "STRING",
        "balance_date": "DATE",
        "subscription_id": "BIGINT",
        "product": "STRING",
        "geo": "STRING",
        "arr": CENTS,
    },
    "hr_employees": {
        "employee_id": "BIGINT",
        "manager_id": "BIGINT",
        "department": "STRING",
        "geo": "STRING",
        "hire_date": "DATE",
        "termination_date": "DATE",
    },
    "expense_lines": {
        "line_id": "BIGINT",
        "transaction_id": "BIGINT",
        "posting_date": "DATE",
        "entered_at": "TIMESTAMP",
        "department": "STRING",
        "gl_account": "STRING",
        "amount_usd": CENTS,
        "memo": "STRING",
    },
    "reported_figures": {
        "metric": "STRING",
        "report_month": "DATE",
        "geo": "STRING",
        "ucid": "STRING",
        "reported_value": USD,
    },
    "dimension_maps": {
        "map_name": "STRING",
        "child_name": "STRING",
        "parent_name": "STRING",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a SchemaError listing all required columns that are missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(f"Columns missing from {source_name}: {', '.join(missing)}")
