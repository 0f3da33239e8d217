"""Builders for small test tables. Each row is a dict; omitted columns get default values."""

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closebook.operators.live import Crm
from closebook.sources.schemas import TABLE_SCHEMAS

_TYPE_MAPPING = {
    "BIGINT": (pa.int64(), int),
    "INT": (pa.int32(), int),
    "STRING": (pa.string(), str),
    "BINARY": (pa.binary(), bytes),
    "BOOLEAN": (pa.bool_(), bool),
    "DATE": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "TIMESTAMP": (
        pa.timestamp("us", "UTC"),
        lambda value: datetime.fromisoformat(f"{value}Z"),
    ),
    "DECIMAL(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
    "DECIMAL(18,6)": (pa.decimal128(18, 6), lambda value: Decimal(str(value))),
}

_DEAL_DEFAULTS = {
    "account_id": 1,
    "close_date": "2026-06-10",
    "stage": "Closed Won",
    "currency": "USD",
    "is_deleted": False,
    "created_at": "2026-01-01 00:00:00",
    "modified_at": "2026-06-10 00:00:00",
}

_DEFAULTS = {
    "crm_accounts": {"ucid": "C1", "account_name": "Acme", "geo": "AMER"},
    "crm_opportunities": _DEAL_DEFAULTS,
    "crm_opportunity_changes": {
        **_DEAL_DEFAULTS,
        "opportunity_id": 1,
        "modified_at": "2026-06-20 00:00:00",
        "published_at": "2026-06-20 00:00:00",
    },
    "crm_nacv": {"opportunity_id": 1, "period_number": 1},
    "fx_rates": {
        "currency": "EUR",
        "start_date": "2026-06-01",
        "loaded_at": "2026-06-01 00:00:00",
    },
    "flash_rows": {
        "upload_id": 1,
        "source_file": "flash.xlsx",
        "uploaded_on": "2026-06-15",
        "stage": "Closed Won",
        "eom": "2026-05-31",
    },
    "flash_workbooks": {"source_file": "flash.xlsx", "uploaded_on": "2026-06-15"},
    "arr_balances": {"ucid": "C1", "balance_date": "2026-05-31"},
    "hr_employees": {"hire_date": "2020-01-01"},
    "expense_lines": {
        "transaction_id": 1,
        "posting_date": "2026-05-10",
        "entered_at": "2026-05-10 00:00:00",
    },
    "reported_figures": {"report_month": "2026-05-01"},
}

# The column of each table that auto-increments from 1 unless a value is provided.
_AUTO_INCREMENT_COLUMNS = {
    "crm_accounts": "account_id",
    "crm_opportunities": "opportunity_id",
    "crm_opportunity_changes": "change_id",
    "flash_rows": "row_no",
    "flash_workbooks": "workbook_id",
    "hr_employees": "employee_id",
    "expense_lines": "line_id",
}


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    column_types = {
        name: _TYPE_MAPPING[sql_type] for name, sql_type in TABLE_SCHEMAS[table].items()
    }
    records = []
    for row_id, row in enumerate(rows, start=1):
        default_id = (
            {_AUTO_INCREMENT_COLUMNS[table]: row_id}
            if table in _AUTO_INCREMENT_COLUMNS
            else {}
        )
        record = _DEFAULTS.get(table, {}) | default_id | row
        records.append(
            {k: None if v is None else column_types[k][1](v) for k, v in record.items()}
        )
    return pa.Table.from_pylist(
        records,
        pa.schema({k: arrow_type for k, (arrow_type, _) in column_types.items()}),
    )


def add_file(data_dir: Path, table: str, rows: Iterable[dict] | pa.Table) -> Path:
    """Atomically add a Parquet file to a warehouse table, so readers never see a partial write."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(arrow_table, table_dir / "_incoming")
    return (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def write_warehouse(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a warehouse with the given rows and return its path. All other tables are empty."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def crm(spark: SparkSession, deals, accounts=({},), schedule=(), rates=()) -> Crm:
    return Crm(
        make_df(spark, "crm_opportunities", deals),
        make_df(spark, "crm_accounts", accounts),
        make_df(spark, "crm_nacv", schedule),
        make_df(spark, "fx_rates", rates),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order, with dates as strings and decimals as floats."""

    def normalize(value):
        if isinstance(value, list):
            return [normalize(item) for item in value]
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    return [
        tuple(map(normalize, row)) for row in df.selectExpr(*(columns or "*")).collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of ``collect_rows``, sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
