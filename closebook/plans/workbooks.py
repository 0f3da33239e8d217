"""Queries on uploaded workbook files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closebook.catalog import DATA_SHEET
from closebook.errors import SchemaError
from closebook.jobs.uploads import get_locked_totals
from closebook.jobs.workbooks import (
    ingest_workbooks,
    stage_workbooks,
    ingest_uploads,
    write_report_pack,
)
from closebook.operators import workbooks
from closebook.periods import RUN_DATE
from closebook.sources.folders import read_folder, read_upload_folders
from closebook.sources.scratch import materialize
from closebook.sources.store import Store
from closebook.sources.warehouse import Warehouse
from closebook.sources.workbooks import decode


def workbook_schema_check(
    spark: SparkSession, data_dir: str, sheet: str = DATA_SHEET
) -> DataFrame:
    """Validate the schema of each workbook in the warehouse and report any failure reason."""
    results = workbooks.schema_check(_read_layouts(spark, data_dir, sheet))
    return results.select(
        "workbook_id", "source_file", "status", "sheets", "missing_headers"
    )


def workbook_field_map(
    spark: SparkSession, data_dir: str, sheet: str = DATA_SHEET
) -> DataFrame:
    """Map each workbook column to its target field, flagging duplicate and unknown columns."""
    return workbooks.field_map(_read_layouts(spark, data_dir, sheet))


def workbook_ingest_audit(
    spark: SparkSession,
    data_dir: str,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
) -> DataFrame:
    """Report status, input and output row counts, periods and won total per warehouse workbook."""
    decoded = materialize(
        decode(Warehouse(spark, data_dir).table("flash_workbooks"), sheet)
    )
    return workbooks.ingest_audit(
        decoded, workbooks.workbook_facts(decoded, cutoff), cutoff
    )


def workbook_rows(
    spark: SparkSession, folder: str, sheet: str = DATA_SHEET, output: str | None = None
) -> DataFrame:
    """Decode a folder of workbooks into one all-string staging table, mapping columns by header."""
    snapshot = stage_workbooks(Store(spark, output), read_folder(spark, folder), sheet)
    return snapshot.read("workbook_rows").drop("source_file", "uploaded_on")


def workbook_facts(
    spark: SparkSession,
    folder: str,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse a folder of workbooks into bookings facts, reporting files that produce no facts."""
    snapshot = ingest_workbooks(
        Store(spark, output), read_folder(spark, folder), sheet, cutoff
    )
    return snapshot.read("workbook_facts")


def flash_report_pack(
    spark: SparkSession,
    folder: str,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
    include_pending: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write reports by geo, product and new or existing customer for each workbook in a folder."""
    files = read_folder(spark, folder)
    reports = write_report_pack(
        Store(spark, output), files, sheet, cutoff, include_pending
    )
    return workbooks.union_reports(reports)


def workbook_upload(
    spark: SparkSession,
    folder: str,
    upload_id: int,
    output: str,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest a folder of workbooks as Finance's next upload and return the locked period totals."""
    store = Store(spark, output)
    files = read_folder(spark, folder).selectExpr(
        "*", f"bigint({upload_id:d}) AS upload_id"
    )
    if rejections := ingest_uploads(store, files, run_date, sheet, cutoff):
        raise SchemaError(f"Upload {upload_id} is not stored: {rejections[upload_id]}")
    return get_locked_totals(store.snapshot())


def workbook_uploads(
    spark: SparkSession,
    parent: str,
    output: str,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Ingest each subfolder as an upload and return the locked period totals.

    Subfolders are named by upload id. An upload that contains an invalid file is rejected.
    """
    store = Store(spark, output)
    ingest_uploads(store, read_upload_folders(spark, parent), run_date, sheet, cutoff)
    return get_locked_totals(store.snapshot())


def _read_layouts(spark: SparkSession, data_dir: str, sheet: str) -> DataFrame:
    return decode(
        Warehouse(spark, data_dir).table("flash_workbooks"), sheet, with_rows=False
    )
