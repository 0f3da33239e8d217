"""Ingest workbook files. An invalid file is reported and never alters another file's rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, expr

from closebook.catalog import DATA_SHEET, SHEET_COLUMNS
from closebook.jobs import uploads
from closebook.jobs.logs import log_row_warnings
from closebook.operators import workbooks
from closebook.operators.flash import cutoff_date
from closebook.session import run_concurrently
from closebook.sources.scratch import materialized
from closebook.sources.store import Draft, Snapshot, Store
from closebook.sources.workbooks import decode

log = logging.getLogger(__name__)

# Partition receipts by outcome so a rejected attempt does not overwrite those of a stored upload.
_OUTCOME = "concat_ws(' ', upload_id, IF(accepted, 'stored', 'refused'))"


def stage_workbooks(
    store: Store, files: DataFrame, sheet: str = DATA_SHEET
) -> Snapshot:
    """Write sheet rows as text to ``workbook_rows`` and schema checks to ``workbook_checks``."""
    id_columns = ["workbook_id", "source_file", "uploaded_on"]
    with store.commit() as draft:
        draft.split(
            decode(files, sheet),
            target="IF(row_no IS NULL, 'workbook_layouts', 'workbook_rows')",
            columns={
                "workbook_layouts": [
                    *id_columns,
                    "row_no",
                    "sheets",
                    "headers",
                    "rows_in",
                ],
                "workbook_rows": [*id_columns, "row_no", *SHEET_COLUMNS],
            },
        )
        schema_checks = workbooks.schema_check(draft.read("workbook_layouts"))
        invalid_files = draft.replace("workbook_checks", schema_checks).filter(
            "status <> 'ok'"
        )
    warn_files_without_rows(invalid_files, "workbook_checks", sheet)
    return draft


def ingest_uploads(
    store: Store,
    files: DataFrame,
    run_date: date,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
) -> dict[int | None, str]:
    """Ingest the files of each ``upload_id`` as one upload and lock the months it covers.

    An upload replaces its months entirely, so it is rejected in full if any file is invalid or its
    ID is already stored with different content. Other uploads are still ingested. Every file gets
    a row in ``upload_receipts``, in the same commit as the facts and locks. Returns the rejection
    reasons by upload ID. The cutoff defaults to each file's upload date.
    """
    with materialized(decode(files, sheet)) as decoded, store.commit() as draft:
        with_cutoff = decoded.withColumn("uploaded_on", expr(cutoff_date(cutoff)))
        staged_rows = with_cutoff.filter("row_no IS NOT NULL")
        checks_by_upload = workbooks.schema_check(decoded, ["upload_id"]).groupBy(
            "upload_id"
        )
        invalid_counts, digests = run_concurrently(
            store.spark,
            checks_by_upload.agg(count_if(col("status") != "ok")).collect,
            lambda: uploads.compute_content_digests(staged_rows),
        )
        rejections = dict.fromkeys(
            uploads.find_changed_uploads(draft, digests), "its id holds other content"
        )
        rejections |= {
            upload_id: f"{n} file(s) were refused"
            for upload_id, n in invalid_counts
            if n
        }
        rejections |= {
            None: "its folder is not named by an id"
            for upload_id, _ in invalid_counts
            if upload_id is None
        }

        facts = workbooks.workbook_facts(decoded, cutoff)
        accepted_ids = [
            upload_id for upload_id, _ in invalid_counts if upload_id not in rejections
        ]
        receipts = workbooks.ingest_audit(
            decoded, facts, cutoff, ["upload_id"]
        ).withColumn("accepted", col("upload_id").isin(accepted_ids).eqNullSafe(True))
        digests = {
            upload_id: digests[upload_id]
            for upload_id in accepted_ids
            if upload_id in digests
        }
        run_concurrently(
            store.spark,
            lambda: draft.replace_partitions("upload_receipts", receipts, _OUTCOME),
            lambda: uploads.add_uploads(draft, staged_rows, digests, run_date),
        )
    for upload_id, reason in rejections.items():
        log.error("Upload %s is not stored: %s", upload_id, reason)
    if rejections:
        rejected_receipts = draft.read(
            "upload_receipts", [f"{upload_id} refused" for upload_id in rejections]
        )
        warn_files_without_rows(
            rejected_receipts.filter("status <> 'ok'"), "upload_receipts", sheet
        )
    return rejections


def ingest_workbooks(
    store: Store, files: DataFrame, sheet: str = DATA_SHEET, cutoff: date | None = None
) -> Snapshot:
    """Write ``workbook_facts``, and record each file's status and audit in ``workbook_receipts``."""
    with materialized(decode(files, sheet)) as decoded, store.commit() as draft:
        draft.replace("workbook_receipts", _write_facts(draft, decoded, cutoff))
    warn_files_without_rows(
        draft.read("workbook_receipts").filter("rows_out = 0"),
        "workbook_receipts",
        sheet,
    )
    return draft


def write_report_pack(
    store: Store,
    files: DataFrame,
    sheet: str = DATA_SHEET,
    cutoff: date | None = None,
    include_pending: bool = False,
) -> dict[str, DataFrame]:
    """Ingest like ``ingest_workbooks``, and write the three reports to ``report_<name>`` tables."""
    with materialized(decode(files, sheet)) as decoded, store.commit() as draft:
        receipts = _write_facts(draft, decoded, cutoff)
        reports = workbooks.standard_reports(
            draft.read("workbook_facts"), include_pending
        )
        report_tables = {f"report_{name}": report for name, report in reports.items()}
        draft.replace_all({"workbook_receipts": receipts, **report_tables})
    warn_files_without_rows(
        draft.read("workbook_receipts").filter("rows_out = 0"),
        "workbook_receipts",
        sheet,
    )
    return {name: draft.read(f"report_{name}") for name in reports}


def warn_files_without_rows(
    files_without_rows: DataFrame, table: str, sheet: str
) -> None:
    """Log why the given files produced no rows. ``table`` names the table that lists them all."""

    def format_message(file: Row) -> str:
        return f"Workbook {file.workbook_id} ({file.source_file}) {_describe_no_rows_reason(file, sheet)}"

    log_row_warnings(files_without_rows, table, format_message)


def _write_facts(draft: Draft, decoded: DataFrame, cutoff: date | None) -> DataFrame:
    """Write ``workbook_facts`` and return the receipts as an unevaluated DataFrame."""
    facts = draft.replace("workbook_facts", workbooks.workbook_facts(decoded, cutoff))
    return workbooks.ingest_audit(decoded, facts, cutoff)


def _describe_no_rows_reason(file: Row, sheet: str) -> str:
    return {
        "unreadable": "is refused: it is no intact .xlsx file",
        "no_sheet": f"is refused: it has no sheet {sheet!r}, only {file.sheets}",
        "missing_headers": f"is refused: it lacks the headers {file.missing_headers}",
        "ok": "yields no rows",
    }[file.status]
