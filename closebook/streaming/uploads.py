"""Streaming ingestion of Finance uploads: workbook files and staged rows that restate history."""

import threading
import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from closebook.catalog import DATA_SHEET
from closebook.functions.money import usd_sum
from closebook.functions.sql import aliased_columns
from closebook.jobs.workbooks import warn_files_without_rows
from closebook.operators import flash, locks, reports, workbooks
from closebook.sources.folders import WatchedFolder
from closebook.sources.scratch import materialized
from closebook.sources.store import Draft, Store
from closebook.sources.workbooks import decode
from closebook.streaming.runner import start_batch_commits

# Polling interval for inbox files that Spark's file source skips.
SWEEP_SECONDS = 30


def start_workbook_ingestion(
    folder: str, store: Store, sheet: str = DATA_SHEET, every: str | None = None
) -> StreamingQuery:
    """Parse each incoming workbook once into ``workbook_facts`` and ``workbook_receipts``.

    Rejected files are quarantined in ``refused_workbooks`` with a reason, and the stream continues.
    """

    def ingest_batch(batch: DataFrame, draft: Draft) -> None:
        with materialized(decode(batch, sheet, keep_refused=True)) as decoded:
            facts = draft.append("workbook_facts", workbooks.workbook_facts(decoded))
            audit = draft.append(
                "workbook_receipts", workbooks.ingest_audit(decoded, facts)
            )
            rejected = audit.filter("status <> 'ok'")
            if not rejected.isEmpty():
                contents = decoded.selectExpr(
                    "workbook_id", "refused_bytes AS file_bytes"
                ).dropna()
                draft.append(
                    "refused_workbooks", rejected.join(contents, "workbook_id")
                )
        warn_files_without_rows(
            audit.filter("rows_out = 0"), "workbook_receipts", sheet
        )

    def poll_skipped_files() -> None:
        while query.isActive:
            inbox.sweep()
            time.sleep(SWEEP_SECONDS)

    inbox = WatchedFolder(
        store.spark, folder, notices=f"{store.location}/inbox_notices"
    )
    files = inbox.stream()
    if "workbook_receipts" not in store.snapshot().tables:
        _create_inbox_tables(store, decode(files, sheet))
    query = start_batch_commits(files, store, "workbook_inbox", ingest_batch, every)
    if every:
        threading.Thread(target=poll_skipped_files, daemon=True).start()
    return query


def start_restatement(
    staged_rows: DataFrame, store: Store, run_date: date, every: str | None = None
) -> StreamingQuery:
    """Maintain ``period_locks`` and ``approved_totals`` as staged rows arrive in any order.

    The streaming state holds one running total per upload, month and geo. Locks and approved totals
    are recomputed from it after each batch, so superseded uploads leave no stale results.
    """
    facts = reports.with_period(flash.flash_facts(staged_rows))
    running_totals = facts.groupBy("period", "geo", "upload_id").agg(
        *aliased_columns(
            n_rows="count_if(is_closed_won)",
            total_acv_usd=usd_sum("total_acv_usd", where="is_closed_won"),
        )
    )

    def restate_totals(batch: DataFrame, draft: Draft) -> None:
        totals = draft.replace("upload_totals", batch)
        coverage = locks.period_coverage(totals)
        period_locks = broadcast(
            draft.replace("period_locks", locks.lock_table(coverage, run_date))
        )
        approved = totals.filter("n_rows > 0").join(
            period_locks, ["period", "upload_id"], "left_semi"
        )
        draft.replace("approved_totals", approved.selectExpr(totals.columns))

    return start_batch_commits(
        running_totals,
        store,
        "restatement",
        restate_totals,
        every,
        output_mode="complete",
    )


def _create_inbox_tables(store: Store, decoded: DataFrame) -> None:
    """Create empty output tables so they can be read before the first workbook arrives."""
    facts = workbooks.workbook_facts(decoded)
    with store.commit() as draft:
        draft.declare("workbook_facts", facts.schema)
        draft.declare(
            "workbook_receipts", workbooks.ingest_audit(decoded, facts).schema
        )
