"""Ingest Finance's staged uploads: facts, audit, quarantine, period locks and restatement."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.catalog import SHEET_COLUMNS
from closebook.errors import StoreError
from closebook.functions.sql import literals, aliased_columns
from closebook.jobs.logs import log_row_warnings
from closebook.operators import flash, flash_quality, locks
from closebook.operators.routing import Locks, approved_facts
from closebook.periods import month_start
from closebook.session import run_concurrently
from closebook.sources.store import Draft, Snapshot, Store

log = logging.getLogger(__name__)

_DIGESTS_KEY = "upload_digests"


def write_facts(
    store: Store, staged_rows: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Parse staged rows into the ``flash_facts`` table, and warn if the result is empty."""
    facts = store.write_table("flash_facts", flash.flash_facts(staged_rows, cutoff))
    if facts.isEmpty():
        log.warning("No staged row is a closed deal on or before its cutoff")
    return facts


def audit_files(
    store: Store, staged_rows: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Write one ``ingest_audit`` row per staged file, and warn about files that yield no facts."""
    audit = store.write_table(
        "ingest_audit", flash_quality.ingest_audit(staged_rows, cutoff)
    )
    format_message = "{0.source_file} of upload {0.upload_id} yields no rows".format
    log_row_warnings(audit.filter("rows_out = 0"), "ingest_audit", format_message)
    return audit


def quarantine_rejects(
    store: Store, staged_rows: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Write rows dropped during parsing to ``rejected_rows``, with their raw cells and a reason."""
    return store.write_table(
        "rejected_rows", flash_quality.rejected_rows(staged_rows, cutoff)
    )


def update_locks(store: Store, staged_rows: DataFrame, run_date: date) -> DataFrame:
    """Update ``period_locks`` from new rows. Idempotent and independent of arrival order."""
    with store.commit() as draft:
        return record_coverage(draft, locks.upload_coverage(staged_rows), run_date)


def record_coverage(draft: Draft, coverage: DataFrame, run_date: date) -> DataFrame:
    """Merge coverage into ``upload_coverage``, then rebuild and return ``period_locks``."""
    if "upload_coverage" in draft.tables:
        coverage = locks.merge_coverage(draft.read("upload_coverage"), coverage)
    stored_coverage = draft.replace("upload_coverage", coverage)
    return draft.replace("period_locks", locks.lock_table(stored_coverage, run_date))


def store_uploads(store: Store, staged_rows: DataFrame, run_date: date) -> Snapshot:
    """Store new uploads and lock their months. ``staged_rows`` must contain complete uploads.

    Each upload becomes one immutable partition of ``upload_facts``. A restatement only reassigns
    locks, and ``lock_history`` records the locks as of each upload, so every earlier state stays
    queryable whether uploads arrive individually or in a batch. Facts and locks are committed
    atomically: an interrupted run commits neither, and the next run starts over. Resubmitting an
    upload with different content raises ``StoreError``.
    """
    snapshot = store.snapshot()
    digests = compute_content_digests(staged_rows)
    if changed_ids := find_changed_uploads(snapshot, digests):
        raise StoreError(
            f"Upload {literals(changed_ids)} has changed; corrections need a new upload"
        )
    is_current = snapshot.notes.get("open_month") == str(month_start(run_date))
    if is_current and not _find_new_uploads(snapshot, digests):
        return snapshot
    with store.commit() as draft:
        add_uploads(draft, staged_rows, digests, run_date)
    return draft


def compute_content_digests(staged_rows: DataFrame) -> dict[int, str]:
    """Compute an order-independent digest of each upload's rows.

    The upload date matters only through the rows its cutoff excludes, so the same files can be
    resubmitted later.
    """
    # xxhash64 skips nulls, so add null flags to detect a value moving to an empty cell.
    cell_exprs = ", ".join(f"{name}, {name} IS NULL" for name in SHEET_COLUMNS)
    row_hash = f"xxhash64(source_file, {flash.is_fact_row(None)} IS TRUE, {cell_exprs})"
    hashed_rows = staged_rows.selectExpr(
        "upload_id", f"CAST({row_hash} AS DECIMAL(28,0)) AS row_hash"
    )
    checksums = hashed_rows.groupBy("upload_id").agg(
        *aliased_columns(n_rows="count(*)", total="sum(row_hash)")
    )
    return {
        upload_id: f"{n_rows}:{hash_sum}"
        for upload_id, n_rows, hash_sum in checksums.collect()
    }


def find_changed_uploads(snapshot: Snapshot, digests: dict[int, str]) -> list[int]:
    """The uploads that are stored with other content."""
    stored_digests = snapshot.notes.get(_DIGESTS_KEY, {})
    return [
        upload_id
        for upload_id, digest in digests.items()
        if stored_digests.get(str(upload_id), digest) != digest
    ]


def add_uploads(
    draft: Draft, staged_rows: DataFrame, digests: dict[int, str], run_date: date
) -> None:
    """Write facts and locks for the uploads in ``digests`` that are not stored yet."""
    new_ids = _find_new_uploads(draft, digests)
    new_rows = staged_rows.filter(col("upload_id").isin(new_ids))
    run_concurrently(
        draft.store.spark,
        lambda: draft.replace_partitions(
            "upload_facts", flash.flash_facts(new_rows), "upload_id"
        ),
        lambda: _update_lock_history(draft, new_rows, run_date),
    )
    draft.notes.setdefault(_DIGESTS_KEY, {}).update(
        {str(upload_id): digests[upload_id] for upload_id in new_ids}
    )
    draft.notes["open_month"] = str(month_start(run_date))


def get_locked_totals(snapshot: Snapshot) -> DataFrame:
    """Return the lock table with the row count and won bookings from each month's upload."""
    lock_table = snapshot.read("period_locks")
    facts = snapshot.read("upload_facts", Locks.of(lock_table).upload_ids)
    return locks.restated_totals(facts, lock_table)


def approved_as_of(snapshot: Snapshot, upload_id: int) -> DataFrame:
    """Return the approved facts as of a stored upload, reflecting it and all earlier uploads."""
    period_locks = Locks.of(
        snapshot.read("lock_history").filter(f"as_of_upload = {upload_id:d}")
    )
    return approved_facts(
        snapshot.read("upload_facts", period_locks.upload_ids), period_locks
    )


def restatement_history(snapshot: Snapshot) -> DataFrame:
    """Return each month's row count and won bookings as of each stored upload."""
    return locks.restated_totals(
        snapshot.read("upload_facts"), snapshot.read("lock_history")
    )


def _find_new_uploads(snapshot: Snapshot, digests: dict[int, str]) -> list[int]:
    return [
        upload_id
        for upload_id in digests
        if str(upload_id) not in snapshot.notes.get(_DIGESTS_KEY, {})
    ]


def _update_lock_history(draft: Draft, staged_rows: DataFrame, run_date: date) -> None:
    record_coverage(draft, locks.upload_coverage(staged_rows), run_date)
    draft.replace("lock_history", locks.lock_history(draft.read("upload_coverage")))
