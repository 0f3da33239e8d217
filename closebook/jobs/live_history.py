"""Backfill the live facts table from a CRM extract and update it incrementally from changes."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from closebook.functions.dates import period_of
from closebook.functions.sql import literal
from closebook.jobs.deal_index import DealIndex
from closebook.operators import versions
from closebook.operators.bloom import bloom_semi_join
from closebook.operators.live import Crm, live_facts
from closebook.periods import horizon, month_end, month_start
from closebook.sources.keyed_table import KeyedTable
from closebook.sources.scratch import workspace
from closebook.sources.store import Draft, Store

FACTS_TABLE = KeyedTable("live_facts", key="opportunity_id", partition_by="period")
MERGED_EDITS_TABLE = "merged_edits"
SEEN_CHANGES_TABLE = "seen_changes"


def backfill(
    store: Store,
    crm: Crm,
    run_date: date,
    first_month: date | None = None,
    last_month: date | None = None,
    months_per_commit: int | None = None,
) -> DataFrame:
    """Rebuild a range of monthly partitions (all by default) and return the full facts table.

    Partitions in the range that no longer have facts are cleared; those outside it are unchanged.
    Previously merged edits take precedence when they are newer than the extract.

    A single pass over the CRM is cheapest. Set ``months_per_commit`` to commit in chunks instead,
    so that repeating an interrupted call resumes from the first uncommitted chunk.
    """
    start = month_start(first_month) if first_month else None
    end = month_end(last_month) if last_month else None
    request = [str(value) for value in (start, end, run_date, months_per_commit)]
    checkpoint = store.snapshot().notes.get("backfill") or {}
    if checkpoint.get("request") == request:
        start = date.fromisoformat(checkpoint["resume_at"])

    for chunk_start, chunk_end in _plan_backfill_ranges(
        crm.deals, start, end, run_date, months_per_commit
    ):
        with store.commit() as draft:
            _rebuild_partitions(draft, crm, run_date, chunk_start, chunk_end)
            draft.notes.pop("backfill", None)
            if chunk_end != end:
                resume_at = str(month_start(chunk_end, 1))
                draft.notes["backfill"] = {"request": request, "resume_at": resume_at}
            elif not first_month and not last_month:
                draft.notes["complete_until"] = str(horizon(run_date))
    return FACTS_TABLE.read(draft)


def merge_batch(
    store: Store, crm: Crm, changes: DataFrame, batch_id: str, run_date: date
) -> None:
    """Merge a batch of changes, replacing the facts of each deal that has a newer version.

    The facts, applied edits and batch ID are committed atomically. The merge is idempotent: a
    recorded batch is skipped, and replaying its edits under another ID changes no rows.
    """
    if batch_id in store.snapshot().notes.get("merged_batches", []):
        return
    with store.commit() as draft:
        _merge_changes(draft, crm, DealIndex(crm.deals), changes, batch_id, run_date)


def refresh(
    store: Store, crm: Crm, change_feed: DataFrame, run_date: date, batches: int = 2
) -> DataFrame:
    """Merge unprocessed changes from the change feed and return the facts table.

    Changes are tracked by ID, so late-arriving ones are merged regardless of timestamp. Their
    ``published_at`` range is split into ``batches`` equal intervals, each committed separately.
    """
    _backfill_to_horizon(store, crm, run_date)
    unprocessed = change_feed.selectExpr(
        "change_id", "unix_micros(published_at) AS micros"
    )
    if SEEN_CHANGES_TABLE in store.snapshot().tables:
        unprocessed = unprocessed.join(
            store.read(SEEN_CHANGES_TABLE), "change_id", "left_anti"
        )
    with workspace(store.spark) as materialize:
        unprocessed, index = materialize(unprocessed), DealIndex(crm.deals)
        for start, end in _split_time_ranges(unprocessed, batches):
            time_filter = f"published_at BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            changes = bloom_semi_join(
                change_feed.filter(time_filter), unprocessed, "change_id"
            )
            with store.commit() as draft:
                _merge_changes(
                    draft,
                    crm,
                    index,
                    materialize(changes),
                    f"published {start}-{end}",
                    run_date,
                )
    return FACTS_TABLE.read(store.snapshot())


def _split_time_ranges(changes: DataFrame, n_ranges: int) -> list[tuple[int, int]]:
    """Split the span of ``micros`` into equal, inclusive microsecond ranges."""
    min_ts, max_ts = changes.selectExpr("min(micros)", "max(micros)").first()
    if min_ts is None:
        return []
    boundaries = sorted(
        {min_ts + (max_ts + 1 - min_ts) * i // n_ranges for i in range(n_ranges + 1)}
    )
    return [(start, next_start - 1) for start, next_start in pairwise(boundaries)]


def _backfill_to_horizon(store: Store, crm: Crm, run_date: date) -> None:
    """Backfill what changes cannot supply: full history at first, then months newly in range."""
    watermark = store.snapshot().notes.get("complete_until")
    if watermark != str(horizon(run_date)):
        start = watermark and month_start(
            min(date.fromisoformat(watermark), horizon(run_date)), 1
        )
        with store.commit() as draft:
            _rebuild_partitions(draft, crm, run_date, start, None)
            draft.notes["complete_until"] = str(horizon(run_date))


def _merge_changes(
    draft: Draft,
    crm: Crm,
    index: DealIndex,
    changes: DataFrame,
    batch_id: str,
    run_date: date,
) -> None:
    new_edits = draft.append(
        MERGED_EDITS_TABLE,
        versions.unapplied_edits(
            changes, index.known(draft, changes, MERGED_EDITS_TABLE)
        ),
    )
    draft.append(SEEN_CHANGES_TABLE, changes.select("change_id"))
    FACTS_TABLE.merge(
        draft, live_facts(crm.narrowed_to(new_edits), run_date), keys=new_edits
    )
    draft.notes.setdefault("merged_batches", []).append(batch_id)


def _rebuild_partitions(
    draft: Draft, crm: Crm, run_date: date, start: date | None, end: date | None
) -> None:
    if MERGED_EDITS_TABLE in draft.tables:
        FACTS_TABLE.fold(draft)
        crm = crm.with_deals(
            versions.current_deals(crm.deals, draft.read(MERGED_EDITS_TABLE))
        )
    stored_months = map(date.fromisoformat, draft.partitions(FACTS_TABLE.base))
    months_to_clear = [
        month
        for month in stored_months
        if (start or date.min) <= month <= (end or date.max)
    ]
    # Rebalance to write few files per month while still splitting large months across tasks.
    facts = live_facts(crm, run_date, start, end).hint("rebalance", "period")
    draft.replace_partitions(FACTS_TABLE.base, facts, "period", clear=months_to_clear)


def _plan_backfill_ranges(
    deals: DataFrame,
    start: date | None,
    end: date | None,
    run_date: date,
    chunk_size: int | None,
) -> list[tuple[date | None, date | None]]:
    """Split the backfill into contiguous ranges of up to ``chunk_size`` months that have deals."""
    if chunk_size is None:
        return [(start, end)]
    min_date = start or date.min
    max_date = min(end or date.max, horizon(run_date))
    deals_in_range = deals.filter(
        f"close_date BETWEEN {literal(min_date)} AND {literal(max_date)}"
    )
    months = deals_in_range.selectExpr(period_of("close_date")).distinct().collect()
    boundaries = sorted(month for (month,) in months)[chunk_size::chunk_size]
    return list(
        zip(
            [start, *boundaries],
            [*(month_end(boundary, -1) for boundary in boundaries), end],
        )
    )
