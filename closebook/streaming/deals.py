"""Consumers of the CRM change feed, whose edits may be late, duplicated or out of order."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from closebook.jobs.deal_index import DealIndex, summarize_versions
from closebook.operators import edits, versions
from closebook.operators.bloom import bloom_semi_join
from closebook.operators.frames import adjust_totals, union_by_name
from closebook.operators.live import Crm
from closebook.operators.routing import Locks
from closebook.periods import month_start
from closebook.sources.files import input_fingerprint
from closebook.sources.keyed_table import KeyedTable
from closebook.sources.scratch import materialized
from closebook.sources.store import Draft, Store
from closebook.streaming.runner import start_batch_commits

DEALS = KeyedTable("deals", key=versions.DEAL_KEY)


def start_deal_upsert(
    changes: DataFrame, extract: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Seed ``DEALS`` from the extract, then upsert the latest version of each deal."""
    if DEALS.base not in store.snapshot().tables:
        with store.commit() as initial_draft:
            initial_draft.replace(DEALS.base, versions.as_versions(extract))
            initial_draft.notes["deals_copied_at"] = initial_draft.version + 1
    # Compare edits against the initial snapshot, even if the extract changes later.
    baseline = store.snapshot(store.snapshot().notes["deals_copied_at"]).read(
        DEALS.base
    )
    index = DealIndex(baseline.drop("change_id"), table="copied_outlines")

    def upsert_deals(batch: DataFrame, draft: Draft) -> None:
        history = index.known(draft, batch, "upserted_edits")
        with materialized(versions.unapplied_edits(batch, history)) as new_edits:
            DEALS.merge(draft, new_edits)
            draft.append("upserted_edits", summarize_versions(new_edits))

    return start_batch_commits(changes, store, "deal_upsert", upsert_deals, every)


def start_live_bookings(
    changes: DataFrame, crm: Crm, store: Store, run_date: date, every: str | None = None
) -> StreamingQuery:
    """Maintain won and pending row counts and amounts by geo in ``open_month_bookings``.

    Each batch subtracts its deals' previous values and adds their new ones. Totals are fully
    recomputed on startup if the month or the deal, account or rate files have changed.
    """
    _rebuild_bookings_if_stale(store, crm, run_date)
    index = DealIndex(crm.deals)

    def update_bookings(batch: DataFrame, draft: Draft) -> None:
        with materialized(index.known(draft, batch, "booked_edits")) as history:
            new_edits = draft.append(
                "booked_edits",
                versions.unapplied_edits(summarize_versions(batch), history),
            )
            signed_rows = union_by_name(
                new_edits.selectExpr("*", "1 AS sign"),
                versions.latest_versions_for(history, new_edits).selectExpr(
                    "*", "-1 AS sign"
                ),
            )
            delta = edits.open_month_bookings(
                crm.narrowed_to(signed_rows), run_date, sign="sign"
            )
            totals = adjust_totals(draft.read("open_month_bookings"), ["geo"], delta)
            draft.replace(
                "open_month_bookings", totals.filter("won_rows + pending_rows > 0")
            )

    return start_batch_commits(changes, store, "live_bookings", update_bookings, every)


def start_locked_period_alerts(
    changes: DataFrame,
    extract: DataFrame,
    locks: Locks,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each edit that affects a locked month to ``locked_period_alerts`` exactly once.

    ``locks`` is fixed for the lifetime of the query, so restart it when an upload changes them.
    """
    index = DealIndex(extract)

    def append_alerts(batch: DataFrame, draft: Draft) -> None:
        alerts = edits.locked_period_edits(batch, index.known(draft, batch), locks)
        if "locked_period_alerts" in draft.tables:
            prior_alerts = bloom_semi_join(
                draft.read("locked_period_alerts"), batch, "change_id"
            )
            alerts = alerts.join(prior_alerts, "change_id", "left_anti")
        draft.append("locked_period_alerts", alerts)

    return start_batch_commits(
        changes, store, "locked_period_alerts", append_alerts, every
    )


def start_stage_moves(
    changes: DataFrame, extract: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain daily transition counts for each pair of statuses in ``stage_moves``.

    A late edit can affect both its own transition and the next one. Each batch therefore counts
    the affected deals' transitions with and without its edits, and applies the difference.
    """
    index = DealIndex(extract)

    def update_transition_counts(batch: DataFrame, draft: Draft) -> None:
        history = versions.version_statuses(index.known(draft, batch, "edit_outlines"))
        new_statuses = versions.version_statuses(
            draft.append("edit_outlines", summarize_versions(batch))
        )
        affected_keys = new_statuses.select(versions.DEAL_KEY).distinct()
        with materialized(
            history.join(affected_keys, versions.DEAL_KEY, "left_semi")
        ) as prior_statuses:
            counts = versions.stage_moves(union_by_name(prior_statuses, new_statuses))
            if "stage_moves" in draft.tables:
                prior_counts = versions.stage_moves(prior_statuses)
                counts = adjust_totals(
                    draft.read("stage_moves"),
                    versions.TRANSITION_KEY,
                    counts,
                    minus=prior_counts,
                )
            draft.replace("stage_moves", counts.filter("n_moves > 0"))

    return start_batch_commits(
        changes, store, "stage_moves", update_transition_counts, every
    )


def _rebuild_bookings_if_stale(store: Store, crm: Crm, run_date: date) -> None:
    """Recompute the open month's totals unless the month and input files are unchanged."""
    fingerprint = f"{month_start(run_date)} {input_fingerprint(crm.deals, crm.accounts, crm.rates)}"
    if store.snapshot().notes.get("bookings_basis") == fingerprint:
        return
    with store.commit() as draft:
        if "booked_edits" in draft.tables:
            extract = summarize_versions(versions.as_versions(crm.deals)).drop(
                "change_id"
            )
            crm = crm.with_deals(
                versions.current_deals(extract, draft.read("booked_edits"))
            )
        draft.replace("open_month_bookings", edits.open_month_bookings(crm, run_date))
        draft.notes["bookings_basis"] = fingerprint
