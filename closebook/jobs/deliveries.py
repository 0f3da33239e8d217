"""Process monthly deliveries of balances and workbooks, from ingestion to dashboard refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from closebook.books import Books
from closebook.functions.sql import literal, aliased_columns
from closebook.jobs import close, validation
from closebook.jobs.balances import load_balances
from closebook.jobs.dashboard import (
    Totals,
    refresh_dashboard,
    compute_totals,
    update_totals,
)
from closebook.jobs.month import MonthFigures
from closebook.jobs.uploads import store_uploads
from closebook.jobs.workbooks import ingest_uploads
from closebook.operators import checks, reports
from closebook.operators.live import Crm, materialize_booked
from closebook.periods import last_closed_month, month_start
from closebook.session import run_concurrently
from closebook.sources.scratch import Materializer, workspace
from closebook.sources.store import Draft, Store

HEADLINES_TABLE = "delivery_headlines"
REPORTS = {
    "acv_by_geo": reports.acv_by_geo,
    "acv_by_product": reports.acv_by_product,
    "acv_by_new_existing": reports.acv_by_new_existing,
}


def process_delivery(
    store: Store, books: Books, balances: DataFrame, files: DataFrame
) -> DataFrame:
    """Load balances and uploaded files, close the last month, and refresh reports and dashboard.

    Returns the monthly headline metrics with ``state`` "before" and "after", including each month's
    locking upload and failed bookings check count, and the closed month's ``withheld`` metrics. The
    "before" baseline is recorded once per close, so restarts and redeliveries do not change it. All
    downstream outputs are committed atomically, so readers see either the old or the new figures.
    Results unaffected by the deliveries are computed once and reused for both states.
    """
    month = last_closed_month(books.run_date)
    store_uploads(store, books.staged_rows, books.run_date)
    with workspace(store.spark) as materialize:
        previous_books, totals = books.reading(store), None
        previous_books.crm = _filter_crm_for_close(previous_books, materialize)
        if f"{month} before" not in store.snapshot().partitions(HEADLINES_TABLE):
            with store.commit() as draft:
                totals = compute_totals(previous_books, materialize)
                headlines_before = _build_headline_metrics(
                    draft, previous_books, totals, previous_books.unified_facts
                )
                _write_headline_metrics(
                    draft, books, "before", headlines_before, withheld=None
                )
            # Reuse the written tab to avoid recomputing retention over all customers.
            totals = totals._replace(retention=draft.read("tab_retention"))

        load_balances(store, balances)
        ingest_uploads(store, files, books.run_date)
        with store.commit() as draft:
            updated_books = books.reading(store)
            updated_books.crm = previous_books.crm
            if totals is not None:
                totals = update_totals(
                    totals, previous_books, updated_books, materialize
                )
            figures = close.validate_month(draft, updated_books, month, materialize)
            facts = draft.read("unified_facts")
            headlines_after, withheld = run_concurrently(
                store.spark,
                partial(_build_headline_metrics, draft, updated_books, totals, facts),
                partial(_close_and_write_reports, draft, figures, facts),
            )
            _write_headline_metrics(draft, books, "after", headlines_after, withheld)
    return draft.read(HEADLINES_TABLE, [f"{month} before", f"{month} after"])


def _filter_crm_for_close(books: Books, materialize: Materializer) -> Crm:
    """Filter the CRM to live months, plus the last locked and open months that a close validates.

    An upload never unlocks a month, so these deals can also be reused after the deliveries.
    """
    crm = books.crm
    locks = books.locks
    run_date = books.run_date
    deals = crm.deals.filter(
        f"NOT {locks.covers('close_date')} OR {locks.latest().covers('close_date')}"
        f" OR close_date >= {literal(month_start(run_date))}"
    )
    return materialize_booked(crm.with_deals(deals), run_date, materialize)


def _close_and_write_reports(
    draft: Draft, figures: MonthFigures, facts: DataFrame
) -> list[str]:
    """Publish the validated month, write the standard reports, and return the withheld metrics."""
    run_concurrently(
        draft.store.spark,
        partial(close.publish_month, draft, figures),
        partial(
            draft.replace_all,
            {name: build_report(facts) for name, build_report in REPORTS.items()},
        ),
    )
    return sorted(
        row.metric for row in draft.read("withheld_metrics", [figures.month]).collect()
    )


def _build_headline_metrics(
    draft: Draft, books: Books, totals: Totals | None, facts: DataFrame
) -> DataFrame:
    month = last_closed_month(books.run_date)
    reconciliation = checks.acv_history(
        books.approved_facts, books.table("reported_figures")
    )
    headlines, check_results = run_concurrently(
        books.spark,
        partial(refresh_dashboard, draft, books, totals, facts),
        partial(validation.record_check, draft, month, "acv_history", reconciliation),
    )
    failure_counts = check_results.groupBy("period").agg(
        *aliased_columns(n_acv_failed="count_if(NOT passed)")
    )
    joined = headlines.join(draft.read("period_locks"), "period", "left").join(
        failure_counts, "period", "left"
    )
    period_column, source_column, *figure_columns = headlines.columns
    return joined.selectExpr(
        period_column,
        source_column,
        "upload_id",
        *figure_columns,
        "coalesce(n_acv_failed, 0) AS n_acv_failed",
    )


def _write_headline_metrics(
    draft: Draft,
    books: Books,
    state: str,
    headlines: DataFrame,
    withheld: list[str] | None,
) -> None:
    month = last_closed_month(books.run_date)
    withheld_column = when(col("period") == month, lit(withheld).cast("array<string>"))
    output_df = headlines.selectExpr(f"{literal(state)} AS state", "*").withColumn(
        "withheld", withheld_column
    )
    draft.replace_partition(HEADLINES_TABLE, f"{month} {state}", output_df)
