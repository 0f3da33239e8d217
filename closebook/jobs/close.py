"""Month-end close pipeline, from ingesting uploads to publishing figures."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from closebook.books import Books
from closebook.errors import PublishBlockedError
from closebook.functions.sql import literal, aliased_columns
from closebook.jobs import uploads, validation
from closebook.jobs.month import MonthFigures
from closebook.operators.frames import union_by_name
from closebook.session import run_concurrently
from closebook.sources.scratch import Materializer, workspace
from closebook.sources.store import Draft, Store

log = logging.getLogger(__name__)

# Headline figures per metric, as aggregate expressions over that metric's report.
FIGURES = {
    "acv_history": {"closed_acv": "coalesce(sum(total_acv_usd), 0)"},
    "acv_live": {"open_acv": "coalesce(sum(total_acv_usd), 0)"},
    "arr": {"arr": "coalesce(sum(arr), 0)"},
    "retention": {"grr": "max(grr)", "nrr": "max(nrr)"},
    "headcount": {"headcount": "coalesce(sum(headcount), 0)"},
}


def close_month(store: Store, books: Books, month: date) -> DataFrame:
    """Ingest uploads, merge the facts, run all checks, and publish the metrics that pass.

    Returns every figure with its validation result. A failing metric is logged as an error and
    recorded in ``withheld_metrics`` without blocking the others. Each step is a single idempotent
    commit and publishing comes last, so an interrupted close is safe to rerun.
    """
    uploads.store_uploads(store, books.staged_rows, books.run_date)
    with workspace(store.spark) as materialize:
        with store.commit() as draft:
            figures = validate_month(draft, books.reading(store), month, materialize)
        with store.commit() as draft:
            return publish_month(draft, figures)


def write_unified_facts(draft: Draft, books: Books) -> DataFrame:
    """Overwrite ``unified_facts``, rebalancing to avoid small files and split large months."""
    return draft.replace(
        "unified_facts", books.unified_facts.hint("rebalance", "period"), "period"
    )


def validate_month(
    draft: Draft, books: Books, month: date, materialize: Materializer
) -> MonthFigures:
    """Write the unified facts, compute the month's figures, and run the publish gate on them."""
    figures = MonthFigures(
        books, month, partial(write_unified_facts, draft, books), materialize
    )
    validation.run_publish_gate(draft, figures)
    return figures


def publish_month(draft: Draft, figures: MonthFigures) -> DataFrame:
    """Publish the metrics that passed validation, unpublish the rest, and return all figures."""
    month = figures.month
    reports_by_metric = figures.reports()
    gate_results = draft.read(validation.GATE_TABLE, [month])
    block_reasons = validation.get_block_reasons(gate_results.collect())
    figures_with_status = (
        _stack_figures(reports_by_metric)
        .join(gate_results, "metric")
        .selectExpr(
            "close_month",
            "figure",
            "metric",
            "computed_value",
            "publishable AS published",
            "IF(publishable, computed_value, NULL) AS published_value",
            "n_failed",
        )
    )
    summary = draft.replace_partition("close_summary", month, figures_with_status)
    published = summary.filter("published").select(
        "close_month", "figure", "published_value"
    )
    failures = gate_results.filter("NOT publishable")
    for metric in block_reasons:
        validation.unpublish_metric(draft, month, metric)
    run_concurrently(
        draft.store.spark,
        partial(draft.replace_partition, "published_figures", month, published),
        partial(draft.replace_partition, "withheld_metrics", month, failures),
        *(
            partial(validation.publish, draft, month, metric, report)
            for metric, report in reports_by_metric.items()
            if metric not in block_reasons
        ),
    )
    if block_reasons:
        log.error(
            "The close of %s is incomplete. %s",
            f"{month:%Y-%m}",
            PublishBlockedError(block_reasons),
        )
    return summary.drop("close_month")


def _stack_figures(reports_by_metric: dict[str, DataFrame]) -> DataFrame:
    metric_dfs = []
    for metric, figures in FIGURES.items():
        map_entries = ", ".join(
            f"'{figure}', double({expr})" for figure, expr in figures.items()
        )
        metric_dfs.append(
            reports_by_metric[metric].agg(
                *aliased_columns(metric=literal(metric), figures=f"map({map_entries})")
            )
        )
    return union_by_name(*metric_dfs).selectExpr(
        "metric", "explode(figures) AS (figure, computed_value)"
    )
