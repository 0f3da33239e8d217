"""Log validation results and use them to gate which metrics can be published."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from closebook.errors import PublishBlockedError
from closebook.functions.sql import literal
from closebook.jobs.month import MonthFigures
from closebook.operators import gate
from closebook.operators.frames import union_by_name
from closebook.session import run_concurrently
from closebook.sources.store import Draft, Snapshot

LOG_TABLE = "validation_log"
GATE_TABLE = "publish_gate"

# Maps each check to the metric it validates.
METRIC_BY_CHECK = {
    "acv_history": "acv_history",
    "overrides_settled": "acv_history",
    "live_vs_flash": "acv_live",
    "fx_coverage": "acv_live",
    "arr_total": "arr",
    "watchlist": "arr",
    "retention": "retention",
    "headcount": "headcount",
}


def record_check(
    draft: Draft, close_month: date, check: str, results: DataFrame
) -> DataFrame:
    """Write a standalone check's results to ``check_<name>``, then log and return them.

    Overwrites the check's previous standalone run for the close month. Does not affect the gate.
    """
    stored_results = draft.replace_partition(f"check_{check}", close_month, results)
    _log_check_results(draft, close_month, check, stored_results, gating=False)
    return stored_results


def run_publish_gate(draft: Draft, figures: MonthFigures) -> DataFrame:
    """Run and log all checks for a close, then write and return each metric's gate result.

    A rerun overwrites the month's log entries and gate results.
    """

    def run_check(check: str, get_results: Callable[[], DataFrame]) -> DataFrame:
        return _log_check_results(
            draft, figures.month, check, get_results(), gating=True
        )

    tasks = (partial(run_check, *item) for item in figures.checks().items())
    log_entries = run_concurrently(draft.store.spark, *tasks)
    gate_results = gate.summarize_validation(union_by_name(*log_entries)).withColumn(
        "close_month", lit(figures.month)
    )
    return draft.replace_partition(GATE_TABLE, figures.month, gate_results).drop(
        "close_month"
    )


def get_block_reasons(
    gate_results: Iterable[Row], metrics: Iterable[str] = gate.METRICS
) -> dict[str, str]:
    """Map each blocked metric to the reason it cannot be published."""
    results_by_metric = {row.metric: row for row in gate_results if row.n_checks}
    reasons = {}
    for metric in metrics:
        result = results_by_metric.get(metric)
        if result is None:
            reasons[metric] = "not checked"
        elif not result.publishable:
            reasons[metric] = f"{result.n_failed} of {result.n_checks} checks failed"
    return reasons


def require_publishable(
    snapshot: Snapshot, close_month: date, metrics: Iterable[str] = gate.METRICS
) -> None:
    """Raise ``PublishBlockedError`` listing any metrics that failed or were not checked that month."""
    gate_results = (
        snapshot.read(GATE_TABLE, [close_month]).collect()
        if GATE_TABLE in snapshot.tables
        else []
    )
    if reasons := get_block_reasons(gate_results, metrics):
        raise PublishBlockedError(reasons)


def publish(draft: Draft, close_month: date, metric: str, report: DataFrame) -> None:
    """Write a metric's monthly report to ``published_<metric>``, or raise if the gate blocks it."""
    require_publishable(draft, close_month, [metric])
    report_with_month = report.withColumn("close_month", lit(close_month))
    draft.replace_partition(f"published_{metric}", close_month, report_with_month)


def unpublish_metric(draft: Draft, close_month: date, metric: str) -> None:
    """Drop the month's partition from ``published_<metric>``, if present."""
    draft.forget(f"published_{metric}", [close_month])


def _log_check_results(
    draft: Draft, close_month: date, check: str, results: DataFrame, gating: bool
) -> DataFrame:
    log_entries = gate.to_log_entries(
        check, METRIC_BY_CHECK[check], results
    ).selectExpr(f"{literal(close_month)} AS close_month", f"{gating} AS gating", "*")
    scope = "gate" if gating else "alone"
    return draft.replace_partition(
        LOG_TABLE, f"{close_month} {scope} {check}", log_entries
    )
