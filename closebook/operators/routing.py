"""Select each month's facts from the source assigned by the lock table."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from closebook.catalog import FACT_COLUMNS, FX_COLUMNS
from closebook.functions.sql import literal, literals
from closebook.operators.frames import union_by_name
from closebook.operators.live import Crm, live_facts
from closebook.operators.reports import with_period
from closebook.periods import month_end


class LockedSpan(NamedTuple):
    """Consecutive months that are locked to one upload."""

    first_day: date
    last_day: date
    upload_id: int


@dataclass(frozen=True)
class Locks:
    """The lock table as sorted date ranges.

    A lock table has at most one row per calendar month, so it is small enough to collect and inline
    as literals. Unlike a join, literal predicates are pushed down to the scans, which then skip
    files from superseded uploads and CRM deals in locked months.
    """

    spans: tuple[LockedSpan, ...]

    @classmethod
    def of(cls, lock_table: DataFrame) -> "Locks":
        """Build locks from a ``period, upload_id`` table. Months without an upload are live."""
        rows = lock_table.select("period", "upload_id").collect()
        spans = (
            LockedSpan(period, month_end(period), upload_id)
            for period, upload_id in rows
            if upload_id is not None
        )
        return cls(_merge_adjacent_spans(sorted(spans)))

    @property
    def upload_ids(self) -> list[int]:
        """The sorted IDs of uploads with at least one locked month."""
        return sorted({span.upload_id for span in self.spans})

    def covers(self, date_expr: str) -> str:
        """Return a SQL predicate that tests whether ``date_expr`` falls in a locked month."""
        date_ranges = _merge_adjacent_spans(
            span._replace(upload_id=0) for span in self.spans
        )
        predicates = (
            f"{date_expr} BETWEEN {literal(start)} AND {literal(end)}"
            for start, end, _ in date_ranges
        )
        return f"({' OR '.join(predicates) or 'false'})"

    def for_month(self, period: date) -> "Locks":
        """Return only the lock for the given month, if any."""
        matching_spans = (
            span for span in self.spans if span.first_day <= period <= span.last_day
        )
        return Locks(
            tuple(
                LockedSpan(period, month_end(period), span.upload_id)
                for span in matching_spans
            )
        )

    def up_to(self, period: date) -> "Locks":
        """Return the locks up to and including the given month."""
        cutoff = month_end(period)
        matching_spans = (span for span in self.spans if span.first_day <= cutoff)
        return Locks(
            tuple(
                span._replace(last_day=min(span.last_day, cutoff))
                for span in matching_spans
            )
        )

    def latest(self) -> "Locks":
        """Return only the lock for the latest locked month."""
        return (
            self.for_month(self.spans[-1].last_day.replace(day=1))
            if self.spans
            else self
        )


def approved_facts(flash: DataFrame, locks: Locks) -> DataFrame:
    """Return flash facts whose month is locked to their own upload, with ``period`` added."""
    if not locks.spans:
        return with_period(flash.filter("false"))
    values = ", ".join(f"({literals(span)})" for span in locks.spans)
    spans = flash.sparkSession.sql(
        f"VALUES {values} AS spans(first_day, last_day, holder)"
    )
    candidate_facts = flash.filter(f"upload_id IN ({literals(locks.upload_ids)})")
    join_condition = expr("upload_id = holder AND eom >= first_day AND eom <= last_day")
    return with_period(
        candidate_facts.join(broadcast(spans), join_condition, "left_semi")
    )


def in_locked_months(crm: Crm, locks: Locks) -> Crm:
    """Return a ``Crm`` filtered to deals that close in a locked month."""
    return crm.with_deals(crm.deals.filter(locks.covers("close_date")))


def unified_facts(
    flash: DataFrame, crm: Crm, locks: Locks, run_date: date
) -> DataFrame:
    """Union approved facts for locked months (even empty ones) with live facts for other months."""
    unlocked_crm = crm.with_deals(crm.deals.filter(f"NOT {locks.covers('close_date')}"))
    combined = union_by_name(
        approved_facts(flash, locks), live_facts(unlocked_crm, run_date)
    )
    return combined.selectExpr("period", "upload_id", *FACT_COLUMNS, *FX_COLUMNS)


def _merge_adjacent_spans(spans: Iterable[LockedSpan]) -> tuple[LockedSpan, ...]:
    """Merge adjacent spans that belong to the same upload. The input must be sorted."""
    merged: list[LockedSpan] = []
    for span in spans:
        previous = merged[-1] if merged else None
        if (
            previous
            and previous.upload_id == span.upload_id
            and (span.first_day - previous.last_day).days == 1
        ):
            merged[-1] = previous._replace(last_day=span.last_day)
        else:
            merged.append(span)
    return tuple(merged)
