"""Deal versioning from an extract and a feed of late, duplicate or out-of-order changes.

Versions are ordered by ``modified_at``. On a tie, a change takes precedence over the extracted row,
whose ``change_id`` is null, and then the highest ``change_id`` is used.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from closebook.errors import HistoryError
from closebook.functions.dates import utc_date
from closebook.functions.money import CENTS_TOTAL, row_total
from closebook.functions.sql import aliased_columns
from closebook.functions.stages import STATUS
from closebook.operators.frames import union_by_name
from closebook.operators.skew import hot_key_test

DEAL_KEY = "opportunity_id"
TRANSITION_KEY = ("move_date", "from_status", "to_status")

# Structs compare field by field with nulls first, which matches the version ordering.
_VERSION_ORDER = "struct(modified_at, change_id)"


def as_versions(extract: DataFrame) -> DataFrame:
    """Add a null ``change_id`` to distinguish extracted rows from change records."""
    return extract.selectExpr("*", "CAST(NULL AS BIGINT) AS change_id")


def changes_as_of(changes: DataFrame, as_of: date) -> DataFrame:
    """Return the changes published to the feed by the end of the given UTC day."""
    return changes.filter(
        f"published_at < TIMESTAMP '{as_of + timedelta(days=1)} 00:00:00Z'"
    )


def deals_as_of(extract: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Rebuild each deal as known at the end of a UTC day, which must not precede the extract."""
    extract_date = extract.selectExpr(utc_date("max(modified_at)")).first()[0]
    if extract_date and as_of < extract_date:
        raise HistoryError(
            f"The extract holds edits of {extract_date}, so {as_of} cannot be rebuilt"
        )
    return current_deals(extract, changes_as_of(changes, as_of))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each deal. Map-side aggregation limits skew from hot keys."""
    latest = versions.groupBy(DEAL_KEY).agg(
        *aliased_columns(version=f"max_by(struct(*), {_VERSION_ORDER})")
    )
    return latest.selectExpr("version.*")


def unapplied_edits(changes: DataFrame, existing_versions: DataFrame) -> DataFrame:
    """Return each deal's latest change, unless an existing version is at least as recent."""
    matched = existing_versions.join(
        changes.select(DEAL_KEY).distinct(), DEAL_KEY, "left_semi"
    )
    high_water_marks = matched.groupBy(DEAL_KEY).agg(
        *aliased_columns(known_stamp=f"max({_VERSION_ORDER})")
    )
    latest_changes = latest_versions(changes.drop("published_at")).join(
        high_water_marks, DEAL_KEY, "left"
    )
    return latest_changes.filter(
        f"known_stamp IS NULL OR {_VERSION_ORDER} > known_stamp"
    ).drop("known_stamp")


def latest_versions_for(versions: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the latest version of each deal that appears in ``deals``."""
    return latest_versions(versions.join(deals.select(DEAL_KEY), DEAL_KEY, "left_semi"))


def current_deals(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the extract, keeping the latest version. Only changed deals are grouped."""
    extracted = as_versions(extract)
    latest_changes = latest_versions(changes.drop("published_at"))
    unchanged = extracted.join(latest_changes, DEAL_KEY, "left_anti")
    changed = latest_versions(
        union_by_name(
            extracted.join(latest_changes, DEAL_KEY, "left_semi"), latest_changes
        )
    )
    return union_by_name(unchanged, changed)


def version_history(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each deal, with version numbers and validity intervals."""
    state_expr = f"""struct(
        change_id, stage, close_date, currency, is_deleted,
        CAST({row_total()} AS {CENTS_TOTAL}) AS native_total
    )"""
    versions = union_by_name(as_versions(extract), changes).selectExpr(
        DEAL_KEY, "modified_at", "change_id", f"{state_expr} AS state"
    )
    return _sequence_versions(versions).selectExpr(
        DEAL_KEY, "int(version_no)", "modified_at AS valid_from", "valid_to", "state.*"
    )


def version_statuses(versions: DataFrame) -> DataFrame:
    """Select each version's deal key, ordering columns and status (as ``state``)."""
    return versions.selectExpr(
        DEAL_KEY, "modified_at", "change_id", f"{STATUS} AS state"
    )


def stage_moves(deal_statuses: DataFrame) -> DataFrame:
    """Count changes and distinct deals per UTC day and status transition."""
    transitions = (
        _sequence_versions(deal_statuses)
        .filter("change_id IS NOT NULL")
        .selectExpr(
            DEAL_KEY,
            f"{utc_date('modified_at')} AS move_date",
            "coalesce(previous_state, 'new') AS from_status",
            "state AS to_status",
        )
    )
    grouped = transitions.filter("from_status <> to_status").groupBy(*TRANSITION_KEY)
    return grouped.agg(
        *aliased_columns(n_moves="count(*)", n_deals=f"count(DISTINCT {DEAL_KEY})")
    )


def _sequence_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by deal and timestamp, adding ``version_no``, ``valid_to`` and ``previous_state``.

    Most deals use a single window partition. Hot keys, such as deals that an integration updates
    continuously, are bucketed by minute to avoid skew. One summary row per bucket then supplies
    the row offsets and the lead and lag values across bucket boundaries.
    """
    deduplicated = versions.groupBy(DEAL_KEY, "modified_at").agg(
        *aliased_columns(
            change_id="max(change_id)", state=f"max_by(state, {_VERSION_ORDER})"
        )
    )
    is_hot_key = hot_key_test(versions, [DEAL_KEY]) or "false"
    minute_bucket = "unix_seconds(modified_at) DIV 60"
    bucketed = deduplicated.selectExpr(
        "*", f"IF({is_hot_key}, {minute_bucket}, 0) AS slice"
    )

    bucket_window = f"OVER (PARTITION BY {DEAL_KEY}, slice ORDER BY modified_at)"
    ranked = bucketed.selectExpr(
        "*",
        f"row_number() {bucket_window} AS position",
        f"lead(modified_at) {bucket_window} AS next_time",
        f"lag(state) {bucket_window} AS last_state",
    )
    bucket_summaries = (
        bucketed.filter(is_hot_key)
        .groupBy(DEAL_KEY, "slice")
        .agg(
            *aliased_columns(
                n="count(*)",
                opens="min(modified_at)",
                closing="max_by(state, modified_at)",
            )
        )
    )
    deal_window = f"OVER (PARTITION BY {DEAL_KEY} ORDER BY slice)"
    bucket_boundaries = bucket_summaries.selectExpr(
        DEAL_KEY,
        "slice",
        f"sum(n) {deal_window} - n AS n_before",
        f"lead(opens) {deal_window} AS next_opens",
        f"lag(closing) {deal_window} AS last_closing",
    )
    return ranked.join(bucket_boundaries, [DEAL_KEY, "slice"], "left").selectExpr(
        *deduplicated.columns,
        "position + coalesce(n_before, 0) AS version_no",
        "coalesce(next_time, next_opens) AS valid_to",
        "coalesce(last_state, last_closing) AS previous_state",
    )
