"""Apply Finance's overrides to the live facts."""

import logging

from pyspark.sql import DataFrame

from closebook.operators import overrides
from closebook.sources.scratch import materialize
from closebook.sources.store import Store

log = logging.getLogger(__name__)


def merge_overrides(
    store: Store, facts: DataFrame, approved_amounts: DataFrame, overwrites: DataFrame
) -> DataFrame:
    """Write and return ``adjusted_facts``, recording ``unmatched_decisions`` in the same commit."""
    decisions = materialize(overrides.latest_decisions(approved_amounts, overwrites))
    with store.commit() as draft:
        adjusted_facts = draft.replace(
            "adjusted_facts", overrides.apply_overrides(facts, decisions)
        )
        draft.replace(
            "unmatched_decisions",
            overrides.unmatched_decisions(adjusted_facts, decisions),
        )
    if n_unmatched := draft.read("unmatched_decisions").count():
        log.warning(
            "%d of Finance's decisions concern deals that are not booked", n_unmatched
        )
    return adjusted_facts
