"""Look up the extracted state of a batch's deals without a full scan of the extract.

The store holds a summary of every extracted deal, sorted by ID and written once per extract. A
batch's IDs are converted to a few range predicates that Parquet evaluates against page statistics,
so a small batch reads only the pages containing its deals. A batch spread across the whole ID
range scans all summaries, but still shuffles only those of its own deals.
"""

from itertools import pairwise

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.operators.bloom import bloom_semi_join
from closebook.operators.frames import union_by_name
from closebook.operators.live import with_total
from closebook.operators.versions import DEAL_KEY, as_versions
from closebook.sources.files import input_fingerprint
from closebook.sources.store import Draft

SUMMARY_COLUMNS = (
    DEAL_KEY,
    "modified_at",
    "change_id",
    "account_id",
    "close_date",
    "period",
    "stage",
    "currency",
    "is_deleted",
    "native_total",
)
MAX_RANGES = 64

_ID_BUCKETS = 4096


def summarize_versions(versions: DataFrame) -> DataFrame:
    """Project deal versions to their summary columns, including ordering keys, status and total."""
    return with_total(versions).select(*SUMMARY_COLUMNS)


class DealIndex:
    """An index of deal summaries for one extract, written by the first batch that needs it."""

    def __init__(self, extract: DataFrame, table: str = "deal_outlines"):
        self._extract, self._table = extract, table
        self._signature = input_fingerprint(extract)

    def known(
        self, draft: Draft, batch: DataFrame, changes_table: str | None = None
    ) -> DataFrame:
        """Return all summaries of the batch's deals from the extract and ``changes_table``.

        The result may include a few other deals due to Bloom filter false positives.
        """
        if draft.notes.get(self._table) != self._signature:
            draft.replace_clustered(
                self._table, summarize_versions(as_versions(self._extract)), DEAL_KEY
            )
            draft.notes[self._table] = self._signature
        tables = [
            table for table in (self._table, changes_table) if table in draft.tables
        ]
        summaries = union_by_name(
            *(summarize_versions(draft.read(table)) for table in tables)
        )
        return bloom_semi_join(
            summaries.filter(_build_range_predicate(_compute_id_ranges(batch))),
            batch,
            DEAL_KEY,
        )


def _compute_id_ranges(batch: DataFrame) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` ranges covering the batch's IDs, split at the widest gaps."""
    min_id, max_id = batch.selectExpr(f"min({DEAL_KEY})", f"max({DEAL_KEY})").first()
    if min_id is None:
        return []
    buckets = batch.groupBy(
        *aliased_columns(cell=f"{DEAL_KEY} DIV {(max_id - min_id) // _ID_BUCKETS + 1}")
    )
    bucket_ranges = sorted(
        buckets.agg(*aliased_columns(first=f"min({DEAL_KEY})", last=f"max({DEAL_KEY})"))
        .dropna()
        .collect()
    )
    gaps = [(left.last, right.first) for left, right in pairwise(bucket_ranges)]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    if 4 * sum(end - start for start, end in widest_gaps) < max_id - min_id:
        # Too little data would be skipped to justify evaluating many range predicates per row.
        widest_gaps = []
    bounds = [min_id, *(bound for gap in sorted(widest_gaps) for bound in gap), max_id]
    return list(zip(bounds[::2], bounds[1::2]))


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    return (
        " OR ".join(
            f"({DEAL_KEY} >= {low} AND {DEAL_KEY} <= {high})" for low, high in ranges
        )
        or "false"
    )
