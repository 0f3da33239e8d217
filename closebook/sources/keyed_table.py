"""A merge-on-read table that supports upserts at a cost proportional to the size of the change.

CRM changes affect every month of history, so overwriting the affected partitions would rewrite
nearly the whole table for each batch. Instead, a merge only appends a patch. Readers filter out
superseded rows, and patches are compacted into the base table once they are too large or numerous.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.session import estimated_bytes
from closebook.sources.store import Draft, Snapshot

MAX_PATCH_FRACTION = 0.25
MAX_PATCHES = 256


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as ``<name>_base`` and ``<name>_patches``. Keys need not be unique."""

    name: str
    key: str
    partition_by: str | None = None

    @property
    def base(self) -> str:
        """Name of the base table, which holds the rows as of the last compaction."""
        return f"{self.name}_base"

    @property
    def _patches(self) -> str:
        return f"{self.name}_patches"

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table with all patches applied."""
        base = snapshot.read(self.base)
        if self._patches not in snapshot.tables:
            return base
        patches = snapshot.read(self._patches)
        latest_patches = patches.groupBy(self.key).agg(
            *aliased_columns(patch_no="max(patch_no)")
        )
        upserts = patches.filter("NOT removed").join(
            latest_patches, [self.key, "patch_no"], "left_semi"
        )
        unchanged = base.join(latest_patches, self.key, "left_anti")
        return unchanged.unionByName(upserts.drop("patch_no", "removed")).selectExpr(
            base.columns
        )

    def merge(
        self, draft: Draft, upserts: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Upsert rows, replacing all stored rows whose key is in ``upserts`` or ``keys``."""
        if self._is_due(draft):
            self.fold(draft)
        patch_no = draft.notes.get(self._patches, 0) + 1
        patch = upserts.selectExpr("*", "false AS removed")
        if keys is not None:
            tombstones = keys.selectExpr(self.key, "true AS removed")
            patch = patch.unionByName(tombstones, allowMissingColumns=True)
        draft.append(self._patches, patch.selectExpr("*", f"{patch_no} AS patch_no"))
        draft.notes[self._patches] = patch_no

    def fold(self, draft: Draft) -> None:
        """Compact the patches into the base table without changing the table's logical contents."""
        if self._patches not in draft.tables:
            return
        merged = self.read(draft)
        if self.partition_by:
            merged = merged.hint("rebalance", self.partition_by)
        draft.replace(self.base, merged, self.partition_by)
        draft.forget(self._patches)
        draft.notes[self._patches] = 0

    def _is_due(self, snapshot: Snapshot) -> bool:
        if self._patches not in snapshot.tables:
            return False
        max_patch_bytes = MAX_PATCH_FRACTION * estimated_bytes(snapshot.read(self.base))
        too_large = estimated_bytes(snapshot.read(self._patches)) > max_patch_bytes
        return too_large or snapshot.notes[self._patches] >= MAX_PATCHES
