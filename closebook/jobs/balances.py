"""Load upstream ARR balances into a table partitioned by balance date."""

from pyspark.sql import DataFrame

from closebook.sources.store import Snapshot, Store

TABLE = "arr_balances"


def load_balances(store: Store, balances: DataFrame) -> Snapshot:
    """Overwrite the partitions for the dates in ``balances``, leaving all others unchanged."""
    with store.commit() as draft:
        draft.replace_partitions(TABLE, balances, "balance_date")
    return draft


def read_latest_balances(store: Store) -> DataFrame:
    """Read the latest committed date partition without listing or opening any other's files."""
    snapshot = store.snapshot()
    return snapshot.read(TABLE, snapshot.partitions(TABLE)[-1:])
