"""Hot key detection and salted joins for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from closebook.functions.sql import literals
from closebook.session import fits_broadcast, memoize

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 1000
MAX_HOT_KEYS = 1000

HotKeyProvider = Callable[[], str | None]


def hot_key_test(df: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate matching the most frequent keys, or None if there are no hot keys.

    Frequencies are estimated from a sample, which affects only partitioning, never the result.
    A key excluded by ``MAX_HOT_KEYS`` accounts for less than about 0.1% of the rows.
    """
    key_hash = f"xxhash64({', '.join(f'string({key})' for key in keys)})"
    sample = df.selectExpr(f"{key_hash} AS fingerprint").sample(SAMPLE_FRACTION, seed=0)
    key_counts = sample.groupBy("fingerprint").count()
    frequent_keys = key_counts.filter(f"count >= {MIN_HOT_ROWS * SAMPLE_FRACTION}")
    top_keys = frequent_keys.orderBy(desc("count")).take(MAX_HOT_KEYS)
    if not top_keys:
        return None
    return f"{key_hash} IN ({literals(row.fingerprint for row in top_keys)})"


def lazy_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeyProvider:
    """Return a provider that runs ``hot_key_test`` on first use and caches it for later joins."""
    return memoize(lambda: hot_key_test(df, keys))


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: str,
    hot_keys: HotKeyProvider | None = None,
) -> DataFrame:
    """Join a large DataFrame to a dimension with few rows per key (inner, left or left semi).

    The dimension is broadcast if it fits the broadcast threshold. Otherwise a shuffle join is
    used: hot keys are salted across all partitions, and only their dimension rows are replicated.
    The salt is a hash of ``spread_by``, one or more columns that vary within a key, so
    partitioning is deterministic across task retries. Pass ``hot_keys`` to reuse the source
    table's hot keys; by default they are detected by sampling ``df``.
    """
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), list(keys), how)
    is_hot_key = hot_keys() if hot_keys else hot_key_test(df, keys)
    if is_hot_key is None:
        return df.join(dimension, list(keys), how)
    num_salts = f"IF({is_hot_key}, {_salt_count(df)}, 1)"
    salted = df.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {num_salts})) AS salt"
    )
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _salt_count(df: DataFrame) -> int:
    """Return the number of salts: several per shuffle partition, to allow for hash collisions."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
