"""Bloom filter joins that prefilter a large table during its scan, for key sets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from closebook.functions.sql import aliased_columns

MAX_WORDS = 1 << 21
_BITS_PER_KEY = 5


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` may occur in ``keys_df``, without shuffling ``df``.

    The keys populate a Bloom filter of 64-bit words. Only non-zero words are broadcast: at most
    one per key, and never more than ``MAX_WORDS``. Up to ten million keys, the false positive rate
    is at most about 1%. It rises with more keys, but there are never false negatives.
    """
    return _bloom_join(df, keys_df, key, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _bloom_join(df, keys_df, key, "left_anti")


def _bloom_join(df: DataFrame, keys_df: DataFrame, key: str, how: str) -> DataFrame:
    key_hash = f"xxhash64(bigint({key}))"
    word_index = f"pmod(shiftright({key_hash}, 32), {MAX_WORDS})"
    bit_positions = (
        f"int(shiftright({key_hash}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    bloom = keys_df.groupBy(*aliased_columns(bloom_word=word_index)).agg(
        *aliased_columns(bloom_bits=f"bit_or({mask})")
    )
    join_condition = expr(f"bloom_word = {word_index} AND ({mask}) & ~bloom_bits = 0")
    return df.join(broadcast(bloom), join_condition, how)
