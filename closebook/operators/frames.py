"""Helpers for combining DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The library uses a union followed by a group-by in place of a full outer join: it needs one
    shuffle, allows map-side aggregation, and matches null keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def adjust_totals(
    totals: DataFrame,
    keys: Sequence[str],
    plus: DataFrame,
    minus: DataFrame | None = None,
) -> DataFrame:
    """Add ``plus`` to and subtract ``minus`` from ``totals`` by key, in every non-key column."""
    measures = {name: dtype for name, dtype in totals.dtypes if name not in keys}
    terms = [totals, plus]
    if minus is not None:
        terms.append(
            minus.selectExpr(*keys, *(f"-{name} AS {name}" for name in measures))
        )
    sums = {name: f"CAST(sum({name}) AS {dtype})" for name, dtype in measures.items()}
    return union_by_name(*terms).groupBy(*keys).agg(*aliased_columns(**sums))
