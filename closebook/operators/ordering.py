"""Running aggregates over groups that are too large for one task to sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.sql import aliased_columns
from closebook.sources.scratch import materialize

# SQL templates that merge the aggregate of preceding blocks with that of the current block.
_COMBINE = {"sum": "coalesce({0}, 0) + coalesce({1}, 0)", "max": "greatest({0}, {1})"}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **measures: tuple[str, str],
) -> DataFrame:
    """Add per-group window aggregates without shuffling a whole group into one partition.

    Each measure is a pair of ``"sum"`` or ``"max"`` and a SQL expression. It adds
    ``<name>_before``, over the group's preceding rows in ``order_by`` order, and
    ``<name>_overall``, over the whole group. For an empty frame, the sum is 0 and the maximum is
    null. Keys must not be null.

    Rows are range-partitioned into evenly sized blocks. Each block computes its own window, offset
    by the subtotals of the preceding blocks. A group has at most one block per partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    # Range bounds are sampled, so materialize the blocks to keep both reads below consistent.
    blocks = materialize(partitioned.selectExpr("*", "spark_partition_id() AS block"))

    agg_exprs = {
        name: f"{agg_func}({expr})" for name, (agg_func, expr) in measures.items()
    }
    subtotals = blocks.groupBy(*keys, "block").agg(*aliased_columns(**agg_exprs))
    group_window = Window.partitionBy(*keys)
    preceding_blocks = _preceding(group_window.orderBy("block"))
    preceding_rows = _preceding(Window.partitionBy(*keys, "block").orderBy(*order_by))

    cross_block_columns = {}
    local_columns = {}
    output_exprs = []
    for name, (agg_func, _) in measures.items():
        cross_block_columns[f"{name}_carried"] = F.expr(f"{agg_func}({name})").over(
            preceding_blocks
        )
        cross_block_columns[f"{name}_overall"] = F.expr(f"{agg_func}({name})").over(
            group_window
        )
        local_columns[f"{name}_local"] = F.expr(agg_exprs[name]).over(preceding_rows)
        before_expr = _COMBINE[agg_func].format(f"{name}_carried", f"{name}_local")
        output_exprs += [f"{before_expr} AS {name}_before", f"{name}_overall"]

    offsets = subtotals.withColumns(cross_block_columns).drop(*measures)
    joined = blocks.withColumns(local_columns).join(offsets, [*keys, "block"])
    return joined.selectExpr(*df.columns, *output_exprs)


def _preceding(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
