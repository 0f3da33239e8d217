"""Count the descendants of each node in a hierarchy without building the transitive closure.

A chain of n nodes has about n * n / 2 ancestor-descendant pairs. Pointer jumping keeps one row per
node instead, and propagates its running totals to the ancestor 1, 2, 4, ... hops above it.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.ordering import with_running_aggregates
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer, materialize, workspace


def count_descendants(nodes: DataFrame) -> DataFrame:
    """Count the descendants flagged ``counted`` for each ``id, parent, counted`` node that has any.

    ``direct`` counts children and ``total`` all descendants; ``depth`` is the maximum shortest-path
    distance from any of them. Nodes in a cycle are descendants of each other but not of themselves.
    """
    with workspace(nodes.sparkSession) as checkpoint:
        subtrees = materialize(_subtree_counts(_pointer_jump(nodes, checkpoint)))
    counts = union_by_name(
        subtrees.filter("NOT on_loop"), _add_cycle_counts(subtrees.filter("on_loop"))
    )
    return counts.filter("total > 0").selectExpr("id", "direct", "total", "depth")


def _subtree_counts(state: DataFrame) -> DataFrame:
    """Compute subtree totals that exclude cycle edges, and flag cycle nodes as ``on_loop``."""
    cycle_nodes = state.filter("next IS NOT NULL").selectExpr(
        "next AS id", "true AS on_loop"
    )
    flagged = state.join(cycle_nodes.distinct(), "id", "left").fillna(
        {"on_loop": False}
    )

    # Totals propagated around a cycle are overcounted, so only use those of non-cycle children.
    child_totals = (
        flagged.filter("parent <> id")
        .groupBy(*aliased_columns(id="parent"))
        .agg(
            *aliased_columns(
                direct="count_if(counted)",
                total="sum(IF(on_loop, 0, gathered))",
                depth="max(IF(on_loop, NULL, height)) + 1",
            )
        )
    )
    return flagged.join(child_totals, "id", "left").fillna(0, ["direct", "total"])


def _pointer_jump(nodes: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Double the stride until every node's path has passed a root or completed a cycle.

    ``gathered`` is the number of counted nodes less than one stride below a node, itself included,
    and ``height`` is the distance to the farthest of them. On termination ``next`` is null or on a
    cycle, and every cycle node is some node's ``next``. For a cycle node, ``lowest`` is the
    smallest id in its cycle and ``to_lowest`` is the number of hops to it.
    """
    state = nodes.selectExpr(
        "*",
        "parent AS next",
        "id AS lowest",
        "0L AS to_lowest",
        "false AS circled",
        "IF(counted, 1L, 0L) AS gathered",
        "IF(counted, 0L, NULL) AS height",
    )
    stride = 1
    while True:
        successors = state.selectExpr(
            "id AS next", "struct(next, lowest, to_lowest, circled) AS ahead"
        )
        propagated = (
            state.filter("next IS NOT NULL")
            .groupBy(*aliased_columns(id="next"))
            .agg(
                *aliased_columns(
                    more="try_sum(gathered)", higher=f"max(height) + {stride}"
                )
            )
        )
        joined = lookup_join(state, successors, ["next"], "left", "id").join(
            propagated, "id", "left"
        )
        next_state = joined.selectExpr(
            *nodes.columns,
            "ahead.next",
            "least(lowest, ahead.lowest) AS lowest",
            f"IF(ahead.lowest < lowest, ahead.to_lowest + {stride}, to_lowest) AS to_lowest",
            "(ahead.circled OR ahead.lowest = lowest) IS TRUE AS circled",
            "try_add(gathered, coalesce(more, 0)) AS gathered",
            "greatest(height, higher) AS height",
        )
        state = checkpoint(next_state)
        if state.filter("next IS NOT NULL AND NOT circled").isEmpty():
            return state
        stride *= 2


def _add_cycle_counts(cycle_nodes: DataFrame) -> DataFrame:
    """Add the other nodes of the same cycle, and their subtrees, to each cycle node's counts.

    ``reach`` is the distance from the deepest counted node in a subtree to the cycle's smallest id.
    Paths from cycle nodes farther from that id pass through the current node before reaching it;
    paths from nearer ones must wrap around through the smallest id first. Scanning the cycle in
    both directions finds the maximum reach for each case.
    """
    scans = cycle_nodes.selectExpr(
        "*",
        "to_lowest + greatest(depth, IF(counted, 0, NULL)) AS reach",
        "explode(array(1, -1)) AS direction",
    ).selectExpr("*", "to_lowest * direction AS position")
    running_aggregates = with_running_aggregates(
        scans,
        ["lowest", "direction"],
        ["position"],
        farthest=("max", "reach"),
        members=("sum", "1"),
        nodes=("sum", "total + int(counted)"),
    )
    distance_sql = "farthest_before - to_lowest + IF(direction = 1, members_overall, 0)"
    return running_aggregates.groupBy("id", "direct").agg(
        *aliased_columns(
            total="max(nodes_overall - int(counted))",
            depth=f"max(greatest(depth, {distance_sql}))",
        )
    )
