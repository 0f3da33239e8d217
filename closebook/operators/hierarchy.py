"""Graph algorithms for hierarchies and connected components of any depth, including cycles.

Each traversal doubles its stride per iteration, so a path of n edges takes about log2(n)
iterations. Each iteration is written to shared storage and released once the result is written.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer, materialize, workspace


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``id`` by pointer jumping, given one ``id, parent`` row per node.

    The root is the topmost known node on the path, or the smallest id in the cycle that the path
    enters. Each node tracks its traversed path: the ``last`` and ``lowest`` node on it, and the
    ``next`` one. Each iteration appends the path of ``next``. If both paths have the same lowest
    node, it was visited twice with no smaller id in between, so it is the cycle's minimum.
    """
    with workspace(nodes.sparkSession) as checkpoint:
        return materialize(_walk_to_roots(nodes, checkpoint))


def _walk_to_roots(nodes: DataFrame, checkpoint: Materializer) -> DataFrame:
    frontier = nodes.selectExpr(
        "id",
        "id AS last",
        "id AS lowest",
        "parent AS next",
        "IF(parent IS NULL, id, NULL) AS root",
    )
    resolved = []
    while True:
        successors = union_by_name(frontier, *resolved).selectExpr(
            "id AS next", "struct(last, lowest, next, root) AS ahead"
        )
        resolved.append(frontier.filter("root IS NOT NULL"))
        joined = lookup_join(
            frontier.filter("root IS NULL"),
            successors,
            ["next"],
            "left",
            spread_by="id",
        )
        root_sql = """CASE
            WHEN ahead IS NULL THEN last
            WHEN ahead.root IS NOT NULL THEN ahead.root
            WHEN ahead.lowest = lowest THEN lowest
        END"""
        extended = joined.selectExpr(
            "id",
            "ahead.last",
            "least(lowest, ahead.lowest) AS lowest",
            "ahead.next",
            f"{root_sql} AS root",
        )
        frontier = checkpoint(extended)
        if frontier.filter("root IS NULL").isEmpty():
            return union_by_name(frontier, *resolved).selectExpr("id", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the ``a, b`` edges with the smallest id in its component as ``root``.

    Uses Boruvka's contraction: each node links to its smallest neighbour, and the resulting trees
    become the nodes of the next iteration, so the node count at least halves each time.
    """
    with workspace(edges.sparkSession) as checkpoint:
        return materialize(_contract_components(edges, checkpoint))


def _contract_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    remaining = checkpoint(edges.filter("a <> b"))
    levels = []
    while not remaining.isEmpty():
        symmetric_edges = remaining.selectExpr(
            "stack(2, a, b, b, a) AS (id, neighbour)"
        )
        min_neighbours = symmetric_edges.groupBy("id").agg(
            *aliased_columns(parent="min(neighbour)")
        )
        roots = _walk_to_roots(checkpoint(min_neighbours), checkpoint)
        levels.append(roots)
        for endpoint, opposite in (("a", "b"), ("b", "a")):
            endpoint_roots = roots.selectExpr(
                f"id AS {endpoint}", f"root AS {endpoint}_root"
            )
            remaining = lookup_join(
                remaining, endpoint_roots, [endpoint], "inner", spread_by=opposite
            )
        contracted_edges = remaining.filter("a_root <> b_root").selectExpr(
            "a_root AS a", "b_root AS b"
        )
        remaining = checkpoint(contracted_edges.distinct())

    merged = levels.pop() if levels else remaining.selectExpr("a AS id", "b AS root")
    for level in reversed(levels):
        final_roots = merged.selectExpr("id AS root", "root AS later_root")
        joined = lookup_join(level, final_roots, ["root"], "left", spread_by="id")
        merged = checkpoint(
            joined.selectExpr("id", "coalesce(later_root, root) AS root")
        )
    return merged


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of ``child, parent`` edges as unique ``child, ancestor`` pairs.

    A child may have several parents. Only pairs exactly one stride apart are extended, so each
    shortest path is built once and the iteration terminates even with cycles.
    """
    pairs = edges.selectExpr("child", "parent AS ancestor", "1L AS steps").distinct()
    stride = 1
    with workspace(edges.sparkSession) as checkpoint:
        while True:
            frontier = pairs.filter(f"steps = {stride}").selectExpr(
                "child", "ancestor AS middle"
            )
            extensions = pairs.selectExpr(
                "child AS middle", "ancestor", f"steps + {stride} AS steps"
            )
            paths = union_by_name(
                pairs, frontier.join(extensions, "middle").drop("middle")
            )
            pairs = checkpoint(
                paths.groupBy("child", "ancestor").agg(
                    *aliased_columns(steps="min(steps)")
                )
            )
            stride *= 2
            if pairs.filter(f"steps = {stride}").isEmpty():
                return materialize(pairs.drop("steps"))
