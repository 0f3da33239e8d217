"""Compare pointer-doubling and naive traversals on chains, stars and cycles of various sizes."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from closebook.operators.descendants import count_descendants
from closebook.operators.hierarchy import ancestors, connected_components, find_roots
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Map shuffled IDs to parents: a long chain, an orphaned chain, cycles with trees, a star."""
    rng = random.Random(0)
    ids = iter(rng.sample(range(-2000, 2000), 4000))
    edges = {}
    for length, root_parent in ((150, None), (5, 99_999)):
        chain = [next(ids) for _ in range(length)]
        edges |= zip(chain, [*chain[1:], root_parent])
    for length in (1, 2, 3, 4, 7, 8, 16, 37):
        component = [next(ids) for _ in range(length)]
        edges |= zip(component, component[1:] + component[:1])
        for _ in range(40):
            parent = rng.choice(component[-length - 2 :])
            component.append(next(ids))
            edges[component[-1]] = parent
    hub = next(iter(edges))
    return edges | {next(ids): hub for _ in range(300)}


def walk(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(v) for name, v in columns.items()})
    )


def test_roots_match_naive_traversal(spark, parents):
    def find_expected_root(node: int) -> int:
        path = walk(parents, node)
        last_parent = parents[path[-1]]
        return min(path[path.index(last_parent) :]) if last_parent in path else path[-1]

    actual = find_roots(table(spark, id=parents, parent=parents.values()))
    assert collect_sorted_rows(actual) == sorted(
        (node, find_expected_root(node)) for node in parents
    )


@pytest.mark.parametrize("share_counted", [0.1, 0.8])
def test_descendant_counts_match_naive_traversal(spark, parents, share_counted):
    rng = random.Random(1)
    is_counted = {node: rng.random() < share_counted for node in parents}
    descendant_depths = defaultdict(list)
    for node in filter(is_counted.get, parents):
        for depth, ancestor in enumerate(walk(parents, node)[1:], start=1):
            descendant_depths[ancestor].append(depth)

    nodes = table(
        spark, id=parents, parent=parents.values(), counted=is_counted.values()
    )
    expected = [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in descendant_depths.items()
    ]
    assert collect_sorted_rows(count_descendants(nodes)) == sorted(expected)


def test_connected_components_are_labelled_by_min_node_id(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1200), 200)
    edges = [*zip(path, path[1:]), *(rng.sample(range(300), 2) for _ in range(170))]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)

    src_ids, dst_ids = zip(*edges)
    actual = connected_components(table(spark, a=src_ids, b=dst_ids))
    assert collect_sorted_rows(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_ancestors_handle_diamonds_and_cycles(spark):
    edges = [
        *zip(range(20), range(1, 21)),
        (20, 15),
        (3, 30),
        (30, 5),
        (3, 30),
        (40, 40),
    ]
    transitive_closure = set(edges)
    for _ in edges:
        transitive_closure |= {
            (a, d) for a, b in transitive_closure for c, d in edges if b == c
        }

    children, parents = zip(*edges)
    assert collect_sorted_rows(
        ancestors(table(spark, child=children, parent=parents))
    ) == sorted(transitive_closure)
