import random

from closebook.llm.components import STAR_SCHEMA, merge_stars
from closebook.sources.scratch import workspace
from tests.llm.support import find_connected_components


def test_merges_chain_and_star_graphs_across_partitions(spark, as_if_large):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    edges = [(n, n + 1) for n in range(-100, 200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(5000, n) for n in range(4000, 4500)]
    stars = [(node, min(edge)) for edge in edges for node in edge]
    with workspace(spark) as materialize:
        merged_df = merge_stars(
            spark.createDataFrame(stars, STAR_SCHEMA), materialize
        ).select("node", "root")
        assert dict(merged_df.collect()) == find_connected_components(
            {node for node, _ in stars}, edges
        )
