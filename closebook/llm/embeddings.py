"""Near-duplicate detection for embeddings, using collision counting on random projections.

A window on a projection contains a fixed fraction of all vectors, so collision counting is
quadratic. A large group is therefore first split into small buckets (``cell``) by random-hyperplane
LSH, using as many hash tables (``deal``) as the target recall requires. A pair is counted in the
first hash table where it shares a bucket.

Near duplicates share a bucket in every hash table. An oversized bucket is split into tiles that
cover all its pairs, except those within one *ball*: vectors within half the threshold angle of a
centre all match each other, so they are counted without being compared, and even a huge cluster
has linear cost.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from closebook.functions.sql import aliased_columns
from closebook.llm.batches import annotate, column
from closebook.llm.collisions import NO_BALL, SearchConfig, to_scaled_matrix, link_tile
from closebook.llm.components import component_ids
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer, materialize, workspace

# Centres come from a sample of the largest buckets. They affect performance, never the matches.
MAX_CENTRES = 512
CENTRE_SAMPLE = 256

_GROUP_KEYS = ["label", "dimension"]
_CELL_KEYS = [*_GROUP_KEYS, "deal", "cell"]
_IS_VALID_VECTOR = """label IS NOT NULL
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(vector, x -> x <> 0)"""


def find_near_duplicates(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every row.

    Two vectors match if they have the same dimension and ``label`` (ignored if None) and their
    double-precision cosine similarity is at least ``search.min_cosine``. A component is identified
    by its smallest id, which is the one kept. Identical vectors are deduplicated for the search,
    but every occurrence is counted.

    A row matches nothing if its label is null, or if its vector is null, empty, all zeros or has
    a null or non-finite element. Duplicate rows are preserved and match each other. A row with a
    null id matches like any other, but never supplies a component id and is not kept. Other columns
    are ignored, and empty input returns an empty result.
    """
    df = embeddings.select(
        column(vec_id).alias("vec_id"),
        column(vector).alias("vector"),
        (column(label) if label else lit(0)).alias("label"),
    )
    digest_expr = (
        "struct(xxhash64(label, vector) AS low, xxhash64(1, vector, label) AS high)"
    )
    df = df.selectExpr("*", f"IF({_IS_VALID_VECTOR}, {digest_expr}, NULL) AS digest")

    with workspace(embeddings.sparkSession) as materializer:
        deduplicated = df.filter("digest IS NOT NULL").groupBy("digest", "label")
        deduplicated = deduplicated.agg(
            *aliased_columns(
                vector="first(vector)", first_id="min(vec_id)", copies="count(*)"
            )
        )
        nodes = materializer(
            deduplicated.selectExpr(
                "*",
                "size(vector) AS dimension",
                "monotonically_increasing_id() AS node",
            )
        )
        bucketed = _with_balls(
            _with_cells(nodes, search, materializer), search, materializer
        )
        edges = materializer(
            _find_tile_edges(bucketed, search, materializer).union(
                _find_ball_edges(bucketed, materializer)
            )
        )
        match_counts = edges.groupBy("node").agg(*aliased_columns(links="sum(links)"))
        components = component_ids(nodes, edges.select("node", "root"), materializer)
        enriched_nodes = nodes.join(match_counts, "node", "left").join(
            components, "node", "left"
        )
        duplicates = materialize(
            enriched_nodes.filter("copies > 1 OR links > 0").selectExpr(
                "digest",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(component_id, first_id) AS component_id",
            )
        )

    joined = lookup_join(
        df.select("vec_id", "digest"), duplicates, ["digest"], "left", "vec_id"
    )
    with_components = joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return with_components.selectExpr(
        "*", "coalesce(vec_id = component_id, false) AS kept"
    )


def _with_cells(
    nodes: DataFrame, search: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Add ``cells``, the vector's LSH bucket in each of its group's hash tables."""
    large_groups = (
        nodes.groupBy(*_GROUP_KEYS).count().filter(f"count > {search.cell_rows}")
    )
    bit_counts = materializer(
        large_groups.selectExpr(
            *_GROUP_KEYS, f"ceil(log2(count / {search.cell_rows})) AS signs"
        )
    )
    joined = lookup_join(nodes, bit_counts, _GROUP_KEYS, "left", spread_by="node")
    bucketed = annotate(
        joined,
        [col("vector"), expr("coalesce(signs, 0)")],
        [*_GROUP_KEYS, "node", "copies", "vector"],
        pa.schema([("cells", pa.list_(pa.int64()))]),
        partial(_hash_to_cells, search=search),
    )
    return materializer(bucketed)


def _hash_to_cells(
    vectors: pa.ListArray, signs: pa.Array, search: SearchConfig
) -> list[list[np.ndarray]]:
    shapes = np.stack([vectors.value_lengths().to_numpy(), signs.to_numpy()], axis=1)
    buckets = [None] * len(vectors)
    for dimension, n_bits in np.unique(shapes, axis=0).tolist():
        rows = np.flatnonzero((shapes == (dimension, n_bits)).all(axis=1))
        n_tables = search.deals(n_bits)
        hyperplanes = search.directions(dimension, n_tables * n_bits, purpose=1)
        sign_bits = to_scaled_matrix(vectors.take(rows)) @ hyperplanes > 0
        hashes = sign_bits.reshape(len(rows), n_tables, n_bits) @ (
            1 << np.arange(n_bits)
        )
        for row, row_hashes in zip(rows, hashes):
            buckets[row] = row_hashes
    return [buckets]


def _with_balls(
    bucketed: DataFrame, search: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Add each vector's ``ball``, or ``NO_BALL``, using centres found in oversized buckets."""
    first_table = bucketed.selectExpr("*", "0 AS deal", "cells[0] AS cell")
    oversized = materializer(
        first_table.groupBy(*_CELL_KEYS)
        .count()
        .filter(f"count > {2 * search.cell_rows}")
    )
    if oversized.isEmpty():
        return bucketed.withColumn("ball", lit(NO_BALL))
    members = lookup_join(first_table, oversized, _CELL_KEYS, "inner", spread_by="node")
    samples = members.filter(
        f"pmod(xxhash64(vector), count) < {CENTRE_SAMPLE}"
    ).groupBy(*_CELL_KEYS)
    candidates = samples.applyInArrow(
        lambda sample: _find_densest_centre(sample, search),
        "size DOUBLE, centre ARRAY<DOUBLE>",
    )
    centres = [
        np.array(row.centre)
        for row in candidates.orderBy(desc("size")).take(MAX_CENTRES)
    ]
    result_schema = pa.schema({"ball": pa.int32()})
    assign_balls = partial(_assign_balls, centres=centres, search=search)
    return materializer(
        annotate(
            bucketed, [col("vector")], bucketed.columns, result_schema, assign_balls
        )
    )


def _find_densest_centre(sample: pa.Table, search: SearchConfig) -> pa.Table:
    """Return the estimated size and centre of the largest neighbourhood in a bucket's sample."""
    vectors = _l2_normalize(to_scaled_matrix(sample["vector"].combine_chunks()))
    is_similar = vectors @ vectors.T >= search.min_cosine
    is_member = is_similar[is_similar.sum(axis=1).argmax()]
    size = is_member.mean() * sample["count"][0].as_py()
    return pa.table(
        {"size": [size], "centre": [_l2_normalize(vectors[is_member].sum(axis=0))]}
    )


def _assign_balls(
    vectors: pa.ListArray, centres: list[np.ndarray], search: SearchConfig
) -> list:
    dimensions = vectors.value_lengths().to_numpy()
    balls = np.full(len(vectors), NO_BALL)
    # The margin stops rounding error from putting a pair just below the threshold in one ball.
    min_centre_cosine = math.cos(math.acos(search.min_cosine) / 2) + 1e-9
    for dimension in set(map(len, centres)).intersection(dimensions.tolist()):
        rows = np.flatnonzero(dimensions == dimension)
        centre_matrix = np.stack(
            [centre for centre in centres if len(centre) == dimension], axis=1
        )
        in_ball = (
            _l2_normalize(to_scaled_matrix(vectors.take(rows))) @ centre_matrix
            >= min_centre_cosine
        )
        balls[rows] = np.where(in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL)
    return [balls]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _find_ball_edges(bucketed: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``node, root, links`` for pairs within the same ball."""
    members = bucketed.filter(f"ball <> {NO_BALL}")
    keys = [*_GROUP_KEYS, "ball"]
    balls = materializer(
        members.groupBy(*keys).agg(
            *aliased_columns(root="min(node)", size="sum(copies)")
        )
    )
    joined = lookup_join(members, balls, keys, "inner", spread_by="node")
    return joined.selectExpr("node", "root", "size - copies AS links")


def _find_tile_edges(
    bucketed: DataFrame, search: SearchConfig, materializer: Materializer
) -> DataFrame:
    """Return ``node, root, links`` for pairs not in the same ball, one row per vector and tile.

    An oversized bucket is salted into parts, and a tile is a pair of parts. The bucket's largest
    ball (``core``) is assigned the last parts, which need not be compared with each other.
    """
    entries = bucketed.selectExpr("*", "posexplode(cells) AS (deal, cell)")
    largest_ball_expr = f"max(struct(count, ball)) FILTER (WHERE ball <> {NO_BALL})"
    bucket_sizes = entries.groupBy(*_CELL_KEYS, "ball").count().groupBy(*_CELL_KEYS)
    bucket_sizes = bucket_sizes.agg(
        *aliased_columns(size="sum(count)", core=largest_ball_expr)
    )
    oversized = bucket_sizes.filter(f"size > {2 * search.cell_rows}").selectExpr(
        *_CELL_KEYS,
        "core.ball AS core",
        f"ceil(core.count / {search.cell_rows}) AS core_parts",
        f"ceil((size - coalesce(core.count, 0)) / {search.cell_rows}) AS rest_parts",
    )
    salted = lookup_join(
        entries, materializer(oversized), _CELL_KEYS, "left", spread_by="node"
    )
    salted = salted.fillna({"core_parts": 0, "rest_parts": 1}).selectExpr(
        "*",
        """IF(ball = core, rest_parts + pmod(hash(node), core_parts), pmod(hash(node), rest_parts))
            AS part""",
        "IF(ball = core, rest_parts, rest_parts + core_parts) AS partners",
    )
    other_part_expr = "explode(sequence(0, partners - 1)) AS other"
    tiles = (
        salted.filter("partners > 0")
        .selectExpr("*", other_part_expr)
        .selectExpr(
            *_CELL_KEYS,
            "sort_array(array(part, other)) AS parts",
            "part <= other AS is_query",
            "part >= other AS is_target",
            "slice(cells, 1, deal) AS earlier_cells",
            "node",
            "copies",
            "ball",
            "vector",
        )
    )
    schema = "node BIGINT, root BIGINT, links BIGINT"
    return tiles.groupBy(*_CELL_KEYS, "parts").applyInArrow(
        lambda tile: link_tile(tile, search), schema
    )
