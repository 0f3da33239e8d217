"""Detect near-duplicate documents using SimHash with pigeonhole blocking.

Fingerprints that differ in at most k bits match on at least one of k + 1 blocks. Distinct
fingerprints are bucketed by block, and the Hamming distance is checked within each bucket.
Oversized buckets are split rather than truncated: their varying bits are divided into k + 1 blocks
again until every bucket fits the size limit. No matches are lost, and a large cluster of near
duplicates is distributed across many tasks.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from closebook.functions.sql import aliased_columns
from closebook.llm.batches import (
    annotate,
    lengths_to_offsets,
    column,
    slice_batches,
    text_column,
)
from closebook.llm.components import STAR_SCHEMA, Edges, component_ids, to_stars
from closebook.operators.bloom import bloom_semi_join, bloom_anti_join
from closebook.operators.frames import union_by_name
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer, materialize, workspace

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 2048

_MAX_UINT16 = (1 << 16) - 1


def compute_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Compute each full text's 64-bit ``fingerprint``, the bitwise majority of its shingle hashes.

    Tied bits are 0. Null, empty and blank texts have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        contents = texts.cast(pa.binary()).to_pylist()
        bits = [
            _majority_bits(shingle_hashes(content or b"", shingle_words))
            for content in contents
        ]
        return [np.packbits(bits).view(np.int64)]

    result_schema = pa.schema([("fingerprint", pa.int64())])
    return annotate(
        docs, [text_column(text_col)], keep, result_schema, fingerprint_batch
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and each
    connected component is labelled with its smallest id. Texts without words have fingerprint 0
    and are matched like any other. Duplicate rows are preserved. Rows with a null id are assigned
    to a component, but ``component_id`` is null only if all its ids are null. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    fingerprints = materialize(compute_fingerprints(texts, shingle_words=shingle_words))
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken by a hash
    of the text. If rows tie on both, an arbitrary one is kept.
    """
    row_key = struct(
        column(id_col).isNull().alias("nameless"),
        column(id_col).alias("name"),
        xxhash64(text_column(text_col)).alias("content"),
    )
    keyed_docs = docs.select(
        row_key.alias("doc_id"), struct(*map(column, docs.columns)).alias("row")
    )
    texts = keyed_docs.select("doc_id", col("row")[text_col].alias("text"))
    components = near_duplicates(
        texts, shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = components.groupBy("doc_id", "component_id").count()
    keep_flags = key_counts.selectExpr(
        "doc_id", "doc_id = component_id AS stays", "count"
    )
    keep_flags = materialize(keep_flags)
    bloom_key = "xxhash64(doc_id)"
    duplicate_keys = keep_flags.filter("NOT stays OR count > 1")

    # A Bloom filter passes nearly all retained rows through without a shuffle. Only the few that
    # may match a duplicate key have their text shuffled for an exact join.
    deduplicated = bloom_anti_join(keyed_docs, duplicate_keys, bloom_key)
    recheck_keys = materialize(
        bloom_semi_join(keep_flags.filter("stays"), duplicate_keys, bloom_key)
    )
    if not recheck_keys.isEmpty():
        candidates = bloom_semi_join(
            keyed_docs, recheck_keys, bloom_key
        ).dropDuplicates(["doc_id"])
        deduplicated = deduplicated.unionByName(
            candidates.join(recheck_keys, "doc_id", "left_semi")
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id, fingerprint``.

    ``bucket_rows`` limits the bucket size for pairwise comparison. It does not affect the result.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    with workspace(fingerprints.sparkSession) as materializer:
        by_fingerprint = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = materializer(
            by_fingerprint.agg(
                *aliased_columns(first_id="min(doc_id)", copies="count(*)")
            )
        )
        buckets = _build_candidate_buckets(
            nodes, max_distance + 1, max(bucket_rows, 2**max_distance), materializer
        )
        stars = buckets.mapInArrow(
            partial(_link_buckets, max_distance=max_distance), STAR_SCHEMA
        )
        labelled_nodes = nodes.join(
            component_ids(nodes, stars, materializer), "node", "left"
        )
        duplicate_nodes = labelled_nodes.filter(
            "copies > 1 OR component_id IS NOT NULL"
        ).selectExpr(
            "node AS fingerprint", "coalesce(component_id, first_id) AS component_id"
        )
        component_lookup = materialize(duplicate_nodes)
    joined = lookup_join(
        fingerprints, component_lookup, ["fingerprint"], "left", spread_by="doc_id"
    )
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def shingle_hashes(content: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each word shingle. Text shorter than a shingle is hashed whole.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space.
    """
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )


def _majority_bits(hashes: np.ndarray) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _MAX_UINT16):
        bits = np.unpackbits(hashes[start : start + _MAX_UINT16].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _build_candidate_buckets(
    nodes: DataFrame, n_blocks: int, max_size: int, materializer: Materializer
) -> DataFrame:
    """Build buckets of at most ``max_size`` fingerprints so that every close pair shares one."""
    initial_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = lit(np.array(initial_masks, np.uint64).view(np.int64))
    entries = nodes.select("node", explode(masks).alias("mask"))
    finalized = []
    while True:
        keyed = entries.selectExpr("node", "mask", "node & mask AS block")
        bucket_stats = keyed.groupBy("mask", "block").agg(
            *aliased_columns(size="count(*)", varying="bit_or(node) ^ bit_and(node)")
        )
        refined_masks = _refine_masks(n_blocks).alias("finer")
        oversized = materializer(
            bucket_stats.filter(f"size > {max_size}").select(
                "mask", "block", refined_masks
            )
        )
        if oversized.isEmpty():
            break
        joined = lookup_join(
            keyed, oversized, ["mask", "block"], "left", spread_by="node"
        )
        finalized.append(joined.filter("finer IS NULL").drop("finer"))
        entries = materializer(
            joined.selectExpr("node", "explode(finer) AS mask").distinct()
        )
    buckets = union_by_name(keyed, *finalized).groupBy("mask", "block")
    return (
        buckets.agg(*aliased_columns(nodes="collect_set(node)"))
        .filter("size(nodes) > 1")
        .select("nodes")
    )


def _refine_masks(n_blocks: int) -> Column:
    """Build masks that split the ``varying`` bits round-robin and each include all other bits."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, n) -> n % {n_blocks} = part)"
    mask = (
        f"aggregate({block_bits}, ~varying, (held, bit) -> held | shiftleft(1L, bit))"
    )
    return expr(f"transform(sequence(0, {n_blocks - 1}), part -> {mask})")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    edges_by_batch = (
        _find_close_pairs(batch["nodes"], max_distance)
        for batch in slice_batches(batches)
    )
    return to_stars(edges for batch_edges in edges_by_batch for edges in batch_edges)


def _find_close_pairs(buckets: pa.ListArray, max_distance: int) -> Iterator[Edges]:
    """Yield each bucket's pairs within ``max_distance``, comparing one index offset at a time."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(lengths_to_offsets(sizes)[1:], sizes)
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < bucket_ends[indices]]
        left = fingerprints[indices]
        right = fingerprints[indices + offset]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield left[is_close], right[is_close]
