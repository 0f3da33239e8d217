"""Exact similarity join on strings within a Levenshtein distance of two.

Each reference (``known``) string is split into six segments, of which two edits can affect at most
two. It is indexed under one signature per pair of masked segments. Each query (``sought``) string
probes every pair, with every length change that an edit in each segment could cause. There are no
false negatives, and strings become candidates only if two thirds of their segments match.

Many strings can still share a signature, such as the numbered branches of one company. When a
block is oversized on both sides, its two masked segments are each split in three and the block is
subdivided by pairs of those subsegments. This repeats until one side is small or the segments are
single characters, at which point every pair in the block matches. Strings that vary in one place
only keep the blocks that mask it oversized, so their index grows linearly rather than
quadratically with string length. A block with one large side is tiled across many tasks.
"""

from pyspark.sql import DataFrame

from closebook.functions.sql import aliased_columns
from closebook.operators.frames import union_by_name
from closebook.operators.skew import lookup_join
from closebook.session import repartition_small_input
from closebook.sources.scratch import Materializer, materialize, workspace

NUM_SEGMENTS = 6
MAX_BLOCK_SIZE = 64
ROWS_PER_TILE = 4096

_CUTS = NUM_SEGMENTS // 2
_SIDES = ("sought", "known")


def similar_pairs(queries: DataFrame, known: DataFrame, text: str) -> DataFrame:
    """Join rows whose ``text`` differs by at most two insertions, deletions or substitutions.

    Both inputs should be deduplicated on ``text``. The result has the columns of both, with
    ``text`` taken from ``queries``, plus ``n_edits``. The blocking join carries only hashes of the
    strings, and candidate pairs are deduplicated across blocks so each is compared once.
    """
    with workspace(queries.sparkSession) as materializer:
        entries = index_entries(queries, known, text, materializer)
        probes, index = (_replicate_to_tiles(entries, side) for side in _SIDES)
        # Prevent a broadcast join: Spark's size estimates do not account for the fan-out.
        candidates = probes.join(
            index.hint("merge"), ["signature", "sought_tile", "known_tile"]
        )
        pairs = materialize(candidates.select(*_SIDES).distinct())
    for side, other_side, df in (
        ("sought", "known", queries),
        ("known", "sought", known),
    ):
        hashed = df.selectExpr(
            f"xxhash64({text}) AS {side}", f"struct(*) AS {side}_row"
        )
        pairs = lookup_join(pairs, hashed, [side], "inner", spread_by=other_side)
    scored_pairs = pairs.selectExpr(
        "sought_row.*",
        *(f"known_row.{name}" for name in known.columns if name != text),
        f"levenshtein(sought_row.{text}, known_row.{text}, 2) AS n_edits",
    )
    return scored_pairs.filter("n_edits >= 0")


def index_entries(
    queries: DataFrame, known: DataFrame, text: str, materializer: Materializer
) -> DataFrame:
    """Index the ``sought`` and ``known`` string hashes by the ``signature`` of each final block.

    Entries in large blocks also carry the block sizes, as ``n_sought`` and ``n_known``.
    """
    texts = union_by_name(
        queries.selectExpr(
            f"{text} AS text", f"xxhash64({text}) AS sought", "1 AS leeway"
        ),
        known.selectExpr(
            f"{text} AS text", f"xxhash64({text}) AS known", "0 AS leeway"
        ),
    )
    # The root block treats the whole string as two segments, both masked.
    blocks_to_split = repartition_small_input(texts).selectExpr(
        "*", "0 AS i", "1 AS j", "explode(sequence(-2 * leeway, 2 * leeway)) AS growth"
    )
    final_entries, num_segments = [], NUM_SEGMENTS
    while True:
        masks = _finer_masks(blocks_to_split.select(*texts.columns, "growth", "i", "j"))
        entries = _with_signature(
            masks.distinct() if final_entries else masks, num_segments
        )
        block_sizes = entries.groupBy("signature").agg(
            *aliased_columns(
                n_sought="count(sought)", n_known="count(known)", n="max(n)"
            )
        )
        must_split = (
            f"least(n_sought, n_known) > {MAX_BLOCK_SIZE} AND n > {num_segments}"
        )
        large_blocks = block_sizes.selectExpr("*", f"{must_split} AS split").drop("n")
        large_blocks = materializer(
            large_blocks.filter(
                f"split OR greatest(n_sought, n_known) > {ROWS_PER_TILE}"
            )
        )
        flagged = lookup_join(
            entries, large_blocks, ["signature"], "left", spread_by="text"
        )
        final_entries.append(flagged.filter("split IS NOT TRUE"))
        if large_blocks.filter("split").isEmpty():
            return union_by_name(*final_entries)
        blocks_to_split = materializer(flagged.filter("split"))
        num_segments = num_segments * _CUTS


def _finer_masks(blocks: DataFrame) -> DataFrame:
    """Subdivide the two masked segments and generate each subsegment pair ``i, j``.

    ``di`` and ``dj`` are the subsegments' length changes relative to the reference string.
    """
    subsegments = ", ".join(
        f"{_CUTS} * {segment} + {offset}" for segment in "ij" for offset in range(_CUTS)
    )
    masks = (
        blocks.selectExpr("*", f"array({subsegments}) AS parts")
        .drop("i", "j")
        .selectExpr("*", "explode(sequence(-leeway, leeway)) AS di")
        .selectExpr("*", "growth - di AS dj", "explode(parts) AS i")
        .selectExpr("*", "explode(parts) AS j")
    )
    return masks.filter("abs(dj) <= leeway AND i < j").drop("parts")


def _with_signature(masks: DataFrame, num_segments: int) -> DataFrame:
    """Add the reference string length ``n`` and a ``signature`` hash of the unmasked segments."""

    def segment_offset(segment: str) -> str:
        return f"int(bigint(n) * ({segment}) DIV {num_segments})"

    prefix = f"left(text, {segment_offset('i')})"
    middle = f"substr(text, {segment_offset('i + 1')} + di + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"right(text, n - {segment_offset('j + 1')})"
    return masks.selectExpr("*", "length(text) - growth AS n").selectExpr(
        "*",
        f"xxhash64(n, {num_segments}, i, j, {prefix}, {middle}, {suffix}) AS signature",
    )


def _replicate_to_tiles(entries: DataFrame, side: str) -> DataFrame:
    """Hash each entry of ``side`` to one tile and replicate it across the other side's tiles."""
    (other_side,) = set(_SIDES) - {side}
    max_tile, max_other_tile = (
        f"coalesce(n_{name} DIV {ROWS_PER_TILE}, 0)" for name in (side, other_side)
    )
    return entries.filter(f"{side} IS NOT NULL").selectExpr(
        side,
        "signature",
        f"pmod(xxhash64(text), {max_tile} + 1) AS {side}_tile",
        f"explode(sequence(0, {max_other_tile})) AS {other_side}_tile",
    )
