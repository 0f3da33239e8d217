"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages with similar URLs on a site share a template. Each page is split into text lines, the pages of
each host are sorted by path, and each page is aligned with its nearest neighbours using the longest
common subsequence of their lines. Shared lines are removed. Diffing cannot detect boilerplate that
varies between pages, such as adverts, so elements that the markup identifies as boilerplate are
dropped during parsing.

Only line hashes are sorted and compared, in blocks of bounded size, so a large host is spread
across many tasks and the comparison shuffles no text.
"""

from collections.abc import Sequence
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from xxhash import xxh64_intdigest

from closebook.functions.sql import literal, aliased_columns
from closebook.llm.alignment import longest_common_subsequence
from closebook.llm.batches import annotate, passthrough_columns, column, text_column
from closebook.llm.html_lines import ARTICLE, extract_content_lines
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import Materializer, materialize, workspace

MAX_REFERENCE_PAGES = 4
BLOCK_PAGES = 256

_URL = literal(r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^?#]*)")
_PARSED_SCHEMA = pa.schema(
    {
        "in_article": pa.bool_(),
        "lines": pa.list_(pa.string()),
        "hashes": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
    }
)
_RESULT_COLUMNS = ("text", "n_template_lines")


def extract_text(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
    separator: str = "\n",
    block_pages: int = BLOCK_PAGES,
) -> DataFrame:
    """Return each page's main ``text`` and ``n_template_lines``, the number of lines removed.

    Each page is compared with up to ``MAX_REFERENCE_PAGES`` reference pages on the same host. These
    are its neighbours in path order, ranked by longest common path prefix, then distance, then
    position. A line is removed if it is shared with two reference pages, or with the only one.
    Articles may quote the same line by chance, so inside a marked article a line must be shared
    with all neighbours on both sides, and at least two. Duplicates are not used as references:
    identical pages on a host count once, and a neighbour that contains the whole page, or over half
    of its article, is skipped. The remaining lines are joined with ``separator``.

    Null or empty HTML produces empty text. A page whose URL is null or has no host has no reference
    pages and is filtered by its markup only. Pages are never truncated, duplicate rows are
    preserved, and empty input produces empty output. ``block_pages`` does not affect the result.
    """
    keep_columns = passthrough_columns(keep, _RESULT_COLUMNS)
    keep_aliases = [f"kept_{n}" for n in range(len(keep_columns))]
    df = pages.select(text_column(html), text_column(url), *map(column, keep_columns))
    df = df.toDF("html", "url", *keep_aliases).selectExpr(
        "*",
        f"lower(regexp_extract(url, {_URL}, 1)) AS host",
        f"regexp_extract(url, {_URL}, 2) AS path",
    )
    parsed = annotate(
        df, [col("html")], ["host", "path", *keep_aliases], _PARSED_SCHEMA, _parse_pages
    )
    parsed = parsed.selectExpr("*", "xxhash64(in_article, hashes) AS content")
    parsed = materialize(parsed, compression="zstd")

    with workspace(pages.sparkSession) as materializer:
        blocks = _assign_blocks(
            parsed.filter("host <> '' AND size(hashes) > 0"), block_pages, materializer
        )
        schema = "host STRING, content BIGINT, shared ARRAY<BOOLEAN>"
        template_flags = materialize(
            blocks.groupBy("block").applyInArrow(_diff_block, schema)
        )

    joined = lookup_join(
        parsed,
        template_flags,
        ["host", "content"],
        "left",
        _build_distribution_key(keep_aliases),
    )
    content_lines = (
        "IF(shared IS NULL, lines, filter(lines, (line, n) -> NOT shared[n]))"
    )
    return joined.selectExpr(
        *keep_aliases,
        f"array_join({content_lines}, {literal(separator)})",
        "IF(shared IS NULL, 0, size(array_remove(shared, false)))",
    ).toDF(*keep_columns, *_RESULT_COLUMNS)


def _build_distribution_key(keep_aliases: Sequence[str]) -> str:
    return ", ".join(["path", *(f"string({name})" for name in keep_aliases)])


def _parse_pages(documents: pa.Array) -> list[list]:
    pages = [extract_content_lines(html or "") for html in documents.to_pylist()]
    return [
        [page.zone == ARTICLE for page in pages],
        [page.lines for page in pages],
        [
            [xxh64_intdigest(line.encode()) >> 1 for line in page.lines]
            for page in pages
        ],
        [list(map(len, page.lines)) for page in pages],
    ]


def _assign_blocks(
    parsed: DataFrame, block_pages: int, materializer: Materializer
) -> DataFrame:
    """Deduplicate pages, add their ``position`` in URL order and assign overlapping blocks."""
    outline = "first(struct(in_article, hashes, lengths))"
    distinct = parsed.groupBy("host", "content").agg(
        *aliased_columns(path="min(path)", outline=outline)
    )
    ordered = distinct.orderBy("host", "path", "content")
    # Range partition bounds are sampled, so materialize the sort before counting partition sizes.
    id_columns = aliased_columns(
        part="spark_partition_id()", id="monotonically_increasing_id()"
    )
    ordered = materializer(ordered.select("*", *id_columns))
    partition_stats = sorted(
        ordered.groupBy("part")
        .agg(*aliased_columns(first="min(id)", size="count(*)"))
        .collect()
    )
    start_positions = accumulate((stats.size for stats in partition_stats), initial=0)
    offsets = [
        (stats.part, start - stats.first)
        for stats, start in zip(partition_stats, start_positions)
    ]
    offsets = ordered.sparkSession.createDataFrame(offsets, "part INT, shift BIGINT")
    indexed = ordered.join(broadcast(offsets), "part").selectExpr(
        "host", "path", "content", "outline.*", "id + shift AS position"
    )
    first_block, last_block = (
        f"(position + {delta}) div {block_pages}"
        for delta in (-MAX_REFERENCE_PAGES, MAX_REFERENCE_PAGES)
    )
    replicated = indexed.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    return replicated.selectExpr("*", f"position div {block_pages} = block AS at_home")


def _diff_block(block: pa.Table) -> pa.Table:
    """Return per-line template flags, omitting overlap pages and pages with no template lines."""
    ordered = block.sort_by("position")
    columns = [ordered[name].to_numpy() for name in ordered.column_names]
    pages = [dict(zip(ordered.column_names, values)) for values in zip(*columns)]
    for page in pages:
        page["hashes"] = page["hashes"].tolist()

    records = []
    for index, page in enumerate(pages):
        if page["at_home"] and any(
            template_flags := _flag_template_lines(
                page, _find_nearest_pages(pages, index)
            )
        ):
            records.append(
                {
                    "host": page["host"],
                    "content": page["content"],
                    "shared": template_flags,
                }
            )
    schema = pa.schema(
        {"host": pa.string(), "content": pa.int64(), "shared": pa.list_(pa.bool_())}
    )
    return pa.Table.from_pylist(records, schema)


def _find_nearest_pages(pages: list[dict], index: int) -> list[dict]:
    host = pages[index]["host"]
    path = pages[index]["path"]
    window = range(
        max(index - MAX_REFERENCE_PAGES, 0),
        min(index + MAX_REFERENCE_PAGES + 1, len(pages)),
    )
    same_host = [n for n in window if n != index and pages[n]["host"] == host]
    same_host.sort(
        key=lambda n: (-len(commonprefix([path, pages[n]["path"]])), abs(n - index))
    )
    return [pages[n] for n in same_host]


def _flag_template_lines(page: dict, neighbours: list[dict]) -> list[bool]:
    lengths = page["lengths"]
    match_counts = [0] * len(page["hashes"])
    n_references = 0
    for neighbour in neighbours:
        shared_indices = longest_common_subsequence(page["hashes"], neighbour["hashes"])
        overlap_ratio = (
            lengths[shared_indices].sum() / lengths.sum() if shared_indices else 0
        )
        if overlap_ratio == 1 or (page["in_article"] and overlap_ratio > 0.5):
            continue
        for index in shared_indices:
            match_counts[index] += 1
        n_references += 1
        if n_references == MAX_REFERENCE_PAGES and not page["in_article"]:
            break
    min_matches = (
        max(n_references, 2) if page["in_article"] else 1 if n_references == 1 else 2
    )
    return [count >= min_matches for count in match_counts]
