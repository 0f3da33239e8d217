"""Tests for the similarity join, checked against a brute-force comparison of all pairs."""

import random
from itertools import product
from os.path import commonprefix

import pyarrow as pa
import pytest

from closebook.operators import similarity
from closebook.sources.scratch import workspace
from tests.support.tables import collect_sorted_rows

ALPHABET = "abé \N{DECIDUOUS TREE}"


def edit_distance(a: str, b: str) -> int:
    for _ in ("start", "end"):
        prefix_len = len(commonprefix([a, b]))
        a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j + 1] + 1, costs[j] + 1, prev_costs[j] + (x != y))
            )
    return costs[-1]


def is_similar(a: str, b: str) -> bool:
    return abs(len(a) - len(b)) <= 2


def make_names_with_shared_prefix(length: int, count: int = 70) -> set[str]:
    prefix = "".join(random.Random(0).choices(ALPHABET, k=length - 4))
    return {f"{prefix}{n:04d}" for n in range(count)}


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("block_size", "long"), [(0, 0), (2, 0), (similarity.MAX_BLOCK_SIZE, 70)]
)
def test_finds_all_similar_pairs_regardless_of_block_size(
    spark, monkeypatch, block_size, long
):
    monkeypatch.setattr(similarity, "MAX_BLOCK_SIZE", block_size)
    rng = random.Random(block_size)
    references = {"".join(rng.choices(ALPHABET, k=1 + n % 20)) for n in range(80)}
    references |= {
        f"branch office no {n:02d}" for n in range(70)
    } | make_names_with_shared_prefix(240, long)
    queries = {add_typos(rng, text) for text in sorted(references) * 2} - {""}

    dfs = (
        spark.createDataFrame(pa.table({"name": list(names)}))
        for names in (queries, references)
    )
    left_df, right_df = dfs
    pairs_df = similarity.similar_pairs(
        left_df, right_df.selectExpr("name", "name AS match"), "name"
    )

    distances = (
        (a, b, edit_distance(a, b))
        for a, b in product(queries, references)
        if is_similar(a, b)
    )
    expected = sorted(pair for pair in distances if pair[2] <= 2)
    assert (
        collect_sorted_rows(pairs_df.distinct(), "name", "match", "n_edits") == expected
    )


def test_index_of_near_duplicates_grows_at_most_linearly_with_name_length(spark):
    def count_index_rows(length: int) -> int:
        names_df = spark.createDataFrame(
            pa.table({"name": list(make_names_with_shared_prefix(length))})
        )
        with workspace(spark) as materialize:
            entries_df = similarity.index_entries(
                names_df, names_df, "name", materialize
            )
            return entries_df.filter("known IS NOT NULL").count()

    assert count_index_rows(270) <= 10 * count_index_rows(30)


def test_tiling_a_skewed_signature_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ROWS_PER_TILE", 10)
    tables = (
        pa.table({"name": list(make_names_with_shared_prefix(30, count))})
        for count in (99, 25)
    )
    query_df, reference_df = map(spark.createDataFrame, tables)
    pairs_df = similarity.similar_pairs(
        query_df, reference_df.selectExpr("name", "name AS match"), "name"
    )
    assert pairs_df.distinct().count() == 99 * 25
