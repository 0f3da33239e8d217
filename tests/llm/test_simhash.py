import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from closebook.llm import simhash
from closebook.operators import bloom
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    find_connected_components,
)

ALL_BITS = (1 << 64) - 1


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_expected_components(fingerprints, max_distance=3):
    pairs = combinations(range(len(fingerprints)), 2)
    bits = [value & ALL_BITS for value in fingerprints]
    edges = (
        (a, b) for a, b in pairs if (bits[a] ^ bits[b]).bit_count() <= max_distance
    )
    return list(find_connected_components(range(len(fingerprints)), edges).values())


def test_fingerprints_and_components_match_brute_force(spark):
    base = generate_text(1, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tB",
        "one two three four",
        "x y " * 40_000 + generate_text(3, 500),
    ]
    texts += [f"{base} {generate_text(n, n % 4)}" for n in range(20)] + [
        generate_text(n, 50) for n in range(20)
    ]
    rows = collect_sorted_by_id(
        simhash.near_duplicates(make_documents_df(spark, texts))
    )
    fingerprints = list(map(fingerprint, texts))
    assert [row.fingerprint & ALL_BITS for row in rows] == fingerprints
    assert [row.component_id for row in rows] == find_expected_components(fingerprints)


@pytest.mark.parametrize("distance", [0, 3])
def test_splitting_skewed_buckets_preserves_components(spark, as_if_large, distance):
    rng = random.Random(0)
    variable_bits = rng.sample(range(63), 28)
    base_fingerprint = -rng.getrandbits(63)
    bit_flips = (rng.sample(variable_bits, rng.randint(3, 6)) for _ in range(700))
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    fingerprints += fingerprints[:50]
    df = spark.createDataFrame(
        enumerate(fingerprints), "doc_id BIGINT, fingerprint BIGINT"
    )
    rows = collect_sorted_by_id(
        simhash.group_fingerprints(df, distance, bucket_rows=60)
    )
    expected = find_expected_components(fingerprints, distance)
    assert 10 < len(set(expected)) < 701
    assert [row.component_id for row in rows] == expected


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    docs = make_documents_df(spark, ["a", "a", "a", "b"], doc_id=[7, 7, None, None])
    rows = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, rows), key=str) == [
        (7, 7),
        (7, 7),
        (None, 7),
        (None, None),
    ]


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, 1])
def test_deduplication_keeps_one_row_per_component(
    spark, as_if_large, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    texts = ["a", "A", "a", "b", "B", None, "", "c", "d"]
    ids = [7, 7, None, None, None, 2, 1, 5, 5]
    docs = make_documents_df(
        spark, texts * 2, doc_id=ids * 2, fingerprint=[0] * 18, **{"row.x": [1] * 18}
    )
    unique_docs = make_documents_df(
        spark, [f"z{n}" for n in range(100, 300)], doc_id=range(100, 300)
    )
    deduplicated_df = simhash.drop_near_duplicates(
        docs.unionByName(unique_docs, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == docs.columns
    actual = sorted((row.text.lower(), row.doc_id) for row in deduplicated_df.collect())
    assert actual[5:] == [(f"z{n}", n) for n in range(100, 300)]
    assert actual[:5] == [("", 1), ("a", 7), ("b", None), ("c", 5), ("d", 5)]
