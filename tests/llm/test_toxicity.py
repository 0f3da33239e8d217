import random

import numpy as np
import pytest

from closebook.llm.batches import lengths_to_offsets
from closebook.llm.block_max import BlockMaxIndex
from closebook.llm.toxicity import STEM_MARK, THRESHOLD, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

# Synthetic insults for testing.
INSULTS = "grobble snarfwit dunderplonk zürg blatherskunk".split()


def example(seed):
    words = generate_text(seed, 60 + seed % 200).split()
    if seed % 8 == 0:
        words += random.Random(seed).choices(INSULTS, k=3)
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        f"{example(0)} teapot{' again' * (n % 3)} {n}" for n in range(200)
    ]
    docs = make_documents_df(
        spark, [*map(example, range(400)), *near_duplicates, *EDGE_CASE_TEXTS]
    )
    label_rows = [(n, int(n % 8 == 0 or n >= 400)) for n in range(600)]
    edge_case_rows = [
        (600, 0),
        (601, 0),
        (602, None),
        (None, 1),
        (9999, 1),
        (8, 0),
        (9, 0),
    ]
    return fit_toxicity(
        docs.union(docs.filter("doc_id < 20")),
        labels(spark, label_rows + edge_case_rows),
    )


def test_classifies_held_out_texts_with_evidence(spark, model):
    seeds = range(1000, 1400)
    rows = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, list(map(example, seeds))), model)
    )
    assert [row.score >= THRESHOLD for row in rows] == [seed % 8 == 0 for seed in seeds]
    assert set(rows[0].toxic_terms) == set(example(1000).split()) & set(INSULTS)
    assert all(n.toxic and n.example_id % 8 == 0 for n in rows[0].neighbours)
    sort_keys = [(-n.cosine, n.example_id) for n in rows[0].neighbours]
    assert len(sort_keys) == 15 and sort_keys == sorted(sort_keys)


def test_near_duplicate_examples_do_not_add_toxic_terms(model):
    stems = [
        word[:n] + STEM_MARK for word in INSULTS for n in range(4, min(len(word), 9))
    ]
    assert sorted(model.vocabulary.to_pylist()) == sorted(INSULTS + stems)


def test_matches_unseen_inflections_by_stem(spark):
    def generate_inflected_text(seed):
        suffixes = (
            [f"{suffix}{seed}" for suffix in generate_text(-seed, 3).split()]
            if seed % 8 == 0
            else []
        )
        return " ".join(
            [generate_text(seed, 100), *(f"zürgel{suffix}" for suffix in suffixes)]
        )

    labels_df = labels(spark, [(n, int(n % 8 == 0)) for n in range(160)])
    model = fit_toxicity(
        make_documents_df(spark, list(map(generate_inflected_text, range(160)))),
        labels_df,
    )
    seeds = range(1000, 1080)
    *rows, stem_only_row = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, [*map(generate_inflected_text, seeds), "zürg"]),
            model,
        )
    )
    assert [row.score >= THRESHOLD for row in rows] == [seed % 8 == 0 for seed in seeds]
    assert stem_only_row.toxic_terms == []


def test_does_not_learn_stem_from_single_example(spark):
    texts = [generate_text(seed, 100) for seed in range(40)]
    texts[0] += "".join(f" teapot{n}" for n in range(50))
    labels_df = labels(spark, [(n, int(n == 0)) for n in range(40)])
    assert len(fit_toxicity(make_documents_df(spark, texts), labels_df).vocabulary) == 0


def test_single_toxic_term_in_long_text_is_found_but_scores_below_threshold(
    spark, model
):
    long_text = generate_text(1, 200_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} grobble", "“GROBBLE”—ZÜRG!"]
    *clean_rows, long_row, uppercase_row = collect_sorted_by_id(
        score_toxicity(make_documents_df(spark, texts), model)
    )
    assert {(row.score, len(row.neighbours)) for row in clean_rows} == {
        (clean_rows[0].score, 0)
    }
    assert long_row.toxic_terms == ["grobble"]
    assert (
        0 < clean_rows[0].score < long_row.score < THRESHOLD <= uppercase_row.score < 1
    )


def test_index_respects_size_limits(spark):
    docs = make_documents_df(spark, list(map(example, range(800))))
    labels_df = labels(spark, [(n, int(n % 8 == 0)) for n in range(800)])
    bounded_model = fit_toxicity(
        docs, labels_df, max_examples=400, max_terms=3, max_postings=20
    )
    assert len(bounded_model.vocabulary) == 3
    assert 7 <= bounded_model.toxic.sum() <= 25


def test_score_defaults_to_one_half_without_labels(spark):
    docs = make_documents_df(spark, ["grobble", None])
    rows = score_toxicity(docs, fit_toxicity(docs, labels(spark, []))).collect()
    assert [row.score for row in rows] == [0.5, 0.5]


def test_block_max_index_returns_exact_nearest_neighbours():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06) / 8
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(
        lengths_to_offsets((dense > 0).sum(axis=1)), terms, dense[rows, terms], 40
    )
    for query in dense[:300]:
        dot_products = dense @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(10, np.count_nonzero(dot_products))
        ]
        nearest, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert nearest.tolist() == expected.tolist()
        assert scores.tolist() == dot_products[expected].tolist()
