from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import ngrams
from closebook.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import collect_sorted_by_id, make_documents_df, generate_text

# Synthetic languages with partially overlapping syllables.
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "ka lo sch ung ö ei",
    "cc": "ne su жа ти ой ая",
}


def sample(spark, seeds, num_words):
    languages = [list(SYLLABLES)[seed % 3] for seed in seeds]
    texts = [
        generate_text(seed, num_words, SYLLABLES[lang])
        for seed, lang in zip(seeds, languages)
    ]
    return make_documents_df(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_docs = make_documents_df(
        spark, [None, "12", "ka lo"], lang=["zz", "zz", None]
    )
    return fit_language_model(sample(spark, range(600), 40).union(edge_case_docs))


def predict(model, docs):
    return identify_languages(docs, model, keep=["lang"]).collect()


def test_identifies_language_of_held_out_texts(spark, model):
    rows = predict(model, sample(spark, range(1000, 1300), 12))
    assert model.languages == tuple(SYLLABLES)
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99


def test_scores_are_calibrated_on_ambiguous_texts(spark, model):
    rows = predict(model, sample(spark, range(2000, 5000), 1))
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert 0.7 < accuracy < 0.99
    assert abs(np.mean([row.score for row in rows]) - accuracy) < 0.04


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = (
        generate_text(1, 3000, SYLLABLES["aa"]).replace("mi", "").replace("ta", "")
    )
    long_text += generate_text(2, 300_000, SYLLABLES["cc"])
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_df(spark, [None, "", "12 !? 😀", long_text, "日"]), model
        )
    )
    assert [row[1:] for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred == "cc"
    assert rows[4].lang_pred in SYLLABLES


def test_l1_penalty_and_max_weights_limit_model_size(spark):
    training = TrainingConfig(
        l1=0.5, max_weights=900, examples_per_language=30, shards=2, epochs=1
    )
    weights = fit_language_model(
        sample(spark, range(300), 40), training=training
    ).weights
    assert 0 < np.count_nonzero(weights) < weights.size / 2 <= 450


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(sample(spark, range(3), 5).limit(0))
    assert identify_languages(make_documents_df(spark, ["ka"]), model).collect() == [
        (0, "und", 0)
    ]


def test_ngram_counts_are_independent_of_adjacent_rows_and_chunk_size(monkeypatch):
    texts = ["Abab, é", None, "x", "abab  é"]
    offsets, buckets, counts = ngrams.count_ngrams(pa.array(texts))
    padded = " abab  é "
    expected = Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )
    assert sorted(counts[: offsets[1]]) == sorted(expected.values())
    assert buckets[: offsets[1]].tolist() == buckets[offsets[3] :].tolist()
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 5)
    for chunked, unchunked in zip(
        ngrams.count_ngrams(pa.array(texts)), (offsets, buckets, counts)
    ):
        assert chunked.tolist() == unchunked.tolist()
