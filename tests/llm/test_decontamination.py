import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.decontamination import find_contamination
from closebook.llm.window_sieve import NgramBloomFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support.metrics import steps_run

BENCHMARK_ITEMS = [
    (10, generate_text(1, 40)),
    (9, generate_text(1, 20)),
    (9, "Which İsland, été?"),
    (2, "ka lo"),
    (3, "..."),
    (4, None),
    (None, generate_text(5, 13)),
    (6, "echo " * 15),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def brute_force(text):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        length = min(len(item_words := words_of(item)), 13)
        ngrams = {
            tuple(item_words[n : n + length])
            for n in range(len(item_words) - length + 1)
        }
        for n in range(len(words) - length + 1 if length else 0):
            if tuple(words[n : n + length]) in ngrams:
                hit_positions.update(range(n, n + length))
                matched_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_words", [100_000, 25])
def test_hits_match_brute_force_ngram_search(spark, automaton_words):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(7, 30)} {generate_text(1, 12)} stop",
        f"{generate_text(7, 30)} {generate_text(1, 40).upper().replace(' ', ',\n')} {generate_text(5, 13)}",
        "which İsland ÉTÉ; WHICH İsland-été",
        "ka",
        "lo",
        "echo " * 50,
        "echo " * 50,
        generate_text(8, 250_000) + " " + generate_text(1, 14),
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark),
        automaton_words=automaton_words,
    )
    actual = [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for r in collect_sorted_by_id(result)
    ]
    assert actual == list(map(brute_force, texts))


@pytest.mark.parametrize("automaton_words", [100_000, 60])
def test_span_offsets_map_to_original_text(spark, automaton_words):
    text = "😀 Été -- KA,\tLO! and which İsland été"
    docs = make_documents_df(spark, [text])
    (row,) = find_contamination(
        docs, make_benchmark_df(spark), automaton_words=automaton_words
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "KA,\tLO",
        "which İsland été",
    ]
    assert [(span.first_word, span.end_word) for span in row.spans] == [(2, 4), (5, 8)]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, ["ka lo " + "x " * 38, "ka lo " + "x " * 39])
    rows = collect_sorted_by_id(find_contamination(docs, make_benchmark_df(spark)))
    assert [row.contaminated for row in rows] == [True, False]


def test_questions_and_answers_are_matched_separately(spark):
    items = spark.createDataFrame(
        [("q1", "capital of Erewhon", "port nowhere")], ["id", "q", "a"]
    )
    docs = make_documents_df(
        spark, ["The capital of Erewhon", "Port Nowhere", "Erewhon port"]
    )
    rows = collect_sorted_by_id(
        find_contamination(docs, items, item_id="id", item_texts=["q", "a"])
    )
    assert [row.item_ids for row in rows] == [["q1"], ["q1"], []]


def test_empty_benchmark_flags_no_documents(spark):
    rows = collect_sorted_by_id(
        find_contamination(
            make_documents_df(spark, ["ka lo", None]), make_benchmark_df(spark, [])
        )
    )
    assert [(row.n_words, row.contaminated) for row in rows] == [(2, False), (0, False)]


def test_corpus_scans_are_bounded_with_multiple_automata(spark, as_if_large, tmp_path):
    items = [(n, generate_text(1000 + n, 20)) for n in range(8)]
    texts = [f"{generate_text(n, 50)} {dict(items).get(n, '')}" for n in range(1000)]
    make_documents_df(spark, texts).withColumnRenamed("text", "body").write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    with steps_run(spark) as steps:
        rows = collect_sorted_by_id(
            find_contamination(
                docs, make_benchmark_df(spark, items), "body", automaton_words=20
            )
        )
    assert rows == collect_sorted_by_id(
        find_contamination(docs, make_benchmark_df(spark, items), "body")
    )
    assert len({item for row in rows for item in row.item_ids}) == len(items)
    scan_row_counts = [step.rows for step in steps if "body:string" in step.description]
    assert len(texts) <= sum(scan_row_counts) <= 4 * len(texts)


SMALL_VOCAB_TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "B", "é", "-"])).map(" ".join), max_size=6
)


@settings(deadline=None)
@given(items=SMALL_VOCAB_TEXTS, texts=SMALL_VOCAB_TEXTS, window=st.integers(1, 5))
def test_bloom_filter_keeps_matching_ngrams_intact_and_drops_other_words(
    items, texts, window
):
    ngrams = {
        tuple(words[n : n + window])
        for words in filter(None, map(words_of, items))
        for n in range(max(len(words) - window, 0) + 1)
    }
    (filtered,) = NgramBloomFilter([pa.array(items, pa.string())], window)(
        pa.array(texts, pa.string())
    )
    for words, passages in zip(map(words_of, texts), filtered, strict=True):
        spans = [
            range(start, start + len(words_of(passage))) for start, passage in passages
        ]
        assert [words[span.start : span.stop] for span in spans] == [
            words_of(p) for _, p in passages
        ]
        hits = [
            set(range(n, n + len(ngram)))
            for ngram in ngrams
            for n in range(len(words))
            if tuple(words[n : n + len(ngram)]) == ngram
        ]
        assert all(any(hit.issubset(span) for span in spans) for hit in hits)
        assert set().union(*spans) == set().union(*hits)
