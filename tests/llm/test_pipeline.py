from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from closebook.llm.corpus import default_tokenizer
from tests.llm.support import make_documents_df, generate_text
from tests.llm.test_toxicity import example

BENCHMARK_QUESTION = generate_text(-1, 30, "qu es ti on ar")
# Fake credential for testing.
LEAKED_SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *map(example, range(400)),
        example(1).upper(),
        f"{example(1001)} {BENCHMARK_QUESTION}",
    ]
    texts += [
        f"{generate_text(2, 100_000)} {BENCHMARK_QUESTION}",
        f"{example(1002)} {LEAKED_SECRET}",
        None,
        "",
    ]
    extra_columns = dict.fromkeys(
        "score contaminated n_secrets others ids".split(), [7] * len(texts)
    )
    docs = make_documents_df(
        spark,
        texts,
        n_chars=[text and len(text) or None for text in texts],
        **extra_columns,
    )
    docs.union(docs.filter("doc_id = 3")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 8 = 0) AS toxic")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id BIGINT, text STRING"
    )
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == [n for n in range(400) if n % 8] + [
        402,
        403,
        404,
    ]
    *clean_rows, _, redacted_row, null_row = rows
    assert all(row.text == example(row.doc_id) for row in clean_rows)
    assert redacted_row.text == f"{example(1002)} password = [REDACTED]"
    assert redacted_row.n_chars == len(redacted_row.text)
    assert (
        redacted_row.ids
        == Tokenizer.from_file(default_tokenizer()).encode(redacted_row.text).ids
    )
    assert (null_row.text, null_row.n_chars, null_row.ids) == (None, None, [])
    assert {
        (row.score, row.contaminated, row.n_secrets, row.others) for row in rows
    } == {(7,) * 4}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_preserves_schema_on_empty_input(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").drop("ids").limit(0)
    result = stage(spark, docs, corpus)
    assert result.drop("n_tokens", "ids").dtypes == docs.dtypes
    assert result.collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_preserves_clean_rows_with_nulls_duplicates_and_column_conflicts(
    spark, corpus, stage
):
    distinct = [
        (1, example(1)),
        (2, None),
        (4, generate_text(2, 100_000)),
        (None, example(2)),
    ]
    duplicates = [(1, example(1)), (3, ""), (None, example(1)), (None, None)]
    docs = spark.createDataFrame(distinct + duplicates, "doc_id BIGINT, text STRING")
    conflicting_names = (
        "row others digest kept stays count fingerprint component_id SCORE a.b".split()
    )
    extra_columns = (f"'mine' AS `{name}`" for name in conflicting_names)
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars", *extra_columns
    )

    result = stage(spark, docs, corpus).drop("n_tokens", "ids")

    assert result.dtypes == docs.dtypes
    expected = (
        distinct if stage is corpus_pipeline.drop_copies else distinct + duplicates
    )
    extra_values = (None, None, *["mine"] * len(conflicting_names))
    assert Counter(map(tuple, result.collect())) == Counter(
        row + extra_values for row in expected
    )
