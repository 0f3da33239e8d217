"""Contract tests for row-level operators: passthrough columns, duplicates and invalid input."""

import pytest

from closebook.llm import bpe, simhash
from closebook.llm.corpus import default_tokenizer
from closebook.llm.decontamination import find_contamination
from closebook.llm.extraction import extract_text
from closebook.llm.language import fit_language_model, identify_languages
from closebook.llm.licenses import find_licenses
from closebook.llm.secret_scan import find_secrets
from closebook.llm.toxicity import fit_toxicity, score_toxicity

CONFLICTING_COLUMN_NAMES = "c0 words digest kept host content lines a.b".split()
CONFLICTING_COLUMN_NAMES += "SCORE n_words ids findings fingerprint".split()
OPERATORS = {
    "bpe": lambda docs, keep: bpe.encode(docs, default_tokenizer(), keep=keep),
    "decontamination": lambda docs, keep: find_contamination(
        docs, docs, keep=keep, item_id="lang"
    ),
    "extraction": lambda docs, keep: extract_text(
        docs, url="lang", html="text", keep=keep
    ),
    "language": lambda docs, keep: identify_languages(
        docs, fit_language_model(docs), keep=keep
    ),
    "licenses": lambda docs, keep: find_licenses(docs, keep=keep),
    "secrets": lambda docs, keep: find_secrets(docs, keep=keep),
    "simhash": lambda docs, keep: simhash.compute_fingerprints(docs, keep=keep),
    "toxicity": lambda docs, keep: score_toxicity(
        docs, fit_toxicity(docs, docs), keep=keep
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_invalid_utf8_and_column_conflicts(spark, name):
    rows = [(1, b"same text", "aa", 1)] * 2 + [
        (None, b"bad \xff byte", "bb", 0),
        (None,) * 4,
    ]
    docs = spark.createDataFrame(
        rows, "doc_id BIGINT, raw BINARY, lang STRING, toxic INT"
    )
    docs = docs.selectExpr(
        "*",
        "string(raw) AS text",
        *(f"'mine' AS `{n}`" for n in CONFLICTING_COLUMN_NAMES),
    )
    result = OPERATORS[name](docs, ["doc_id", *CONFLICTING_COLUMN_NAMES])

    names = [column.lower() for column in result.columns]
    assert len(set(names)) == len(names) and set(
        map(str.lower, CONFLICTING_COLUMN_NAMES)
    ) < set(names)
    first, second, *null_id_rows = result.orderBy(result.doc_id.desc()).collect()
    assert (
        first == second
        and first["a.b"] == first.c0 == first.words == first.kept == "mine"
    )
    assert [row.doc_id for row in null_id_rows] == [None, None]
