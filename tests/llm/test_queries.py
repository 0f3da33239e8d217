import hashlib
import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from closebook.cli import discover_queries
from closebook.llm import queries
from closebook.llm.corpus import default_tokenizer
from closebook.llm.definitions import get_sql_definition
from tests.llm.support import collect_sorted_by_id, words_of
from tests.llm.test_simhash import find_expected_components, fingerprint
from tests.support.compare import assert_same_table

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings")


@pytest.fixture
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


def table(corpus_dir, name):
    arrow_table = pq.read_table(Path(corpus_dir, f"{name}.parquet"))
    return arrow_table.sort_by(arrow_table.column_names[0])


def read_document_texts(corpus_dir):
    return table(corpus_dir, "documents")["text"].to_pylist()


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


@pytest.mark.parametrize("name", ["benchmark_contamination", "page_archive"])
def test_report_matches_sql_definition(spark, corpus, name):
    with duckdb.connect() as connection:
        for view in TABLES:
            connection.register(view, table(corpus, view))
        expected = connection.sql(get_sql_definition(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, corpus), expected)


def test_token_digests_match_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = [
        e.ids
        for e in tokenizer.encode_batch(
            read_document_texts(corpus), add_special_tokens=False
        )
    ]
    expected = [
        (len(i), sha256(np.array(i, "<u4")), sha256(tokenizer.decode(i, False)))
        for i in ids
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(queries.token_digests(spark, corpus))
    ] == expected


def test_license_labels_count_base_phrases(spark, corpus):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    rows = collect_sorted_by_id(queries.license_labels(spark, corpus))
    for text, row in zip(read_document_texts(corpus), rows, strict=True):
        words = words_of(text)
        ngrams = {
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 3)
        }
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


def test_simhash_duplicates_match_brute_force(spark, data_root):
    fingerprints = list(map(fingerprint, read_document_texts(data_root / "sf0.001")))
    rows = collect_sorted_by_id(
        queries.simhash_duplicates(spark, str(data_root / "sf0.001"))
    )
    assert [row.fingerprint for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in rows] == [
        rows[n].doc_id for n in find_expected_components(fingerprints)
    ]


def test_page_texts_match_article_content(spark, corpus):
    pages = table(corpus, "pages").to_pylist()
    for page, row in zip(
        pages, collect_sorted_by_id(queries.page_texts(spark, corpus)), strict=True
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row == (page["page_id"], page["url"], text, len(text))


def test_language_accuracy_on_held_out_documents(spark, corpus):
    rows = collect_sorted_by_id(queries.document_languages(spark, corpus))
    true_labels = table(corpus, "documents")["lang"].to_pylist()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == label
                for row, label in zip(rows, true_labels)
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table(corpus_dir, "labels").to_pylist()
    }
    rows = queries.toxicity_scores(spark, str(corpus_dir)).filter("held_out").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 3 == 1 for row in rows)
    evidence_ids = {
        int(n) for row in rows if row.evidence for n in row.evidence.split(",")
    }
    assert evidence_ids.isdisjoint(row.doc_id for row in rows)
    flagged, toxic = np.array(
        [(r.predicted, true_labels[r.doc_id]) for r in rows if r.doc_id in true_labels]
    ).T
    assert flagged @ toxic >= max(0.95 * flagged.sum(), 0.85 * toxic.sum())


@pytest.mark.parametrize("name", discover_queries([queries]))
def test_query_returns_no_rows_for_empty_tables(spark, corpus, tmp_path, name):
    for view in TABLES:
        pq.write_table(table(corpus, view)[:0], tmp_path / f"{view}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []
