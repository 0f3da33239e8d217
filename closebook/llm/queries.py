"""Corpus reports, each applying one operator to a whole table with production settings.

Reports read ``<data_dir>/<table>.parquet`` and return one row per document, page or vector. Large
outputs are replaced with digests so that runs are cheap to compare. See each operator's docstring
for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, expr

from closebook.functions.sql import literals
from closebook.llm import bpe, embeddings, simhash, toxicity, warc
from closebook.llm.corpus import (
    default_tokenizer,
    is_language_holdout,
    is_toxicity_holdout,
    read_table,
    fit_corpus_toxicity_model,
)
from closebook.llm.decontamination import find_contamination
from closebook.llm.extraction import extract_text
from closebook.llm.language import fit_language_model, identify_languages
from closebook.llm.license_templates import BASE_TEMPLATES
from closebook.llm.licenses import find_licenses
from closebook.llm.secret_scan import BASE_PATTERNS, NOVEL, find_secrets
from closebook.sources.scratch import scratch_folder


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages; 5% marks it as contaminated."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(
        docs, tokenizer or default_tokenizer(), packed=True, with_decoded=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and list the records."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = output or scratch_folder(spark)
    warc.write_pages(pages, output_dir)
    id_type = pages.schema["page_id"].dataType

    def read_records(
        record_type: str, content_column: str, length_expr: str
    ) -> DataFrame:
        columns = [
            "record_id",
            "record_type",
            "payload_digest",
            "refers_to",
            content_column,
        ]
        predicate = col("record_type") == record_type
        return warc.read_warc(
            spark, output_dir, columns, predicate, verify=True
        ).select(
            warc.page_id_of("record_id").cast(id_type).alias("page_id"),
            expr(f"bigint({length_expr}) AS payload_bytes"),
            expr("substring_index(payload_digest, ':', -1) AS payload_digest"),
            "record_type",
            warc.page_id_of("refers_to").cast(id_type).alias("refers_to"),
        )

    responses = read_records("response", "payload", "length(payload)")
    return responses.union(
        read_records("revisit", "http_headers", "http_headers['content-length']")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and the match count for each base pattern."""

    def format_spans(findings: str) -> str:
        spans = f"transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end))"
        return f"array_join({spans}, ',')"

    kind_index = f"array_position(array({literals([*BASE_PATTERNS, NOVEL])}), f.kind)"
    # For assignments, the span starts at the variable name rather than the value.
    full_matches = f"""sort_array(transform(
        findings, f -> struct(f.match_start AS start, {kind_index} AS kind_no, f.kind, f.end)
    ))"""
    base_findings = f"filter(findings, f -> f.kind <> '{NOVEL}')"
    findings_df = find_secrets(read_table(spark, data_dir, "documents"))
    return findings_df.selectExpr("doc_id", f"{full_matches} AS findings").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{k}'))) AS n_{k}"
            for k in BASE_PATTERNS
        ),
        f"sha2({format_spans(base_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", "lang", is_language_holdout().alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and first and last base template match positions."""
    licenses_df = find_licenses(read_table(spark, data_dir, "documents"))
    base_matches = f"filter(matches, m -> m.template < {len(BASE_TEMPLATES)})"
    return licenses_df.selectExpr("*", f"{base_matches} AS base").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity 0.93 and pick one to keep per cluster."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, fit_corpus_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("toxic_terms"),
        expr(
            "array_join(transform(neighbours, n -> string(n.example_id)), ',') AS evidence"
        ),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of three-word shingles, linking at Hamming distance <= 3."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page as a single line."""
    extracted = extract_text(read_table(spark, data_dir, "pages"), separator=" ")
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
