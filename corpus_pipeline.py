"""Clean and tokenise raw documents into training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus folder, which also holds the ``labels`` and ``benchmark`` tables. All stages
except the last preserve the input columns, including extra columns of any name. Texts are never
truncated, all columns are nullable, and empty input produces empty output.

    python corpus_pipeline.py <corpus folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from closebook.llm import bpe, toxicity
from closebook.llm.batches import column
from closebook.llm.corpus import (
    default_tokenizer,
    read_table,
    fit_corpus_toxicity_model,
)
from closebook.llm.decontamination import find_contamination
from closebook.llm.secret_scan import redact_secrets
from closebook.llm.simhash import drop_near_duplicates
from closebook.session import build_session
from closebook.sources.scratch import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above the toxicity threshold.

    Null and empty texts have nothing to score and are kept. The filter depends only on the text,
    so duplicate rows are kept or dropped together and null IDs have no effect.
    """
    model = fit_corpus_toxicity_model(spark, sf_dir)
    scored = toxicity.score_toxicity(
        _pack_columns(docs), model, keep=["text", "others"]
    )
    return _unpack_columns(scored.filter(col("score") < toxicity.THRESHOLD), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping exactly one row with the smallest ID per SimHash group.

    Texts without words, including nulls, form one group. A null ID is kept only if its group has
    no non-null ID, and ties on ID are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts have no words and are kept. The filter depends only on the text, so
    duplicate rows are kept or dropped together and null IDs have no effect.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = find_contamination(
        _pack_columns(docs), benchmark, keep=["text", "others"]
    )
    return _unpack_columns(scanned.filter("NOT contaminated"), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all credentials and recompute ``n_chars`` for the affected rows.

    All rows are returned, including duplicates and null IDs. Rows without credentials, such as
    those with null or empty text, are unchanged.
    """
    masked = redact_secrets(_pack_columns(docs), keep=["others"])
    if "n_chars" in docs.columns:
        n_chars = expr("IF(n_secrets > 0, length(text), others.n_chars)")
        masked = masked.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_columns(masked, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens`` and the token ``ids``, replacing any existing columns with those names.

    All rows are returned, including duplicates and null IDs. Null and empty texts have no tokens.
    """
    return bpe.encode(docs, default_tokenizer(), keep=docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct to avoid name collisions with stage output."""
    other_columns = [column(name) for name in docs.columns if name != "text"]
    return docs.select("text", struct(*other_columns).alias("others"))


def _unpack_columns(packed: DataFrame, original: DataFrame) -> DataFrame:
    columns = (
        col("text") if name == "text" else col("others")[name]
        for name in original.columns
    )
    return packed.select(*columns).toDF(*original.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenise a corpus.")
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
