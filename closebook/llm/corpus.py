"""Corpus tables, holdout splits and tokenizer shared by the reports and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from closebook.errors import ClosebookError
from closebook.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the production tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ClosebookError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_language_holdout() -> Column:
    """Return whether ``doc_id`` is in the language model's holdout set (one of five folds)."""
    return _hash_fold(5) == 0


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the toxicity model's holdout set (one of three folds)."""
    return _hash_fold(3) == 1


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _hash_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
