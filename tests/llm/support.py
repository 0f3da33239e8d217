"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "One",
    "ÉTÉ İstanbul \u212aelvin ΟΔΟΣ 😀 日本語",
    "a\x00b c",
]
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a DataFrame with one row per text. IDs start at 0 unless ``doc_id`` is given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
