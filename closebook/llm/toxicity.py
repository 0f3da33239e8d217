"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

A few words can make a long text toxic, so similarity over all words would mostly match on topic.
Texts are therefore represented as TF-IDF vectors over only the words associated with the toxic
label. Each out-of-vocabulary word has weight 1 in its own dimension: it matches nothing but
increases the norm, so a single toxic word in a long text has little effect. A block-max index
finds the exact nearest neighbours by cosine similarity. Their similarity-weighted vote is
calibrated to a probability using the examples' leave-one-out votes.

The inflected forms of an insult may each be too rare to learn. The vocabulary therefore also
includes stems, selected on the pooled counts of their forms, and an unlisted word falls back to
its longest stem in the vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    desc,
    expr,
    size,
    xxhash64,
)

from closebook.functions.sql import aliased_columns
from closebook.llm.batches import (
    annotate,
    lengths_to_offsets,
    column,
    offsets_to_segment_ids,
    slice_batches,
    text_column,
)
from closebook.llm.block_max import BlockMaxIndex
from closebook.llm.simhash import shingle_hashes
from closebook.llm.words import TokenizedTexts, split_words
from closebook.session import run_concurrently, repartition_small_input
from closebook.sources.scratch import Materializer, workspace

THRESHOLD = 0.7
# Term selection: the minimum toxic fraction of a term's examples, and the false discovery rate.
MIN_TOXIC_SHARE = 0.5
FALSE_DISCOVERY_RATE = 0.1
# A stem is a prefix of a longer word, followed by a marker that cannot occur in a word.
STEM_LENGTHS = range(4, 9)
STEM_MARK = "-"
# Neutral smoothing weight that limits the influence of a few distant neighbours.
ABSTENTION = 1.0

_SKETCH_SIZE = 8
_SKETCH_WORDS = 5
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"

CsrArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: indexed examples, vocabulary, IDF weights and calibration parameters."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(self, neighbour_indices: np.ndarray, cosines: np.ndarray) -> float:
        """Return the neighbours' similarity-weighted vote, between -1 (clean) and 1 (toxic)."""
        return (
            cosines
            @ np.where(self.toxic[neighbour_indices], 1, -1)
            / (cosines.sum() + ABSTENTION)
        )

    def __call__(self, texts: pa.Array) -> list:
        """Return the score, toxic terms and nearest neighbours of each text."""
        vectors = offsets, term_ids, _ = _tfidf_vectors(
            *_count_terms(texts, self.vocabulary), self.idf
        )
        results = list(_search(self.index, vectors, self.neighbours))
        votes = np.array(
            [self.vote(*result) if len(result[0]) else 0.0 for result in results]
        )
        neighbour_indices, cosines = map(np.concatenate, zip(*results))
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids.take(neighbour_indices),
                self.toxic[neighbour_indices],
                cosines,
            ],
            ["example_id", "toxic", "cosine"],
        )
        return [
            _sigmoid(self.slope * votes + self.intercept),
            pa.ListArray.from_arrays(offsets, self.vocabulary.take(term_ids)),
            pa.ListArray.from_arrays(
                lengths_to_offsets([len(indices) for indices, _ in results]), evidence
            ),
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    n_neighbours: int = 15,
    max_examples: int = 100_000,
    max_terms: int = 4096,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit a model on the documents labelled 1 or 0 in ``labels``, computing IDF over all documents.

    The model is sent to every task, so its size is bounded: at most ``max_examples`` labels are
    sampled by id hash and indexed in hash order, up to ``max_postings`` postings over ``max_terms``
    terms. Near duplicates with the same label are deduplicated so that one text cannot dominate
    the vote, and no term is learned from a single example.

    Null labels, null ids and labels without a matching document are ignored. Conflicting labels
    resolve to toxic. With no examples, every text scores 0.5.
    """
    corpus = docs.select(
        column(id_col).alias("id"), text_column(text_col).alias("text")
    )
    all_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
    )
    sampled_labels = _sample_labels(all_labels.dropna(), max_examples)

    with workspace(docs.sparkSession) as materializer:
        examples = _drop_near_duplicates(
            materializer(corpus.join(broadcast(sampled_labels), "id")), materializer
        )
        vocabulary = _select_terms(examples, max_terms, materializer)
        idf, table = run_concurrently(
            docs.sparkSession,
            lambda: _compute_idf(corpus, vocabulary),
            lambda: _collect_examples(examples, vocabulary, max_postings, materializer),
        )

    ids, is_toxic, term_ids, counts, oov_counts = (
        values.combine_chunks() for values in table.columns
    )
    offsets = lengths_to_offsets(term_ids.value_lengths().to_numpy())
    term_counts = offsets, term_ids.flatten().to_numpy(), counts.flatten().to_numpy()
    vectors = _tfidf_vectors(term_counts, oov_counts.to_numpy(), idf)
    index = BlockMaxIndex(*vectors, len(vocabulary))
    is_toxic = is_toxic.to_numpy(zero_copy_only=False)
    model = ToxicityModel(vocabulary, idf, index, ids, is_toxic, n_neighbours)

    votes = np.zeros(len(is_toxic))
    for i, (neighbour_indices, cosines) in enumerate(
        _search(index, vectors, n_neighbours + 1)
    ):
        if len(neighbour_indices):
            non_self = np.flatnonzero(neighbour_indices != i)[:n_neighbours]
            votes[i] = model.vote(neighbour_indices[non_self], cosines[non_self])
    slope, intercept = _fit_sigmoid(votes, is_toxic)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a toxicity ``score`` from 0 to 1 for each full text, with supporting evidence.

    The evidence is the text's ``toxic_terms`` and its ``neighbours`` (``example_id, toxic,
    cosine``), ordered by descending similarity, then by id. The score depends only on the text.
    Texts without toxic terms, including null and empty ones, have no neighbours and get the
    calibrated base rate for such texts. Duplicate rows are preserved, and empty input returns an
    empty DataFrame.
    """
    neighbour_fields = {
        "example_id": model.example_ids.type,
        "toxic": pa.bool_(),
        "cosine": pa.float64(),
    }
    result_fields = {
        "score": pa.float64(),
        "toxic_terms": pa.list_(pa.string()),
        "neighbours": pa.list_(pa.struct(neighbour_fields)),
    }
    return annotate(
        docs, [text_column(text_col)], keep, pa.schema(result_fields), model
    )


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` ids with the lowest hashes.

    A prefilter keeps about twice that many, which limits the rows sent to a single task.
    """
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    fraction = 2 * limit / max(labels.select(approx_count_distinct("id")).first()[0], 1)
    resolved_labels = (
        labels.filter(sample_key < fraction)
        .groupBy("id")
        .agg(*aliased_columns(toxic="max(toxic)"))
    )
    return resolved_labels.orderBy(sample_key, "id").limit(limit)


def _drop_near_duplicates(examples: DataFrame, materializer: Materializer) -> DataFrame:
    """Deduplicate examples within each label using MinHash sketches.

    An example is kept if it has the smallest id for at least half of the hashes in its sketch.
    """

    def compute_sketches(texts: pa.Array) -> list[list[np.ndarray]]:
        contents = texts.cast(pa.binary()).to_pylist()
        hashes = (shingle_hashes(content or b"", _SKETCH_WORDS) for content in contents)
        return [[np.unique(values.view(np.int64))[:_SKETCH_SIZE] for values in hashes]]

    result_schema = pa.schema({"sketch": pa.list_(pa.int64())})
    sketches = annotate(
        examples, [col("text")], ["id", "toxic"], result_schema, compute_sketches
    )
    exploded = sketches.selectExpr(
        "toxic",
        "struct(id, size(sketch) AS size) AS holder",
        "explode_outer(sketch) AS key",
    )
    first_per_hash = exploded.groupBy("toxic", "key").agg(
        *aliased_columns(holder="min(holder)")
    )
    representatives = (
        first_per_hash.groupBy("holder").count().filter("2 * count >= holder.size")
    )
    return examples.join(
        broadcast(materializer(representatives.select("holder.id"))), "id", "left_semi"
    )


def _select_terms(
    examples: DataFrame, max_terms: int, materializer: Materializer
) -> pa.Array:
    """Select up to ``max_terms`` terms associated with toxicity: whole words first, then stems."""
    word_counts = materializer(_word_counts(examples))
    (base_rate,) = word_counts.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(total) + 2), 0.5D)"
    ).first()
    lengths = (
        f"sequence({STEM_LENGTHS[0]}, least({STEM_LENGTHS[-1]}, length(term) - 1))"
    )
    stem = expr(
        f"explode(transform({lengths}, n -> concat(left(term, n), '{STEM_MARK}')))"
    )
    stem_counts = word_counts.filter(f"length(term) > {STEM_LENGTHS[0]}").withColumn(
        "term", stem
    )
    words, stems = run_concurrently(
        examples.sparkSession,
        lambda: _select_significant_terms(word_counts, base_rate, max_terms),
        lambda: _select_significant_terms(
            materializer(_aggregate_term_counts(stem_counts)), base_rate, max_terms
        ),
    )
    return pa.array([*words, *stems][:max_terms], pa.large_string())


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``total`` examples per ``term``, with the min and max toxic id hash."""
    column_names = ["term", "toxic", "total", "lowest", "highest"]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 << 20):
            words = _words(batch["text"])
            encoded = words.values.dictionary_encode()
            terms = encoded.dictionary.cast(pa.string())
            offsets, term_ids, _ = _tally(
                offsets_to_segment_ids(words.bounds),
                encoded.indices.to_numpy(),
                len(batch),
            )
            row_ids = offsets_to_segment_ids(offsets)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
            counts = [
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids[is_toxic], term_ids)
            ]
            hashes = batch["hash"].to_numpy()[row_ids[is_toxic]]
            limits = np.iinfo(np.int64)
            min_hashes = np.full(len(terms), limits.max)
            max_hashes = np.full(len(terms), limits.min)
            np.minimum.at(min_hashes, term_ids[is_toxic], hashes)
            np.maximum.at(max_hashes, term_ids[is_toxic], hashes)
            yield pa.record_batch(
                [terms, *counts, min_hashes, max_hashes], column_names
            )

    hashed_examples = repartition_small_input(
        examples.selectExpr("text", "toxic", "xxhash64(id) AS hash")
    )
    schema = "term STRING, toxic BIGINT, total BIGINT, lowest BIGINT, highest BIGINT"
    return _aggregate_term_counts(hashed_examples.mapInArrow(count_words, schema))


def _aggregate_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        *aliased_columns(
            toxic="sum(toxic)",
            total="sum(total)",
            lowest="min(lowest)",
            highest="max(highest)",
        )
    )


def _select_significant_terms(
    counts: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Select terms overrepresented in toxic examples, using the Benjamini-Hochberg procedure."""
    # Chernoff bound: the p-value of the observed toxic count is at most exp(-neg_log_p).
    neg_log_p = f"""toxic * ln(toxic / total / {base_rate}D)
        + (total - toxic) * coalesce(ln((1 - toxic / total) / {1 - base_rate}D), 0)"""
    in_multiple_toxic_examples = "lowest < highest"
    candidates = counts.filter(
        f"{in_multiple_toxic_examples} AND toxic >= {MIN_TOXIC_SHARE} * total"
    )
    ranked = candidates.select("term", *aliased_columns(surprise=neg_log_p)).orderBy(
        desc("surprise"), "term"
    )
    if not (top_terms := ranked.take(limit)):
        return []
    thresholds = (
        FALSE_DISCOVERY_RATE
        * np.arange(1, len(top_terms) + 1)
        / counts.filter("total > 1").count()
    )
    significant_indices = np.flatnonzero(
        np.exp([-row.surprise for row in top_terms]) <= thresholds
    )
    return [row.term for row in top_terms[: significant_indices.max(initial=-1) + 1]]


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    sentinel_id = len(vocabulary)
    doc_terms = _with_term_counts(docs, vocabulary, []).selectExpr(
        f"explode(array_append(terms, {sentinel_id})) AS term"
    )
    doc_freqs = np.zeros(sentinel_id + 1)
    for term_id, count in doc_terms.groupBy("term").count().collect():
        doc_freqs[term_id] = count
    return 1 + np.log((1 + doc_freqs[sentinel_id]) / (1 + doc_freqs[:sentinel_id]))


def _collect_examples(
    examples: DataFrame,
    vocabulary: pa.Array,
    max_postings: int,
    materializer: Materializer,
) -> pa.Table:
    """Collect ``id, toxic, terms, counts, others`` for examples that fit the index, sorted by id."""
    term_counts = _with_term_counts(examples, vocabulary, ["id", "toxic"]).groupBy(
        "id", "toxic"
    )
    term_counts = term_counts.agg(
        *aliased_columns(vector="max(struct(terms, counts, others))")
    )
    term_counts = materializer(
        term_counts.selectExpr("id", "toxic", "vector.*", "xxhash64(id) AS draw")
    )
    sizes = (
        term_counts.select("draw", size("terms").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(sizes["size"].to_numpy().cumsum(), max_postings, "right")
    if cutoff < len(sizes):
        term_counts = term_counts.filter(col("draw") < sizes["draw"][cutoff].as_py())
    return term_counts.drop("draw").toArrow().sort_by("id")


def _with_term_counts(
    docs: DataFrame, vocabulary: pa.Array, keep: Sequence[str]
) -> DataFrame:
    def count_batch_terms(texts: pa.Array) -> list:
        (offsets, *arrays), oov_counts = _count_terms(texts, vocabulary)
        return [
            *(pa.ListArray.from_arrays(offsets, values) for values in arrays),
            oov_counts,
        ]

    list_fields = dict.fromkeys(["terms", "counts"], pa.list_(pa.int32()))
    return annotate(
        docs,
        [col("text")],
        keep,
        pa.schema(list_fields | {"others": pa.int64()}),
        count_batch_terms,
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words, splitting on anything but a letter, mark or digit."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " ")
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[CsrArrays, np.ndarray]:
    """Return each text's term frequencies and its number of out-of-vocabulary (OOV) words."""
    words = _words(texts)
    encoded = words.values.dictionary_encode()
    row_ids = offsets_to_segment_ids(words.bounds)
    term_ids = _lookup_term_ids(encoded.dictionary, vocabulary).take(encoded.indices)
    in_vocabulary = term_ids.is_valid().to_numpy(zero_copy_only=False)
    oov_counts = np.diff(words.bounds) - np.bincount(
        row_ids[in_vocabulary], minlength=len(texts)
    )
    return (
        _tally(row_ids[in_vocabulary], term_ids.drop_null().to_numpy(), len(texts)),
        oov_counts,
    )


def _lookup_term_ids(words: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Return each word's vocabulary index, falling back to its longest listed stem, then null."""
    word_lengths = pc.utf8_length(words)
    candidate_ids = [pc.index_in(words, vocabulary)]
    marker = pa.scalar(STEM_MARK, words.type)
    separator = pa.scalar("", words.type)
    for length in reversed(STEM_LENGTHS):
        longer_words = pc.if_else(pc.greater(word_lengths, length), words, None)
        stems = pc.utf8_slice_codeunits(longer_words, 0, length)
        candidate_ids.append(
            pc.index_in(
                pc.binary_join_element_wise(stems, marker, separator), vocabulary
            )
        )
    return pc.coalesce(*candidate_ids)


def _tally(row_ids: np.ndarray, term_ids: np.ndarray, n_rows: int) -> CsrArrays:
    """Count (row, term) pairs into CSR arrays: row offsets, sorted distinct term ids and counts."""
    keys, counts = np.unique(row_ids << 32 | term_ids, return_counts=True)
    return np.searchsorted(keys >> 32, np.arange(n_rows + 1)), keys & 0xFFFFFFFF, counts


def _tfidf_vectors(
    term_counts: CsrArrays, oov_counts: np.ndarray, idf: np.ndarray
) -> CsrArrays:
    offsets, term_ids, counts = term_counts
    row_ids = offsets_to_segment_ids(offsets)
    weights = (1 + np.log(counts)) * idf[term_ids]
    norms = np.sqrt(np.bincount(row_ids, weights**2, len(oov_counts)) + oov_counts)
    return offsets, term_ids, weights / norms[row_ids]


def _search(
    index: BlockMaxIndex, vectors: CsrArrays, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets, term_ids, weights = vectors
    empty_result = np.empty(0, np.int64), np.empty(0)
    for start, end in pairwise(offsets.tolist()):
        yield (
            index.nearest(term_ids[start:end], weights[start:end], k)
            if end > start
            else empty_result
        )


def _fit_sigmoid(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep it finite on separable data."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(coefficients @ features)
        hessian = features * (
            probabilities * (1 - probabilities)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
