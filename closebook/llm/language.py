"""Language identification by sparse multinomial logistic regression on character n-grams.

Training uses follow-the-regularised-leader (FTRL-Proximal) with L1 and L2 penalties. In each epoch,
one task per shard resumes from the shared optimizer state, and the resulting states are averaged.
Probabilities are calibrated by temperature scaling on a holdout shard.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from closebook.functions.sql import aliased_columns
from closebook.llm.batches import annotate, slice_batches, text_column
from closebook.llm.ngrams import BUCKETS, Vectorizer, count_ngrams
from closebook.session import repartition_small_input
from closebook.sources.scratch import materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Long texts are easy to classify, so augment each example with excerpts of these word counts.
EXCERPT_WORDS = (1, 1, 2, 2, 3, 5, 8, 20)

_SLICE_BYTES = 1 << 17
_BIAS = 0
_BIAS_VALUE = np.float32(0.1)
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size, model size and FTRL hyperparameters."""

    examples_per_language: int = 2250
    max_weights: int = 1 << 21
    shards: int = 8
    epochs: int = 3
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from FTRL's accumulated adjusted and squared gradients."""
        grad_sums, squared_grad_sums = state
        soft_thresholded = grad_sums - grad_sums.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(squared_grad_sums)) / self.learning_rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one weight row per language. ``log_priors`` correct for class balancing."""

    languages: tuple[str, ...]
    vectorizer: Vectorizer
    weights: np.ndarray
    log_priors: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return uncalibrated logits with one row per text and one column per language."""
        offsets, features, values = self.vectorizer(texts)
        dot_products = [
            np.add.reduceat(row[features] * values, offsets[:-1])
            for row in self.weights
        ]
        return (
            np.stack(dot_products, axis=1).astype(np.float64)
            + _BIAS_VALUE * self.weights[:, _BIAS]
        )

    def __call__(self, texts: pa.Array) -> list:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        probabilities = np.exp(
            _log_softmax(self.logits(texts) / self.temperature + self.log_priors)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        scores = pc.if_else(has_letter, probabilities.max(axis=1), 0)
        return [pc.if_else(has_letter, predictions, UNDETERMINED), scores]


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a classifier on labelled rows whose text contains a letter, ignoring all other rows.

    IDF is computed over all eligible rows. The weights are fitted on a sample, selected by text
    hash, of at most ``training.examples_per_language`` distinct texts per language. The most
    frequent n-grams are used as features, up to the limit set by ``training.max_weights``.
    """
    df = docs.select(
        text_column(text).alias("text"), text_column(language).alias("lang")
    )
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    class_counts = df.groupBy("lang").agg(
        *aliased_columns(texts="approx_count_distinct(text)")
    )
    class_counts = dict(sorted(class_counts.take(MAX_LANGUAGES + 1)))
    if len(class_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language} holds more than {MAX_LANGUAGES} languages"
        )

    vectorizer = _fit_vectorizer(df, training.max_weights // max(len(class_counts), 1))
    state = np.zeros((2, vectorizer.width, len(class_counts)), np.float32)
    fractions = np.minimum(
        1, training.examples_per_language / np.array(list(class_counts.values()))
    )
    model = LanguageModel(
        tuple(class_counts), vectorizer, state[0].T, -np.log(fractions)
    )
    if not class_counts:
        return model
    with materialized(
        _draw_sample(df, dict(zip(class_counts, fractions.tolist())), training)
    ) as sample:
        train_df = sample.filter(f"shard < {training.shards}")
        train_df = train_df.repartitionById(training.shards, "shard")
        for epoch in range(training.epochs):
            train_shard = partial(
                _train_epoch, model=model, state=state, training=training, epoch=epoch
            )
            shard_states = sorted(
                train_df.mapInArrow(train_shard, "shard INT, state BINARY").collect()
            )
            state_sum = sum(
                np.frombuffer(row.state, np.float32) for row in shard_states
            )
            state = state_sum.reshape(state.shape) / len(shard_states)
        model = replace(model, weights=training.weights(state).T.copy())
        holdout_df = sample.filter(f"shard = {training.shards}")
        return replace(model, temperature=_fit_temperature(model, holdout_df))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's predicted language, ``lang_pred``, and its probability, ``score``.

    Predictions use the full text and no other column, and ties are broken by language name. Text
    that is null or has no letters is ``UNDETERMINED`` with score 0, as is all text if the model has
    no languages. Duplicate rows are preserved, and empty input produces empty output.
    """
    result_schema = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
    return annotate(docs, [text_column(text)], keep, result_schema, model, _SLICE_BYTES)


def _fit_vectorizer(df: DataFrame, max_features: int) -> Vectorizer:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(BUCKETS, np.int64)
        for batch in slice_batches(batches, _SLICE_BYTES):
            np.add.at(doc_freqs, count_ngrams(batch["text"])[1], 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    counts = repartition_small_input(df.select("text")).mapInArrow(
        count_doc_freqs, "bucket BIGINT, texts BIGINT"
    )
    counts = (
        counts.groupBy("bucket").agg(*aliased_columns(texts="sum(texts)")).toArrow()
    )
    sorted_counts = counts.sort_by([("texts", "descending"), ("bucket", "ascending")])
    buckets, doc_freqs = (
        values.to_numpy() for values in sorted_counts[: max_features - 1].columns
    )
    features = np.full(BUCKETS, _BIAS, np.intp)
    idf = np.zeros(BUCKETS, np.float32)
    features[buckets] = 1 + np.arange(len(buckets))
    # Every text contains the n-gram " ", so the highest document frequency is the number of texts.
    idf[buckets] = 1 + np.log((1 + doc_freqs.max(initial=0)) / (1 + doc_freqs))
    return Vectorizer(features, idf)


def _draw_sample(
    df: DataFrame, fractions: dict[str, float], training: TrainingConfig
) -> DataFrame:
    """Sample distinct texts and assign them round-robin to the training and holdout shards."""
    fractions_df = df.sparkSession.createDataFrame(
        fractions.items(), "lang STRING, share DOUBLE"
    )
    sampled = df.join(broadcast(fractions_df), "lang")
    sampled = sampled.filter(
        f"pmod(xxhash64(text), {1 << 50}) < share * {1 << 50}"
    ).drop("share")
    row_number = "row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text))"
    ranked = sampled.distinct().selectExpr("*", f"{row_number} AS place")
    capped = ranked.filter(f"place <= {training.examples_per_language}")
    return capped.selectExpr(
        "text", "lang", f"(place - 1) % {training.shards + 1} AS shard"
    )


def _iter_example_batches(
    table: pa.Table, languages: Sequence[str], epoch: int
) -> Iterator[pa.RecordBatch]:
    """Return shuffled batches of texts and this epoch's excerpts, with ``target`` class indices."""
    examples = []
    for text, language in zip(table["text"].to_pylist(), table["lang"].to_pylist()):
        words = text.split()
        target = languages.index(language)
        rng = np.random.default_rng([epoch, zlib.crc32(text.encode())])
        examples.append((rng.random(), text, target))
        for length in EXCERPT_WORDS:
            if length < len(words):
                start = rng.integers(len(words) - length + 1)
                examples.append(
                    (rng.random(), " ".join(words[start : start + length]), target)
                )
    _, texts, targets = zip(*sorted(examples))
    return slice_batches(
        [pa.record_batch({"text": texts, "target": targets})], _SLICE_BYTES
    )


def _train_epoch(
    batches: Iterator[pa.RecordBatch],
    model: LanguageModel,
    state: np.ndarray,
    training: TrainingConfig,
    epoch: int,
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    shard = pa.Table.from_batches(input_batches)
    state = state.copy()
    for examples in _iter_example_batches(shard, model.languages, epoch):
        offsets, features, values = model.vectorizer(examples["text"])
        for (start, end), target in zip(
            pairwise(offsets), examples["target"].to_pylist()
        ):
            nonzero = start + np.flatnonzero(values[start:end])
            active_features = np.append(features[nonzero], _BIAS)
            inputs = np.append(values[nonzero], _BIAS_VALUE)
            grad_sums, squared_grad_sums = active_state = state.take(
                active_features, axis=1
            )
            weights = training.weights(active_state)
            errors = np.exp(_log_softmax(inputs @ weights))
            errors[target] -= 1
            gradient = np.outer(inputs, errors)
            state[1, active_features] = new_squared_grad_sums = (
                squared_grad_sums + gradient**2
            )
            sigma = (
                np.sqrt(new_squared_grad_sums) - np.sqrt(squared_grad_sums)
            ) / training.learning_rate
            state[0, active_features] = grad_sums + gradient - sigma * weights
    yield pa.record_batch(
        {"shard": input_batches[0]["shard"][:1], "state": [state.tobytes()]}
    )


def _fit_temperature(model: LanguageModel, holdout_df: DataFrame) -> float:
    """Return the temperature that minimizes log loss on the holdout set, or 1 if it is empty."""

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for examples in _iter_example_batches(batch, model.languages, epoch=0):
                logits = model.logits(examples["text"])
                target_indices = np.arange(len(examples)), examples["target"].to_numpy()
                loss = [
                    -_log_softmax(logits / t)[target_indices].sum()
                    for t in _TEMPERATURES
                ]
                yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    grouped_losses = holdout_df.mapInArrow(
        compute_losses, "temperature DOUBLE, loss DOUBLE"
    ).groupBy("temperature")
    # A weak penalty towards 1 prevents overconfidence when a small holdout set has no errors.
    best = (
        grouped_losses.agg(*aliased_columns(loss="sum(loss) + pow(ln(temperature), 2)"))
        .orderBy("loss")
        .first()
    )
    return best.temperature if best else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
