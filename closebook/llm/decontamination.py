"""Detection of benchmark questions and answers that have leaked into training documents.

Every n-gram of every benchmark text is added to one Aho-Corasick automaton, and each document is
scanned once, without a shuffle. The automaton matches words rather than characters: each word is
encoded as the three digits of its id in the benchmark vocabulary. This keeps the automaton small,
and a match position gives a word index that maps back to the original text.

A benchmark whose automaton would not fit in a task is split into chunks. The corpus is then
prefiltered once with a Bloom filter for candidate passages that may contain a benchmark n-gram,
and each chunk's automaton scans only those.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import cached_property, partial
from itertools import islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, sha2, struct

from closebook.functions.sql import aliased_columns
from closebook.llm.batches import (
    annotate,
    passthrough_columns,
    column,
    text_column,
    to_utf8_buffers,
)
from closebook.llm.window_sieve import PASSAGES_TYPE, NgramBloomFilter
from closebook.llm.words import NORMALIZATION_TABLE, TokenizedTexts, split_words
from closebook.operators.bloom import bloom_semi_join, bloom_anti_join
from closebook.operators.frames import union_by_name
from closebook.operators.skew import lookup_join
from closebook.sources.scratch import materialize, workspace

_DIGITS = 3
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_RESULT_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))),
    ]
)

BenchmarkChunk = list[tuple[str, bytes]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    min_share: Fraction = Fraction(1, 20),
    automaton_words: int = 100_000,
) -> DataFrame:
    """Find the words in each document that are covered by a benchmark n-gram.

    An n-gram is ``window`` consecutive words from one of an item's ``item_texts``, such as its
    question or answer. A shorter text is a single n-gram. The result has ``n_words``, ``n_hit``,
    the sorted ``item_ids`` as strings, the ``spans`` of matched words (as word and code point
    offsets into the original text, end-exclusive) and ``contaminated``, which is true when the
    matched fraction of words is nonzero and at least ``min_share``.

    An automaton holds up to ``automaton_words`` n-grams of about 2 kB each. A larger benchmark
    gives the same result and reads the corpus at most four times, however many automata it needs.

    Null and empty texts have no words in either input, so such documents are never flagged. An
    empty benchmark flags nothing. Texts of any length are scanned in full, and duplicate documents
    are preserved. Items that share an id count once, and a null item id is reported as "".
    """
    keep_columns = passthrough_columns(keep, [*_RESULT_SCHEMA.names, "contaminated"])
    df = docs.select(
        text_column(text).alias("text"),
        sha2(text_column(text), 256).alias("digest"),
        struct(lit(0), *map(column, keep_columns)).alias("kept"),
    )
    items = benchmark.select(
        coalesce(text_column(item_id), lit("")),
        explode(array(*map(text_column, item_texts))),
    )
    iter_chunks = partial(_chunk_benchmark, items, window, automaton_words)
    first_chunk, *more_chunks = islice(iter_chunks(), 2)
    inputs = [col("text")]
    if more_chunks:
        df = _join_earlier_hits(df, _hits_by_digest(df, iter_chunks, window))
        first_chunk = []
        inputs = [*inputs, col("earlier")]

    scanned = annotate(
        df, inputs, ["kept"], _RESULT_SCHEMA, _ContaminationScanner(first_chunk, window)
    )
    meets_threshold = (
        f"n_hit * {min_share.denominator} >= n_words * {min_share.numerator}"
    )
    return scanned.select(
        *(col("kept")[name].alias(name) for name in keep_columns),
        *_RESULT_SCHEMA.names,
        *aliased_columns(contaminated=f"n_hit > 0 AND {meets_threshold}"),
    )


def _chunk_benchmark(
    items: DataFrame, window: int, limit: int
) -> Iterator[BenchmarkChunk]:
    """Yield normalised items in bounded chunks, splitting long items into overlapping segments."""
    chunk, n_words = [], 0
    for item_id, text in items.toLocalIterator():
        words = (text or "").encode().translate(NORMALIZATION_TABLE).split()
        for start in range(0, max(len(words) - window + 1, bool(words)), limit):
            segment = words[start : start + limit + window - 1]
            if chunk and n_words + len(segment) > limit:
                yield chunk
                chunk, n_words = [], 0
            chunk.append((item_id, b" ".join(segment)))
            n_words += len(segment)
    yield chunk


def _get_chunk_texts(portion: BenchmarkChunk) -> pa.Array:
    return pa.array([text for _, text in portion], pa.binary())


def _hits_by_digest(
    df: DataFrame, iter_chunks: Callable[[], Iterator[BenchmarkChunk]], window: int
) -> DataFrame:
    """Collect item ids and word spans from all chunks into ``earlier``, per distinct matched text."""
    bloom_filter = NgramBloomFilter(map(_get_chunk_texts, iter_chunks()), window)
    candidates = annotate(
        df,
        [col("text")],
        ["digest"],
        pa.schema({"passages": PASSAGES_TYPE}),
        bloom_filter,
    )
    spans_expr = """transform(spans, s -> named_struct(
        'first_word', first_word + s.first_word, 'end_word', first_word + s.end_word))"""
    with workspace(df.sparkSession) as materializer:
        passages = materializer(
            candidates.selectExpr("digest", "inline(passages)").distinct()
        )
        hits = []
        for chunk in iter_chunks():
            scanner, keep = _ContaminationScanner(chunk, window), [
                "digest",
                "first_word",
            ]
            scanned = annotate(
                passages, [col("passage")], keep, _RESULT_SCHEMA, scanner
            )
            hits.append(materializer(scanned.filter("n_hit > 0")))
        aggregations = aliased_columns(
            earlier=f"collect_list(struct(item_ids, {spans_expr} AS spans))"
        )
        return materialize(union_by_name(*hits).groupBy("digest").agg(*aggregations))


def _join_earlier_hits(df: DataFrame, hits: DataFrame) -> DataFrame:
    """Left join hits on the digest, using a Bloom filter so most unmatched rows skip the shuffle."""
    bloom_key = "xxhash64(digest)"
    joined = lookup_join(
        bloom_semi_join(df, hits, bloom_key), hits, ["digest"], "left", "string(kept)"
    )
    return joined.unionByName(
        bloom_anti_join(df, hits, bloom_key), allowMissingColumns=True
    )


class _ContaminationScanner:
    """Scans texts for benchmark n-grams.

    Only the items are serialised to a task, which builds the automaton lazily.
    """

    def __init__(self, items: BenchmarkChunk, window: int):
        words = split_words(_get_chunk_texts(items))
        self._item_ids = [item_id for item_id, _ in items]
        self._window = window
        self._vocabulary = words.values.unique()
        self._items = self._spell(words)

    def __call__(self, texts: pa.Array, earlier: pa.Array | None = None) -> list:
        words = split_words(texts)
        data, text_offsets = to_utf8_buffers(texts)
        prior_hits = [None] * len(texts) if earlier is None else earlier.to_pylist()
        n_hit, item_ids, spans = [], [], []
        for row, encoded in enumerate(self._spell(words)):
            word_spans, matched_ids = self._scan(encoded, prior_hits[row] or ())
            n_hit.append(sum(end - start for start, end in word_spans))
            item_ids.append(sorted(matched_ids))
            if not word_spans:
                spans.append([])
                continue
            start, end = np.array(word_spans).T + words.bounds[row]
            text_start, text_end = text_offsets[row : row + 2]
            char_starts = text_start + np.flatnonzero(
                data[text_start:text_end] & 0xC0 != 0x80
            )
            char_spans = char_starts.searchsorted(
                [words.first_bytes[start], words.end_bytes[end - 1]]
            )
            spans.append(
                [
                    (*word_span, *char_span)
                    for word_span, char_span in zip(word_spans, char_spans.T.tolist())
                ]
            )
        return [np.diff(words.bounds), n_hit, item_ids, spans]

    def _scan(
        self, encoded: str, earlier: Sequence[dict]
    ) -> tuple[list[list[int]], set[str]]:
        """Return the merged spans of matched words in one text, and the matching item ids."""
        automaton, pattern_items = self._automaton
        hits = [
            (span["first_word"], span["end_word"])
            for prior in earlier
            for span in prior["spans"]
        ]
        pattern_ids = set()
        for last_pos, (pattern_id, length) in (
            automaton.iter(encoded) if pattern_items else ()
        ):
            end = last_pos // _DIGITS + 1
            hits.append((end - length, end))
            pattern_ids.add(pattern_id)
        word_spans = []
        for start, end in sorted(hits):
            if word_spans and start <= word_spans[-1][1]:
                word_spans[-1][1] = max(word_spans[-1][1], end)
            else:
                word_spans.append([start, end])
        matched_ids = set().union(
            *(pattern_items[n] for n in pattern_ids),
            *(prior["item_ids"] for prior in earlier),
        )
        return word_spans, matched_ids

    @cached_property
    def _automaton(self) -> tuple[ahocorasick.Automaton, list[set[str]]]:
        """The automaton and, for each of its patterns, the ids of the items that contain it."""
        pattern_items: dict[str, set[str]] = {}
        for item_id, encoded in zip(self._item_ids, self._items):
            length = min(len(encoded), _DIGITS * self._window)
            for start in range(0, len(encoded) - length + 1, _DIGITS):
                pattern_items.setdefault(encoded[start : start + length], set()).add(
                    item_id
                )
        automaton = ahocorasick.Automaton()
        for pattern_id, pattern in enumerate(pattern_items):
            automaton.add_word(pattern, (pattern_id, len(pattern) // _DIGITS))
        automaton.make_automaton()
        return automaton, list(pattern_items.values())

    def _spell(self, words: TokenizedTexts) -> list[str]:
        """Encode each text as a string of fixed-width word codes.

        Each digit position uses its own character range, so no match can start inside a word.
        """
        unknown_id = len(self._vocabulary)
        base = math.floor(unknown_id ** (1 / _DIGITS)) + 2
        vocab_ids = np.arange(unknown_id + 1)
        digits = [
            vocab_ids // base**position % base + position * base + 1
            for position in range(_DIGITS)
        ]
        codes = np.stack(digits, axis=1).astype("<u4")
        word_ids = (
            pc.index_in(words.values, self._vocabulary).fill_null(unknown_id).to_numpy()
        )
        encoded = codes.take(word_ids, axis=0).tobytes().decode("utf-32-le")
        return [
            encoded[start:end]
            for start, end in pairwise((_DIGITS * words.bounds).tolist())
        ]
