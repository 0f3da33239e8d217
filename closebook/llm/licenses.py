"""Detect licence notices in pure Spark SQL using a positional index of their rarest words.

The first scan computes the document frequency of each template word. The index stores each
template's highest-IDF words with their offsets. It includes two more words than a match may omit,
so no match is missed. The second scan looks up those words. Each posting votes for a template start
position, and a position with two votes becomes a candidate. A candidate matches if the template's
key phrases and nearly all its other words are at their expected positions. No text is shuffled.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from closebook.functions.sql import literal, literals
from closebook.llm.batches import passthrough_columns, column, text_column
from closebook.llm.license_templates import TEMPLATES, LicenseTemplate
from closebook.session import repartition_small_input

_WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
_TEMPLATE_WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
# The Kelvin sign is the only non-ASCII character that lower() maps to a plain ASCII letter.
_LOWER_TEXT = (
    "lower(replace(coalesce(text, ''), '\N{KELVIN SIGN}', '\N{REPLACEMENT CHARACTER}'))"
)
_WORDS = f"regexp_extract_all({_LOWER_TEXT}, {literal(_WORD)}, 0)"

_POSTINGS_TYPE = "MAP<STRING, ARRAY<BIGINT>>"
_TEMPLATES_TYPE = """ARRAY<STRUCT<label: STRING, words: ARRAY<STRING>, weights: ARRAY<DOUBLE>,
    slack: INT, phrases: ARRAY<STRUCT<place: INT, words: ARRAY<STRING>>>>>"""
# Each vote is packed into an integer that sorts by template, then by start (which may be negative).
_TEMPLATE_BITS = 34
_START_BIAS = 1 << 32
_RESULT_COLUMNS = ("n_words", "matches", "labels", "score")


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    tolerance: float = 0.2,
) -> DataFrame:
    """Return each document's ``n_words``, ``matches``, sorted ``labels`` and highest ``score``.

    The full text is lowercased and split into runs of ASCII letters, digits and non-ASCII
    characters. Each match has a zero-based ``first_word``, a ``template`` index, the template's
    ``label``, and a ``score``: the fraction of the template's IDF weight that matched. Up to a
    ``tolerance`` fraction of a template's words may be missing, and the rest may be shifted by the
    same number of positions, but every key phrase must appear intact. All matches are returned,
    sorted by position and then by template.

    Null and empty texts have no words, no matches and a score of 0. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    keep_columns = passthrough_columns(keep, _RESULT_COLUMNS)
    keep_exprs = [column(name).alias(f"c{n}") for n, name in enumerate(keep_columns)]
    df = repartition_small_input(
        docs.select(text_column(text).alias("text"), *keep_exprs)
    )
    compiled_templates, postings = _build_index(
        templates, _compute_idf(df, templates), tolerance
    )
    for name, expression in _build_match_expressions(
        compiled_templates, postings
    ).items():
        # Spark would inline a plain alias into later lambdas and recompute it for every element.
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df.selectExpr(
        *(f"c{n}" for n in range(len(keep_columns))),
        "bigint(size(words))",
        "matches",
        "sort_array(array_distinct(matches.label))",
        "coalesce(array_max(matches.score), 0D)",
    ).toDF(*keep_columns, *_RESULT_COLUMNS)


def _build_match_expressions(
    compiled_templates: list[dict], postings: dict[str, list[int]]
) -> dict[str, str]:
    """Build the array expressions that derive ``matches`` from ``text``, in dependency order."""
    hit_positions = (
        f"transform(words, (word, n) -> IF(word IN ({literals(postings)}), n, -1))"
    )
    word_votes = f"transform({_nested_literal(postings, _POSTINGS_TYPE)}[words[n]], posting -> posting + n)"

    template_index = f"int(shiftright(vote, {_TEMPLATE_BITS}))"
    template = (
        f"{_nested_literal(compiled_templates, _TEMPLATES_TYPE)}[{template_index}]"
    )
    is_candidate = f"NOT vote <=> get(votes, n - 1) AND get(votes, n + 1) - vote <= {template}.slack"
    start = f"int(vote % {1 << _TEMPLATE_BITS} - {_START_BIAS})"
    candidate = f"named_struct('number', {template_index}, 'start', {start}, 'template', {template})"

    has_phrases = (
        f"forall(c.template.phrases, p -> {_phrase_matches_at('p.words', 'p.place')})"
    )
    has_word = _phrase_matches_at("array(c.template.words[n])", "n")
    missing_weights = f"filter(c.template.weights, (weight, n) -> NOT {has_word})"
    evaluated_candidates = f"""transform(
        filter(candidates, c -> {has_phrases}), c -> named_struct('c', c, 'missing', {missing_weights}))"""

    # Shifted words can give one notice several start positions. Deduplicate by keeping the first.
    is_new_match = """NOT v.c.number <=> get(verified, n - 1).c.number
        OR v.c.start - get(verified, n - 1).c.start > 2 * v.c.template.slack"""
    match = """named_struct(
        'first_word', bigint(greatest(v.c.start, 0)),
        'template', v.c.number,
        'label', v.c.template.label,
        'score', aggregate(v.missing, 1D, (share, weight) -> share - weight))"""
    return {
        "words": _WORDS,
        "votes": f"sort_array(flatten(transform(filter({hit_positions}, n -> n >= 0), n -> {word_votes})))",
        "candidates": f"transform(filter(votes, (vote, n) -> {is_candidate}), vote -> {candidate})",
        "verified": f"filter({evaluated_candidates}, v -> size(v.missing) <= v.c.template.slack)",
        "matches": f"sort_array(transform(filter(verified, (v, n) -> {is_new_match}), v -> {match}))",
    }


def _phrase_matches_at(phrase: str, offset: str) -> str:
    """Build a SQL predicate for ``phrase`` at ``offset`` in candidate ``c``, within the slack."""
    start = f"c.start + {offset} + shift"
    is_match = (
        f"IF({start} < 0, false, slice(words, {start} + 1, size({phrase})) = {phrase})"
    )
    return f"exists(sequence(-c.template.slack, c.template.slack), shift -> {is_match})"


def _compute_idf(
    df: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute each template word's IDF, using an empty-string sentinel to count all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _words(template.wording)}
    )
    doc_terms = (
        f"array_append(array_intersect({_WORDS}, array({literals(vocabulary)})), '')"
    )
    doc_freqs = dict(
        df.selectExpr(f"explode({doc_terms}) AS word").groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], tolerance: float
) -> tuple[list[dict], dict[str, list[int]]]:
    """Return compiled templates and postings that map each rare word to its votes at position 0."""
    compiled_templates, postings = [], {}
    for template_index, (label, wording) in enumerate(templates):
        words = _words(wording)
        phrases = [
            {"place": len(_words(wording[: match.start()])), "words": _words(match[0])}
            for match in re.finditer(r"\[.*?\]", wording)
        ]
        if len(words) < 2:
            raise ValueError(f"A licence template needs two words or more: {wording!r}")
        n_optional = len(words) - sum(len(phrase["words"]) for phrase in phrases)
        slack = min(int(tolerance * len(words)), n_optional, len(words) - 2)
        total_idf = sum(idf[word] for word in words)
        weights = [idf[word] / total_idf for word in words]
        compiled_templates.append(
            {
                "label": label,
                "words": words,
                "weights": weights,
                "slack": slack,
                "phrases": phrases,
            }
        )
        for offset in sorted(range(len(words)), key=lambda n: -weights[n])[: slack + 2]:
            vote = (template_index << _TEMPLATE_BITS) + _START_BIAS - offset
            postings.setdefault(words[offset], []).append(vote)
    return compiled_templates, postings


def _words(wording: str) -> list[str]:
    return _TEMPLATE_WORD.findall(wording.lower())


def _nested_literal(value: list | dict, data_type: str) -> str:
    """Encode a nested value as a SQL expression that Spark constant-folds into a literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"
