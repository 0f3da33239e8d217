"""Detect and redact credentials in text and code.

Fixed regex patterns match the most common formats. Any other string in a sensitive context is
reported if it is *novel*: with a zstandard dictionary built from common identifiers and the
surrounding text, its marginal compressed size is close to that of a random string. Names, paths
and placeholders share substrings with the dictionary and compress well; keys do not.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from closebook.llm.batches import annotate, text_column

# Maps each kind to (pattern, minimum secret length). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"
MIN_NOVELTY = 0.92
MASK = "[REDACTED]"

# Keywords that indicate a credential, matched as whole words or as parts of an identifier.
SENSITIVE_WORDS = (
    "apikey auth authorization bearer credential key passphrase passwd password pwd secret "
    "session signature token"
).split()
# Common words in identifiers, settings and placeholders.
IDENTIFIER_WORDS = (
    "access account admin api application auth authentication authorization backend base bucket "
    "builder cache callback certificate change client code config configuration connection "
    "content context controller create credentials current data database default delete "
    "development directory dummy encryption endpoint env environment error example expiration "
    "factory field file format from generate get handler header here host identifier index insert "
    "internal invalid key length list load local location login manager max message method "
    "middleware name none number object options parameter password path placeholder policy private "
    "process production profile property provider public read refresh replace request required "
    "reset resource response sample secret security server service session set settings signature "
    "signing storage store string test timeout token type update url user validate value variable "
    "version with your"
).split()

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_.-]{16,}={0,2}"
# Contexts that are sensitive by format alone: vendor key prefixes, URL passwords and private keys.
_SENSITIVE_PATTERNS = (
    rf"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ){_CANDIDATE_PATTERN})",
    r"://[^\s/:@]{1,64}:([^\s/@]{12,256})@",
    r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]{31,}[A-Za-z0-9+/=])",
)
_KEYWORD_WINDOW = 48
_CONTEXT_CHARS = 2048
# Use the most thorough search and the shortest match length, with tables sized for a few kilobytes.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_BTULTRA,
    "min_match": 3,
    "hash_log": 12,
    "chain_log": 14,
}
# Compressible padding before a candidate, to absorb the fixed overhead of a compressed block.
_COMPRESSION_PREFIX = bytes(32)
_HEX = re.compile(r"[0-9A-Fa-f-]+")
_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("novelty", pa.float64()),
        ("match_start", pa.int64()),
    ]
)

Finding = tuple[str, int, int, float, int]


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    min_novelty: float = MIN_NOVELTY,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
) -> DataFrame:
    """Scan each full text and return its ``findings``: ``kind, start, end, novelty, match_start``.

    Findings are ordered by start, then by kind. Offsets are in code points and ``end`` is
    exclusive. The secret begins at ``start`` and the full match at ``match_start``. These differ
    only for assignments, where ``match_start`` is the offset of the name.

    Matches of ``BASE_PATTERNS`` are always reported. Any other string in a sensitive context is
    reported as ``NOVEL`` if its novelty is at least ``min_novelty``. Novelty is the string's
    marginal compressed size divided by a random baseline: the larger of the reversed string's
    marginal size and the entropy of random characters. ``identifiers`` seed the compression
    dictionary.

    Null and empty texts have no findings. Duplicate rows are preserved, and empty input returns an
    empty DataFrame.
    """
    scanner = _SecretScanner(min_novelty, identifiers)
    result_schema = pa.schema([("findings", pa.list_(_FINDING_TYPE))])
    return annotate(
        docs,
        [text_column(text_col)],
        keep,
        result_schema,
        lambda texts: [scanner(texts)],
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    min_novelty: float = MIN_NOVELTY,
    identifiers: Sequence[str] = IDENTIFIER_WORDS,
) -> DataFrame:
    """Replace each secret reported by ``find_secrets`` with ``MASK`` and add ``n_secrets``.

    Overlapping findings share one mask. Texts without findings, including nulls, are unchanged.
    """
    scanner = _SecretScanner(min_novelty, identifiers)

    def redact_batch(texts: pa.Array) -> list:
        findings = scanner(texts)
        masked = [
            _mask_findings(texts[i].as_py(), matches)
            for i, matches in enumerate(findings)
            if matches
        ]
        has_findings = pa.array(map(bool, findings), pa.bool_())
        redacted = pc.replace_with_mask(
            texts, has_findings, pa.array(masked, texts.type)
        )
        return [redacted, list(map(len, findings))]

    result_schema = pa.schema([(text_col, pa.string()), ("n_secrets", pa.int64())])
    return annotate(docs, [text_column(text_col)], keep, result_schema, redact_batch)


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


class _SecretScanner:
    def __init__(self, min_novelty: float, identifiers: Sequence[str]):
        self._min_novelty = min_novelty
        self._identifiers = _normalize_identifiers(" ".join(identifiers))
        self._base = {
            kind: (re.compile(p, re.ASCII), n) for kind, (p, n) in BASE_PATTERNS.items()
        }
        self._forms = [re.compile(pattern, re.ASCII) for pattern in _SENSITIVE_PATTERNS]
        keyword = f"(?i:(?:{'|'.join(SENSITIVE_WORDS)})s?)"
        word_start = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
        self._sensitive_word = re.compile(rf"{word_start}{keyword}(?![a-z])", re.ASCII)
        self._string = re.compile(_CANDIDATE_PATTERN)
        patterns = [pattern for pattern, _ in BASE_PATTERNS.values()]
        self._any_sign = "|".join([*patterns, *_SENSITIVE_PATTERNS, keyword])

    def __call__(self, texts: pa.Array) -> list[list[Finding]]:
        """Return findings per text, scanning only texts that pass a linear-time regex prefilter."""
        needs_scan = pc.match_substring_regex(texts, self._any_sign).to_pylist()
        return [
            self._scan(texts[i].as_py()) if flag else []
            for i, flag in enumerate(needs_scan)
        ]

    def _scan(self, text: str) -> list[Finding]:
        findings = [
            (kind, *match.span(1), self._novelty(text, *match.span(1)), match.start())
            for kind, (pattern, min_length) in self._base.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        findings.sort(key=lambda finding: finding[1])
        starts = [start for _, start, *_ in findings]
        running_max_ends = [0, *accumulate((end for _, _, end, *_ in findings), max)]

        last_reported_end = 0
        for start, end in sorted(
            self._candidates(text), key=lambda span: (span[0], -span[1])
        ):
            if end <= max(
                last_reported_end, running_max_ends[bisect_right(starts, start)]
            ):
                continue
            if (novelty := self._novelty(text, start, end)) >= self._min_novelty:
                findings.append((NOVEL, start, end, novelty, start))
                last_reported_end = end
        return sorted(findings, key=lambda finding: finding[1])

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        for pattern in self._forms:
            yield from (match.span(1) for match in pattern.finditer(text))
        for match in self._string.finditer(text):
            start, value = match.start(), match[0].rstrip(".")
            is_plain_word = value.isalpha() and (value[1:].islower() or value.isupper())
            if is_plain_word or not value:
                continue
            window_start = max(start - _KEYWORD_WINDOW, 0)
            if self._sensitive_word.search(
                text, max(window_start, text.rfind("\n", window_start, start)), start
            ):
                yield start, start + len(value)

    def _novelty(self, text: str, start: int, end: int) -> float:
        candidate = text[start:end]
        context = (
            text[max(start - _CONTEXT_CHARS, 0) : start]
            + text[end : end + _CONTEXT_CHARS]
        )
        # Remove other occurrences of the candidate so that a repeated secret still scores as novel.
        dict_content = self._identifiers + _normalize_identifiers(
            context.replace(candidate, " ")
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        normalized = _normalize_identifiers(candidate)
        prefix_size, forward_size, reversed_size = (
            len(compressor.compress(_COMPRESSION_PREFIX + suffix))
            for suffix in (b"", normalized, normalized[::-1])
        )
        entropy = len(normalized) * (4 if _HEX.fullmatch(candidate) else 5) / 8
        return max(forward_size - prefix_size, 0) / max(
            reversed_size - prefix_size, entropy, 1
        )


def _normalize_identifiers(text: str) -> bytes:
    """Lowercase the text and strip separators so that identifiers match across naming styles."""
    return text.encode().lower().translate(None, b"_-./")
