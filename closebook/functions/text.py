"""String trimming, normalization and comparison."""

from collections.abc import Iterable

from closebook.functions.sql import literal

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def normalize_name(name: str) -> str:
    """Lowercase and trim a company name and collapse its whitespace; null if it is blank."""
    collapsed = f"regexp_replace(lower({name}), {literal(f'[{WHITE_SPACE}]+')}, ' ')"
    return f"nullif(trim({collapsed}), '')"


def normalize_label(text: str) -> str:
    """Lowercase a label and trim trailing spaces; null becomes the empty string."""
    return f"lower(rtrim(coalesce({text}, '')))"


def is_label(text: str, labels: Iterable[str]) -> str:
    """Check whether the text matches any label under the CRM's comparison rules; false for null.

    The CRM ignores ASCII case and trailing spaces, but not leading spaces.
    """
    alternatives = "|".join(rf"\Q{label}\E" for label in labels)
    return _matches(text, rf"(?i)^(?:{alternatives}) *\z")


def contains_ignore_case(text: str, substring: str) -> str:
    """Check whether the text contains the substring, ignoring ASCII case; false for null."""
    return _matches(text, rf"(?i)\Q{substring}\E")


def _matches(text: str, pattern: str) -> str:
    return f"coalesce({text} RLIKE {literal(pattern)}, false)"
