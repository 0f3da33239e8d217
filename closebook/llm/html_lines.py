"""Extract candidate content lines from an HTML page based on its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

UNMARKED, NAMED, MAIN, ARTICLE, FURNITURE = range(5)
MAX_LINK_SHARE = 0.8
# Content identified only by class or id must hold at least this fraction of the text to be used.
MIN_NAMED_SHARE = 0.4

# HTML tag categories: void elements, inline elements, and boilerplate excluded from the text.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark "
    "nobr q rp rt ruby s samp script small span strike strong style sub sup svg time tt u var "
    "wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes that describe a wrapper's layout or a post's topics, such as "has-sidebar" or "tag-ads".
_MODIFIER_CLASS = re.compile(
    r"(?:^|\s)(?:\S*-)?(?:has|no|with|without|tag|category)-\S*"
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A numeric character reference that may exceed Python's digit limit for integer conversion.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class PageLines(NamedTuple):
    """Text lines from a page's articles, falling back to its main content and then its body."""

    zone: int
    lines: list[str]


def extract_content_lines(html: str) -> PageLines:
    """Return one line per block or line break, with entities decoded and whitespace collapsed.

    Boilerplate elements are dropped, as are lines with high link density outside articles.
    """
    parser = _LineParser()
    # An unterminated tag or comment consumes the rest of the page, as it does in a browser.
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html) + "<br>")
    parser.end_line()
    zone = max((zone for zone, _ in parser.lines), default=UNMARKED)
    lines = [line for line_zone, line in parser.lines if line_zone == zone]
    all_lines = [line for _, line in parser.lines]
    if zone == NAMED and sum(map(len, lines)) < MIN_NAMED_SHARE * sum(
        map(len, all_lines)
    ):
        return PageLines(UNMARKED, all_lines)
    return PageLines(zone, lines)


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[int, str]] = []
        self._open = [("", UNMARKED)]
        self._depth: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._zone, self._linked = UNMARKED, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_line()
        if tag in _VOID:
            return
        if tag not in _INLINE:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1][0] == "p" or self._open[-1][0] in tags_to_close:
                self._depth[self._open.pop()[0]] -= 1
        self._open.append((tag, _classify_zone(tag, attrs, self._open[-1][1])))
        self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        elif self._open[-1][0] not in _INLINE and tag not in _BOILERPLATE_TAGS:
            return
        while self._depth[tag]:
            closed_tag, _ = self._open.pop()
            self._depth[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone != FURNITURE:
            self._pieces.append(data)
            self._zone = max(self._zone, zone)
            if self._depth["a"]:
                self._linked += sum(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat "<![" as the start of a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if not self._pieces:
            return
        line = " ".join("".join(self._pieces).split())
        is_link_dense = self._linked and self._linked > MAX_LINK_SHARE * sum(
            map(str.isalnum, line)
        )
        if line and (self._zone == ARTICLE or not is_link_dense):
            self.lines.append((self._zone, line))
        self._pieces, self._zone, self._linked = [], UNMARKED, 0


def _classify_zone(
    tag: str, attrs: list[tuple[str, str | None]], parent_zone: int
) -> int:
    attributes = {name: value or "" for name, value in attrs}
    role = attributes.get("role", "").lower()
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return FURNITURE
    # A main element is content even inside a form or a wrapper with a boilerplate class or id.
    if "main" in (tag, role):
        return ARTICLE if parent_zone == ARTICLE or tag == "article" else MAIN
    words = _extract_name_words(tag, attributes) if attributes else set()
    is_page_header = parent_zone == UNMARKED and (tag == "header" or "header" in words)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    )
    if parent_zone == FURNITURE or is_page_header or is_boilerplate:
        return FURNITURE
    if "article" in (tag, role):
        return ARTICLE
    return max(parent_zone, NAMED) if words & _CONTENT_WORDS else parent_zone


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize class and id, ignoring html, body and an article's extra classes as unreliable."""
    if tag in ("html", "body"):
        return set()
    classes = attributes.get("class", "").split()[: 1 if tag == "article" else None]
    names = _MODIFIER_CLASS.sub("", " ".join([*classes, attributes.get("id", "")]))
    return {word.lower() for word in _NAME_WORDS.findall(names)}
