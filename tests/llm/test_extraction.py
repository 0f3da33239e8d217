import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm import alignment
from closebook.llm.extraction import extract_text
from closebook.llm.html_lines import extract_content_lines
from tests.llm.support import collect_sorted_by_id, generate_text


def extract_lines(spark, pages, **options):
    rows = [(n, *page) for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    return [
        row.text.split("\n")
        for row in collect_sorted_by_id(extract_text(pages_df, **options))
    ]


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<title>t</title><p>A &amp;\n B&#233;<b>old</b><br>c<p>d",
            ["A & Béold", "c", "d"],
        ),
        ("<script>var t='</p>'</script><!-- x --><style>p{}</style>kept", ["kept"]),
        (
            "<header>h</header><nav><li>m</nav><p>kept<aside>s</aside><form>f</form>",
            ["kept"],
        ),
        (
            "out<article><header><h1>T</h1></header><div id=userComments>c</div>x",
            ["T", "x"],
        ),
        ("<p class='cookie-notice'>n<p class=thread>kept<div hidden>h</div>", ["kept"]),
        (
            "<div class='has-sidebar'>a<div class=sidebar><div>s</div>s</div>b</div>",
            ["a", "b"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>See <a>this</a> page",
            ["See this page"],
        ),
        ("out<main><p><b>one<br><div class=ad>x</b>y</div>two</main>", ["one", "two"]),
        ("<div>" * 50_000 + "deep" + "</p>" * 50_000, ["deep"]),
        ("1 < 2 <![bogus[ x ]]> <", ["1 < 2 <"]),
        (
            "&#" + "9" * 5000 + "; cut " + "<a " * 50_000,
            ["\N{REPLACEMENT CHARACTER} cut"],
        ),
        ("shown" + "<!-- open" * 50_000, ["shown"]),
        ("<form><div class=sidebar-layout>out<main>kept</main></div></form>", ["kept"]),
        ("<div>Buy now</div><div id=post-7>The whole story</div>", ["The whole story"]),
        (
            "<div class=content>Hi</div><div>The whole story</div>",
            ["Hi", "The whole story"],
        ),
        (
            "<article class='post comments-open'>a<article class=comment>c</article>",
            ["a"],
        ),
    ],
    ids=range(16),
)
def test_extracts_content_lines_without_boilerplate(html, lines):
    assert extract_content_lines(html).lines == lines


@pytest.mark.parametrize("block_pages", [256, 3])
def test_removes_unmarked_boilerplate_per_site_section(spark, as_if_large, block_pages):
    pages, expected = [], []
    for host, section in [
        ("a.example", "news"),
        ("a.example", "shop"),
        ("b.example", "news"),
    ]:
        for n in range(12):
            body = [generate_text(len(pages), 30), f"Closing words of {section} {n}"]
            html = wrap_in_divs(
                f"Welcome to {host}", f"All about {section}", *body, "Small print"
            )
            pages.append(
                (f"https://{host.upper() if n % 2 else host}/{section}/{n}?x=1", html)
            )
            expected.append(body)
    assert extract_lines(spark, pages, block_pages=block_pages) == expected


def test_removes_shared_lines_only_when_order_matches(spark):
    first = wrap_in_divs("Top", "Menu", "one", "Quote", "End")
    second = wrap_in_divs("Quote", "Top", "Menu", "two", "End")
    pages = [("http://a.example/1", first), ("http://a.example/2", second)]
    assert extract_lines(spark, pages) == [["one", "Quote"], ["Quote", "two"]]


def test_removes_article_lines_only_when_shared_by_all_compared_pages(spark):
    bodies = [
        [generate_text(n, 40), *(["A much quoted line"] if n < 3 else [])]
        for n in range(6)
    ]
    bodies.append([*bodies[5], "with a correction"])
    pages = [
        (
            f"http://a.example/{n}",
            f"<article>{wrap_in_divs(*body, 'Tell a friend')}</article>",
        )
        for n, body in enumerate(bodies)
    ]
    assert extract_lines(spark, pages) == bodies


def test_preserves_text_for_duplicates_single_page_hosts_and_missing_values(spark):
    long_body = [f"line {n}" for n in range(30_000)]
    pages = [
        (f"http://a.example/{n % 7}", wrap_in_divs("Top", "same")) for n in range(20)
    ]
    pages += [("http://a.example/z", wrap_in_divs("Top", *long_body))]
    pages += [("http://b.example", wrap_in_divs("Top", "alone"))]
    pages += [(None, wrap_in_divs("Top", "x")), ("no host", wrap_in_divs("Top", "y"))]
    pages += [("http://a.example/n", None), (None, "")]
    expected = [["same"]] * 20 + [
        long_body,
        ["Top", "alone"],
        ["Top", "x"],
        ["Top", "y"],
        [""],
        [""],
    ]
    assert extract_lines(spark, pages) == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 5)),
    st.lists(st.integers(0, 5)),
    st.sampled_from([4, 1 << 26]),
)
def test_alignment_returns_longest_common_subsequence(a, b, table_bits):
    lengths = [0] * (len(b) + 1)
    for value in a:
        previous = lengths.copy()
        for n, other in enumerate(b):
            lengths[n + 1] = (
                previous[n] + 1 if value == other else max(previous[n + 1], lengths[n])
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_TABLE_BITS", table_bits)
        indices = alignment.longest_common_subsequence(a, b)
    remaining = iter(b)
    assert len(indices) == lengths[-1] and indices == sorted(set(indices))
    assert all(a[index] in remaining for index in indices)
