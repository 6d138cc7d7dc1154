"""Tests for main text extraction from synthetic HTML, per page and by host-level consensus."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.compare import assert_rows
from tripflow.llm.html_extraction import extract_main_text, find_consensus_paths
from tripflow.llm.html_page import Page

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
HTML_FRAGMENTS = [
    *"<>/\"'=&; x",
    "<p",
    "<div>",
    "</div>",
    "<a>",
    "</a>",
    "<!--",
    "<td>",
]
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4))


def extract_single_page_text(html):
    page = Page(html)
    container = page.best_container()
    return page.text_of([container] if container else [])


def make_blog_page(page_id, article_text, comment_text):
    return (
        f'<body class="page-{page_id}"><div class="wrap"><div class="x-{page_id} odd tale">'
        f'<p>{article_text}</p></div><div class="voices"><p>{comment_text}</p></div></div>'
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<article><h1>A</h1><p><b>b<br><p>c\n\t d</p>e</article>", "A b c d e"),
        (
            "<p>un<i>bro</i>ken &amp;amp; &lt;p&gt; &#233;&#x1F695; 1 < 2",
            "unbroken &amp; <p> é🚕 1 < 2",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p>a',
            "a",
        ),
        ('<div title="a > b" class=story>text</div>', "text"),
        (
            f"<header>Site</header><ul>{NAV_LINKS_HTML}</ul><main><p>a <a href=x>link</a>.</main>",
            "a link.",
        ),
        (
            "<article><p>a</p><div class='ad-slot'>buy</div><form>name<input></form><aside>more"
            "</aside><p hidden>x</p><p>b</p><section id='comments'><article>a long comment"
            "</article></section><footer>tags</footer></article>"
            "<div class=cookie-notice>We use cookies.</div>",
            "a b",
        ),
        (
            "<article><h1>T</h1><div><div><p>The story goes on and on.</p></div></div></article>",
            "T The story goes on and on.",
        ),
        (
            "<div><section><p>one one</p></section><section><p>two two</p></section></div>",
            "one one two two",
        ),
        (
            "<form><div class='layout-sidebar'><main>wrapped</main><nav>menu</nav></div></form>",
            "wrapped",
        ),
        (
            "<div><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></div>",
            "a b c d e",
        ),
        ("<nav>menu</nav><article></article><footer>foot</footer>", ""),
        (
            "<div class=sidebar-left><div class='post comments-open'><h1>T</h1>text</div></div>",
            "T text",
        ),
        ("plain text", "plain text"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_single_page_text("<div><b>" * 20_000 + "deep") == "deep"
    assert extract_single_page_text("<article>" + "<p>word" * 50_000) == " ".join(
        ["word"] * 50_000
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, database=None)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_single_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.usefixtures("without_broadcasts")
def test_host_consensus_selects_article_over_longer_comments(spark):
    comment_heavy_page = make_blog_page(9, "Short.", "So much talk. " * 30)
    rows = [
        (n, f"https://a.example/{n}", make_blog_page(n, "A story. " * 20, "Nice."))
        for n in range(9)
    ]
    rows += [
        (9, "HTTP://user@WWW.A.example:80/?x", comment_heavy_page),
        (10, "https://b.example/", comment_heavy_page),
        (11, "https://a.example/about", "<main>Another layout.</main>"),
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    assert_rows(
        find_consensus_paths(pages_df), [("a.example", ["body>div.wrap>div.tale.x-#"])]
    )
    outliers_df = (
        extract_main_text(pages_df)
        .filter("page_id > 8")
        .selectExpr("page_id", "left(text, 7)", "by_consensus")
    )
    assert_rows(
        outliers_df,
        [(9, "Short.", True), (10, "So much", False), (11, "Another", False)],
    )


def test_extracts_all_sections_when_most_pages_have_single_section(spark):
    first_section = "<section><p>one one</p></section>"
    second_section = "<section><p>two two two</p></section>"
    html_pages = [
        f"<div>{first_section}{second_section}</div>",
        f"<div>{first_section}</div><div>{second_section}</div>",
        f"<div><section>a</section><aside>more</aside>{second_section}</div><div><section>x</section></div>",
        *[f"<div>{first_section}</div>"] * 9,
    ]
    rows = [(n, f"https://a.example/{n}", html) for n, html in enumerate(html_pages)]
    result_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA)).filter(
        "page_id < 3 AND by_consensus"
    )
    assert_rows(
        result_df.select("page_id", "text"),
        [
            (0, "one one two two two"),
            (1, "one one two two two"),
            (2, "a two two two x"),
        ],
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "no url", ""),
        *[(2, "http://a.example", None)] * 2,
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS text", "2 AS Path", "3 AS host", "4 AS _host"
    )
    result_df = extract_main_text(pages_df).select("page_id", "text", "host", "_host")
    assert_rows(
        result_df, [(None, "a", 3, 4), (1, "", 3, 4), (2, "", 3, 4), (2, "", 3, 4)]
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()
