"""Tests for main text extraction. All pages are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.dom import parse
from skyledger.llm.extraction import extract_main_text
from skyledger.llm.queries import main_texts
from skyledger.llm.wrappers import Slot, extract_site_texts, match_trees
from tests.exports import read_export
from tests.llm.corpus import CONFLICTING_COLUMNS, random_text, with_conflicting_columns


def make_article(page_id: int) -> list[str]:
    return [
        random_text(page_id, 5),
        *[random_text(1000 * part + page_id, 30) for part in range(1, 3 + page_id % 3)],
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page without semantic markup, so boilerplate can only be detected by comparing pages."""
    headline, *paragraphs = make_article(page_id)
    links = "".join(
        f'<div><a href="/{i}">{random_text(page_id * 50 + i + 9000, 3)}</a></div>'
        for i in range(5)
    )
    optional_banner = (
        "<div class=k7>We are moving to a new address</div>" if page_id % 2 else ""
    )
    return (
        f"<div class=k1>The Daily Example</div><div class=k2>{links}</div>"
        f"<div class=k3><div class=k4><h2>{headline}</h2>{optional_banner}{''.join(f'<p>{text}' for text in paragraphs)}"
        "<div class=k5>Tell a friend about this story</div></div>"
        f"<div class=k6>{random_text(-page_id % 3 - 5, 40)}</div></div><div class=k8>{random_text(-1, 150)}</div>"
    )


def extract_single_page(html: str) -> str:
    return extract_site_texts([parse(html)])[0]


def test_comparing_pages_separates_template_from_content():
    texts = extract_site_texts(
        [parse(make_non_semantic_page(page_id)) for page_id in range(10, 18)]
    )
    assert texts == [" ".join(make_article(page_id)) for page_id in range(10, 18)]
    assert "Tell a friend" in extract_single_page(make_non_semantic_page(10))


@pytest.mark.parametrize(
    "layout, paragraph",
    [
        (
            "<div>{menu}</div><div>{advert}</div><div class=q>{body}</div><div>{imprint}</div>",
            "<div>{}</div>",
        ),
        (
            "<div>{menu}</div><div>{advert}</div><div>{body}</div><div>{remarks}</div><div>{imprint}</div>",
            "<p>{}</p>",
        ),
        (
            "<table><tr><td>{imprint}<tr><td>{menu}<td>{body}<td>{advert}<tr><td>{remarks}</table>",
            "{}<br><br>",
        ),
        (
            "<main><div class=q>{body}<div class=r>{menu}</div></div><div class=s>{remarks}</div></main>",
            "<p>{}",
        ),
        (
            "<section>{menu}</section><section>{body}</section><section>{remarks}</section><p>{imprint}",
            "<p>{}",
        ),
        (
            "<form><div class='page with-sidebar'><div id=text>{body}</div><div id=sidebar>{advert}</div></div>",
            "<p>{}",
        ),
    ],
    ids=["divs", "bare", "table", "main", "sections", "framed"],
)
def test_layouts_without_a_headline(layout, paragraph):
    def render_page(page_id: int) -> str:
        comments = [
            f"<div><b>reader</b><p>{random_text(-100 * page_id - i, 7)}</p></div>"
            for i in range(page_id % 3)
        ]
        return layout.format(
            menu=" | ".join(
                f"<a href=/>{random_text(page_id * 50 + i + 9000, 2)}</a>"
                for i in range(5)
            ),
            advert=random_text(-page_id, 8),
            body="".join(map(paragraph.format, make_article(page_id))),
            remarks="".join(comments),
            imprint=random_text(7, 60),
        )

    texts = extract_site_texts(
        [parse(render_page(page_id)) for page_id in range(10, 22)]
    )
    assert texts == [" ".join(make_article(page_id)) for page_id in range(10, 22)]


def test_tree_matching_preserves_hierarchy_and_order():
    first_page = parse(
        "<div class=a>1</div><div class=b><p>2</p></div><div class=c>3</div>"
    )
    wrapper = Slot(first_page, None)
    wrapper.absorb(first_page, {}, True)
    size, pairs = match_trees(
        wrapper, parse("<div class=c>x</div><div class=b><p>y</p></div><p>z</p>")
    )
    assert (size, {position: slot.kind for position, (slot, _) in pairs.items()}) == (
        4,
        {1: "b"},
    )


def test_article_on_duplicate_pages_is_not_treated_as_template():
    assert (
        extract_site_texts([parse("<div class=story>One story</div>")] * 9)
        == ["One story"] * 9
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain  text < 3 & more", "plain text < 3 & more"),
        (
            "<p>a<b>b</b>c &amp;lt; &eacute;&#x1F642;<br>d\n\te<p>f</p>g",
            "abc &lt; é🙂 d e f g",
        ),
        (
            '<title>t</title><script>s = "</p>"</SCRIPT><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<nav>menu</nav><div class='top-ad'>advert</div><footer>imprint</footer>", ""),
        (
            "<article><h1>a</h1><p>b<h2>c</h2><p>d<ul><li>e<li>f</ul><table><tr><td>g<td>h</table>",
            "a b c d e f g h",
        ),
        (
            "<article><header><h1>Title</h1></header><p>See <a href=x>this</a>.</p><form>Join</form>",
            "Title See this.",
        ),
        (
            "<div class=has-sidebar><h1>Title</h1><p>Body</p><aside>Other stories</aside></div>",
            "Title Body",
        ),
        (
            f"<main><p>Short</p><section id=comments><article><p>{random_text(1, 99)}</article></section></main>",
            "Short",
        ),
        (
            "<header><h1>Site</h1><p>Motto</p></header><p>Body <span hidden>unseen</span></p>",
            "Body",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup_heuristics(html, text):
    assert extract_single_page(html) == text


def test_deeply_nested_and_large_pages_are_not_truncated():
    assert extract_single_page("<div>x " * 5_000) == " ".join("x" * 5_000)
    blocks = [random_text(seed, 3) for seed in range(20_000)]
    html = "".join(
        f"<div class={text.replace(' ', '_')}x>{text}</div>" for text in blocks
    )
    assert extract_single_page(f"<article>{html}</article>") == " ".join(blocks)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <a href=x> <nav> <h1> <!-- < ' = a b".split()
            )
        )
    )
)
def test_wrapper_induction_handles_malformed_html(pages):
    assert (
        len(extract_site_texts([parse(" ".join(page)) for page in [[], *pages]]))
        == len(pages) + 1
    )


def test_handles_edge_case_rows_and_multiple_cohorts_per_host(either_plan):
    rows = [
        (page_id, f"HTTP://News.example:80/{page_id}", make_non_semantic_page(page_id))
        for page_id in range(100)
    ]
    edge_cases = [
        (None, None, "<p>no host"),
        (101, "", None),
        (102, "b.example/x", ""),
        *[(103, "//b.example", "twice")] * 2,
    ]
    pages = with_conflicting_columns(
        either_plan.createDataFrame(
            rows + edge_cases, "page_id long, url string, html string"
        )
    )
    extracted = extract_main_text(
        pages.withColumn("text", pages.page_id), cohort_pages=30
    )
    assert extracted.columns == ["page_id", "url", *CONFLICTING_COLUMNS, "text"]
    texts = [(row.page_id, row.text) for row in extracted.collect()]
    expected = {page_id: " ".join(make_article(page_id)) for page_id in range(100)}
    assert len(texts) == 105 and dict(texts) == expected | {
        None: "no host",
        101: "",
        102: "",
        103: "twice",
    }
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_expected(html: str) -> tuple[str, int]:
        text = " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )
        return text, len(text)

    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in main_texts(spark, sample).collect()
    }
    assert actual == {
        page["page_id"]: extract_expected(page["html"])
        for page in read_export(sample, "pages")
    }
