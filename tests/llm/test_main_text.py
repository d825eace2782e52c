"""Tests for main-text extraction. All pages, notices and reader comments are synthetic."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportdock.llm import queries
from reportdock.llm.main_text import (
    gaussian_smooth,
    extract_article,
    two_means_threshold,
)
from tests.llm.corpus import prose, collect_sorted_rows

A, B, C = (prose(n, 60) for n in range(3))
START = f"<p>{A}</p><p>Short.</p>"
REST = f"<h2>Next</h2><p>{B}</p><p>End.</p>"
ARTICLE_HTML = f"<h1>Title</h1>{START}{REST}"
OTHER_HTML = f"<p>{C}</p>"
EXPECTED_TEXT = f"Title {A} Short. Next {B} End."
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENT_HTML = f"<div><b>reader</b><p>{prose(9, 40)}</p><a href='#r'>Reply</a></div>"

LAYOUTS = {
    "semantic tags": f"""<head><title>Site</title><style>p {{}}</style></head>
        <header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main>
        <aside><p>{C} {C} {C}</p></aside><footer><p>{C}</p></footer>""",
    "class names": f"""<div id="cookieNotice"><p>{C}</p></div><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">{C}</div></div><div id="comments"><p>{C} {C} {C}</p></div>""",
    "no hints": f"""<div>{NAV_LINKS_HTML}</div><div>We use cookies. <button>OK</button></div>
        <div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 4}</div><div>{NAV_LINKS_HTML}</div><div>© Example Ltd</div>""",
    "no hints in one wrapper": f"""<div class="x1"><div class="x2">{NAV_LINKS_HTML}</div>
        <div class="x3">{prose(7, 25)}</div><div class="x4">{ARTICLE_HTML}</div>
        <div class="x5"><h3>Comments</h3>{COMMENT_HTML * 12}</div><div class="x6">© Us</div></div>""",
    "straight in the body": f"<p>We use cookies.</p>{NAV_LINKS_HTML}{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div><div>©</div>",
    "unmarked comments in the article": f"<div>{ARTICLE_HTML}<div>{COMMENT_HTML * 3}</div></div>",
    "comments as articles": f"<article>{ARTICLE_HTML}<article><p>{C}</p></article></article>",
    "misleading class": f'<div class="share">{ARTICLE_HTML}</div><div id="comments">{COMMENT_HTML * 9}</div>',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now<tr><td>© Example Ltd</table>",
    "one form around all": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div><footer>©</footer></form>",
    "layout named after its sidebar": f"""<div class="sidebar-layout"><div>{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{C}</p></div></div>""",
    "furniture inside the article": f"""<article><header><h1>Title</h1><p>By us</p></header>
        <p>{A}</p><script>var end = "</p>";</script><p>Short.</p><aside>{C}</aside><h2>Next</h2>
        <form><label>Mail <input></label></form><p hidden>{C}</p><p>{B}</p><!-- {C} --><p>End.</p>
        {NAV_LINKS_HTML}<section class="comments"><article><p>{C}</p></article></section></article>""",
    "sections": f"""<div><h1>Title</h1><section><p>{A}</p><p>Short.</p></section>
        <section><h2>Next</h2><p>{B}</p><p>End.</p></section></div><div>{NAV_LINKS_HTML}</div>""",
    "unlike parts of main": f"""<div><p>{C} {C}</p></div><main><div><h1>Title</h1></div>
        <div><div class="lead"><p>{A}</p><p>Short.</p></div></div><div><span class="ad">{C}</span>
        </div><div><div class="rest"><h2>Next</h2><p>{B}</p><p>End.</p></div></div></main>""",
    "paragraphs as divs": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div>{A}</div><div>Short.</div>
        <h2>Next</h2><div>{B}</div><div>End.</div></div>""",
    "breaks": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1>{A}<br>Short.<br>Next<br>{B}<br>End.</div>",
    "nothing closed": f"<div><h1>Title</h1><p><b>{A}<br><p>Short.<h2>Next</h2><p>{B}<p>End.",
    "class that states a setting": f'<article class="post comments-open ad-free">{ARTICLE_HTML}</article>',
    "class that names two parts": f"""<div class="article-and-comments"><div>{ARTICLE_HTML}</div>
        <div class="comments">{OTHER_HTML}</div></div>""",
    "names run together": f"""<div>{ARTICLE_HTML}<div class="adbox">{OTHER_HTML}</div>
        <div id="commentlist">{OTHER_HTML}</div><div class="sitefooter">{OTHER_HTML}</div></div>""",
    "names that only begin alike": f"""<article><h1>Title</h1><div class="address">{START}</div>
        <div class="commentary naval">{REST}</div></article>""",
    "names in other languages": f"""<article>{ARTICLE_HTML}<div class="werbung">{OTHER_HTML}</div>
        <div id="commentaires">{OTHER_HTML}</div></article>""",
    "labels and properties": f"""<article aria-label="Cookies for a rainy day">{ARTICLE_HTML}
        <div aria-label="Advertisement">{OTHER_HTML}</div><div aria-hidden="true">{OTHER_HTML}</div>
        <div itemprop="comment">{OTHER_HTML}</div></article>""",
    "announced comments": f"<main>{ARTICLE_HTML}<section><h3>2 Comments</h3>{OTHER_HTML * 2}</section></main>",
    "announced comments run on": f"<div>{ARTICLE_HTML}<h3>Comments (2)</h3>{OTHER_HTML * 2}</div>",
    "far more plain comments": f"<div><div>{ARTICLE_HTML}</div><div>{OTHER_HTML * 15}</div></div>",
    "far more signed comments": f"""<div><div><h2>Title</h2>{START}{REST}</div>
        <div>{COMMENT_HTML * 80}</div></div>""",
    "header beside the body": f"""<div><div class="post-header"><h1>Title</h1></div>
        <div class="post-body">{START}{REST}</div></div>""",
    "heading named header": f"<div>{ARTICLE_HTML.replace('<h2>', '<h2 class=subheader>')}</div>",
    "two headers": f"""<header><a href="/">Site</a></header>
        <div><header><h1>Title</h1></header>{START}{REST}</div>""",
    "the only h1 is the site's": f"""<div><header><h1>Site</h1></header>
        <div><h2>Title</h2>{START}{REST}</div></div>""",
    "linked headline": f'<div>{NAV_LINKS_HTML}</div><div><h1><a href="/">Title</a></h1>{START}{REST}</div>',
    "role": f'<div>{OTHER_HTML * 5}</div><div role="main"><h2>Title</h2>{START}{REST}</div>',
    "named body": f'<div>{OTHER_HTML * 5}</div><div class="entry-content"><h2>Title</h2>{START}{REST}',
    "paragraph of links": f'<article>{ARTICLE_HTML}<p><a href="/1">Older</a> | <a href="/3">Newer</a></p>',
    "cut by an advert": f"""<div><h1>Title</h1><div>{START}</div><div><a href="/buy">{C}</a></div>
        <div>{REST}</div></div>""",
    "teasers": f"<main><article>{ARTICLE_HTML}</article>{f'<article>{OTHER_HTML}</article>' * 4}</main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_article(LAYOUTS[layout]) == EXPECTED_TEXT


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<p> a&amp;lt;b &#x1F600;&eacute;\n\t un<i>believ</i>able,&nbsp;<a href=/>link</a> 1 < 2"
    assert extract_article(page) == "a&lt;b 😀é unbelievable, link 1 < 2"


def test_keeps_article_section_titled_comments():
    page = f"<div><h1>Comments</h1>{START}<h2>Comments</h2>{OTHER_HTML}{REST}</div>"
    assert extract_article(page) == f"Comments {A} Short. Comments {C} Next {B} End."


def test_extracts_body_after_separate_lead_section():
    page = f"<div><div><h1>Title</h1>{START}</div><div>{OTHER_HTML * 6}</div></div>"
    assert extract_article(page) == " ".join([f"Title {A} Short.", *[C] * 6])


def test_keeps_article_lists_quotes_and_tables():
    extra_html = "<ul><li>one<li>two</ul><blockquote><p>said</p></blockquote>"
    extra_html += "<table><tr><td>3<td>4</table>"
    assert (
        extract_article(f"<div>{ARTICLE_HTML}{extra_html}</div>")
        == f"{EXPECTED_TEXT} one two said 3 4"
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<p> </p>",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{C}</footer>",
        NAV_LINKS_HTML,
    ],
)
def test_page_without_article_returns_empty_string(page):
    assert extract_article(page) == ""


@pytest.mark.parametrize(
    "ending", ["<a hre", "</p", "<!-- note", "<script>if (a <b", "<a "]
)
def test_drops_unterminated_markup(ending):
    assert extract_article(f"<p>{A} &#{'9' * 9000};{ending * 50_000}") == f"{A} \ufffd"


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_article(f"<article>{f'<p>{A}</p>' * 5000}</article>") == " ".join(
        [A] * 5000
    )
    assert extract_article("<div><b>" * 20_000 + A) == A
    headers = "<header>" * 20_000 + "<h1>Title</h1>" + "<p>By us</p></header>" * 20_000
    assert extract_article(f"<div>{headers}<p>{A}</p></div>") == f"Title {A}"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*re.findall(r"<[^>]*>", "".join(LAYOUTS.values())), *"x&<![;"])
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_article("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_preserves_constants_and_has_gaussian_impulse_response():
    assert gaussian_smooth(np.full(3, 5.0), sigma=2) == pytest.approx([5, 5, 5])
    smoothed = gaussian_smooth(np.eye(15)[7], sigma=1)
    assert smoothed == pytest.approx(
        smoothed[::-1]
    ) and smoothed.sum() == pytest.approx(1)
    assert smoothed[8] / smoothed[7] == pytest.approx(np.exp(-0.5))


@settings(deadline=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=12))
def test_threshold_minimizes_squared_error(numbers):
    values = np.array(numbers, float)

    def squared_error(threshold: float) -> float:
        upper = values[values >= threshold]
        return (values[values < threshold] ** 2).sum() + (
            (upper - upper.mean()) ** 2
        ).sum()

    assert squared_error(two_means_threshold(values)) == pytest.approx(
        min(map(squared_error, values))
    )


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, data_root):
    source = data_root / "sf0.01"
    pages = pq.read_table(source / "pages.parquet").sort_by("page_id").to_pylist()
    matches_without_hints = 0
    for page, row in zip(
        pages,
        collect_sorted_rows(queries.page_main_texts(spark, str(source))),
        strict=True,
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )
        html_without_hints = re.sub(
            r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page["html"]
        )
        matches_without_hints += extract_article(html_without_hints) == text
    assert matches_without_hints > 0.95 * len(pages)
