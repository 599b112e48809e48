"""All pages in these tests are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lorelake.llm.html_extraction import extract_main_text, extract_page_text
from tests.helpers import rows
from tests.llm.corpus import create_df, prose, with_conflicting_columns
from tests.llm.layouts import NAMING_STYLES, generate_article_page

PAGE_SCHEMA = "page_id bigint, url string, html string"
ONE, TWO, THREE, NOISE = (f"{prose(n, 20)}, {prose(n + 10, 20)}." for n in range(4))
BODY = f"<p>{ONE}</p><p>{TWO}<p>{THREE}"
ARTICLE = f"{ONE} {TWO} {THREE}"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(30))
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>{MENU_HTML}</nav><div class=ad>{NOISE}</div><article><h1>Title</h1>{BODY}</article><footer>{NOISE}</footer>",
        f"<article><header><h1>Title</h1><p>By A. N. Other</header><div class=x>{BODY}</div><aside>{NOISE}</aside>",
        f"<main><div><h1>Title</h1>{BODY}</div><ol id=commentList>{f'<li><article><p>{NOISE}</article>' * 20}</ol>",
        f"<div class=a>{MENU_HTML}</div><div class=b><h1>Title</h1>{BODY}</div><div class=c>All rights reserved.</div>",
        f"<div class=a><h1>Title</h1><div class=b>{BODY}</div><div class=c><p>Buy now, pay later!<p>Really.</div>",
        f"<table><tr><td>{MENU_HTML}<td class=t><b>Title</b><br>{ONE}<br>{TWO}<br><br>{THREE}<td>Weather: fine</table>",
        f"<form><div class='wrap has-sidebar'><div class=post><h1>Title</h1>{BODY}<form>{NOISE}</form></div></form>",
        f"<header><h1>Site</h1></header><h2>Title</h2>{BODY}<p hidden>{NOISE}<div class=cookieBar>{NOISE}</div>",
    ],
    ids=[
        "semantic",
        "byline",
        "comments",
        "unnamed",
        "nested",
        "table",
        "framed",
        "bare",
    ],
)
def test_extracts_article_from_any_layout(page):
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html><head><title>No</title></head><body>{page}"
        )
        == f"Title {ARTICLE}"
    )


@pytest.mark.parametrize("naming", NAMING_STYLES)
def test_removes_comments_teasers_and_notices_for_any_naming_style(naming):
    pages = [generate_article_page(seed, naming) for seed in range(1_000, 1_300)]
    assert sum(
        extract_page_text(html) == article for html, article in pages
    ) >= 0.99 * len(pages)


def steps(tag):
    return "".join(f"<{tag}><b>Step</b><p>{text}</p></{tag}>" for text in (TWO, THREE))


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<div class=a><h1>Title</h1><p>{ONE}</p>{steps('div')}</div>",
            f"{ONE} Step {TWO} Step {THREE}",
        ),
        (
            f"<div class=a><h1>Title</h1><p>{ONE}</p><ol>{steps('li')}</ol></div>",
            f"{ONE} Step {TWO} Step {THREE}",
        ),
        (
            f"<article><h1>Title</h1><p>{ONE}<div>{steps('div')}</div></article>",
            f"{ONE} Step {TWO} Step {THREE}",
        ),
        (
            f"<div class=a><h1>Title</h1><div>{steps('div')}</div></div>",
            f"Step {TWO} Step {THREE}",
        ),
        (
            f"<div><div class=post-top><h1>Title</h1><p>In short.</div><div class=post-text>{BODY}</div></div>",
            None,
        ),
        (
            f"<div class=a><div class=b><h1>Title</h1></div><div class=c>{BODY}</div></div>",
            ARTICLE,
        ),
        (f"<div><h1 class=post-title>Title</h1><p>{ONE}</div>", ONE),
        (f"<main><header><h1>Title</h1></header>{BODY}</main>", ARTICLE),
        (f"<main><h1>Title</h1><article>{BODY}</article></main>", ARTICLE),
        (
            f"<section><h1>Title</h1><p>{ONE}</section><section><h1>Next</h1><p>{TWO}</section>",
            f"{ONE} Next {TWO}",
        ),
        (
            f"<article><div><h1>Title</h1><p>{ONE}<p>{TWO}</div><p>{THREE}</article>",
            ARTICLE,
        ),
        (f"<div><div><h1>Title</h1><p>{ONE}</div><p>{TWO}<p>{THREE}</div>", ARTICLE),
        (
            f"<article><h1>Title</h1>{BODY}<section>{steps('article')}</section></article>",
            ARTICLE,
        ),
    ],
    ids="steps list boxed all-steps parts far-title named-title header above sections split lead nested".split(),
)
def test_extracts_full_article_regardless_of_structure(page, text):
    actual = extract_page_text(
        f"<div class=m>{MENU_HTML}</div>{page}<div class=z>All rights reserved.</div>"
    )
    assert actual == f"Title {text or f'In short. {ARTICLE}'}"


@pytest.mark.parametrize(
    "start, end",
    [
        ('<body class="right-sidebar">', ""),
        ('<div class="content-sidebar-wrap">', "</div>"),
        ('<div id="header-fixed"><div class="sidebar-left wide">', "</div></div>"),
        ("<form>", "</form>"),
    ],
)
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("title", ["<h2>Title</h2>", "<p>Title</p>"])
def test_extracts_article_inside_wrapper_with_boilerplate_name(start, end, tag, title):
    content = f"<nav>{MENU_HTML}</nav><{tag}>{title}{BODY}</{tag}><div class=sidebar><p>{NOISE}</div>"
    assert (
        extract_page_text(
            f"<header><h1>Site</h1></header>{start}{content}{end}<div id=z>Est. 1999"
        )
        == f"Title {ARTICLE}"
    )


@pytest.mark.parametrize(
    "part, text",
    [
        (
            f'<section id="related-work"><h2>Related work</h2><p>{NOISE}</section>',
            f"Related work {NOISE}",
        ),
        (f'<section id="social-impact"><p>{NOISE}</section>', NOISE),
        ('<h2 id="market-share">Market share</h2>', "Market share"),
        (
            '<table><tr class="header"><th>Year<th>Sales<tr><td>2024<td>12</table>',
            "Year Sales 2024 12",
        ),
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            '<ul><li><a href="/a">First source</a><li><a href="/b">Second</a></ul>',
            "First source Second",
        ),
        (
            '<div class="share-buttons"><a href="/s">Share</a></div><div class="ad-slot">Buy, now.</div>',
            "",
        ),
        (f"<section><h3>2 Comments</h3><p>{NOISE}<p>{NOISE}</section>", ""),
        (f"<div>{f'<div><b>Kim</b> says:<p>{NOISE}</div>' * 2}</div>", ""),
    ],
    ids="titled-section section heading table code links buttons titled-comments signed-comments".split(),
)
@pytest.mark.parametrize("level", ["h1", "h2"])
def test_removes_only_boilerplate_inside_article(part, text, level):
    page = f"<nav>{MENU_HTML}</nav><article><{level}>Title</{level}>{BODY}</p>{part}</article>"
    assert extract_page_text(page) == f"Title {ARTICLE} {text}".strip()


@pytest.mark.parametrize("naming", NAMING_STYLES)
def test_extracts_article_from_page_without_h1(naming):
    pages = [generate_article_page(seed, naming) for seed in range(2_000, 2_300)]
    assert sum(
        extract_page_text(html.replace("h1>", "h2>")) == article
        for html, article in pages
    ) >= 0.95 * len(pages)


def test_keeps_all_dom_paths_with_tied_scores():
    assert (
        extract_page_text(f"<div class=a><p>{ONE}</div><div class=b><p>{ONE}</div>")
        == f"{ONE} {ONE}"
    )


def test_keeps_short_blocks_alongside_article_paragraphs():
    page = f"<div><p>{ONE}</p><h2>Next</h2><ul><li>a<li>b</ul><p><a href=x>link</a></p></div><div id=z><h2>Not</h2>"
    assert extract_page_text(page) == f"{ONE} Next a b link"


def test_punctuation_distinguishes_prose_from_keywords_of_same_length():
    keywords = ARTICLE.replace(",", "").replace(".", "")
    prose_text = ARTICLE.replace(" ", ", ", 20)
    assert (
        extract_page_text(
            f"<div class=a>{keywords}</div><div class=b>{prose_text}</div>"
        )
        == prose_text
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("a&amp;lt;b &#233;&#x1F600; &nosuch; 1 < 2", "a&lt;b é😀 &nosuch; 1 < 2"),
        ("un<b>bro</b>ken<br>line\n\t end", "unbroken line end"),
        (
            "<script>var t='</p><p>no';</script>a<style>p{}</style><!-- <p>no</p> -->b",
            "ab",
        ),
        ('<img alt="1 > 0">a<span class="ad">no</span> <button>no</button>b', "a b"),
        ("a<SCRIPT>never closed", "a"),
        ("a<!-- never closed", "a"),
        ("a &#" + "9" * 5_000 + ";", "a �"),
    ],
    ids=[
        "references",
        "inline",
        "unshown",
        "furniture",
        "open script",
        "open comment",
        "huge reference",
    ],
)
def test_strips_markup_and_decodes_entities(markup, text):
    assert extract_page_text(f"<article><p>{markup}") == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "</i>", "<a b='", "<", "<!", "<p class=c>x ", "&"]
)
def test_adversarial_pages_parse_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / p div li td h1 a nav script main = ' ! -- & # x 1 ;".split() + [" "]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_page = f"<article>{f'<p>{ONE}' * 10_000}"
    pages = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU_HTML}</nav><footer>{NOISE}"),
        (4, "u", long_page),
    ]
    df = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, pages + [(None, "u", "plain")] * 2)
    ).withColumnRenamed("url", "TEXT")
    assert rows(extract_main_text(df), "page_id", "text") == [
        *[(None, "plain")] * 2,
        *[(1, ""), (2, ""), (3, ""), (4, " ".join([ONE] * 10_000))],
    ]
    assert rows(extract_main_text(create_df(spark, PAGE_SCHEMA, []))) == []
