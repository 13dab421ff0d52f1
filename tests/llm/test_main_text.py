"""Tests for main text extraction from HTML. All pages and their contents are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_input_columns_preserved, with_conflicting_columns
from tests.support import assert_rows, make_df, read_table_rows
from tillhouse.llm import queries
from tillhouse.llm.main_text import extract_main_text, main_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
PROSE = " ".join(
    ["The ferry to the island was late, and we had to wait for it in the rain."] * 3
)
MEDIUM_TEXT = (
    "Passengers waiting at the harbour bought umbrellas, coffee and several newspapers."
)
KEYWORDS = " ".join(["ferry tickets cheap island timetable booking discount"] * 3)
LINKS = "<div><a href=/>Home</a> | <a href=/n>News</a> | <a href=/s>Sport</a></div>"


def to_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (to_html_paragraphs(PROSE, "Short.", PROSE), [PROSE, "Short.", PROSE]),
        (to_html_paragraphs("Log in", PROSE, "Print") + LINKS, [PROSE]),
        (
            LINKS + "<h2>Late ferry</h2>" + to_html_paragraphs(PROSE),
            ["Late ferry", PROSE],
        ),
        (to_html_paragraphs(PROSE, MEDIUM_TEXT) + LINKS, [PROSE, MEDIUM_TEXT]),
        (
            LINKS + to_html_paragraphs(MEDIUM_TEXT) + LINKS + to_html_paragraphs(PROSE),
            [PROSE],
        ),
        (to_html_paragraphs(PROSE, KEYWORDS, "Short.", PROSE), [PROSE, PROSE]),
        (to_html_paragraphs(f"<a href=/x>{PROSE}</a>", PROSE), [PROSE]),
    ],
)
def test_classifies_blocks_by_text_and_context_without_markup_hints(page, expected):
    assert main_text(page).split("\n") == expected


def test_removes_boilerplate_even_if_it_contains_prose():
    page = f"""<html><head><title>Title</title><style>p {{}}</style><body class="has-sidebar">
        <header><h1>Site</h1></header><div id=cookieNotice>{PROSE}</div>
        <article><header><h1><a href=/>Late ferry</a></h1></header>
        <p>Fish &amp; <b>chips</b>,\n caf&#233;<br>&lt;b&gt;<span class=share>Share</span>
        <script>write("<p>no</p>")</script><div class="ad">{PROSE}</div><p hidden>Unseen</p>
        <ul><li>One<li>Two</ul>{to_html_paragraphs(KEYWORDS)}<!-- {PROSE} -->First<br><br>Second
        <section class="comments"><article>{to_html_paragraphs(PROSE)}</article></section></article>
        <aside>{PROSE}</aside><form>{PROSE}</form><footer>{PROSE}</footer>"""
    expected = [
        "Late ferry",
        "Fish & chips, café <b>",
        "One",
        "Two",
        KEYWORDS,
        "First",
        "Second",
    ]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "layout",
    [
        '<div class="layout sidebar-left"><article>{}</article></div>',
        '<article class="post comments-open">{}</article>',
        '<div class="sticky-header"><div class="menu-closed content">{}</div></div>',
        "<form><div>{}",
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_name(layout):
    article = f"<h1>Late ferry</h1>{to_html_paragraphs(PROSE)}<div class=ad>{PROSE}</div>{to_html_paragraphs(PROSE)}"
    page = f"<div id=header><h1>Site</h1></div>{layout.format(article)}<aside>{PROSE}</aside>"
    assert main_text(page).split("\n") == ["Late ferry", PROSE, PROSE]


def test_boilerplate_is_not_treated_as_article_wrapper():
    comments = (
        f"<div class=comments><h1>Comments</h1>{to_html_paragraphs(PROSE, PROSE)}</div>"
    )
    assert main_text(f"<article>Brief.</article>{comments}") == "Brief."
    assert main_text(f"<div class=cookies>{PROSE}</div>") == ""
    assert main_text(f"<header><h1>Site</h1>{to_html_paragraphs(PROSE)}</header>") == ""


def test_detects_ui_controls_by_role_not_name():
    page = f"<article><div role=dialog>{PROSE}</div><section id=search>Kept.</section></article>"
    assert main_text(page) == "Kept."


@pytest.mark.parametrize(
    "sentence", ["渡轮今天晚点了，我们只好在雨中等候。", "Паром опоздал, и мы ждали."]
)
def test_keeps_non_latin_prose_without_stop_words(sentence):
    numbers = "12.50 13.75 " * 20
    assert (
        main_text(LINKS + to_html_paragraphs(sentence * 12, numbers) + LINKS)
        == sentence * 12
    )


def test_uses_semantic_element_if_it_contains_enough_text():
    assert (
        main_text(
            f"<main><article>{KEYWORDS}</article>{to_html_paragraphs(PROSE)}</main>"
        )
        == KEYWORDS
    )
    assert PROSE in main_text(
        f"{to_html_paragraphs(PROSE)}{LINKS}<article>Teaser</article>"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- <p> </p> <a href> <li> & &# ; x ' <br>".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text("<article>" + "".join(fragments)), str)


def test_handles_edge_case_pages(spark):
    long_page = "<div>" * 5000 + to_html_paragraphs(PROSE) * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", "<article>R&D<p cla"),
    ]
    rows += [(None, "u", "<main>Twice")] * 2
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA))
    )
    assert_input_columns_preserved(result_df, [])
    assert_rows(
        result_df.select("page_id", "text"),
        [
            (1, ""),
            (2, ""),
            (3, "\n".join([PROSE] * 5000)),
            (4, "R&D"),
            *[(None, "Twice")] * 2,
        ],
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).count() == 0


def test_page_texts_returns_exact_article_text(spark, data_dir):
    expected = []
    for page in read_table_rows(data_dir, "pages"):
        article = re.search(r"<article>(.*?)(</article>|\Z)", page["html"], re.DOTALL)[
            1
        ]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)
