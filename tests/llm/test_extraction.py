"""Tests for main content extraction on synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tallyard.llm.extraction import extract_pages, extract_main_blocks
from tallyard.llm.queries import page_texts
from tests.building import create_df
from tests.llm.corpora import documents, generate_prose

FIRST, SECOND, OTHER = (generate_prose(seed, 50) for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"
ARTICLE_HTML = (
    f"<h1>Title</h1><p>Short lead.<p>{FIRST}<h2>Part two</h2><p>{SECOND}<p>The end."
)
ARTICLE_TEXT_BLOCKS = ["Title", "Short lead.", FIRST, "Part two", SECOND, "The end."]

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><div>{OTHER}</div>
        <main><article>{ARTICLE_HTML}<footer>Posted today</footer></article><p>{OTHER}</main>
        <aside><p>{OTHER}</aside><footer>&copy; Site</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieNotice"><p>{OTHER}</div>
        <div class="post tag-cookies">{ARTICLE_HTML}</div><div class="right-sidebar">{OTHER}</div>
        <div id="comments"><article><p>{OTHER}</article></div>""",
    "anonymous": f"""<div><div>Site</div>{NAV_LINKS_HTML}</div><div>Buy now</div><div>{ARTICLE_HTML}</div>
        <div><h3>More</h3>{NAV_LINKS_HTML}</div><div><p>All rights reserved.</div>""",
    "flat": f"{NAV_LINKS_HTML}<div>Buy now</div>{ARTICLE_HTML}<h3>More</h3>{NAV_LINKS_HTML}<p>All rights reserved.",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "inside a form": f"<form><div>Search</div><main>{ARTICLE_HTML}</main></form>",
    "teasers": f"<div>{ARTICLE_HTML}</div><article><h2><a href='/'>Next</a></h2><p>Soon.</article>",
    "cluttered article": f"""<article>{ARTICLE_HTML}<div class="ad">{OTHER}</div><p hidden>{OTHER}</p>
        <div><h3>Read on</h3>{NAV_LINKS_HTML}</div><form><p>{OTHER}<button>Send</button></form>
        <section><article><p>{OTHER}</article></section></article>""",
    "misnamed wrapper": f"""<div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div>
        <div class="sidebar"><p>{OTHER}</div></div><div><p>All rights reserved.</div>""",
    "misnamed article": f"""<main><article class="post comments-open">{ARTICLE_HTML}
        <div class="comments"><p>{OTHER}</div></article></main>""",
    "unmarked comments": f"<div>{ARTICLE_HTML}</div><div><h3>Comments</h3><div><p>{OTHER}</div></div>",
    "counted comments": f"<article>{ARTICLE_HTML}<h2>2 Kommentare</h2><p>{OTHER}<p>Thanks!</article>",
}


def extract_main_texts(page: str) -> list[str]:
    return [block.text for block in extract_main_blocks(page)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>x='</p><p>a'</script></head>"
    )
    assert (
        extract_main_texts(f"<!DOCTYPE html><html>{head}{LAYOUTS[layout]}")
        == ARTICLE_TEXT_BLOCKS
    )


def test_prefers_short_article_over_boilerplate_with_heading():
    notice = f"<div class='cookie-notice'><h1>Your choices</h1><p>{OTHER}</div>"
    assert extract_main_texts(f"{notice}<article><p>Just this.</article>") == [
        "Just this."
    ]
    assert extract_main_texts(f"<div class='ad'><p>{OTHER}</div>") == []


def test_keeps_article_headings_that_mention_comments():
    page = f"<h1>Syntax</h1><h4>3 comments</h4><p>{FIRST}<h2>Comments</h2><p>{SECOND}"
    assert extract_main_texts(page)[-3:] == [FIRST, "Comments", SECOND]


def test_extraction_resumes_after_embedded_comment_section():
    page = f"<article><p>{FIRST}<div><h3>Comments (1)</h3><p>{OTHER}</div><p>{SECOND}</article>"
    assert extract_main_texts(page) == [FIRST, SECOND]


def test_classifies_short_blocks_by_adjacent_blocks():
    page = f"{NAV_LINKS_HTML}<p>Lost{NAV_LINKS_HTML}<div>{FIRST}</div><div>Kept</div><div>{SECOND}</div>"
    assert extract_main_texts(page) == [FIRST, "Kept", SECOND]


def test_long_blocks_require_stop_words_and_low_link_density():
    keywords = "cheap flights hotels " * 20
    page = f"<div>{FIRST}</div><div>{keywords}</div><div><a href='/'>{OTHER}</a></div><p>{SECOND}"
    assert extract_main_texts(page) == [FIRST, SECOND]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<article><header><h1>A &amp; B</h1><p>By me</header></div>
        <p> x&nbsp;&lt;b&gt;\n <b>bo</i>ld<br>next<br> <br>&#233;<!-- no --> 1 < 2<![odd]>"""
    assert extract_main_texts(page) == ["A & B", "x <b> bold next", "é 1 < 2"]


def test_extract_pages_returns_text_for_every_edge_case_row(spark):
    deeply_nested_html = "<div>" * 20_000 + f"<p>{FIRST}" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, "<<<"),
        (None, f"<p>{FIRST} 😀"),
        (5, deeply_nested_html),
        (2, ""),
    ]
    schema = "page_id long, html string, text string"
    pages_df = documents(spark, [(*row, "old") for row in rows], schema)
    actual = extract_pages(pages_df).select("page_id", "text", "n_chars").collect()
    expected = [(None, f"{FIRST} 😀"), (1, ""), (2, ""), (2, ""), (3, "")]
    expected.append((5, "\n".join([FIRST] * 3_000)))
    actual.sort(key=lambda row: row.page_id or 0)
    assert list(map(tuple, actual)) == [
        (page_id, text, len(text)) for page_id, text in expected
    ]
    assert extract_pages(create_df(spark, "html string", [])).collect() == []


def test_page_texts_query_extracts_article_from_each_sample_page(spark, medium_tables):
    expected = {}
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    result_df = page_texts(spark, medium_tables)
    assert result_df.columns == ["page_id", "url", "text", "n_chars"]
    assert {row.page_id: row.text for row in result_df.collect()} == expected
