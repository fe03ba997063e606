"""Test that HTML extraction returns the full article without boilerplate across page layouts."""

import html
import re

import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.html_extraction import extract_page_text
from tests.llm.support import generate_text
from tests.support.frames import assert_rows_equal

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 30)
ARTICLE_HTML = (
    f"<p>{FIRST}</p><h2>Part two</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
)
EXPECTED_TEXT = "\n".join(["Title", FIRST, "Part two", "Yes.", "one", "two", SECOND])
LINKS_HTML = "".join(
    f'<li><a href="/{n}">{generate_text(n, 9)}</a></li>' for n in range(8)
)
COMMENTS_HTML = "".join(
    f"<div class=c><b>Reader</b><p>{generate_text(n, 90)}</p></div>" for n in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{ARTICLE_HTML}
        <footer>{OTHER}</footer></article><section>{COMMENTS_HTML}</section></main>
        <aside>{OTHER}</aside>""",
    "named boxes": f"""<div id="header"><h1>Site</h1></div><div class="cookieNotice">{OTHER}</div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1><div class="ad">{OTHER}</div>
        <div class="body">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div></div>
        <div class="sidebar"><p>{OTHER}</p></div></div><form><p>{OTHER}</p></form>""",
    "meaningless names": f"""<div class=a><ul>{LINKS_HTML}</ul></div><div class=b>{OTHER}</div>
        <div class=d><h1>Title</h1>{ARTICLE_HTML}</div><div class=e>{COMMENTS_HTML}</div>
        <div><p>{OTHER}</p></div>""",
    "no names": f"""<div><ul>{LINKS_HTML}</ul></div><div><h1>Title</h1>{ARTICLE_HTML}</div>
        <div><h3>More</h3><p>{OTHER}</p></div><p>{OTHER}</p>""",
    "ratios alone": f"""<div class=a><p>{generate_text(4, 14)}</p></div>
        <div class=b><h2>Title</h2>{ARTICLE_HTML}</div>
        <div class=c><p>{generate_text(5, 8)}</p><p>{generate_text(6, 9)}</p></div>""",
    "ratios alone, one tag path": f"""<div><p>{generate_text(4, 14)}</p></div>
        <div><h2>Title</h2>{ARTICLE_HTML}</div>
        <div><p>{generate_text(5, 8)}</p><p>{generate_text(6, 9)}</p></div>""",
    "table": f"""<table><tr><td colspan=2>{generate_text(4, 12)}<tr><td><ul>{LINKS_HTML}</ul><p>{generate_text(5, 9)}
        <td><h2>Title</h2>{ARTICLE_HTML}<tr><td>{generate_text(6, 15)}</table>""",
    "wrapped in a form": f"""<form><div class="menu">{OTHER}</div>
        <div><h1>Title</h1>{ARTICLE_HTML}</div></form>""",
    "split around an advert": f"""<div class=x><h1>Title</h1><div class=y><p>{FIRST}</p></div>
        <div class="promo-box">{OTHER}</div><div class=z>{ARTICLE_HTML.partition("</p>")[2]}</div></div>
        <div class=w>{generate_text(4, 12)}</div>""",
    "comments as articles": f"""<article><h1>Title</h1>{ARTICLE_HTML}<section><h2>Responses</h2>
        {COMMENTS_HTML.replace("div", "article")}</section></article>""",
    "site name as headline": f"""<div class=a><h1>Site</h1><p>{generate_text(4, 6)}</p></div>
        <div class=b><h2>Title</h2>{ARTICLE_HTML}</div>""",
    "sections": f"""<section><p>{generate_text(4, 12)}</p></section>
        <section><h2>Title</h2>{ARTICLE_HTML}</section>""",
    "headline above its article": f"""<main><h1>Title</h1><article>{ARTICLE_HTML}</article></main>
        <div>{OTHER}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page, 0.5) == EXPECTED_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<main><div class=intro>{}</div><div class=story>{}</div></main>",
        "<div><div>{}</div></div><div><div>{}</div></div>",
        "<article>{}</article><div class=story>{}</div>",
        "<div class=part>{}</div><div class=part>{}</div>",
    ],
)
@pytest.mark.parametrize(
    ("lead_sizes", "body_sizes"),
    [([12], [72] * 20), ([48], [24] * 3), ([72] * 3, [72] * 2)],
)
def test_extracts_body_when_headline_and_lead_are_in_separate_container(
    layout, lead_sizes, body_sizes
):
    lead = [generate_text(f"lead {n}", size) for n, size in enumerate(lead_sizes)]
    body = [generate_text(f"body {n}", size) for n, size in enumerate(body_sizes)]
    containers = layout.format(
        "<p>".join(["<h1>Big news</h1>", *lead]), "<p>".join(["", *body])
    )
    page = f"<title>Big news</title>{containers}<div class=z><p>{generate_text(4, 6)}</p></div>"
    assert extract_page_text(page, 0.5) == "\n".join(["Big news", *lead, *body])


def test_extracts_article_when_title_starts_with_site_name():
    page = f"""<title>Site: Title</title><div class=a><h1>Site</h1><p>All the news.</p></div>
        <div class=b><h2>Title</h2>{ARTICLE_HTML}</div><div class=c>{generate_text(4, 6)}</div>"""
    assert extract_page_text(page, 0.5).endswith(EXPECTED_TEXT)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<nav>menu</nav><div class=ad>Buy.</div><article></article><footer>Us.</footer>",
            "",
        ),
        ("<p>a&amp;lt;&#x1F600;&nbsp;\n b &copy</p>", "a&lt;\U0001f600 b ©"),
        ("<p>un<b>bro</b>ken <a href=x>link</a>, 1 < 2", "unbroken link, 1 < 2"),
        ("<p>one<p>two<br>lines<p>cut<a hre", "one\ntwo\nlines\ncut"),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        ("<p>shown<span hidden>not</span><svg><text>not</text></svg></p>", "shown"),
        ("<![odd[ x ]]></div></p><P>Stray ends.</P>", "Stray ends."),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        ("<p><b>Open." * 20_000, "\n".join(["Open."] * 20_000)),
    ],
    ids=range(11),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page, 0.5) == text


def test_extracts_article_from_every_corpus_page(spark, corpus):
    expected = []
    for page in corpus.rows("pages"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_rows_equal(queries.page_texts(spark, corpus.path), expected)
