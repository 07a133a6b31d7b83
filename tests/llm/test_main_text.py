import html
import re

import pytest

from rainfare.llm.formats.main_text import extract_main_text, with_main_text
from rainfare.llm.jobs import page_articles
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import table

# All pages in this module are synthetic.
FIRST_PARAGRAPH = "The river rose overnight, flooding the lower town, and by morning the bridge was closed to all traffic."
SECOND_PARAGRAPH = "Crews worked through the day, clearing drains and moving sandbags, while the rain slowly eased."
COMMENTS_HTML = (
    "<p>I was there, honestly, and it was far, far worse than this report says, believe me, friends.</p>"
    * 5
)
LINK_LIST_HTML = (
    "<ul>"
    + '<li><a href="/x">Another story, with commas, that is long enough to score</a></li>'
    * 9
    + "</ul>"
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_THREAD_HTML = (
    f'<div><div><a href="/u">reader7</a> 2 hours ago</div>{COMMENTS_HTML}</div>' * 4
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}</footer>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments"><article>{COMMENTS_HTML}</article></div>',
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy now</div><form><p>Sign up</form><p>{SECOND_PARAGRAPH}</p>{LINK_LIST_HTML}</article>',
        f"<article><section><p>{FIRST_PARAGRAPH}</p></section><section><div><p>{SECOND_PARAGRAPH}</p></div></section></article>",
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div><div>{LINK_LIST_HTML}</div><div class="part"><p>{SECOND_PARAGRAPH}</p></div>',
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</table>",
        f'<title>T</title><script>a="</p>"</script><!-- x --><div><p><b>{FIRST_PARAGRAPH}<p hidden>Secret<p>{SECOND_PARAGRAPH}',
        f'<div class="cookie-notice">{COMMENTS_HTML}</div><div><style>p{{}}</style>{ARTICLE_HTML}<p style="display: none">x</div>',
        f"<div>{ARTICLE_HTML}</div><div>{COMMENT_THREAD_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section><h3>12 Comments</h3>{COMMENTS_HTML}</section></article>",
        f"<div>{ARTICLE_HTML}</div><div><h2>Kommentare (5)</h2>{COMMENTS_HTML}</div>",
        f'<div class="post has-comments tag-advertising">{ARTICLE_HTML}</div><div class="comments">{COMMENTS_HTML}</div>',
    ],
)
def test_extracts_article_and_removes_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_extracts_article_inside_wrapper_with_boilerplate_class_name():
    page = f'<form><div class="has-sidebar"><div><h1>Flood</h1>{ARTICLE_HTML}</div><div class="sidebar">{COMMENTS_HTML}</div></form>'
    assert extract_main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "header", ["<header>{}</header>", '<div class="entry-header">{}</div>']
)
def test_keeps_only_title_from_article_header(header):
    page = (
        header.format("<h1>Site</h1>")
        + f"<article>{header.format('<h1>Flood</h1><p>3 min read</p>')}{ARTICLE_HTML}"
    )
    assert extract_main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_headings_and_lists_between_article_sections():
    section = f'<div class="part">{ARTICLE_HTML * 3}</div>'
    text = extract_main_text(
        f"<h2>News</h2><div>{LINK_LIST_HTML}</div>{section}<h2>Later</h2><ul><li>Sand</ul><div>Buy</div>{section}"
    )
    assert text.split("\n") == [
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
        "Later",
        "Sand",
        *[FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3,
    ]


def test_extracts_comment_thread_when_no_article_precedes_it():
    assert "I was there" in extract_main_text(
        f"<h1>Forum</h1><div>{COMMENT_THREAD_HTML}</div>"
    )


def test_handles_short_blocks_html_entities_and_inline_markup():
    page = "<article><h2>A&amp;B</h2><p> caf&eacute;\n\t&#8364;5 <a href=x>l</a><i>ink</i> </p><ul><li>1<li>2</ul><p>Ok"
    assert extract_main_text(page) == "A&B\ncafé €5 link\n1\n2\nOk"


def test_handles_empty_malformed_and_very_large_pages(spark):
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain": "plain",
        "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        "</p><![x<": "",
    }
    expected |= {
        'cut <a href="x': "cut",
        "1 < 2" + "<a " * 100_000: "1 < 2",
        "&#" + "9" * 5000: "\N{REPLACEMENT CHARACTER}",
    }
    expected[f"<p>{FIRST_PARAGRAPH}</p>" * 20_000] = "\n".join(
        [FIRST_PARAGRAPH] * 20_000
    )
    pages_df = table(
        spark,
        [(None, page, "old") for page in expected] * 2,
        "page_id long, html string, text string",
    )
    assert_same_rows(
        with_main_text(pages_df).select("html", "text"), list(expected.items()) * 2
    )
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_page_articles_job_extracts_article_element_from_every_page(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_rows(
        read_table_with_file_schema(spark, medium_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_articles(spark, medium_dir), expected)
