"""Test article extraction: the maximum subarray scan, learned weights and HTML edge cases.

The pages are synthetic, and some are deliberately malformed.
"""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.jobs import page_articles
from footfall.llm.main_text import (
    ContentModel,
    find_max_subarray,
    fit_content_model,
    label_by_markup,
)
from tests.llm.support import collect_sorted
from tests.support.rows import read_rows, table

FIRST_PARAGRAPH = (
    "The first paragraph tells at some length what has happened in the town."
)
SECOND_PARAGRAPH = (
    "The second paragraph goes on to say what people there think about it."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


@settings(database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>A site of many stories</h1></header><main>{ARTICLE_HTML}</main>",
        f"<div id=story>{ARTICLE_HTML}</div><div class='Reader-Comments'>{ARTICLE_HTML * 5}</div>",
        f"<div role=dialog class=cookie-notice>{FIRST_PARAGRAPH}</div>{ARTICLE_HTML}<aside>{SECOND_PARAGRAPH}</aside>",
        f"<p>{FIRST_PARAGRAPH}<div class=ad><ul><li><a>Buy</a><li><a>this now</a></ul></div><p>{SECOND_PARAGRAPH}",
        f"<p class=promo>Buy it now<p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<form><label>Your name</label></form>",
        f"<div><a href=/>Home</a> <a href=/n>News</a></div><div>{ARTICLE_HTML}</div><div>© Us</div>",
        f"<table><tr><td><a>Menu</a><td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<title>{FIRST_PARAGRAPH}</title><script>a='<p>{FIRST_PARAGRAPH}'</script><!-- <p>x -->{ARTICLE_HTML}<style>p{{",
        f'<body class=sidebar-left><div class="has-sidebar" title="a > b">{ARTICLE_HTML}<p hidden>Ho',
        f"<form><nav><a>Never closed</a><MAIN>{ARTICLE_HTML}</MAIN></b></div>",
        f"<form><div class=comments-open><article>{ARTICLE_HTML}</article><p>{FIRST_PARAGRAPH}</div></form>",
        f"<div class=sideBar>{FIRST_PARAGRAPH}</div>{ARTICLE_HTML}<div class=commentList>{ARTICLE_HTML * 2}</div>",
        f"<div class='hasSidebar sc-bxAdRt'>{ARTICLE_HTML}</div><p STYLE='Display: None'>{FIRST_PARAGRAPH}",
        f"<article><p>{FIRST_PARAGRAPH}</p><video>Your browser cannot play this.</video><p>{SECOND_PARAGRAPH}</p>",
        f"<div><h1>Site</h1></div><nav><a>Home</a></nav><div><div>{ARTICLE_HTML}</div></div>",
        f"<div><h1>Site</h1></div><article>{ARTICLE_HTML}</article>",
    ],
)
def test_removes_boilerplate(page):
    assert ContentModel().main_text(page) == ARTICLE_TEXT


def test_keeps_short_blocks_and_links_at_article_boundaries():
    trailing_html = "<aside>See also</aside><p>Read <a>the whole report</a></p><footer>Tags</footer>"
    page = f"<article><header><h1>News</h1></header>{ARTICLE_HTML}{trailing_html}</article>"
    assert ContentModel({"<p>": 0.99, "<h1>": 0.99}).main_text(page) == (
        f"News\n\n{ARTICLE_TEXT}\n\nRead the whole report"
    )


def test_keeps_short_headline_before_layout_tags():
    page = f"<div><div><h1>News</h1></div>\n<div><div>{ARTICLE_HTML}</div></div></div>"
    assert ContentModel().main_text(page) == f"News\n\n{ARTICLE_TEXT}"


@pytest.mark.parametrize(
    "paragraph",
    ["今天镇上发生了很多事情，人们都在讨论。", "วันนี้มีเรื่องเกิดขึ้นมากมายในเมือง"],
)
def test_prefers_article_without_spaces_over_short_notice(paragraph):
    page = f"<article><p>{paragraph}<p>{paragraph}</article><div>Made by the site's owners</div>"
    assert ContentModel().main_text(page) == f"{paragraph}\n\n{paragraph}"


def test_decodes_html_entities_and_normalizes_whitespace():
    page = f"<p> {FIRST_PARAGRAPH}\n\t caf&eacute; &lt;b&gt; &amp;amp; un<b>broken</b><br>&#0000000065; < 1 "
    assert (
        ContentModel().main_text(page)
        == f"{FIRST_PARAGRAPH} café <b> &amp; unbroken A < 1"
    )


@pytest.mark.parametrize(
    "page", ["", " ", "<p></p>", "<nav><a>Only a menu</a></nav>", "<", "<!--"]
)
def test_page_without_article_yields_no_words(page):
    assert ContentModel().main_text(page).strip("<") == ""


@pytest.mark.parametrize(
    "piece", ["<a ", "<div>", "</b>", '<a b="', "<!--", "&#1", "1", "<p a='"]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    ContentModel().main_text("&#" + piece * 100_000)
    assert time.process_time() - start_time < 5


def test_fitted_model_removes_boilerplate_missed_by_default_weights(spark):
    def make_page(index, wrapper_tag):
        return f"🙂<center>{FIRST_PARAGRAPH} {index}</center><{wrapper_tag}>{ARTICLE_HTML}</{wrapper_tag}>"

    pages = [(make_page(index, "article"),) for index in range(50)] + [
        (None,),
        ("<article>",),
    ]
    model = fit_content_model(label_by_markup(table(spark, "html string", pages)))
    assert model.chances["<p>"] > 0.99 and model.chances["<article>"] < 0.02
    assert model.main_text(make_page(99, "div")) == ARTICLE_TEXT
    assert ContentModel().main_text(make_page(99, "div")) != ARTICLE_TEXT


def test_extracts_articles_from_pages_outside_training_sample(spark, usual_dir):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_rows(usual_dir, "pages")
    }
    results = collect_sorted(
        page_articles(spark, usual_dir, sample_pages=25), "page_id"
    )
    assert {row.page_id: row.text for row in results} == expected
    assert all(row.n_chars == len(row.text) for row in results)
