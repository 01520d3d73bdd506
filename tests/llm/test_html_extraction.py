"""Tests for HTML main-text extraction. All pages in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oilwake.llm import queries
from oilwake.llm.block_labeller import (
    encode,
    fit_block_labeller,
    gradients,
    init_weights,
    logits,
)
from oilwake.llm.html_blocks import extract_leaf_blocks
from oilwake.llm.html_extraction import (
    bootstrap_pages,
    extract_main_text,
    extract_main_text_batch,
)
from oilwake.llm.page_layouts import generate_synthetic_pages
from tests.llm.builders import collect_by_id, sample
from tests.llm.gradient_check import assert_gradients_match_numerical

TITLE = "Harbour reopens after the storm"
FIRST_PARAGRAPH = (
    "Ships entered the harbour again on Monday, three days after the storm had closed it. "
    * 3
)
SECOND_PARAGRAPH = (
    "The port authority expects the backlog to be cleared by the end of the week. " * 2
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = "<ul><li><a href='/'>Start</a><li><a href='/w'>World</a><li><a href='/s'>Sport</a></ul>"
READER_COMMENT = (
    "I was there that day and I can tell you that it was much worse than they say. " * 2
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS}</nav></header><main><article>{ARTICLE_HTML}
        </article><section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer>Imprint</footer>""",
    "named": f"""<div class="cookie-bar">We value your privacy.</div><div id="mainMenu">{NAV_LINKS}
        </div><div class="post-body"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Cheap flights
        to the sun</div><p>{SECOND_PARAGRAPH}</div><div class="comment"><p>{READER_COMMENT}</div>""",
    "bare": f"<div>{NAV_LINKS}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS}</div><div>© The Gazette</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE_HTML}<tr><td>Copyright The Gazette</table>",
    "inside a form": f"<form><nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}</article><footer>End</footer>",
    "nested": f"""<article>{ARTICLE_HTML}<form><p>Get our letter</p><button>Go</button></form>
        <div class="comments"><h2>Readers</h2><p>{READER_COMMENT}</p></div></article>""",
    "alone": ARTICLE_HTML,
    "descriptive classes": f"""<nav>{NAV_LINKS}</nav><div class="layout has-sidebar no-ads"><article
        class="post has-comments tag-social category-legal">{ARTICLE_HTML}</article><aside>{READER_COMMENT}""",
    "wrapper named for both columns": f"""<nav>{NAV_LINKS}</nav><div class="content-sidebar-wrap">
        <main><article>{ARTICLE_HTML}</article></main><div class="sidebar"><p>{READER_COMMENT}</div></div>""",
    "labelled": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div aria-label="Advertisement"><p>{READER_COMMENT}
        </div><p>{SECOND_PARAGRAPH}<section itemprop="comment"><p>{READER_COMMENT}</section></article>""",
    "within a paragraph": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<span class="ad"><b>Buy now</span>
        {SECOND_PARAGRAPH}<span style="display: none">cheap flights</span></p></article>""",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_block_labeller(
        bootstrap_pages(queries.read_table(spark, data_dir, "pages"))
    )


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>un<b>believ</b>able &amp;\n\t &#233;&nbsp;&lt;p&gt;",
            ["unbelievable & é <p>"],
        ),
        ("<p><b>one<br><p>two</div>three</p>four", ["one", "twothree", "four"]),
        (
            '<title>t</title><p>a<script>"</p>"</script><!-- <p>c -->b<style>p{}</style>',
            ["ab"],
        ),
        (
            '<p title="a > b">c<svg><title>d</title><path/></svg>e<noscript><p>f</noscript>',
            ["ce"],
        ),
        ("<b><p>a</b>b</p><p>cut off <a href=", ["ab", "cut off"]),
        ("one</p>two</br>three<video>No player</video>", ["one", "two", "three"]),
        ("a<![if !IE]>b<![unknown[c]]>d<![ ]>e", ["abde"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="long references"
        ),
        ("﻿1 < 2 & plain", ["1 < 2 & plain"]),
    ],
)
def test_markup_is_flattened_into_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


@given(
    st.lists(
        st.sampled_from(
            [*"<>![]&#;/?-=\"' 9x\0", "<![", "<p", "</", "<a hidden", "<svg>"]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    for block in extract_leaf_blocks("".join(fragments)):
        assert block.text == " ".join(block.text.split()) != ""


def test_query_returns_exact_article_text(spark, data_dir):
    actual = collect_by_id(queries.html_extraction(spark, data_dir), "page_id")
    for page_id, page in sample(data_dir, "pages", "html").items():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article)).split())
        assert (actual[page_id]["text"], actual[page_id]["n_chars"]) == (
            text,
            len(text),
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_layouts_not_in_crawl(labeller, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], labeller) == [
        f"{TITLE} {FIRST_PARAGRAPH}{SECOND_PARAGRAPH}".strip()
    ]


def test_held_out_accuracy(labeller):
    pages, labels = zip(
        *generate_synthetic_pages(
            (FIRST_PARAGRAPH + SECOND_PARAGRAPH + READER_COMMENT).split(), 400, seed=7
        )
    )
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) >= 0.98
    )


def test_gradients_match_finite_differences():
    pages, labels = zip(*generate_synthetic_pages([], 4))
    vocab = {name: n for n, name in enumerate(["p", "div", "a", "li", "article"])}
    examples = [
        (encode([page], vocab), np.array(page_labels))
        for page, page_labels in zip(pages, labels)
    ]
    assert_gradients_match_numerical(
        init_weights(len(vocab), np.random.default_rng(0)),
        lambda weights: logits(weights, encode(pages, vocab)),
        lambda weights: gradients(weights, examples),
        np.concatenate(labels),
    )


def test_handles_null_duplicate_deeply_nested_and_very_long_pages(spark, labeller):
    long_html = f"<nav>{NAV_LINKS}</nav><article>{f'<p>{SECOND_PARAGRAPH}' * 10_000}</article><footer>End</footer>"
    nested_html = "<article>" + "<div>" * 5000 + ARTICLE_HTML
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, long_html),
        (3, nested_html),
        (4, f"<nav>{NAV_LINKS}</nav>"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    actual = [row.text for row in extract_main_text(pages_df, labeller).collect()]
    article_text = f"{TITLE} {FIRST_PARAGRAPH}{SECOND_PARAGRAPH}"
    assert actual == [
        "",
        "",
        "",
        (SECOND_PARAGRAPH * 10_000).strip(),
        article_text.strip(),
        "",
    ]
