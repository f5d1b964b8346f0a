"""Tests for HTML leaf block parsing, the CRF and main text extraction. All pages are synthetic."""

import random
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import assert_rows
from tests.llm.building import generate_text
from tilth.llm import crf, extraction
from tilth.llm.corpus import read_corpus_table
from tilth.llm.html_blocks import parse_page


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word&nbsp;&amp;&#x41;&lt;p&gt;</p>",
            ["a bold word &A<p>"],
        ),
        ("<div>before<P>in<p>next</div>after", ["before", "in", "next", "after"]),
        ("a<br>b<br> <BR/>c<hr>d", ["a b", "c", "d"]),
        ('<script>x="</p>"</SCRIPT><style>p{}</style><!-- <p>no -->a<svg/>b', ["ab"]),
        ("<p title='a>b' x=\"<p>\">1 < 2 <3</span></li>", ["1 < 2 <3"]),
        ("\ufeff<!DOCTYPE html><?xml?><title>t</title><p> </p><script>open", []),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parse_page_splits_html_into_blocks(html, texts):
    assert [block.text for block in parse_page(html).blocks] == texts


def test_parse_page_closes_open_tags_and_computes_link_density():
    page = parse_page(
        "<title>A &amp; B</title><ul><li><a href='/x?a&amp;b'>ab</a>cd<li><p>e<li>f"
    )
    actual = [
        (block.element.tag, block.element.depth, block.link_share)
        for block in page.blocks
    ]
    assert actual == [("li", 2, 0.5), ("p", 3, 0), ("li", 2, 0)]
    assert (page.title, page.link_targets()) == ("A & B", ["/x?a&b"])


HTML_FRAGMENTS = [*"<>/=\"' &#;a", "<p", "</p>", "<li>", "<h1>", "<!--", "<script"]


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_main_text_returns_string_for_arbitrary_markup(fragments):
    assert isinstance(
        extraction.main_text("".join(fragments), np.ones((2**16, 4))), str
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a b='", "<", "<script ", "<!--", "<svg ", "<p>x</ul>"]
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    extraction.main_text(piece * 40_000, np.zeros((2**16, 4)))
    assert time.process_time() - start_time < 10


def test_viterbi_and_marginals_match_brute_force():
    scores = np.random.default_rng(0).normal(0, 2, (7, 4))
    label_sequences = list(product((0, 1), repeat=7))
    transitions = np.array(
        [
            np.eye(4)[2 * np.array([0, *labels[:-1]]) + labels]
            for labels in label_sequences
        ]
    )
    potentials = np.exp((transitions * scores).sum(axis=(1, 2)))
    assert crf.viterbi(scores) == list(label_sequences[potentials.argmax()])
    np.testing.assert_allclose(
        crf.marginals(scores),
        np.tensordot(potentials / potentials.sum(), transitions, 1),
    )


def labelled_page(seed: int) -> tuple[str, str]:
    """Generate (html, main_text) with paragraph-like comments and no semantic tags or classes."""
    rng = random.Random(seed)

    def generate_sentences(max_count):
        count = rng.randint(1, max_count)
        return [
            f"{generate_text(rng.random(), rng.randint(2, 60))}." for _ in range(count)
        ]

    title = generate_text(seed, 4)
    paragraphs = generate_sentences(8)
    menu = "".join(
        f"<li><a href=/>{generate_text(rng.random(), 1)}</a>" for _ in range(4)
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    comments = "".join(
        f"<div><b>name</b><p>{comment}</p></div>" for comment in generate_sentences(6)
    )
    html = f"<ul>{menu}</ul><div><h1>{title}</h1>{body}</div><div>{comments}</div><p>&copy; us</p>"
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    pages = read_corpus_table(spark, sample_dir, "pages").filter("page_id % 2 = 0")
    synthetic_df = spark.createDataFrame(
        map(labelled_page, range(150)), "html string, main_text string"
    )
    return extraction.train(extraction.label_by_markup(pages).union(synthetic_df))


def test_extracts_held_out_pages_without_semantic_markup(weights):
    pages = [labelled_page(seed) for seed in range(1000, 1200)]
    assert (
        np.mean([extraction.main_text(html, weights) == text for html, text in pages])
        >= 0.98
    )


def test_extracts_article_text_from_held_out_sample_pages(spark, sample_dir, weights):
    pages = read_corpus_table(spark, sample_dir, "pages").filter("page_id % 2 = 1")
    for row in extraction.extract_main_text(pages, weights).collect():
        article = row.html[row.html.index("<article>") : row.html.index("</article>")]
        assert row.text == "\n\n".join(
            block.text for block in parse_page(article).blocks
        )


def test_markup_labels_exclude_boilerplate_inside_articles(spark):
    boilerplate = (
        "<aside><p>no</p></aside><div class=ad>no</div><p><a href=/>no</a></p>"
    )
    article = (
        f"<p>no<article><header><h1>A</h1>no</header><p>b</p>{boilerplate}c</article>"
    )
    html_pages = [article, "<h1>A", None]
    labelled_df = extraction.label_by_markup(
        spark.createDataFrame(zip(html_pages), "html string")
    )
    assert_rows(labelled_df, zip(html_pages, ["A\n\nb\n\nc", None, None], strict=True))


def test_extracts_every_edge_case_page_without_truncation(
    spark, awkward_corpus, weights
):
    pages = read_corpus_table(spark, awkward_corpus, "pages").withColumn("text", lit(1))
    rows = extraction.extract_main_text(pages, weights).collect()
    texts = {row.page_id: row.text for row in rows}
    assert len(rows) == pages.count() and texts[0] == texts[1] == texts[4] == ""
    assert texts[6] == texts[None] == f"Title\n\n{generate_text(1, 60)}."
    assert texts[7].count("\n\n") == 3000


def test_untrained_model_extracts_no_text(spark, empty_corpus):
    pages = read_corpus_table(spark, empty_corpus, "pages")
    untrained_weights = extraction.train(extraction.label_by_markup(pages))
    assert extraction.main_text("<p>words</p>", untrained_weights) == ""
    assert extraction.extract_main_text(pages, untrained_weights).isEmpty()
