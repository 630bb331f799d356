"""Tests for HTML main-text extraction. The pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echopost.llm.extraction import (
    TokenWeights,
    max_sum_span,
    extract_text,
    fit_weights,
)
from echopost.llm.queries import page_texts, read_table
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_sentence, with_conflicting_columns

FIRST = generate_sentence(1, 40)
SECOND = generate_sentence(2, 40)
NOISE = generate_sentence(3, 150)
MENU_HTML = "<ul>" + "<li><a href='/a>b'>Link</a>" * 6 + "</ul>"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text": "just text",
    f"<nav>{MENU_HTML}</nav><footer>{NOISE}</footer>": "",
    "<article><h1>A</h1><p>b<b>c</b> &lt;&#233;&amp 1 < 2<br>d<P>e\n\tf</article>": "A bc <é& 1 < 2 d e f",
    "<ARTICLE>a<script>'</p><p>x'</SCRIPT><!-- <p>y --><style>z</style>b<svg><text>c</text></svg>": "ab",
    f"<article><p>A</p><aside>{MENU_HTML}{NOISE}</aside><p class=ad>Buy<p hidden>x<p>{FIRST}</article>": f"A {FIRST}",
    f"<main><article>{FIRST}</article><div id='userComments'><article>{NOISE}</article></div></main>": FIRST,
    f"<body class='with-sidebar'><article>Teaser</article><article>{FIRST}</article><div>{NOISE}</div>": FIRST,
    f"<form><header>Site</header><div role=main><p>{FIRST}<form>Search</form></div></form>": FIRST,
    f"{MENU_HTML}<div><p>{FIRST}<div class='ad-slot'>Buy</div><p>{SECOND}</div>{MENU_HTML}": f"{FIRST} {SECOND}",
    f"<div><p>{FIRST}</div><section class=comments><article>{NOISE}</article></section>": FIRST,
    "<article>"
    + "<div>word " * 20_000
    + "</span>" * 20_000
    + "<a href='unfinished": " ".join(["word"] * 20_000),
    "<article>&#" + "9" * 5000 + ";": "�",
}


@pytest.fixture(scope="module")
def sample_pages(spark, data_dirs):
    return read_table(spark, data_dirs["sf0.01"], "pages")


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[i] for i in max_sum_span(scores)) == max_sum


def test_max_sum_span_returns_first_span_on_tie():
    assert max_sum_span([0, 2, 0, -9, 1, 1]) == range(1, 2)


@pytest.mark.parametrize("trained", [False, True])
def test_extracts_article_from_edge_case_pages(spark, sample_pages, trained):
    weights = fit_weights(sample_pages) if trained else TokenWeights()
    assert all(
        (weight > 0) == kind.endswith("word")
        for (_, kind, _), weight in weights.learned.items()
    )
    pages_df = spark.createDataFrame(
        [(page, "old") for page in EXPECTED_TEXT_BY_HTML] * 2,
        "html string, text string",
    )
    extracted_df = extract_text(with_conflicting_columns(pages_df), weights)
    assert_same_rows(
        extracted_df.select("html", "text"), [*EXPECTED_TEXT_BY_HTML.items()] * 2
    )
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_supervised_weights_handle_layout_where_priors_fail(spark):
    def make_page(seed):
        main_text = generate_sentence(seed, 30)
        return (
            f"<table><tr><td>{generate_sentence(-seed, 60)}</table><blockquote>{main_text}</blockquote><p>{generate_sentence(-seed, 20)}",
            main_text,
        )

    train_df = spark.createDataFrame(
        map(make_page, range(1, 30)), "html string, main string"
    )
    held_out_df = spark.createDataFrame(map(make_page, range(50, 80)), train_df.schema)
    assert extract_text(held_out_df, TokenWeights()).where("text = main").isEmpty()
    assert (
        extract_text(held_out_df, fit_weights(train_df, main_text="main"))
        .where("text != main")
        .isEmpty()
    )


def test_empty_input_returns_default_weights_and_no_rows(spark):
    empty_df = spark.createDataFrame([], "html string")
    assert fit_weights(empty_df) == TokenWeights()
    assert extract_text(empty_df, TokenWeights()).isEmpty()


def test_extracts_article_from_sample_pages(spark, data_dirs, sample_pages):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (id, url, extract_article(page), len(extract_article(page)))
        for id, url, page in sample_pages.collect()
    ]
    assert_same_rows(page_texts(spark, data_dirs["sf0.01"]), expected)
