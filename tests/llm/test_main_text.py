"""Tests for HTML block segmentation and CRF-based boilerplate removal. All pages are synthetic."""

import html
import math
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import jobs
from tablevet.llm.chain_crf import Chain, ChainLogLikelihood
from tablevet.llm.html_blocks import extract_leaf_blocks
from tablevet.llm.main_text import (
    extract_main_text,
    label_by_landmarks,
    main_text,
    train_extractor,
)
from tablevet.llm.page_layouts import SyntheticPageGenerator
from tests.llm.support import assert_clashing_columns_intact, with_clashing_columns
from tests.support import assert_rows, read_table_rows

PAGES_SCHEMA = "page_id BIGINT, html STRING"
LABELLED_PAGES_SCHEMA = "html STRING, main_text STRING"

TITLE = "Harbour bridge opens again"
FIRST_PARAGRAPH = (
    "After eleven months of repairs the harbour bridge opened to traffic on Monday morning, two"
    " weeks ahead of the plan that the council had announced in the spring."
)
SECOND_PARAGRAPH = (
    "Cyclists get a lane of their own on the seaward side, and buses return next week."
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{{}}<h2>What changes</h2><p>{SECOND_PARAGRAPH}</p><p>Good.</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
READER_COMMENT = "<p>I crossed it this morning and it was about time, although the queue was as long.</p>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Town Post</h1><nav>{MENU}</nav></header><main><article>
        {ARTICLE.format("<aside><p>Buy two, get one free.</p></aside>")}
        <section id="comments"><h3>Comments</h3><article>{READER_COMMENT}</article></section></article>
        <form><p>Get our news by mail.</p><button>Go</button></form></main>
        <footer>&copy; Town Post</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-bar">{READER_COMMENT}</div>
        <div id="topMenu">{MENU}</div><div class="content-sidebar-wrap"><div class="post">
        {ARTICLE.format('<div class="ad-slot">Buy two, get one free.</div>')}</div>
        <div class="comments"><div class="comment"><div class="content">{READER_COMMENT * 9}</div></div>
        </div><div class="sidebar">{READER_COMMENT}</div></div>
        <div id="footer">All rights reserved.</div>""",
    "no names": f"""<div class="a1">{MENU}</div><div class="b7">{ARTICLE.format("")}</div>
        <div><h3>2 replies</h3><div><b>Kim</b>{READER_COMMENT}</div><div><b>Sam</b>{READER_COMMENT}</div></div>
        <div>&copy; Town Post</div>""",
    "layout table": f"""<table><tr><td colspan=2><a href="/">Town Post</a><tr><td>{MENU}
        <td>{ARTICLE.format("")}<tr><td>&copy; Town Post</table>""",
}


@pytest.fixture(scope="module")
def model(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))
    return train_extractor(label_by_landmarks(pages_df))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e </p>", ["a bc d e"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", ["<p> &amp; ééé 1 < 2"]),
        ("<div>a<p><b>b<br>c<p>d</div>e</span></p>", ["a", "b", "c", "d", "e"]),
        ('<script>"</p><p>x"</SCRIPT ><style>p{}</style><!-- <p>x -->a', ["a"]),
        (
            "<title>x</title><a title='1 > 0' href=x?a=b>a</a><svg/>b<svg><g>x</g></svg>",
            ["ab"],
        ),
        (
            '<p>a<span hidden>x</span>b<div style="display: none"><p>x</div><p>c',
            ["ab", "c"],
        ),
        (
            "<p hidden>x<p>a<noscript><p>x</p></noscript><select><option>x</select>",
            ["a"],
        ),
        ("a<p>b<!-- never closed <p>x", ["a", "b"]),
        ('<p>a<a href="never closed>x', ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_extracts_leaf_blocks(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_blocks_record_ancestors_and_link_density():
    page = '<nav class="topBar ad"><ul><li><a href="/">go<li>x</ul></nav><p>ab<a href="/">cd</a>'
    first, second, third = extract_leaf_blocks(page)
    assert first.box.tags == {"nav", "ul", "li"} and first.box.cues == {
        "menu",
        "advert",
    }
    assert [block.link_share for block in (first, second, third)] == [1, 0, 0.5]
    assert second.box.parent is first.box.parent and not third.box.cues


def test_crf_gradient_and_decoding_match_brute_force():
    chains = [
        Chain([["a", "b"], ["b"], ["c"], ["a"]], [0, 1, 0, 1], [1, 1, 0, 1]),
        Chain([["c"], ["a", "c"]], [0, 1], [0, 1]),
    ]
    likelihood = ChainLogLikelihood(chains, 2)

    def score_label_sequences(parameters, chain):
        model = likelihood.model(parameters)
        return {
            labels: sum(
                label * sum(model.weights[name] for name in chain.features[i])
                + (i > 0) * model.transitions[chain.steps[i]][labels[i - 1]][label]
                for i, label in enumerate(labels)
            )
            for labels in product((0, 1), repeat=len(chain.labels))
        }

    def log_likelihood(parameters):
        scored_chains = [
            (score_label_sequences(parameters, chain), tuple(chain.labels))
            for chain in chains
        ]
        return sum(
            scores[labels] - math.log(sum(map(math.exp, scores.values())))
            for scores, labels in scored_chains
        )

    for theta in np.random.default_rng(0).normal(size=(20, likelihood.size)):
        perturbations = np.eye(likelihood.size) * 1e-6
        numerical_gradient = [
            (log_likelihood(theta + delta) - log_likelihood(theta - delta)) / 2e-6
            for delta in perturbations
        ]
        assert likelihood.gradient(theta) == pytest.approx(numerical_gradient, abs=1e-6)
        sequence_scores = score_label_sequences(theta, chains[0])
        assert tuple(likelihood.model(theta).decode(chains[0])) == max(
            sequence_scores, key=sequence_scores.get
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    lines = main_text(LAYOUTS[layout], model).split("\n")
    assert lines == [TITLE, FIRST_PARAGRAPH, "What changes", SECOND_PARAGRAPH, "Good."]


def test_f1_score_on_unseen_synthetic_pages(model):
    generator = SyntheticPageGenerator(seed=99)
    matched_lines = 0
    total_lines = 0
    for page, text in (generator.page() for _ in range(200)):
        actual = set(main_text(page, model).split("\n"))
        expected = set(text.split("\n"))
        matched_lines = matched_lines + 2 * len(actual & expected)
        total_lines = total_lines + len(actual) + len(expected)
    assert matched_lines / total_lines > 0.93


def test_training_labels_determine_extracted_text(frame):
    render_page = (
        "<article><p>story {0}</p></article><footer>small print {0}</footer>".format
    )
    labelled_rows = [(render_page(i), f"small print {i}") for i in range(20)] + [
        (None, "x"),
        ("x", None),
    ]
    model = train_extractor(frame(LABELLED_PAGES_SCHEMA, labelled_rows), layout_pages=0)
    assert main_text(render_page("new"), model) == "small print new"


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            """<p> </p> <li> <td> <tr> </ul> <div> </div> <h1> <b> </b> <button> </button> <svg>
            </html> <html> <br> </br> < > </ <! <!-- --> <![ " = & &# text <script> <a""".split()
            + [" hidden", " href"]
        ),
        max_size=25,
    )
)
def test_arbitrary_markup_yields_whitespace_normalised_lines(model, fragments):
    text = main_text("".join(fragments), model)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(frame, model):
    paragraph = f"<p>{FIRST_PARAGRAPH}</p>"
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            f"<article>{paragraph * 20_000}</article>",
            "\n".join([FIRST_PARAGRAPH] * 20_000),
        ),
        ("<div>" * 30_000 + paragraph, FIRST_PARAGRAPH),
        (paragraph + "<a <!--" * 100_000, FIRST_PARAGRAPH),
    ]
    rows = [(i, page) for i, (page, _) in enumerate(cases)] + [
        (3, FIRST_PARAGRAPH),
        (None, FIRST_PARAGRAPH),
    ]
    actual = extract_main_text(
        with_clashing_columns(frame(PAGES_SCHEMA, rows), "text"), model
    ).collect()
    assert_clashing_columns_intact(actual)
    assert [row.text for row in actual] == [text for _, text in cases] + [
        FIRST_PARAGRAPH,
        FIRST_PARAGRAPH,
    ]


def test_empty_input_returns_no_rows(frame):
    pages_df = frame(PAGES_SCHEMA, [])
    model = train_extractor(label_by_landmarks(pages_df), layout_pages=5)
    assert_rows(extract_main_text(pages_df, model), [])


def test_job_extracts_all_sample_pages_after_training_on_one_twelfth(spark, data_root):
    expected = []
    for page in read_table_rows(data_root / "sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(jobs.page_texts(spark, str(data_root / "sf0.1")), expected)
