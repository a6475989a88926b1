"""Tests for main text extraction. The pages defined here are synthetic."""

import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pytest

from cohortloom.llm import jobs
from cohortloom.llm.chain_crf import ChainModel, fit_chain, marginals
from cohortloom.llm.html_blocks import Page
from cohortloom.llm.main_text import extract_main_text, learn_extractor
from cohortloom.llm.page_layouts import generate_synthetic_pages
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import TextGenerator, sample

PAGES_SCHEMA = "page_id long, html string"
WRITER = TextGenerator(1)
TITLE, FIRST, SHORT, LAST = (WRITER.text(count) + "." for count in (6, 70, 2, 45))
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a></li>' for word in WRITER.words(5)
)
CHATTER, SMALL_PRINT = (f"<p>{WRITER.text(count)}.</p>" for count in (90, 14))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS_HTML}</ul></nav></header><main><article><header><h1>{TITLE}</h1>
        </header>{ARTICLE_HTML}<aside>{SMALL_PRINT}</aside><section id=comments><article>{CHATTER * 3}</article></section>
        </article></main><footer>{SMALL_PRINT}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div id=cookieNotice>{SMALL_PRINT}</div><ul class=menu>{LINKS_HTML}</ul>
        <div class=post><h1>{TITLE}</h1><div class=post-body><p>{FIRST}<div class=ad-slot>{SMALL_PRINT}</div><p>{SHORT}
        <p>{LAST}</div></div><div class=comment-list><div class=comment-content>{CHATTER * 4}</div></div></div>""",
    "no names": f"""<div class=a1><ul>{LINKS_HTML}</ul></div><div class=b2>{SMALL_PRINT}</div><div class=c3><h1>{TITLE}</h1>
        {ARTICLE_HTML}</div><div class=d4><div>{CHATTER}</div><div>{SMALL_PRINT}</div></div><div>&copy; Site</div>""",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><h2>{TITLE}</h2>{ARTICLE_HTML}<td>{SMALL_PRINT}<tr><td>&copy; Site</table>
        <form>{SMALL_PRINT}<input><button>Send</button></form>""",
    "one form": f"<form><nav>{LINKS_HTML}</nav><div><h1>{TITLE}</h1>{ARTICLE_HTML}</div><footer>{SMALL_PRINT}</footer></form>",
    "bare": f"<h1>{TITLE}</h1>{ARTICLE_HTML}",
    "divisions": f"""<div><ul>{LINKS_HTML}</ul></div><div><h1>{TITLE}</h1>{ARTICLE_HTML.replace("p>", "div>")}</div>
        <div>{SMALL_PRINT}</div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return learn_extractor(jobs.read_table(spark, data_folder("sf0.01"), "pages"))


def test_job_extracts_articles_from_mostly_unseen_pages(spark):
    expected = []
    for page_id, url, html in sample("pages", "page_id", "url", "html", scale="sf0.1"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_articles(spark, data_folder("sf0.1")), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(frame, model, layout):
    page_df = frame(
        PAGES_SCHEMA,
        [
            (
                1,
                f"<html><head><title>{TITLE} | Site</title></head><body>{LAYOUTS[layout]}</body></html>",
            )
        ],
    )
    assert extract_main_text(page_df, model).first().text.split("\n") == [
        TITLE,
        FIRST,
        SHORT,
        LAST,
    ]


def test_precision_and_recall_on_held_out_synthetic_pages(frame, model):
    rows = extract_main_text(
        frame("html string, truth string", generate_synthetic_pages(900)[600:]), model
    ).collect()
    actual = {(row.html, line) for row in rows for line in row.text.split("\n")}
    expected = {(row.html, line) for row in rows for line in row.truth.split("\n")}
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))


def test_handles_null_empty_duplicate_large_and_deeply_nested_pages(frame, model):
    empty_pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{LINKS_HTML}</nav>",
        "<script>never closed",
        "<!-- never closed",
        None,
    ]
    large_page = f"<article>{f'<p>{FIRST}' * 5000}"
    nested_page = f"<article>{'<div>' * 20_000}<p>{FIRST}{'</i></td>' * 20_000}"
    result = extract_main_text(
        frame(
            PAGES_SCHEMA,
            [(None, html) for html in [*empty_pages, large_page, nested_page]],
        ),
        model,
    ).select("text")
    assert_rows(
        result, zip([""] * len(empty_pages) + ["\n".join([FIRST] * 5000), FIRST])
    )


def test_extractor_trains_on_custom_labels(frame):
    pages = [
        (f"<article><p>story {n}</p></article><footer>note {n}</footer>", f"note {n}")
        for n in range(40)
    ]
    labelled_df = frame("html string, wanted string", [*pages, (None, "x")])
    model = learn_extractor(labelled_df, main_text="wanted", n_composed=0)
    assert extract_main_text(labelled_df, model).filter("text = wanted").count() == 40


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<P>f</div>", ["a bc d e", "f"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;x 1 < 2",
            ["<p> &amp; é😀 x 1 < 2"],
        ),
        ('<script>a="</p>"</SCRIPT><style>p{}</style>x<!-- <p>no -->y', ["xy"]),
        (
            '<a title="a > b" href=/>link</a><div hidden>no<p>no</div><div style="display: none">no</div>',
            ["link"],
        ),
        (
            "<p>one <svg><title>no</title><text>no</text></svg>two <svg/>three</p>",
            ["one two three"],
        ),
    ],
)
def test_parses_html_into_leaf_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(20):
        scores, transitions = rng.normal(size=6), rng.normal(size=(2, 2))
        paths = np.array(list(product([0, 1], repeat=6)))
        path_weights = np.exp(
            [
                scores @ path + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        crf = ChainModel(dict(zip("abcdef", scores.tolist())), transitions.tolist())
        assert crf.decode(list("abcdef")) == paths[path_weights.argmax()].tolist()
        label_probs, transition_counts = marginals(
            np.append(scores, [0, 0])[None], transitions, np.arange(8)[None] < 6
        )
        np.testing.assert_allclose(
            label_probs[0, :6], path_weights @ paths / path_weights.sum()
        )
        np.testing.assert_allclose(
            transition_counts[0, 1],
            path_weights @ (np.diff(paths) == 1).sum(1) / path_weights.sum(),
        )


def test_crf_learns_self_transitions():
    crf = fit_chain(
        [([[feature], [], [], []], [feature == "on"] * 4) for feature in ("on", "off")]
        * 30
    )
    assert crf.decode([["on"], [], []]) == [True] * 3
    assert crf.decode([["off"], [], []]) == [False] * 3
