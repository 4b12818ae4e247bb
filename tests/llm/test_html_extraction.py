"""Test min-cut optimality and main text extraction from synthetic HTML pages."""

import html
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysentry.llm import queries
from paysentry.llm.html_extraction import (
    BlockWeights,
    fit_block_weights,
    with_main_text,
)
from paysentry.llm.min_cut import solve_min_cut
from paysentry.schemas import LONG, TEXT, build_schema
from paysentry.sources.tables import create_local_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import run_sql, collect_sorted_tuples

LONG_TEXT = " ".join(["A sentence that runs on for a while."] * 6)
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 4 + "</ul>"

PAGES = {
    "marked up": (
        f"<head><title>T</title><style>p{{}}</style><script>a='<p>x</p>'</script></head><body>"
        f"<header><h1>Site</h1>{MENU}</header><div id='cookieNotice'><p>{LONG_TEXT}</div>"
        f"<main><article><header><h1>Title</h1></header><p>One &amp;\n <b>t</b>wo&#33;<br>3"
        f"<div class='ad'>Buy</div><p>No.<ul><li>a<li>b</ul><p hidden>x</p><form>Mail</form>"
        f"<p>See <a href='/'>this</a>.</article><aside><p>{LONG_TEXT}</aside>"
        f"<section class='comments'><article><p>{LONG_TEXT * 9}</article></section></main>"
        f"<div>{LONG_TEXT}</div><footer>&copy; us</footer>",
        "Title\n\nOne & two! 3\n\nNo.\n\na\n\nb\n\nSee this.",
    ),
    "plain divs": (
        f"<div>{MENU}</div><div><h2>Title</h2><p>{LONG_TEXT}<p>Yes.<p>{LONG_TEXT}</div>"
        f"<div><div>{MENU}</div><div>All rights reserved</div></div>",
        f"Title\n\n{LONG_TEXT}\n\nYes.\n\n{LONG_TEXT}",
    ),
    "wrapped in a form": (
        f"<body class='has-sidebar'><form><nav>Home</nav><h1>Title</h1><p>{LONG_TEXT}</form>",
        f"Title\n\n{LONG_TEXT}",
    ),
    "misleading names": (
        f"<div class='with-sidebar fixed-header'><article class='post has-comments'><h2>Title</h2>"
        f"<p>Short.</article><div id='comments'><p>{LONG_TEXT}</div></div>",
        "Title\n\nShort.",
    ),
    "table layout": (f"<table><tr><td>{MENU}<td>{LONG_TEXT}</table>", LONG_TEXT),
    "no markup": ("just words", "just words"),
    "broken": (f"</p></div><![x[ y ]]><article><p>{LONG_TEXT}<!-- open", LONG_TEXT),
    "deep": ("<div>" * 20_000 + LONG_TEXT, LONG_TEXT),
    "long": ("<article>" + "<p>a<nav>b</nav>" * 20_000, "\n\n".join("a" * 20_000)),
    "only a menu": (f"<nav>{MENU}</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def pages(spark, htmls):
    return create_local_dataframe(
        spark, enumerate(htmls), build_schema(page_id=LONG, html=TEXT)
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=15
    ),
)
@settings(deadline=None, database=None, max_examples=300)
def test_min_cut_minimizes_cost_then_content_block_count(gains, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(g) for g, label in zip(gains, labels, strict=True) if label != (g > 0)
        )
        return unary_cost + sum(w for a, b, w in edges if labels[a] != labels[b]), sum(
            labels
        )

    assert tuple(solve_min_cut(gains, edges)) == min(
        product([False, True], repeat=7), key=compute_cost
    )


@pytest.fixture(scope="module", params=["default weights", "fitted weights"])
def extracted(request, spark, data_dir):
    crawl_df = queries.read_table(spark, data_dir, "pages")
    weights = (
        BlockWeights()
        if request.param == "default weights"
        else fit_block_weights(crawl_df)
    )
    df = with_clashing_columns(pages(spark, [page for page, _ in PAGES.values()]))
    rows = collect_sorted_tuples(
        with_main_text(df.union(df), weights), "page_id", "text"
    )
    assert rows[::2] == rows[1::2]
    return dict(zip(PAGES, (text for _, text in rows[::2]), strict=True))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_pairwise_weights_keep_short_block_between_content_blocks(spark):
    df = pages(
        spark, [f"<div><div>{LONG_TEXT}</div><div>Hm</div><div>{LONG_TEXT}</div></div>"]
    )
    classifier_only_df = with_main_text(df, BlockWeights(neighbours=0, siblings=0))
    assert classifier_only_df.first().text == f"{LONG_TEXT}\n\n{LONG_TEXT}"
    assert with_main_text(df).first().text == f"{LONG_TEXT}\n\nHm\n\n{LONG_TEXT}"
    assert with_main_text(df.limit(0)).isEmpty()


def test_fits_block_weights_from_semantic_markup(spark):
    training_pages = [
        f"<article>{f'<div><div>Price {n}</div></div>' * 5}</article>" for n in range(9)
    ]
    weights = fit_block_weights(
        with_clashing_columns(
            pages(spark, [*training_pages, *training_pages, None, ""])
        )
    )
    unlabeled_df = pages(spark, ["<div><div>Price 1</div></div>" * 3])
    assert with_main_text(unlabeled_df).first().text == ""
    assert with_main_text(unlabeled_df, weights).first().text == "\n\n".join(
        ["Price 1"] * 3
    )
    assert (
        fit_block_weights(unlabeled_df)
        == fit_block_weights(unlabeled_df.limit(0))
        == BlockWeights()
    )


def test_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for row in run_sql(data_dir, "SELECT * FROM pages ORDER BY page_id"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("<p>|</h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert (
        collect_sorted_tuples(queries.extract_main_texts(spark, data_dir)) == expected
    )
