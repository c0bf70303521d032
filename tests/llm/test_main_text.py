"""Test main-text extraction on synthetic pages and against the articles in the sample dataset."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, create_df, generate_text
from tillstream.llm import queries
from tillstream.llm.arrays import find_max_subarray
from tillstream.llm.main_text import extract_main_text, fit_weights, extract_page_text

ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 300)
LINKS = "".join(f"<li><a href='/{n}'>Go to {n}</a>" for n in range(6))
COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(n, 70)}</p></div>" for n in range(10, 16)
)


def pages(spark, rows):
    return create_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module", params=["learned", "assumed"])
def weights(request, spark, sample):
    labelled_pages = spark.read.parquet(str(sample / "pages.parquet"))
    return fit_weights(
        labelled_pages if request.param == "learned" else pages(spark, [])
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop, total = find_max_subarray(np.array(scores))
    bounds = range(len(scores) + 1)
    assert (
        total
        == sum(scores[start:stop])
        == max(sum(scores[a:b]) for a in bounds for b in bounds)
    )


def test_words_score_positive_and_tags_negative(weights):
    assert all(
        (weight > 0) == kind.endswith("words") for (kind, _), weight in weights.items()
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<title>T</title><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>"
            f"<div id=cookieNotice>{OTHER}</div><main><article class='post has-comments'>"
            f"<header><h1>Title</h1></header><p>{ONE}<p class=ad>Buy now<p>{TWO}</p>"
            f"<aside>{OTHER}</aside><form><label>Mail</label>Sign up</form><p>End.</p>"
            f"<section class=comments><article>{OTHER}</article></section></article></main>"
            f"<div>{OTHER}</div><footer>{OTHER}",
            ["Title", ONE, TWO, "End."],
        ),
        (
            f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div><h2>Title</h2><p>{ONE}</p>"
            f"<p>{TWO}</p></div><div><article>A teaser</article></div><div>Imprint</div>",
            ["Title", ONE, TWO],
        ),
        (
            f"<form><div class=sidebar-layout><h1>Title</h1><p>{ONE}</div></form>",
            ["Title", ONE],
        ),
        (
            "<ARTICLE><p title='a>b'> un<b>bro</b>ken &amp;lt; 1 < 2&nbsp;&#x1F600;\n\t<br>x"
            "<script>if (a<b) '</p>'</SCRIPT ><!-- <p>no --> y<ul><li>one<li>two</ul><p hidden>no",
            ["unbroken &lt; 1 < 2 😀 x y", "one", "two"],
        ),
        (
            f"<div class=a1><h1>Site</h1><ul>{LINKS}</ul></div><div class=a2><p>{TWO}</p></div>"
            f"<div class=a3><div class=a4><h1>The title</h1><p>{ONE}</p><div><a>Buy now</a></div>"
            f"<p>End.</p></div><div class=a5>{COMMENTS}</div></div><div><p>{TWO}</p></div>",
            ["The title", ONE, "End."],
        ),
        (
            f"<table><tr><td><p>{TWO}</td><td><h1>The title</h1>{ONE}<p>{ONE}</td><td><p>{TWO}",
            ["The title", ONE, ONE],
        ),
        (
            f"<main><h1>A title of some length</h1><div><div>{ONE}</div><section><h2>More</h2>"
            f"<p>{TWO}</p></section></div><div>{COMMENTS}</div></main>",
            ["A title of some length", ONE, "More", TWO],
        ),
        (
            f"<main><header><h1>The title</h1></header><p>{ONE}</main>",
            ["The title", ONE],
        ),
        (f"<nav>Home</nav><div class=sidebar-left><p>{ONE}</div>", [ONE]),
        ("Just text.", ["Just text."]),
        ("<div>one two</div><div></div><div>three four</div>", ["one two"]),
        (f"<nav>{ONE}</nav><style>p{{}}", []),
    ],
)
def test_extracts_only_article_text(weights, page, blocks):
    assert extract_page_text(page, weights) == "\n\n".join(blocks)


def test_manual_labels_change_extracted_region(spark):
    def make_labelled_page(seed: int) -> tuple[str, int, int]:
        content = f"<div>{generate_text(seed, 3)}</div>" * 3
        return (
            f"<p>{generate_text(seed, 2)}</p>{content}",
            len(generate_text(seed, 2)) + 7,
            10**6,
        )

    labelled_pages = create_df(
        spark,
        [*map(make_labelled_page, range(300))],
        html=pa.string(),
        a=pa.int32(),
        b=pa.int32(),
    )
    expected = "\n\n".join([generate_text(999, 3)] * 3)
    assert (
        extract_page_text(
            make_labelled_page(999)[0], fit_weights(labelled_pages, ("a", "b"))
        )
        == expected
    )
    assert (
        extract_page_text(make_labelled_page(999)[0], fit_weights(labelled_pages))
        != expected
    )


def test_handles_edge_case_pages(spark):
    long_text = generate_text(4, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        ("<p a='", ""),
        ("</div></p>x", "x"),
        ("<!--", ""),
    ]
    cases += [
        ("<b>" * 50_000 + "<main>deep", "deep"),
        (f"&#{'9' * 5000};", "�"),
        (long_text, long_text),
    ]
    rows = [(i // 2 or None, None, page) for i, (page, _) in enumerate(cases)] * 2
    df = pages(spark, rows)
    expected = Counter((*row[:2], text) for row, (_, text) in zip(rows, cases * 2))
    assert to_multiset(extract_main_text(df, fit_weights(df))) == expected
    assert extract_main_text(pages(spark, []), {}).collect() == []


def test_query_returns_exact_article_text(spark, sample):
    expected = Counter()
    for page in pq.read_table(sample / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert to_multiset(queries.page_texts(spark, str(sample))) == expected
