"""Tests for main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.main_text import (
    TokenWeights,
    find_max_sum_span,
    extract_main_text,
    fit_token_weights,
)
from tablewright.llm.queries import extract_page_texts
from tests.llm.layouts import LABELLED_LAYOUTS, UNLABELLED_LAYOUTS, make_page
from tests.llm.support import (
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset

PARAGRAPH = "A first paragraph that runs on for a good many words."
MARKUP = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<li>",
    "<td>",
    "<nav>",
    "<article>",
    "<svg>",
    "<br/>",
]
MARKUP += [
    "<![",
    "<!--",
    "<a href",
    "<p hidden>",
    "</body>",
    "&#",
    "&#x110000;",
    "word ",
    ">",
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "page_id long, html string"))


def extract_article_text(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


@given(st.lists(st.integers(-5, 5)))
def test_max_sum_span_matches_brute_force(scores):
    span_sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_sum_span(scores)]) == max(span_sums)


@given(st.lists(st.sampled_from(MARKUP)).map("".join))
def test_normalizes_whitespace_for_malformed_html(page):
    text = TokenWeights().main_text(page)
    assert text == text.strip() and "\n\n" not in text and "  " not in text


@pytest.mark.parametrize(
    "page, expected",
    [
        ("just words", "just words"),
        (
            "<p>a &amp;lt; b&nbsp;&#233;\n\t c<b>d</b> <i>e</i><br>f<p>g",
            "a &lt; b é cd e\nf\ng",
        ),
        (
            "<head><title>T</title><script>'</p>'</script><style>p{}</style></head>"
            "<header><h1>Site</h1></header><div class='cookieNotice'>We use cookies</div>"
            f"<main><article><header><h1>Title</h1></header><p>{PARAGRAPH}</p>"
            "<div class='ad-slot'><p>Buy now</p></div><ul><li>one<li><a href=x>two</a></ul>"
            "<p hidden>secret</p><!-- note --><form>Sign up</form><footer>Share</footer></article>"
            f"<section id=comments><article><p>{PARAGRAPH} {PARAGRAPH}</p></article></section></main>"
            "<aside>More</aside>",
            f"Title\n{PARAGRAPH}\none\ntwo",
        ),
        (
            f"<body class='has-sidebar menu'><form><div class='sidebar-layout'><div><h1>Title</h1>"
            f"<p>{PARAGRAPH}</div><div role=navigation>Home</div></div></form>",
            f"Title\n{PARAGRAPH}",
        ),
        (
            f"<div><h1>Title</h1><div><p>{PARAGRAPH}<p>{PARAGRAPH}</div></div><article>Teaser</article>",
            f"Title\n{PARAGRAPH}\n{PARAGRAPH}",
        ),
        (
            f"<table><tr><td><a href=/>Home</a><td>{PARAGRAPH}<br>More<td>Hits 4",
            f"{PARAGRAPH}\nMore",
        ),
        (
            f"<div class=post><header><h1>Title</h1></header><p>{PARAGRAPH}<h2 id=related-work>Related"
            "</h2><pre>x = 1 <span class=comment># one</span></pre></div>",
            f"Title\n{PARAGRAPH}\nRelated\nx = 1 # one",
        ),
    ],
)
def test_default_weights_extract_expected_text(page, expected):
    assert TokenWeights().main_text(page) == expected


@pytest.fixture(scope="module")
def learned(spark):
    rows = [
        (seed, make_page(layout, seed)[0])
        for layout in LABELLED_LAYOUTS
        for seed in range(30)
    ]
    return fit_token_weights(make_pages_df(spark, [*rows, (99, None)]))


@pytest.mark.parametrize("layout", LABELLED_LAYOUTS + UNLABELLED_LAYOUTS)
def test_learned_weights_generalize_to_unseen_pages(learned, layout):
    unseen_pages = [make_page(layout, seed) for seed in range(100, 140)]
    assert [learned.main_text(page) for page, _ in unseen_pages] == [
        text for _, text in unseen_pages
    ]


def test_learned_weights_are_positive_only_for_words_and_drop_long_boilerplate(learned):
    for zone, kind in learned.counts:
        assert (learned.weight(zone, kind) > 0) == kind.endswith("word")
    article_text = generate_text(1, 80)
    page = f"<div><h1>Title</h1><p>{article_text}</p></div><div>{generate_text(2, 200)}</div>"
    assert (
        learned.main_text(page)
        == f"Title\n{article_text}"
        != TokenWeights().main_text(page)
    )


def test_training_deduplicates_pages_and_respects_max_pages(spark):
    pages_df = make_pages_df(
        spark,
        [(page_id, f"<article>word{page_id % 5}</article>") for page_id in range(20)],
    )
    assert fit_token_weights(pages_df).counts["in", "plain word"] == (5, 0)
    assert fit_token_weights(pages_df, max_pages=3).counts["in", "plain word"] == (3, 0)


def test_handles_edge_case_rows_and_empty_table(spark):
    long_text = generate_text(1, 100_000)
    cases = [(1, None, ""), (2, "", ""), (3, "<nav>Home</nav>", "")]
    cases += [
        (4, "<div>" * 5000 + long_text, long_text),
        *[(None, "<p>Twice", "Twice")] * 2,
    ]
    pages_df = make_pages_df(spark, [case[:2] for case in cases]).withColumnRenamed(
        "row", "text"
    )
    result_df = extract_main_text(pages_df, fit_token_weights(pages_df))
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(
        [case[::2] for case in cases]
    )
    assert (
        extract_main_text(
            make_pages_df(spark, []), fit_token_weights(make_pages_df(spark, []))
        ).count()
        == 0
    )


def test_extracts_article_text_from_sample_pages(spark, larger_sample):
    rows = read_sample_rows(larger_sample, "pages")
    expected_texts = [extract_article_text(row["html"]) for row in rows]
    assert to_multiset(extract_page_texts(spark, larger_sample)) == to_multiset(
        [
            (row["page_id"], row["url"], text, len(text))
            for row, text in zip(rows, expected_texts)
        ]
    )


@pytest.fixture(scope="module")
def from_samples(spark, larger_sample):
    pages = [row["html"] for row in read_sample_rows(larger_sample, "pages")]
    return fit_token_weights(make_pages_df(spark, list(enumerate(pages[::2]))))


def test_extracts_held_out_pages_without_article_tags(from_samples, larger_sample):
    for page in (row["html"] for row in read_sample_rows(larger_sample, "pages")[1::2]):
        assert from_samples.main_text(
            page.replace("article>", "div>")
        ) == extract_article_text(page)


POST = f"<article class='post comments-open'><h2>Title</h2><p>{PARAGRAPH}</p></article>"
SECTIONS = "".join(
    f"<section id={name}><h2>Part</h2><p>{PARAGRAPH}</p></section>"
    for name in ("related-work", "market-share", "social-policy")
)


@pytest.mark.parametrize(
    "middle, expected",
    [
        (
            f"<article><h1>Title</h1><p>{PARAGRAPH}</p>{SECTIONS}</article>",
            f"Title\n{PARAGRAPH}" + f"\nPart\n{PARAGRAPH}" * 3,
        ),
        (f"<article>{SECTIONS}</article>", "\n".join([f"Part\n{PARAGRAPH}"] * 3)),
        (POST, f"Title\n{PARAGRAPH}"),
        (
            f"<div class=content-sidebar-wrap>{POST}<aside>More</aside></div>",
            f"Title\n{PARAGRAPH}",
        ),
        (
            f"<form>{POST}<div class=comments><p>{PARAGRAPH * 3}</div></form>",
            f"Title\n{PARAGRAPH}",
        ),
        (
            f"<article><p>{'本文です。' * 190}</article><div>All rights kept</div>",
            "本文です。" * 190,
        ),
        (
            f"<article><p>Closed now.</article><div class=comments>{PARAGRAPH * 9}</div>",
            "Closed now.",
        ),
        ("<article><h1>Only a title</h1></article>", "Only a title"),
        ("<article></article>", ""),
    ],
)
def test_boilerplate_keyword_in_markup_does_not_drop_article(
    from_samples, middle, expected
):
    page_template = "<body><nav><a href=/>Home</a></nav><div class=ad>Buy it now</div>{}<footer>Imprint"
    assert from_samples.main_text(page_template.format(middle)) == expected


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_site_page(seed, tag):
        boilerplate = f"<div class=kasten><p>{generate_text(seed + 500, 90)}</div>"
        return f"<body>{boilerplate}<{tag} class=inhalt><p>{generate_text(seed, 20)}</{tag}>{boilerplate}"

    weights = fit_token_weights(
        make_pages_df(spark, [(n, make_site_page(n, "article")) for n in range(400)])
    )
    unlabelled_page = make_site_page(400, "div")
    assert (
        weights.main_text(unlabelled_page)
        == generate_text(400, 20)
        != TokenWeights().main_text(unlabelled_page)
    )
