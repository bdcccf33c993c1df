"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import random
from itertools import product

import pytest

from starmart.execution import create_small_df
from starmart.llm.html_blocks import Page
from starmart.llm.html_features import PRIOR_WEIGHTS
from starmart.llm.main_text import extract_main_text, fit_block_weights
from starmart.llm.min_cut import find_min_cut
from tests.llm.corpus import in_order, prose, with_conflicting_columns

PAGE_TEMPLATES = {
    "semantic": (
        "<header><h1>{site}</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{first}"
        '<div class="ad-slot">{advert}</div>{rest}<footer>{legal}</footer></article>'
        '<section id="comments"><h2>Replies</h2><article><p>{comment}</p></article></section></main>'
        "<aside><p>{teaser}</p></aside><form><label>{advert}</label></form><footer>{legal}</footer>"
    ),
    "named": (
        '<div class="page has-sidebar"><div id="topNav">{menu}</div><div class="cookie-bar"><p>{teaser}</p></div>'
        '<h1>{title}</h1><div class="entry-content">{first}{rest}<div class="share">{advert}</div></div>'
        '<div class="comment-list"><p>{comment}</p></div><div class="sidebar"><p>{teaser}</p></div>{legal}</div>'
    ),
    "anonymous": (
        '<div class="a1"><div class="k2">{site}{menu}</div><div class="x9">{advert}</div>'
        '<div class="q4"><h1>{title}</h1>{first}{rest}</div><div class="z7"><div><p>{teaser}</p></div>{menu}</div>'
        '<div class="m3">{legal}</div></div>'
    ),
    "unnamed_comments": (
        "<div><div>{site}</div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>"
        "<div><div><b>{site}</b><p>{comment}</p></div><div><b>{site}</b><p>{comment}</p></div></div></div>"
        "<div><p>{teaser}</p><p>{teaser}</p></div><div>{legal}</div>"
    ),
    "appended_comments": (
        '<div id="sidebar-layout"><article class="post tag-cookies social-news"><h1>{title}</h1>{first}'
        '<span class="ad">{advert}</span>{rest}<h3>Related stories</h3>{menu}'
        "<section><h3>2 Comments</h3><p>{comment}</p><p>{teaser}</p></section></article></div>{legal}"
    ),
    "split_body": (
        "<div>{menu}</div><div><div><h1>{title}</h1></div><div>{first}</div><div class=promo>{advert}</div>"
        "<div><div>{rest}</div></div></div><div><p>{teaser}</p></div><p>{legal}</p>"
    ),
    "site_title": (
        "<div><div><h1>{site}</h1>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div>"
        "<div><p>{teaser}</p>{menu}</div></div><div>{legal}</div></div>"
    ),
    "only_the_site_has_a_title": (
        "<div><div><h1>{site}</h1></div>{menu}<div><h2>{title}</h2>{first}{rest}</div>"
        "<div><div>{advert}</div></div><div>{legal}</div></div>"
    ),
    "table": (
        "<table><tr><td colspan=2>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{legal}</table>"
    ),
    "inside_a_form": (
        '<form id="page"><nav>{menu}</nav><main><h1>{title}</h1>{first}{rest}{menu}</main><p>{legal}</p></form>'
    ),
}


def page(layout, seed):
    """Generate an HTML page and return it with its expected article text."""
    rng = random.Random(seed)

    def random_words(count):
        return prose(rng.random(), count).capitalize()

    title = random_words(5)
    paragraphs = [
        f"{random_words(rng.choice([1, 3, 30, 80]))}." for _ in range(rng.randint(1, 6))
    ]
    paragraphs.insert(rng.randint(0, 1), f"{random_words(40)}.")
    first, *rest = (f"<p>{text}</p>" for text in paragraphs)
    body = PAGE_TEMPLATES[layout].format(
        site=random_words(2),
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{random_words(2)}</a>' for n in range(5))}</ul>",
        title=title,
        first=first,
        rest="".join(rest),
        advert=f"{random_words(12)}.",
        teaser=f"{random_words(20)}.",
        comment=f"{random_words(rng.choice([10, 300]))}.",
        legal=f"&copy; 2024 {random_words(4)}",
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}",
        "\n".join([title, *paragraphs]),
    )


def make_pages(spark, html_pages):
    return create_small_df(spark, enumerate(html_pages), "page_id bigint, html string")


@pytest.fixture(scope="module", params=["prior", "trained"])
def weights(request, spark):
    training_pages = [
        page("semantic", seed)[0]
        for seed in range(100, 160)
        if request.param == "trained"
    ]
    fitted_weights = fit_block_weights(make_pages(spark, [*training_pages, None]))
    assert (fitted_weights == PRIOR_WEIGHTS) == (request.param == "prior")
    return fitted_weights


def test_min_cut_matches_brute_force():
    rng = random.Random(1)

    def cut_cost(labels):
        terminal_cost = sum(
            abs(amount)
            for amount, on_source_side in zip(surplus, labels)
            if (amount > 0) != on_source_side
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), -sum(labels)

    for _ in range(400):
        surplus = [rng.randint(-9, 9) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 6))
            for _ in range(rng.randint(0, 14))
        ]
        assert tuple(find_min_cut(surplus, edges)) == min(
            product([False, True], repeat=7), key=cut_cost
        )


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extracts_exact_article_text(spark, weights, layout):
    html_pages, articles = zip(*(page(layout, seed) for seed in range(60)))
    assert [
        row.text
        for row in in_order(extract_main_text(make_pages(spark, html_pages), weights))
    ] == list(articles)


def test_keeps_link_between_content_blocks_and_drops_isolated_link(spark):
    text = f"<p>{prose(1)}.</p>"
    link = '<div><a href="/">the source</a></div>'
    html_pages = [
        f"<article>{text}{link}{text}</article>",
        f"<article>{text}{text}<div><div>{link}</div></div></article>",
    ]
    embedded_row, isolated_row = in_order(
        extract_main_text(make_pages(spark, html_pages), PRIOR_WEIGHTS)
    )
    assert "the source" in embedded_row.text and "the source" not in isolated_row.text


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t b&nbsp;&amp;lt; &#233;&#x1F600; 1 < 2</p>", ["a b &lt; é😀 1 < 2"]),
        ("<P>un<b>br<i>ok</b>en<p>next</i></div>", ["unbroken", "next"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            """<p title="a>b" data-x='<p>'>t</p><!-- <p>no --><?pi?><![CDATA[x]]>""",
            ["t"],
        ),
        (
            '<script>w("</p>no")</SCRIPT >a<style>p{}</style><svg><path/><text>no</text></svg>b',
            ["ab"],
        ),
        (
            '<div hidden><p>no</div><p style="display: none">no<p>yes<button>no</button>',
            ["yes"],
        ),
        (
            "<div>before<p>inner</p>after</div><script>never closed",
            ["before", "inner", "after"],
        ),
        (
            "a<script src=/lib/>no</script>b<style/>no</style>c<script/>d<script>no</script>e<title/>f",
            ["abcdef"],
        ),
        ("a<div hidden data-path=/x/>no</div>b<svg/>c", ["a", "bc"]),
        (f"&#{'9' * 5000}; <a href='never closed", ["�"]),
    ],
)
def test_parses_html_into_text_blocks(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_handles_empty_large_and_malformed_pages(spark, weights):
    line = f"{prose(1, 20)}."
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav>": "",
        line: line,
        f"<article>{f'<p>{line}' * 30_000}": "\n".join([line] * 30_000),
        f"{'<div>' * 50_000}{line}": line,
        "<a " * 200_000: "",
        f"{'<b>' * 50_000}{'</i>' * 50_000}{'<!--' * 50_000}": "",
    }
    pages_df = with_conflicting_columns(make_pages(spark, expected), "text", "n_blocks")
    assert [row.text for row in in_order(extract_main_text(pages_df, weights))] == list(
        expected.values()
    )
    assert extract_main_text(pages_df.filter("false"), weights).isEmpty()
    assert (
        extract_main_text(pages_df.limit(1), weights, html_column="text").first().text
        == "mine"
    )
