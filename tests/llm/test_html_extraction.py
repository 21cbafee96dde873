"""Tests for main-text extraction. The pages, malformed markup and reader comments are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tallyroll.llm import queries
from tallyroll.llm.html_extraction import (
    ContentModel,
    extract_main_text,
    fit_content_model,
)
from tallyroll.llm.page_evidence import Forest
from tallyroll.llm.page_trees import parse_page
from tallyroll.schemas import LONG, TEXT, schema
from tests.comparison import get_sample_folder
from tests.llm.corpora import collect_by_id, generate_words, read_sample_column
from tests.support import collect_sorted_rows, table

ONE, TWO, CHATTER = (
    " ".join(generate_words(seed, length)) + "."
    for seed, length in enumerate([50, 30, 150])
)
LINKS = "".join(f'<li><a href="/{word}">{word}</a>' for word in generate_words(9, 6))
POSTS = "".join(
    f"<div><div>{name}</div><p>{ONE}</p></div>" for name in ("Ana", "Bruno", "Carla")
)
STORY = f"<h1>Title</h1><p>{ONE}<p>Short<p>{TWO}</p>"
EXPECTED = f"Title\n\n{ONE}\n\nShort\n\n{TWO}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{STORY}</article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><footer>&copy; Site</footer>""",
    "named": f"""<div class="page has-sidebar"><div class="cookieNotice">We use cookies.</div><div id="content">{STORY}
        <div class="share-buttons">Share this</div></div><div class="comment-list"><p>{CHATTER}</p></div></div>""",
    "unnamed": f"<div><ul>{LINKS}</ul></div><div>Buy now</div><div>{STORY}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<td>Weather: fine</table>",
    "page-wide form": f"<form><div class=menu>Home</div><div>{STORY}</div><input value=Go></form>",
    "clutter within": f"""<article><header><h1>Title</h1></header><p>{ONE}</p><div class="ad">{CHATTER}</div>
        <div>Short</div><form><label>Mail</label></form><p hidden>Secret</p><p>{TWO}</p><ul>{LINKS}</ul></article>""",
    "title apart": f"<ul>{LINKS}</ul><div><h1>Title</h1><div><p>{ONE}<p>Short<p>{TWO}</div></div><div>Imprint</div>",
    "sections": f"<article><h1>Title</h1><section><p>{ONE}</section><section><h2>Short</h2><ul><li>{TWO}</ul>",
    "teasers": f"""<div>{STORY}</div>
        <div><article><a href=x>Next</a> Read on</article><article>Other news</article></div>""",
    "site name": f"<div><h1>Site</h1></div><article>{STORY.replace('h1', 'h2')}<span class=ad>Buy</span></article>",
    "unnamed comments": f"<main><div>{STORY}<div><h3>Comments</h3>{POSTS}</div></div><div>{TWO}</div></main>",
    "long sidebar": f"<div><div>{STORY}</div><div><h3>About</h3><p>{CHATTER}</div></div>",
    "only divs": f"<div>Hello</div><div><h1>Title</h1><div>{ONE}</div><div>Short</div><div>{TWO}</div></div>",
    "blog": f"""<div class=post><div class=post-header><h2>Title</h2></div>
        <div class=post-content><p>{ONE}<p>Short<p>{TWO}</div></div><div>We use cookies.</div>""",
    "titled site": f"<div><h1>Site</h1><div>{STORY.replace('h1', 'h2')}</div><div>Imprint</div></div>",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    model = fit_content_model(
        queries.read_table(spark, get_sample_folder("sf0.01"), "pages")
    )
    return collect_by_id(
        extract_main_text(
            table(spark, schema(name=TEXT, html=TEXT), LAYOUTS.items()), model
        ),
        "text",
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extracted, layout):
    assert extracted[layout] == EXPECTED


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a <B>b</b>c<br>d\n\t&amp;&nbsp;&#233;&lt;p&gt;<p>e",
            ["a bc d & é<p>", "e"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>no -->yes<!-- open",
            ["yes"],
        ),
        (
            "<p title='a > b' class=x>1 < 2</i></div><hr>next<script>open",
            ["1 < 2", "next"],
        ),
        (
            "<b>bold<div>inner</b>rest</div>after<svg><text>no</text></svg><svg/>!",
            ["bold", "innerrest", "after!"],
        ),
        (f"&#{'9' * 5000};<![odd <p", ["�"]),
    ],
)
def test_parser_recovers_text_from_malformed_markup(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a href='", "<", "<!--x-->", "<li><b>"]
)
def test_repeated_markup_parses_in_linear_time(unit):
    assert parse_page("first<hr>" + unit * 50_000)[1].text == "first"


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0]
    node_potentials = rng.normal(size=(5, 3))
    edge_potentials = rng.normal(size=(3, 3))
    node_weights = np.zeros((5, 3))
    edge_weights = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=5)):
        edge_states = states[parents[1:]], states[1:]
        weight = np.exp(
            node_potentials[range(5), states].sum() + edge_potentials[edge_states].sum()
        )
        node_weights[range(5), states] += weight
        np.add.at(edge_weights, edge_states, weight)
    forest = Forest.of(np.array(parents), np.array([0, 1, 2, 2, 1]), np.array([0, 5]))
    for actual, expected in zip(
        ContentModel(None, edge_potentials).marginals(forest, node_potentials),
        (node_weights, edge_weights),
    ):
        np.testing.assert_allclose(actual, expected / node_weights[0].sum())


def test_training_labels_override_priors(spark):
    def make_labelled_page(seed: int) -> tuple:
        text = " ".join(generate_words(seed, 40))
        links = generate_words(seed, 3)
        links_html = "".join(f"<li><a href=x>{link}</a>" for link in links)
        return (
            seed,
            f"<nav>Home</nav><article><p>{text}<ul>{links_html}</ul></article>",
            "\n\n".join([text, *links]),
        )

    pages_df = table(
        spark,
        schema(page_id=LONG, html=TEXT, wanted=TEXT),
        [*map(make_labelled_page, range(30)), (30, None, None)],
    )
    untrained_model = fit_content_model(pages_df.limit(0))
    trained_model = fit_content_model(
        pages_df.filter("page_id >= 10"), label_column="wanted", prior_pages=0.1
    )
    result_dfs = (
        extract_main_text(pages_df.filter("page_id < 10"), model)
        for model in (untrained_model, trained_model)
    )
    assert [result_df.filter("text = wanted").count() for result_df in result_dfs] == [
        0,
        10,
    ]


def test_query_extracts_article_from_every_page(spark):
    def extract_expected_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, blocks))

    expected = {
        page_id: extract_expected_text(markup)
        for page_id, markup in read_sample_column("pages", "html", "sf0.1").items()
    }
    actual = collect_sorted_rows(
        queries.page_main_texts(spark, get_sample_folder("sf0.1")),
        "page_id",
        "text",
        "n_chars",
    )
    assert actual == [
        (page_id, text, len(text)) for page_id, text in sorted(expected.items())
    ]
