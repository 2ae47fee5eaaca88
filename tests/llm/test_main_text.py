"""Main-text extraction tests: min cut against brute force, and pages against expected text."""

from __future__ import annotations

import html
import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylake.llm import main_text
from staylake.llm.html_blocks import Page
from staylake.llm.main_text import extract_main_text, fit_block_weights
from staylake.llm.min_cut import find_source_side
from staylake.llm.page_layout import extract_placed_blocks
from tests.llm.corpora import (
    collect_ordered_by_id,
    make_corpus_df,
    random_paragraph,
    random_sentence,
    table,
    word,
)

LAYOUTS = {
    "semantic": """<header><h1>{site}</h1><p>{short}</p></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<footer>{short}</footer></article>
        <section id=comments>{comments}</section></main><aside><p>{long}</p></aside>
        <form><label>{short}</label><input name=q><button>Go</button></form>
        <footer><p>{long}</p></footer>""",
    "named": """<div id="topBar">{menu}</div><div class="cookie-notice"><p>{long}</p></div>
        <div class="wrap has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="post-body">{body}</div></div><div class="comment-list">{comments}</div>
        <div class="sidebar"><h3>{site}</h3><p>{long}</p></div></div>
        <div class="site_footer">{short}</div>""",
    "unnamed": """<div class="a1">{menu}</div><div class="b2"><div class="c3"><h1>{title}</h1>{body}
        </div><div class="d4">{comments}</div></div>
        <div class="e5"><div>{menu}</div>{short}</div>""",
    "table": """<table><tr><td colspan=2>{menu}<tr><td>{menu}<td><h1>{title}</h1>{body}
        <tr><td colspan=2>{short}</table>""",
    "inside a form": """<form action="/x"><div class="menu">{menu}</div><div id="story">
        <h1>{title}</h1>{body}</div><div class="foot">{short}</div></form>""",
    "flat": "<div>{menu}</div><h1>{title}</h1>{body}<div><div>{menu}</div><p>{short}</p></div>",
    "long thread": """<div class=a1><p>{long}</p><button>OK</button></div><div class=b2>{menu}</div>
        <div class=c3><div><div><h2>{title}</h2></div><div class=d4>{body}</div></div>
        <div class=e5><h3>{site}</h3><p>{long}</p>{menu}</div>
        <div><h3>{site}</h3>{comments}{comments}{comments}{comments}</div></div><p>{long}</p>""",
    "wide main": """<nav>{menu}</nav><main><div class=a1><h1>{title}</h1>{body}</div>
        <div class=b2>{comments}{comments}</div><div class=c3><p>{long}</p>{menu}</div></main>""",
    "named wrapper": """<div class="layout sidebar-right"><div class=entry><h2>{title}</h2>{body}
        </div><div class=sidebar>{menu}<p>{short}</p></div></div>""",
    "thread in article": """<article><h1>{title}</h1><div class=a1>{body}</div>
        <div class=b2><h3>{site}</h3>{comments}</div></article>""",
}


def generate_page(rng, layout):
    """Return a random HTML page in the given layout and its expected main text."""
    title = random_sentence(rng, 5)
    lines = [random_paragraph(rng, rng.randint(2, 6)) for _ in range(rng.randint(3, 7))]
    lines[1:1] = "Yes.", 'R&D <is> "fun"'
    tags = [rng.choice(["p", "p", "blockquote", "div"]) for _ in lines]
    body = [f"<{tag}>{html.escape(line)}</{tag}>" for tag, line in zip(tags, lines)]
    body.insert(
        3,
        f'<div class="ad"><p>{random_paragraph(rng, 3)}</p></div><script>a("</p>")</script>',
    )
    links = "".join(f'<li><a href="/{n}">{word(rng)}</a>' for n in range(6))
    comments = (
        f"<div><b>{word(rng)}</b><p>{random_paragraph(rng, 2)}</p></div>"
        for _ in range(5)
    )
    markup = LAYOUTS[layout].format(
        title=title,
        body="\n".join(body),
        menu=f"<ul>{links}</ul>",
        comments="".join(comments),
        site=word(rng),
        short=random_sentence(rng),
        long=random_paragraph(rng, 3),
    )
    page = f"<html><head><title>{title} | x</title></head><body>{markup}"
    return page, "\n".join([title, *lines])


def generate_pages(spark, seed):
    rng = random.Random(seed)
    pages = [generate_page(rng, layout) for layout in LAYOUTS for _ in range(8)]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return table(spark, rows, "id long, html string, text string"), [
        text for _, text in pages
    ]


def run_extraction(spark, *pages):
    return collect_ordered_by_id(
        extract_main_text(make_corpus_df(spark, pages), "text"), "text"
    )


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 8)
        terminals = [rng.randint(-6, 6) for _ in range(size)]
        edges = [
            (*rng.choices(range(size), k=2), rng.randrange(5)) for _ in range(2 * size)
        ]

        def cost(labels):
            unary_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
            )
            return unary_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        best_labels = min(product([False, True], repeat=size), key=cost)
        assert tuple(find_source_side(terminals, edges)) == best_labels


def test_extracts_article_from_every_layout(spark):
    pages_df, texts = generate_pages(spark, 2)
    assert collect_ordered_by_id(extract_main_text(pages_df), "text", "n_chars") == [
        (t, len(t)) for t in texts
    ]


def test_fitted_weights_generalize_to_unseen_pages(spark):
    weights = fit_block_weights(generate_pages(spark, 3)[0])
    pages_df, texts = generate_pages(spark, 4)
    extracted = collect_ordered_by_id(
        extract_main_text(pages_df, weights=weights), "text"
    )
    assert sum(
        actual == expected for actual, expected in zip(extracted, texts)
    ) >= 0.9 * len(texts)


def test_pairwise_costs_keep_single_link_but_drop_link_list(spark, monkeypatch):
    text = random_paragraph(random.Random(5))
    link = "<p><a href=x>The full report is on the next page.</a></p>"
    page = f"<article><p>{text}</p>{link}<p>{text}</p><div>{link * 4}</div></article>"
    assert run_extraction(spark, page) == [
        f"{text}\nThe full report is on the next page.\n{text}"
    ]
    for cost_name in ("ADJACENT_COST", "NEARNESS_COST", "SIBLING_COST"):
        monkeypatch.setattr(main_text, cost_name, 0.0)
    assert run_extraction(spark, page) == [f"{text}\n{text}"]


def test_preserves_article_sections_lists_and_tables(spark):
    text = random_paragraph(random.Random(6))
    section = f"<div><h2>A part</h2><p>{text}</p></div>"
    list_html = "<ol><li><p>First<p>Mix it.<li><p>Then<p>Bake it.</ol>"
    table_html = "<table><tr><th>Size<td>4<tr><th>Cost<td>7</table>"
    page = f"<div><h1>Cake</h1>{section * 2}{list_html}<p>{text}</p>{table_html}</div>"
    lines = [
        "Cake",
        *["A part", text] * 2,
        "First",
        "Mix it.",
        "Then",
        "Bake it.",
        text,
    ]
    assert run_extraction(spark, page) == [
        "\n".join([*lines, "Size", "4", "Cost", "7"])
    ]


def test_plain_divs_are_not_classified_as_comment_thread(spark):
    text = random_paragraph(random.Random(7))
    menu = "<div><a href=a>Home</a><br><a href=b>News</a></div>"
    footer = "<div>About<br>Terms</div>"
    page = f"{menu}<div><div>Monday</div><p>{text}</p><p>{text}</p></div>{footer}"
    assert run_extraction(spark, page) == [f"Monday\n{text}\n{text}"]


def test_handles_empty_boilerplate_only_and_very_large_pages(spark):
    lines = [f"Line number {n} of a very long page." for n in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    deep_page = "<div>" * 20_000 + "<p>Far down.</p><p>Still here.</p>"
    pages = (
        None,
        "",
        "<nav><a href=x>Home</a></nav><footer>Us.</footer>",
        long_page,
        deep_page,
    )
    assert run_extraction(spark, *pages) == [
        "",
        "",
        "",
        "\n".join(lines),
        "Far down.\nStill here.",
    ]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;e &amp;lt; &#x1F33F;&eacute;",
            ["a bc d e &lt; 🌿é"],
        ),
        ("<p><b>one<br><p>two</b> three</p>four", ["one", "two three", "four"]),
        ('<p title="a > b">1 < 2</p><!-- <p>no</p> -->', ["1 < 2"]),
        ("<STYLE>p{}</STYLE><script>'<p>no'</script>yes<script>never closed", ["yes"]),
        ("<p hidden>no<p>a<svg/>b<span style='display: none'>no</span>", ["ab"]),
        ("<select><option>no</select><textarea><p>no</textarea><![odd]>yes<p", ["yes"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parser_handles_malformed_and_hidden_markup(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


_TAGS = "p li td tr div b a br h1 article nav form svg script html".split()
_PIECES = [
    "x",
    " ",
    "<",
    '="',
    *(f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")),
]


@given(st.lists(st.sampled_from(_PIECES)))
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    blocks = extract_placed_blocks("".join(fragments))
    assert all(block.text == block.text.strip() != "" for block in blocks)
