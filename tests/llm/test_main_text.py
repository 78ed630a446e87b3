"""Tests for main text extraction, using synthetic pages with a known article in several layouts."""

import html
import re
from random import Random

import pytest

from slotlake.llm import queries
from slotlake.llm.main_text import (
    _ParsedPage,
    _score_elements,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import (
    PAGES_SCHEMA,
    prose,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import make_df, physical_plan, values

ONE, TWO, THREE, OTHER = (prose(Random(seed), 60) for seed in range(4))
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(30)
)
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
COMMENTS = f"<article class=comment><p>{OTHER}</p></article>" * 9

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>
        <header><h1>Title</h1></header>{BODY}<footer>{OTHER}</footer></article>
        <section id=comments>{COMMENTS}</section></main><aside><p>{OTHER}</p></aside>""",
    "named": f"""<div class="page has-sidebar"><div id=cookieNotice>{OTHER}</div>
        <div class=post><h1>Title</h1><div class=entry-content><p>{ONE}
        <div class="ad-slot">{OTHER}</div><p>{TWO}<form><p>{OTHER}</p></form><p>{THREE}</div></div>
        <div class=sidebar><p>{OTHER}</p></div></div>""",
    "nameless": f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1>{BODY}<ul>{LINKS}</ul></div>
        <div>Made in 2025</div>""",
    "split": f"""<div><h1>Title</h1><div><p>{ONE}</p><p>{TWO}</p></div><div><ul>{LINKS}</ul></div>
        <div><p>{THREE}</p></div></div><div><a href=/>Home</a></div>""",
    "sections": f"""<article><h1>Title</h1><section><div><p>{ONE}</p><p>{TWO}</p></div></section>
        <section><blockquote><ul><li>{THREE}</ul></blockquote></section></article><p>{OTHER}</p>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td><b>Title</b><br>{ONE}<br><br>{TWO}<br>{THREE}
        <tr><td>Made in 2025</table>""",
    "in a form": f"<form><div class=menu>Menu</div><div><h1>Title</h1>{BODY}</div></form>",
    "hidden": f"""<title>Tab</title><article><h1>Title</h1><script>"</p>{OTHER}"</script>
        <style>p {{}}</style><!-- {OTHER} --><p hidden>{OTHER}</p>{BODY}<button>Share</button>
        <div style="display: none"><p>{OTHER}</p></div><noscript>Turn it on</noscript></article>""",
    "meaningless names": f"""<div class=x1>We use cookies.</div><div class=x2><h1>Title</h1>{BODY}
        </div><h2>Read on</h2><div class=x3><ul>{LINKS}</ul></div><p>Made in 2025</p>""",
    "anchored headings": f"""<article><h1 id=social-search><span id=Social_search>Title</span></h1>
        {BODY}</article>""",
    "open for comments": f"""<article class="post comments-open"><h1>Title</h1>{BODY}</article>
        <div id=comments>{COMMENTS}</div>""",
    "beside a sidebar": f"""<div class=sidebar-layout><main><h1>Title</h1>{BODY}</main>
        </div><div id=comments>{COMMENTS}</div>""",
    "titled by a lower heading": f"""<header><h1>Site</h1></header>
        <article><header><h2>Title</h2></header>{BODY}</article>""",
    "unnamed replies": f"""<article><h1>Title</h1>{BODY}</article>
        <div><h3>9 thoughts</h3>{f'<p>{OTHER}</p>' * 9}</div>""",
    "a body to share": f"""<article><h1>Title</h1><div class="entry-content share-this">{BODY}</div>
        <div class=share>Share this: <a href=/m>Mail</a></div><span class=ad>Buy now</span>
        <section id=comments><h2>Comments</h2>{f'<p>{OTHER}</p>' * 9}</section></article>""",
    "a misleading wrapper": f"""<div class=content-sidebar-wrap><div><h2>Title</h2>{BODY}</div>
        <div class=sidebar><p>{OTHER}</p></div></div>""",
    "a misleading body": f"""<article><h1>Title</h1><div class=content-sidebar-wrap>{BODY}</div>
        <div id=newsletter><h3>Newsletter</h3><p>{OTHER}</p></div></article>""",
    "a page-wide form": f"""<form><div class=menu>Menu</div><div><h2>Title</h2>{BODY}</div></form>
        <div>Made in 2025</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_the_article(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ["Title", ONE, TWO, THREE]


@pytest.mark.parametrize(
    "section",
    [
        "<section id={0}><h2>{1}</h2><p>{2}</p></section>",
        "<section class={0}><h2>{1}</h2><p>{2}</p></section>",
        "<section><header><h2>{1}</h2></header><p>{2}</p></section>",
        "<div><h2>{1}</h2><div><p>{2}</p></div></div>",
        "<div class=part><div class=part-header><h2>{1}</h2></div><div><div>{2}</div></div></div>",
    ],
)
@pytest.mark.parametrize("wrapper", ["article", "div", "body"])
def test_extracts_every_article_section(wrapper, section):
    text_by_heading = {"Related work": ONE, "Discussion": TWO, "Binary search": THREE}
    body = "".join(
        section.format(h.lower().replace(" ", "-"), h, text_by_heading[h])
        for h in text_by_heading
    )
    page = f"<nav>{LINKS}</nav><{wrapper}><h1>Title</h1>{body}</{wrapper}><footer>{OTHER}</footer>"
    assert main_text(page).split("\n") == ["Title", *sum(text_by_heading.items(), ())]


def test_scores_match_recursive_reference_scorer():
    rng = Random(0)

    def generate_tree(depth):
        """Generate a div as a list of child divs and (text, link text) paragraphs."""
        paragraphs = [
            (prose(rng, rng.randint(1, 80)), prose(rng, n)) for n in (0, 0, 9)
        ]
        divs = [generate_tree(depth - 1) for _ in range(2 if depth else 0)]
        return rng.sample(paragraphs + divs, rng.randint(1, 3))

    def render_html(node):
        if isinstance(node, tuple):
            return "<p>{} <a>{}</a></p>".format(*node)
        return f"<div>{''.join(map(render_html, node))}</div>"

    def collect_paragraphs(node, distance=-1):
        if isinstance(node, tuple):
            return [(" ".join(node).strip(), node[1], distance)]
        return [
            paragraph
            for child in node
            for paragraph in collect_paragraphs(child, distance + 1)
        ]

    def compute_scores(node):
        if isinstance(node, tuple):
            return []
        weights = [1, 1 / 2, 1 / 6, 1 / 9, 1 / 12, 0, 0, 0]
        score = 0
        for text, _, distance in collect_paragraphs(node):
            paragraph_score = (1 + text.count(",")) * min(len(text) / 25, 1) + min(
                len(text) / 100, 3
            )
            score += paragraph_score * weights[distance]
        chars, link_chars = (
            sum(len(row[n].replace(" ", "")) for row in collect_paragraphs(node))
            for n in (0, 1)
        )
        return sum(map(compute_scores, node), [score * (1 - link_chars / chars)])

    for _ in range(40):
        page = _ParsedPage(render_html(tree := generate_tree(7)))
        _score_elements(page.elements, page.blocks)
        actual = [element.score for element in page.elements if element.tag == "div"]
        assert actual == pytest.approx(compute_scores(tree))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<p> a \n\t b&nbsp;c </p><p> </p><p>d</p>", "a b c\nd"),
        ("<p>&lt;b&gt; &amp;amp; &#x1F525; &eacute;</p>", "<b> &amp; 🔥 é"),
        ("<p>in<b>line</b> <a href=x>link</a>, and more</p>", "inline link, and more"),
        ("<article><p>same</p><p>same</p></article>", "same\nsame"),
        ("<b><p>one</b> two</p><p>three", "one two\nthree"),
        (f"<p>&#{'9' * 5000};</p><p>&#{'0' * 5000}65;</p>", "�\nA"),
        ("<p>cut</p><p>off <a hre", "cut\noff"),
        ("<![if x]><p>odd</p></div></span>", "odd"),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<div class=cookie-notice>We use cookies, like everyone else.</div>", ""),
        (
            "<p>The <span class=search-hit>cure</span> was <a class='related ad'>not</a> approved",
            "The cure was not approved",
        ),
        (
            "<article><h1>Baking</h1><section id=cookies><h2>Cookies</h2><p>Use butter.</article>",
            "Baking\nCookies\nUse butter.",
        ),
    ],
    ids=range(14),
)
def test_handles_text_edge_cases_and_malformed_html(page, text):
    assert main_text(page) == text


def test_random_tag_soup_never_raises_or_adds_words():
    tags = (
        "p div a b li ul td tr table h1 h2 article nav form svg span pre header".split()
    )
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")] + [
        " word "
    ] * 9
    fragments += ["<br>", "<span class=ad>", "<div hidden>", "<p/>"]
    rng = Random(0)
    for _ in range(2000):
        assert set(main_text("".join(rng.choices(fragments, k=60))).split()) <= {"word"}


def test_sample_pages_match_article_element_text(spark, test_data):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_sample_table(test_data, "pages").sort_by("page_id")["html"].to_pylist()
    extracted_df = queries.page_texts(spark, str(test_data / "sf0.01"))
    actual = values(extracted_df, "text", "n_chars", order="page_id")
    assert actual == [(text, len(text)) for text in map(extract_article, pages)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    cases = [
        (None, ""),
        ("", ""),
        *[("<p>🔥</p>", "🔥")] * 2,
        ("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep"),
        (f"<p>{ONE}" * 5000, "\n".join([ONE] * 5000)),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [{"html": page} for page, _ in cases]), "text"
    )
    extracted_df = extract_main_text(pages_df)
    assert values(extracted_df, "text", "n_chars") == [
        (text, len(text)) for _, text in cases
    ]
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()
