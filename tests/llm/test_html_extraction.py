"""Test article extraction on synthetic pages with known article text."""

import random
from collections import Counter, defaultdict

import pytest

from ebbtide.llm.html_extraction import extract_articles
from ebbtide.llm.html_page import Page, Template
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_random_text,
    table,
    with_colliding_columns,
)

SCHEMA = "page_id long, url string, html string"

FULL_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {margin: 0}</style>
<script>var end = "</p>";</script></head><body class="has-sidebar comments-open">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>About</ul></nav>
<div id="cookieNotice">We use cookies.</div><div class="layout with-sidebar"><main>
<article class="post tag-social"><header><h1>The  headline</h1></header><p>It is un<b>bro</b>ken
<div class="ad">Buy now</div><p>Fish &amp; chips&nbsp;&#233;&#x65E5;<br>end<!-- note -->
<form><label>Mail <input></label></form><footer>Filed under</footer>
<section id="comments"><article><p>A reader's comment, far longer than the article that it is
about, and so a candidate for it.</p></article></section></article></main>
<aside><article>Teaser</article></aside></div><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (FULL_PAGE, "The headline It is unbroken Fish & chips é日 end"),
        ("just text & a < b", "just text & a < b"),
        ("<p>cut short &amp", "cut short &"),
        ("<p>cut in a tag<a href='x", "cut in a tag"),
        ("<p>a</p><script>never closed", "a"),
        ("<p class=ad>advert<p>text", "text"),
        ("<ul><li class=menu>menu<li>one<li>two</ul>", "one two"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b c"),
        ("a</p>b</i><![if x]>c<![oops>", "a bc"),
        ("a<nav>menu</nav>b<span hidden>secret</span>", "a b"),
        ("<form><nav>menu</nav><main>all in a form</main></form>", "all in a form"),
        ("<form><nav>menu</nav><h1>Title</h1>body</form>", "Title body"),
        (
            "<div class=has-sidebar><h1>Title</h1><p>body</div><div class=sidebar>x",
            "Title body",
        ),
        ("<main><p>the real text</p><article>PS</article></main>", "the real text PS"),
        ("<nav>only a menu</nav><aside><article>teaser</article></aside>", ""),
        ("<article>one</article><div>x</div><article>and two</article>", "one and two"),
        (
            "<div><article>a tie</article></div><div><article>b tie</article></div>",
            "a tie",
        ),
        (
            "<article><p class=comment>a remark</p><p>goes on</article>",
            "a remark goes on",
        ),
        (
            "<h1>Title</h1><div class=widget-body>all the text</div>",
            "Title all the text",
        ),
        ("<article></article><div class=ad>advert</div>", ""),
        ("<P title='a > b'>x<SCRIPT src='s'/>y<!-- <p>no --><svg/>z", "xyz"),
        ("a <span class=ad>b <span>c</span> d</span> e", "a e"),
        pytest.param(
            "a&#" + "9" * 5000, "a\N{REPLACEMENT CHARACTER}", id="huge reference"
        ),
        pytest.param("a" + "<p b='" * 100_001, "a", id="no tag ends"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
    ],
)
def test_removes_boilerplate_by_markup(html, text):
    page = Page(html)
    page.remove_by_markup()
    assert page.text() == text


@pytest.mark.parametrize(
    "name",
    [
        "related-work",
        "discussion",
        "social-policy",
        "elementor-widget-container",
        "advertising",
    ],
)
@pytest.mark.parametrize("marking", ["section id", "div class"])
def test_article_sections_are_not_removed_by_id_or_class_alone(name, marking):
    section = f'<{marking}="{name}"><h2>Part</h2><p>Text</p></{marking.split()[0]}>'
    page = Page(
        f"<div class='{name}'>x</div><article><h1>Headline</h1>{section}</article>"
    )
    page.remove_by_markup()
    assert page.text() == "Headline Part Text"


def generate_article_page(rng):
    """Return article text and its page of plain divs, where only the footer repeats across pages."""
    menu = "".join(
        f"<div><a>{generate_random_text(rng, 1)}</a></div>"
        for _ in range(rng.randrange(3, 9))
    )
    parts = [
        generate_random_text(rng, 4),
        *(generate_random_text(rng, 60) for _ in range(rng.randrange(2, 6))),
    ]
    body = f"<h1>{parts[0]}</h1>" + "".join(f"<p>{part}</p>" for part in parts[1:])
    comments = "".join(
        f"<li>{generate_random_text(rng, 9)}" for _ in range(rng.randrange(1, 4))
    )
    blocks = [
        menu,
        generate_random_text(rng, 8),
        body,
        f"<ul>{comments}</ul>",
        "<p>Imprint</p>",
    ]
    return " ".join(parts), "<body>" + "".join(
        f"<div>{block}</div>" for block in blocks
    )


def reference_articles(rows):
    """Remove boilerplate in a single process, using only per-host block hash frequencies."""
    by_host = defaultdict(list)
    for page_id, url, html in rows:
        by_host[url].append((page_id, Page(html, markup=False)))
    for pages in by_host.values():
        page_blocks = [page.blocks() for _, page in pages]
        page_counts = Counter(
            h
            for blocks in page_blocks
            for h in {h for b in blocks for h in (b.digest, b.shape)}
        )
        content_chars = Counter()
        for block in (
            block
            for blocks in page_blocks
            for block in blocks
            if page_counts[block.digest] < 3
        ):
            content_chars[block.path] += max(block.own_chars - 20, 0)
        boilerplate_hashes = {
            digest
            for digest, count in page_counts.items()
            if count >= max(3, len(pages) / 2)
        }
        body_paths = {
            path
            for path, chars in content_chars.items()
            if chars > content_chars.total() / 5
        }
        for page_id, page in pages:
            page.remove_template(Template(boilerplate_hashes, (), body_paths))
            yield page_id, page.text()


def test_block_frequencies_identify_articles_without_semantic_markup(spark):
    rng = random.Random(1)
    hosts = [
        f"http://{size}.example/" for size in (1, 2, 3, 4, 40) for _ in range(size)
    ]
    articles, pages = zip(*[generate_article_page(rng) for _ in hosts])
    rows = list(zip(range(len(hosts)), hosts, pages))
    actual = sorted(extract_articles(table(spark, SCHEMA, rows)).collect())
    assert [(row.page_id, row.text) for row in actual] == sorted(
        reference_articles(rows)
    )
    assert [row.text == article for row, article in zip(actual, articles)] == [
        0
    ] * 3 + [1] * 47
    assert not any(row.markup_chars for row in actual)


def test_recurring_blocks_are_removed_per_host(spark, as_if_large):
    def make_plain_page(n):
        menu = f"<div><a class='at{n}'>Home</a> | <a>Shop</a></div>"
        quote = "<p>A quote.</p>" if n % 4 == 0 else ""
        return f"{menu}<div><p>Story {n}</p>{quote}<p>All rights reserved.</p></div>"

    def make_semantic_page(n):
        motto = "<p>A motto.</p>" if n % 3 else ""
        return f"<article><p>Post {n}</p>{motto}<p>Follow us!</p></article>"

    cases = [
        *[
            (
                f"http{'s' * (n % 2)}://u@A.example:{n}/{n}",
                make_plain_page(n),
                f"Story {n}",
            )
            for n in (1, 2, 3, 5, 6, 7, 9, 10, 11)
        ],
        *[
            (f"//a.example?{n}", make_plain_page(n), f"Story {n} A quote.")
            for n in (4, 8, 12)
        ],
        *[
            (
                f"http://blog.example/{n}",
                make_semantic_page(n),
                f"Post {n}" + " A motto." * bool(n % 3),
            )
            for n in range(12)
        ],
        *[
            (url, make_plain_page(1), "Home | Shop Story 1 All rights reserved.")
            for url in [
                "http://b.example/",
                None,
                "no host",
                *["http://copies.example"] * 12,
            ]
        ],
        ("http://a.example/null", None, ""),
        ("http://a.example/empty", "", ""),
        ("http://c.example/", "<p>word</p>" * 50_000, " ".join(["word"] * 50_000)),
    ]
    ids = [None, *range(len(cases) // 2), *range(len(cases))]
    pages = table(
        spark, SCHEMA, [(i, url, html) for i, (url, html, _) in zip(ids, cases)]
    )
    expected = [(i, url, text) for i, (url, _, text) in zip(ids, cases)]
    actual = extract_articles(with_colliding_columns(pages)).select(
        "page_id", "url", "text"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_empty_input_returns_no_articles(spark):
    assert extract_articles(table(spark, SCHEMA, [])).count() == 0
