"""Tests for page template inference and main text extraction. All pages are synthetic."""

import html
import random
import re
import string
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargelens.llm import queries
from chargelens.llm.html_outline import Outline
from chargelens.llm.page_slots import Template, main_text
from chargelens.llm.page_templates import deduce_templates, extract_main_text
from chargelens.operators import joins
from tests.llm.corpora import (
    collect_multiset,
    generate_words,
    read_sample_rows,
    table,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [
    *"< > </ <p> </p> <div> </div> <a> </a> <li> <h1> x &# <!-- <main>x".split(),
    "<a ",
]
HTML_FRAGMENTS += ["<script ", '<a b="']

# Maps each host to its page template and paragraph markup. Only the first uses semantic HTML;
# for the others, the template is the only way to separate content from boilerplate.
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1></header><nav>{links}</nav><div class='cookie-bar'>{short}</div>"
        "<main><article><header><h1>{title}</h1><p>By {short}</p></header>{body}"
        "<div class='ad'>{short}</div><section id='comments'>{comments}</section></article></main>"
        "<aside>{long}</aside><form><p>{short}</p></form><footer>{legal}</footer>",
        "<p>{}</p>",
    ),
    "opaque": (
        "<div class='q'>{links}</div><div class='r'><div class='s'><h1>{title}</h1>{body}"
        "<div class='t'>Join our club today.</div><p>Thank you for reading.</p></div>"
        "<div class='u'>{comments}</div><div class='v'>{short}</div></div>"
        "<div class='w'><p>{legal}</p></div>",
        "<p>{}",
    ),
    "bare": (
        "<div>{links}</div><div><h1>{title}</h1></div><div>{body}</div><div>{short}</div>"
        "<div>{legal}</div>",
        "{}<br>",
    ),
    "table": (
        "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{short}<tr><td>{legal}</table>",
        "<p>{}</p>",
    ),
    "divided": (
        "<div id='a'><h1>The Site</h1>{links}</div><div id='b'><h2>{title}</h2>{body}</div>"
        "<div id='c'>{comments}</div><div id='d'>{legal}</div>",
        "<div class='e'>{}</div>",
    ),
}


def make_site_pages(
    rng: random.Random, host: str, n_pages: int
) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, expected article text) tuple for each page of a host."""
    page_template, paragraph_template = LAYOUTS[host]

    def make_sentence(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    legal, pages = make_sentence(400), []
    for n in range(n_pages):
        title = make_sentence(5)
        body = [make_sentence(rng.randint(3, 60)) for _ in range(1 + n % 5)]
        body += ["A line that many articles have."] * (n % 3 == 0)
        comments = (
            f"<div class='k'><p>{make_sentence(15)}</p></div>" for _ in range(n % 4)
        )
        page = page_template.format(
            title=title,
            body="".join(map(paragraph_template.format, body)),
            links="".join(f"<a href='/{n}'>{make_sentence(1)}</a> " for _ in range(5)),
            comments="".join(comments),
            short=make_sentence(8),
            long=make_sentence(200),
            legal=legal,
        )
        pages.append(
            (f"http://{host}/{n}", f"<html><body>{page}", "\n".join([title, *body]))
        )
    return pages


def make_multi_layout_pages(
    rng: random.Random, page_counts: list[int]
) -> list[tuple[str, str, str]]:
    """Generate pages for one host, with one layout per page count. Layouts differ in CSS class names."""
    return [
        (f"{url}/{name}", page.replace("class='", f"class='{name}x"), text)
        for name, n_pages in zip(string.ascii_lowercase, page_counts)
        for url, page, text in make_site_pages(rng, "opaque", n_pages)
    ]


def alone(page: str) -> str:
    return main_text(Outline(page, {}), Template([]))


def test_extracts_article_text_without_boilerplate(spark):
    rng = random.Random(7)
    pages = [page for host in LAYOUTS for page in make_site_pages(rng, host, 20)]
    mirror_template = "<article><h1>Same</h1><p>One story.</p></article><div>{}</div>"
    pages += [
        (f"http://mirror/{n}", mirror_template.format(n), "Same\nOne story.")
        for n in range(12)
    ]
    pages += [pages[25]] * 30 + [
        (None, *pages[0][1:]),
        ("http://bare/", None, ""),
        ("", "", ""),
    ]
    pages += [("http://long/", "<p>word" * 20_000, "\n".join(["word"] * 20_000))]
    pages_df = table(spark, [(None, url, page) for url, page, _ in pages], PAGE_SCHEMA)
    extracted_df = extract_main_text(with_clashing_columns(pages_df))
    assert collect_multiset(extracted_df) == Counter(
        (None, url, text) for url, _, text in pages
    )


@pytest.mark.parametrize("sizes", [[20] * 12, [181, 20]], ids=["many", "rare"])
@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_infers_template_for_each_layout_of_large_host(
    spark, monkeypatch, sizes, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    pages = make_multi_layout_pages(random.Random(11), sizes)
    pages += [pages[-1]] * 3 + [
        (None, "<p>no host", "no host"),
        ("http://opaque/", None, ""),
    ]
    pages_df = table(spark, [(None, url, page) for url, page, _ in pages], PAGE_SCHEMA)
    assert collect_multiset(extract_main_text(pages_df)) == Counter(
        (None, url, text) for url, _, text in pages
    )


def test_multi_layout_templates_generalize_to_held_out_pages(spark):
    pages = make_multi_layout_pages(random.Random(12), [20] * 12)
    pages_df = table(
        spark, [(n, url, page) for n, (url, page, _) in enumerate(pages)], PAGE_SCHEMA
    )
    templates = deduce_templates(pages_df.filter("page_id % 20 > 0"))
    extracted_df = extract_main_text(pages_df.filter("page_id % 20 = 0"), templates)
    assert collect_multiset(extracted_df, "url", "text") == Counter(
        (url, text) for url, _, text in pages[::20]
    )


def test_inconsistent_token_order_yields_no_template(spark):
    parts = ["<div class='a'>x</div>", "<div class='b'>y</div>"]
    rows = [(n, "http://steady/", "".join(parts) + str(n)) for n in range(6)]
    rows += [
        (n, "http://shuffled/", "".join(parts[:: (-1) ** n]) + str(n)) for n in range(6)
    ]
    assert collect_multiset(
        deduce_templates(table(spark, rows, PAGE_SCHEMA)), "host"
    ) == {("steady",): 1}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&#33;&nbsp; \n c<b>d</b> <i>e</i></p>", "a &lt; b! cd e"),
        ("<script>'</p>x'</script><STYLE>p{}</style><!-- <p>y -->a < b", "a < b"),
        (
            "<p title='a>b'>one<p>two<ul><li>three<li>four</ul>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<p>a <span hidden>x</span><button>y</button>b</p><div style='display: none'>z",
            "a b",
        ),
        (
            "<form><div class='with-sidebar'><main><p>kept</p></main></div></form>",
            "kept",
        ),
        (
            "<article><p>post</p><p><a href=/x/>link</a><article>reply</article>",
            "post\nlink",
        ),
        ("<nav>menu</nav><footer>small print</footer>", ""),
        ("<p>cut off <a href='", "cut off"),
    ],
)
def test_extraction_without_template_falls_back_to_markup(page, text):
    assert alone(page) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == line.strip() != "" for line in alone("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize("piece", HTML_FRAGMENTS)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    alone(piece * 30_000)
    assert time.process_time() - start_time < 5


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, sample_folder):
    expected = Counter()
    for page_id, url, page in read_sample_rows(
        sample_folder, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page_id, url, text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, sample_folder)) == expected
