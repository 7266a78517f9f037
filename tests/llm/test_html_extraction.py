"""All pages in these tests are synthetic, apart from the sample data."""

import re
from html import unescape

import pytest

from learnflow.llm.html_extraction import extract_main_text, select_article_paths
from learnflow.llm.html_scoring import ScoredPage
from learnflow.llm.queries import page_texts, read_corpus
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
NOISE = generate_text("noise", 80)
ONE = generate_text(1, 30)
TWO = generate_text(2, 8)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>{TWO}</p>"
LINKS_HTML = "<ul>" + '<li><a href="/x">somewhere else</a>' * 4 + "</ul>"


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{NOISE}</nav>"
        f"<article>{ARTICLE_HTML}</article><footer>{NOISE}",
        f"<div id=cookieNotice>{NOISE}</div><div class=c7>{ARTICLE_HTML}</div><div class=sidebar>{NOISE}",
        f'<main><article>{ARTICLE_HTML}<section id="comments"><article>{NOISE}</article></section></main>',
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}{LINKS_HTML}</div><aside>{NOISE}</aside></div>',
        f'<form><div class="sidebar-layout"><main>{ARTICLE_HTML}</main></div></form>',
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>small print</table>",
        f"<article><header><h1>Title</h1><p>by someone</header><div><p>{ONE}</div><div>{TWO}</div>",
        f'<div><h1>Title</h1><div class=entry>{ONE}<div class="ad-slot">buy</div>{TWO}</div></div>',
        f'<article>{ARTICLE_HTML}<p hidden>x</p><div style="display: none"><div>y</div>z</div></article>',
        f'<script>"</p><article>{NOISE}"</script><!-- <p>{NOISE} --><DIV title="a>b">{ARTICLE_HTML}</DIV>',
        f'<article>{ARTICLE_HTML}<form>name<button>send</button></form><span class="share">tell</span>',
        f"<div>{' | '.join(['<a href=/>Home</a>'] * 3)}</div>{ARTICLE_HTML}",
        f"<div><div>{ARTICLE_HTML}</div><div><div>{NOISE}</div><div>{ONE}</div></div></div>",
        f"<article><h2>Title</h2><div><div><div class=text><p>{ONE}</div></div></div><p>{TWO}",
        f"<div class=part><h2>Title</h2>{ONE}</div><div>offer</div><div class=part>{TWO}</div>",
        f"<div class=row>welcome</div><div class=row>{ARTICLE_HTML}</div><div class=row>small print</div>",
        f"<article>{ARTICLE_HTML}<section><article>{NOISE}</article></section></article>",
        f'<form><div class="widget Blog"><div class=post><h3>Title</h3>{ONE}<br>{TWO}</div></div>',
        f"<div>Skip to content</div><form><div class=content><h2>Title</h2>{ONE}<br>{TWO}</form>",
        f"<div class=layout-sidebar><div class=post><h2>Title</h2>{ONE}<br>{TWO}</div>"
        f"<div class=sidebar>{NOISE}</div></div><div>small print</div>",
        f"<div>{ARTICLE_HTML}</div><div class=right-sidebar><div class=text>{NOISE * 9}</div></div>",
        f"<article><h1>Title</h1><p hidden>x<p>{ONE}<ul><li hidden><ul><li>y</ul><li>{TWO}</ul>",
        f"<article><h2 id=side-effects>Title</h2>{ONE}<h3 class=section-header>{TWO}</h3>",
        f"<article><svg><title/></svg><iframe src=x /><a class=ad href=/x/>buy</a>{ARTICLE_HTML}",
        f"<div><div>{ARTICLE_HTML}</div><div><h3>Comments (9)</h3>{f'<div>{NOISE}</div>' * 9}</div></div>",
        f"<article>{ARTICLE_HTML}<section><h3>3 Kommentare</h3><p>{NOISE}</section></article>",
        f"<article>{ARTICLE_HTML}<div itemprop=comment>{NOISE}</div><span class=cookie-notice>ok?</span>",
        f"<nav>unclosed <article>{ARTICLE_HTML}",
        f"<title>ignored</title>{ARTICLE_HTML}<p class='cut",
    ],
)
def test_extracts_article_across_layouts(html):
    assert ScoredPage(html).text(()) == f"Title\n{ONE}\n{TWO}"


def test_blocks_are_only_unescaped_once_and_whitespace_normalised():
    html = "<article><p> a&amp;lt;\n <b>b</b>c &#233; 1 < 2<br>x<p><a href=/>link</a><p>x<p> </p>"
    assert ScoredPage(html).text(()) == "a&lt; bc é 1 < 2\nx\nlink\nx"


def test_character_references_of_any_length_are_decoded():
    assert ScoredPage(f"<p>&#{'0' * 5000}233;&#{'9' * 5000};").text(()) == "é\ufffd"


@pytest.mark.parametrize(
    "filler",
    ["<div>", "<", "<a ", "<a b='", "<!--", "</i>", "<script>", "<title /", "<titles "],
)
def test_adversarial_markup_parses_in_linear_time(filler):
    assert (
        ScoredPage("<article>kept</article><nav>" + filler * 50_000).text(()) == "kept"
    )


def test_host_article_path_takes_precedence_over_longer_boilerplate(spark):
    def make_page(n, article, boilerplate):
        return f'<div class="x{n} left"><p>{article}</div><div class="y{n}"><p>{boilerplate}</div>'

    rows = [(n, f"https://A.example/{n}", make_page(n, ONE, "brief")) for n in range(5)]
    rows += [(5, "http://user@a.example:80?q", make_page(5, TWO, NOISE))]
    rows += [
        (6, "https://b.example/", make_page(6, TWO, NOISE)),
        (7, "//a.example", f"<main>{TWO}"),
    ]
    pages = documents(spark, rows, PAGES_SCHEMA)
    paths = select_article_paths(pages)
    assert collect_sorted_rows(paths) == [("a.example", ["body>div.left.x*"])]
    texts = collect_sorted_rows(
        extract_main_text(pages, paths).select("page_id", "text")
    )
    assert texts == list(enumerate([*[ONE] * 5, TWO, NOISE, TWO]))


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text("long", 200_000)
    rows = [(1, None, None, ""), (2, "::", "", ""), (3, "u", "<nav>menu</nav>", "")]
    rows += [
        (None, "u", f"<p>{long_text}", long_text),
        *[(4, None, "plain", "plain")] * 2,
    ]
    for case_rows in (rows, []):
        pages = documents(
            spark,
            [(*row[:3], "old") for row in case_rows],
            f"{PAGES_SCHEMA}, text string",
        )
        extracted = extract_main_text(pages, select_article_paths(pages))
        assert extracted.columns == pages.columns
        assert collect_sorted_rows(extracted.select(pages.columns[:4])) == sort_rows(
            case_rows
        )


def test_sample_page_text_matches_article_element(spark, samples):
    def extract_article(html):
        inner_html = (
            html.partition("<article>")[2].partition("</article>")[0].replace("<b>", "")
        )
        blocks = (
            " ".join(unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    data_dir = str(samples / "sf0.01")
    pages = read_corpus(spark, data_dir, "pages").collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert collect_sorted_rows(page_texts(spark, data_dir)) == sort_rows(expected)
