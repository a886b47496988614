"""Tests for main text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from erario.llm import main_text as extraction
from erario.llm.html_lines import parse_lines
from erario.llm.main_text import extract_main_text, main_text
from erario.llm.queries import page_articles
from tests.llm.corpus import (
    PAGES_SCHEMA,
    write_data_dir,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import values
from tests.support.tables import make_df

RNG = random.Random(13)
BLOCKS = [
    " ".join(generate_text(RNG, n_words).split()) for n_words in (4, 60, 2, 900, 45, 1)
]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
REST = PARAGRAPHS.partition("</p>")[2]
STORY = HEADLINE + REST
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
FILLER_HTML = f"<p>{generate_text(RNG, 150)}</p>" * 3
FOOTER_HTML = "<div><span>Updated</span> <b>today</b><br><i>All</i> <i>rights</i> <i>reserved</i></div>"

LAYOUTS = {
    "semantic": f"<header>{FILLER_HTML}</header><nav>{MENU}</nav><article>{PARAGRAPHS}</article><aside>{FILLER_HTML}</aside>",
    "no hints at all": f"<div>{MENU}</div><div>Buy now</div><div>{PARAGRAPHS}</div><div>{MENU}</div>{FOOTER_HTML}",
    "named boxes": f'<div class="has-sidebar"><div>{PARAGRAPHS}</div><div id="readerComments">{FILLER_HTML}</div></div>',
    "a box for each paragraph": MENU
    + "".join(f'<div class="t">{b}</div>' for b in BLOCKS)
    + "<div>Buy now</div>",
    "sections and a notice": f"<section>{PARAGRAPHS[:-4]}</section><div><p>{generate_text(RNG, 150)}</p></div>".replace(
        "</p><p>", "</p></section><section><p>", 3
    ),
    "headline in its own box": f"{MENU}<div><h1>{BLOCKS[0]}</h1></div><div>{PARAGRAPHS.partition('</p>')[2]}</div>",
    "line breaks": f"{MENU}<div>{'<br>'.join(BLOCKS)}</div>{FOOTER_HTML}",
    "furniture inside": f'<article>{PARAGRAPHS}<div class="ad">{FILLER_HTML}</div>{MENU}<form>{FILLER_HTML}</form></article>',
    "never closed": f"<form><nav>{MENU}</nav></div><article>"
    + "".join(f"<p><b>{block}" for block in BLOCKS),
    "unseen": f'<title>T</title><script>x="</p>"</script><div hidden>{FILLER_HTML}</div><![x[ ]]><!-- c -->{PARAGRAPHS}',
    "a form around the page": f"<form>{MENU}<div>{STORY}</div><aside>{FILLER_HTML}</aside></form>",
    "a frame named after its sidebar": f'<div class="sidebar-left"><div>{STORY}</div><div id=comments>{FILLER_HTML}</div>',
    "a header left open": f"<header>{MENU}<div>{STORY}</div><footer>{FILLER_HTML}</footer>",
    "a table as layout": f"<table><tr><td>The Daily<tr><td>{MENU}Buy now<td>{STORY}<tr><td>All rights reserved</table>",
    "a table as content": f"{MENU}<div><table><tr><td>{BLOCKS[0].replace(' ', '<br>', 1)}</table>{REST}</div>",
    "roles for tags": f'<div>{FILLER_HTML * 3}</div><div role="article">{STORY}</div>',
    "the header of the main part": f"<header>{FILLER_HTML}</header><main><header>{HEADLINE}</header>{REST}</main>",
    "the header of a post": f"<div id=header>The Daily</div><header class=entry-header>{HEADLINE}</header><div>{REST}",
    "comments as inner articles": f"<article>{STORY}<section><article>{FILLER_HTML}</article></section></article>",
    "an article as a mere wrapper": f"<article><article>{STORY}</article></article>",
    "an anchor named after its heading": f'<article><h2 id="social-costs">{BLOCKS[0]}</h2>{REST}</article>',
    "highlighted code": f'<article><pre><span class="comment">{BLOCKS[0]}</span></pre>{REST}</article>',
    "a state among the classes": f'<article class="post comments-open">{STORY}</article>{FOOTER_HTML}',
    "a topic among the classes": f'<article class="story section-social">{STORY}</article>{FOOTER_HTML}',
    "a topic within a sentence": f'<article><h1><span class="share-price">{BLOCKS[0]}</span></h1>{REST}</article>',
    "a topic as a section": f'<article>{HEADLINE}<section id="related-work">{REST}</section></article>',
    "a valley before other prose": f"<div>{STORY}</div><div>{MENU}</div><div>{FILLER_HTML}</div>",
    "no boxes at all": f"Welcome{MENU}{STORY}{MENU}All rights reserved",
    "the name of the site as a heading": f"<h1>The Daily</h1>{MENU}<div>{STORY.replace('h1>', 'h2>')}</div>Bye",
    "a series of boxes": f"<div>{STORY}</div><div>"
    + f'<div class="c"><b>Ana</b>{FILLER_HTML}</div>' * 5,
}

TRAILING_BOILERPLATE = {
    "a list of comments": f'<ol class="commentlist">{f"<li>{FILLER_HTML}</li>" * 4}</ol>',
    "a discussion": f'<div id="discussion">{FILLER_HTML * 4}</div>',
    "a section of comments": f"<section><h2>3 Comments</h2>{FILLER_HTML}</section>",
    "widgets": f'<div class="widget-area"><h2>About</h2>{FILLER_HTML}</div>',
    "a named notice": f'<div class="gdpr">{FILLER_HTML}</div>',
    "a plain notice": f"<div><p>{generate_text(RNG, 60)}</p></div>",
    "a bare notice": f"<p>{generate_text(RNG, 60)}</p>",
}


@pytest.mark.parametrize("body", LAYOUTS.values(), ids=LAYOUTS)
def test_extracts_full_article_without_boilerplate(body):
    assert main_text(f"<!DOCTYPE html><html><body>{body}") == " ".join(BLOCKS)


@pytest.mark.parametrize(
    "afterword", TRAILING_BOILERPLATE.values(), ids=TRAILING_BOILERPLATE
)
@pytest.mark.parametrize(
    "page", ["{}", "<main>{}</main>", '<div class="content">{}</div>']
)
def test_excludes_dense_boilerplate_after_complete_article(page, afterword):
    assert main_text(
        MENU + page.format(f"<article>{STORY}</article>{afterword}")
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize("name", ["a list of comments", "a section of comments"])
@pytest.mark.parametrize("page", ["<article>{}{}</article>", "<div>{}</div>{}", "{}{}"])
def test_excludes_marked_trailing_comments_regardless_of_nesting(page, name):
    assert main_text(page.format(STORY, TRAILING_BOILERPLATE[name])) == " ".join(BLOCKS)


@pytest.mark.parametrize("frame_tag", ["form", 'div class="sidebar-left"'])
@pytest.mark.parametrize("footer_tag", ["footer", 'div id="footer"'])
@pytest.mark.parametrize("footer_words", [10, 40, 4000])
@pytest.mark.parametrize("rank", ["h1", "h2"])
def test_extracts_article_in_boilerplate_wrapper_regardless_of_footer(
    frame_tag, footer_tag, footer_words, rank
):
    wrapped_html = f"<{frame_tag}>{MENU}<div>{STORY.replace('h1>', f'{rank}>')}</div></{frame_tag.split()[0]}>"
    assert main_text(
        f"{wrapped_html}<{footer_tag}><p>{generate_text(RNG, footer_words)}"
    ) == " ".join(BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        "<article>{0}{1}</article>",
        "<article>{0}{1}{0}</article>",
        "<div>{0}{1}{0}</div>",
    ],
)
def test_keeps_link_lists_and_blockquotes_inside_article(page):
    links_html = '<ul><li><a href="/1">First source</a><li><a href="/2">Second</a></ul><blockquote><a href=/3>So it is</a>'
    expected = re.sub("<[^>]*>", "", page).format(
        f"{' '.join(BLOCKS)} ", "First source Second So it is "
    )
    assert (
        main_text(MENU + page.format(PARAGRAPHS, f"{links_html}</blockquote>") + MENU)
        == expected.strip()
    )


@pytest.mark.parametrize("verdict", [True, False], ids=["every line", "no line"])
@pytest.mark.parametrize(
    "layout", ["line breaks", "a box for each paragraph", "a table as layout"]
)
def test_extraction_depends_on_line_density_classification(
    monkeypatch, layout, verdict
):
    monkeypatch.setattr(
        extraction, "dense_lines", lambda levels, highest: np.full(len(levels), verdict)
    )
    assert main_text(LAYOUTS[layout]) != " ".join(BLOCKS)


def test_tag_ratios_smoothing_and_threshold_match_reference_formulas():
    lines = parse_lines(
        f"<p>{'x' * 40}</p><p><a href=/>link</a><b>{'x' * 30}</b></p><p>{'x' * 999}"
    )
    assert extraction.tag_ratios(lines) ** 2 * 80 == pytest.approx([40 / 2, 30 / 6, 80])
    ratios = np.random.default_rng(0).random(30)
    kernel = {offset: np.exp(-(offset**2) / 2) for offset in range(-2, 3)}
    convolved = [
        sum(
            w * ratios[i + offset]
            for offset, w in kernel.items()
            if 0 <= i + offset < 30
        )
        for i in range(30)
    ]
    assert extraction.gaussian_smooth(ratios, 1.0) == pytest.approx(
        np.array(convolved) / sum(kernel.values())
    )
    splits = [np.split(np.sort(ratios), [i]) for i in range(1, 30)]
    low, high = min(
        splits,
        key=lambda clusters: sum(cluster.var() * len(cluster) for cluster in clusters),
    )
    assert extraction.two_means_threshold(ratios) == pytest.approx(
        (low.mean() + high.mean()) / 2
    )


def test_prefers_text_below_headline_over_teaser_in_article_tag():
    page = f"<div>{HEADLINE}<p>{BLOCKS[1]}</p></div>{MENU}<article><p>{BLOCKS[4]}</p></article>"
    assert main_text(page) == " ".join(BLOCKS[:2])


def test_selects_first_article_on_tie():
    first, second = (
        f"<article><h1>{title}</h1>{REST}</article>" for title in ("One", "Two")
    )
    assert main_text(first + second) == " ".join(["One", *BLOCKS[1:]])


def test_extracts_article_text_from_every_fixture_page(spark, data_dir):
    def extract_expected_text(page):
        inner_html = re.sub(
            "</?b>", "", page.partition("<article>")[2].rpartition("</article>")[0]
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = values(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "html")
    assert values(page_articles(spark, data_dir), "page_id", "text") == [
        (n, extract_expected_text(page)) for n, page in pages
    ]


def test_prefers_short_article_over_long_unmarked_text():
    assert (
        main_text(
            f"<div>{FILLER_HTML}</div><article><h1>Closed</h1><p>Back soon.</article>"
        )
        == "Closed Back soon."
    )


@pytest.mark.parametrize("box", ["div", 'div class="body"', "section", "article"])
@pytest.mark.parametrize(
    "blocks", [BLOCKS[2:], BLOCKS[3:4]], ids=["paragraphs", "one paragraph"]
)
def test_keeps_dense_body_outside_headline_article_element(box, blocks):
    body = f"<{box}>{''.join(f'<p>{block}</p>' for block in blocks)}</{box.split()[0]}>"
    page = f"{MENU}<article>{HEADLINE}<p>{BLOCKS[1]}</p></article>{body}{MENU}{FOOTER_HTML}"
    assert main_text(page) == " ".join(BLOCKS[:2] + blocks)


@pytest.mark.parametrize(
    "names",
    [("intro", "body", "conclusion"), ("", "body", "")],
    ids=["named", "nameless"],
)
def test_keeps_dense_regions_adjacent_to_much_larger_region(names):
    parts = [
        [" ".join(generate_text(random.Random(n), 150).split())] * count
        for n, count in enumerate((1, 6, 1))
    ]
    parts[0][0], parts[2][0] = (
        f"{parts[0][0]} {parts[2][0]}",
        f"{parts[2][0]} {parts[0][0]}",
    )
    divs = "".join(
        f'<div class="{name}"><p>{"</p><p>".join(part)}</p></div>'
        for name, part in zip(names, parts)
    )
    assert main_text(f"{MENU}{divs}{MENU}{FOOTER_HTML}") == " ".join(
        block for part in parts for block in part
    )


@pytest.mark.parametrize(
    "banner",
    ["<h1>The Daily</h1>", "<h1>The Daily</h1><p>All the news, every morning</p>"],
)
def test_banner_only_page_returns_empty_text(banner):
    assert main_text(f"<header>{banner}{MENU}</header>") == ""


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<article><header><h1> Caf&eacute;\n&amp;lt;</h1></header><p>un<b>bro</b>ken&nbsp; <a href=x>&#x1F600;</a>"
    assert main_text(page) == "Café &lt; unbroken 😀"
    assert main_text(f"<p>a&#{'9' * 5000};b&#0000000065;") == "a�bA"


def test_long_deeply_nested_page_is_not_truncated():
    assert main_text("<div>" * 20_000 + "<p><b>some words here" * 20_000) == " ".join(
        ["some words here"] * 20_000
    )


def test_handles_edge_case_rows_and_preserves_columns(spark, tmp_path):
    rows = [
        (None, None, "añ😀"),
        (1, "u", None),
        (2, "u", ""),
        (3, "u", f"<nav>{FILLER_HTML}</nav>{MENU}"),
    ] * 2
    expected = [
        (None, None, "añ😀", 3),
        *((page_id, "u", "", 0) for page_id in (1, 2, 3)),
    ]
    assert values(page_articles(spark, write_data_dir(tmp_path, pages=rows))) == [
        row for row in expected for _ in "12"
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, rows[:1], PAGES_SCHEMA)
    ).selectExpr("*", "1 AS text")
    assert values(extract_main_text(pages_df), "text", "row") == [("añ😀", "own")]
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).collect() == []
