"""Tests for main-text extraction. All sites and pages are synthetic."""

import re
from html import unescape

import pytest

from shelfworks.llm import queries
from shelfworks.llm.pages.extraction import infer_templates, extract_main_text
from shelfworks.llm.pages.markup import parse_page
from shelfworks.llm.pages.templates import Template
from tests.llm.texts import LONG_TEXT, prose, read_sample_rows, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows, sample_folder

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_page_texts(spark, pages):
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    result_df = extract_main_text(pages_df, infer_templates(pages_df))
    return [
        text for _, text in collect_sorted_rows(result_df.select("page_id", "text"))
    ]


def article(seed):
    return [prose(5, seed), *(prose(40, (seed, i)) for i in range(2 + seed % 3))]


def make_non_semantic_page(blocks, seed):
    """Build an HTML page with no semantic markup identifying the article."""
    headline, *paragraphs = blocks
    replies = "".join(
        f"<div class=r><div class=w>user{seed}{n}</div><p>{prose(30, (seed, n, 'r'))}</div>"
        for n in range(seed % 7)
    )
    return (
        f"<div class=t><a href=/>Home</a> <a href=/{seed}>{prose(60, (seed, 'link'))}</a></div>"
        f"<div class=m><h1>{headline}</h1><div class='b n{seed}'><p>{'<p>'.join(paragraphs)}"
        "<p>Tell your friends about us.</div></div>"
        f"<div class=s><p>{prose(300, 'about')}<p>{prose(8, (seed, 'teaser'))}</div>"
        f"<div class=c>{replies}</div>"
    )


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in sorted(read_sample_rows("pages"), key=lambda page: page["page_id"]):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        collect_sorted_rows(queries.html_extraction(spark, sample_folder("sf0.01")))
        == expected
    )


def test_template_separates_article_from_boilerplate_without_semantic_markup(
    spark, as_at_scale
):
    articles = [article(seed) for seed in range(20)]
    for blocks in articles[::2]:
        blocks.append("Many articles quote this line.")
    pages = [
        (f"https://a.example/{n}", make_non_semantic_page(content, n))
        for n, content in enumerate(articles)
    ]
    other_layout = (
        f"<div class=s><p>{prose(300, 'about')}</div><section><p>Contact us</section>"
    )
    actual = extract_page_texts(
        spark, [*pages, ("HTTP://user@A.example:80/contact", other_layout)]
    )
    assert actual == [*("\n".join(blocks) for blocks in articles), "Contact us"]


def test_drops_repeated_entries_with_boilerplate_unless_they_form_the_article(spark):
    def render_entries(texts):
        return "".join(
            f"<div class=e><p>{text}</p><div>Report this</div></div>" for text in texts
        )

    articles = [article(seed)[1:] for seed in range(8)]
    pages = [
        ("//steps.example/", f"<main>{render_entries(blocks)}</main>")
        for blocks in articles
    ]
    for seed, blocks in enumerate(articles):
        replies = render_entries(prose(20, (seed, n, "reply")) for n in range(seed))
        pages.append(
            (f"//blog.example/{seed}", f"<article><p>{'<p>'.join(blocks)}{replies}")
        )
    assert (
        extract_page_texts(spark, pages)
        == ["\n".join(blocks) for blocks in articles] * 2
    )


def test_extracts_articles_from_multiple_layouts_with_shared_sidebar(
    spark, as_at_scale
):
    layouts = [first + second for first in "jkq" for second in "vwxyz"]
    sites = {
        "short.example": (5, lambda seed: "About us"),
        "long.example": (5, lambda seed: prose(300, "about")),
        "teasers.example": (5, lambda seed: prose(20, (seed, "teaser"))),
        "single.example": (1, lambda seed: prose(20, (seed, "teaser"))),
    }
    pages, expected = [], []
    for host, (pages_per_layout, make_sidebar) in sites.items():
        for seed, layout in enumerate(layouts * pages_per_layout):
            headline, *paragraphs = article(seed)
            footer = f"<p>More from {layout}." if pages_per_layout > 1 else ""
            body = f"<div class={layout}><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}{footer}"
            pages.append(
                (
                    f"//{host}/{seed}",
                    f"{body}</div><div class=s><p>{make_sidebar(seed)}</div>",
                )
            )
            expected.append("\n".join(article(seed)))
    assert extract_page_texts(spark, pages) == expected


def test_falls_back_only_when_usual_main_role_has_no_prose(spark):
    texts = [prose(60, seed) for seed in range(12)]
    bodies = [f"<div class=m><p>{text}<p>Tell your friends.</div>" for text in texts]
    bodies[0] += f"<div class=x><p>{prose(90, 'box')}</div>"
    bodies[1] = (
        f"<div class=m><p>Tell your friends.</div><div class=y><p>{texts[1]}</div>"
    )
    assert (
        extract_page_texts(spark, [("//a.example/", body) for body in bodies]) == texts
    )


def test_keeps_article_when_all_site_pages_are_duplicates(spark):
    blocks = article(1)
    body = f"<div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</div>"
    pages = [("http://same.example/", body)] * 5
    pages += [
        (f"http://near.example/{n}", f"{body}<div class=x>seen {n}</div>")
        for n in range(5)
    ]
    assert extract_page_texts(spark, pages) == ["\n".join(blocks)] * 10


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text &amp; more", "just text & more"),
        ("<p>a<b>b</b> &lt;c&gt;&nbsp;&#233;&#x1F4D5;\n d<br>e", "ab <c> é📕 d\ne"),
        (
            '<script>"</p><p>x"</script><!-- <p>y --><p title="a>b">1 < 2<style>p{}',
            "1 < 2",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header>Site</header><article><header><h1>A</h1></header><p>b<footer>c",
            "A\nb",
        ),
        (
            "<main class=has-sidebar><p>a<div class=adSlot>b</div><form>c</form><p hidden>d",
            "a",
        ),
        (
            "<article><p>a</p><section id=comments><article><p>a long reply</article>",
            "a",
        ),
        ("<article><p><a href=/>only a link</a></article>", "only a link"),
        (
            "<form id=page><div><h1>A</h1><p>b<form><p>Your name</form></div></form>",
            "A\nb",
        ),
        (
            "<div class=content-sidebar-wrap><main><p>a</main><div class=sidebar>bbb</div>",
            "a",
        ),
        (
            "<article><p>a <span class=ad>buy <span>it</span> now</span>b<i hidden>c</i>",
            "a b",
        ),
        pytest.param("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep", id="deep"),
        pytest.param("<div>a" * 20_000, "\n".join("a" * 20_000), id="never closed"),
        pytest.param(
            f"<p>&#{'9' * 5_000};" + "<a " * 50_000, "\ufffd", id="unfinished"
        ),
    ],
)
def test_extracts_main_text_without_template(html, text):
    assert Template().main_text(parse_page(html)) == text


def test_handles_edge_case_rows(spark):
    url = "http://a.example/"
    long_page = f"<p>{LONG_TEXT}"
    rows = [(1, url, None), (2, url, ""), (3, None, "<p>a"), (None, "no url", "<p>b")]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [*rows, *[(4, url, long_page)] * 2])
    )
    pages_df = pages_df.withColumn("text", pages_df.url)
    result_df = extract_main_text(pages_df, infer_templates(pages_df))
    assert result_df.columns == pages_df.columns
    expected = [(None, "b"), (1, ""), (2, ""), (3, "a"), (4, LONG_TEXT), (4, LONG_TEXT)]
    assert collect_sorted_rows(result_df.select("page_id", "text")) == expected


def test_handles_empty_input(spark):
    assert extract_page_texts(spark, []) == []
