"""Tests for main-text extraction on synthetic sites, with and without semantic markup."""

import html
import os
import re

from pyspark.sql.functions import regexp_replace

from scholarloom.llm import jobs
from scholarloom.llm.html_extraction import extract_main_text
from tests.llm.support import (
    PAGES_SCHEMA,
    make_dataframe,
    sorted_rows,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, load_rows


def extract_texts(spark, pages: list[tuple[str, str | None]]) -> list[str]:
    rows = [
        (page_id, f"http://{host}/{page_id}", markup)
        for page_id, (host, markup) in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_main_text(make_dataframe(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    ]


def make_page_without_semantic_markup(article: str, day: int) -> str:
    """Build a page whose tags and class names do not identify the boilerplate."""
    return (
        f"<div class=a1><div class=b>The Daily Tide</div><div class=c>Printed on {day} May</div></div>"
        f"<div><div><p>{article}<p>The end.</div><div>{make_random_text(1000, 80)}</div></div><table><td>All rights reserved"
    )


def load_sample_articles(data_dir: str) -> list[dict]:
    def extract_article_text(markup: str) -> str:
        article_html = re.search("(?s)<article>.*</article>", markup)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    articles = [
        (row, extract_article_text(row["html"])) for row in load_rows(data_dir, "pages")
    ]
    return [row | {"text": text, "n_chars": len(text)} for row, text in articles]


def test_extracts_articles_from_sample_pages(spark, sample):
    assert_same_rows(jobs.main_texts(spark, sample), load_sample_articles(sample))


def test_entropy_alone_extracts_articles_from_sites_with_enough_pages(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    non_semantic_html = regexp_replace(
        "html", "<(/?)(?:nav|article|footer|div[^>]*)>", "<$1div>"
    )
    pages_df = jobs.read_corpus_table(spark, data_dir, "pages").withColumn(
        "html", non_semantic_html
    )
    assert_same_rows(extract_main_text(pages_df), load_sample_articles(data_dir))


def test_entropy_alone_detects_site_template(spark, either_plan):
    articles = [make_random_text(seed, 10) for seed in range(6)] + [
        make_random_text(0, 10)
    ] * 20
    pages = [
        ("tide", make_page_without_semantic_markup(article, i % 6))
        for i, article in enumerate(articles)
    ]
    *texts, single_page_site_text = extract_texts(
        spark, [*pages, ("elsewhere", make_page_without_semantic_markup("News.", 1))]
    )
    assert texts == [f"{article} The end." for article in articles]
    assert single_page_site_text.startswith("The Daily Tide Printed on 1 May News.")


def test_entropy_alone_detects_rotating_ads(spark):
    articles = [make_random_text(seed, 10) for seed in range(200)]
    html_pages = [
        f"<div>{make_random_text(1000 + i % 20, 15)}</div><div>{article}</div>"
        for i, article in enumerate(articles)
    ]
    assert extract_texts(spark, [("tide", markup) for markup in html_pages]) == articles


def test_removes_shared_ads_but_keeps_shared_articles_on_small_sites(
    spark, either_plan
):
    def make_page(site: int, page_index: int) -> str:
        ad, slogan = (
            make_random_text(base_seed + (site + page_index) % 3, 10)
            for base_seed in (100, 200)
        )
        return f"<div>{ad}</div><div>{make_random_text(page_index, 60)}</div><div>© {make_random_text(300 + site, 1)} · {slogan}</div>"

    mirror_pages = [
        (f"site{site}", make_page(site, page_index))
        for site in range(16)
        for page_index in range(3)
    ]
    assert (
        extract_texts(spark, mirror_pages)
        == [make_random_text(page_index, 60) for page_index in range(3)] * 16
    )


def test_removes_medium_entropy_text_only_in_fixed_layout_subtrees(spark):
    def make_page(page_index: int, vary_layout: bool) -> str:
        spacers = "<div></div>" * (page_index * vary_layout)
        slogan = f"<div class=s>{make_random_text(page_index % 4, 3)}</div>"
        header = f"<div class=t><div class=f>{make_random_text(99, 40)}</div>{slogan}{spacers}</div>"
        return f"{header}<div>{make_random_text(100 + page_index, 20)}</div>"

    pages = [
        (f"site{vary_layout}", make_page(i, vary_layout))
        for vary_layout in (False, True)
        for i in range(16)
    ]
    texts = extract_texts(spark, pages)
    assert texts[:16] == [make_random_text(100 + i, 20) for i in range(16)]
    assert texts[16:] == [
        f"{make_random_text(i % 4, 3)} {make_random_text(100 + i, 20)}"
        for i in range(16)
    ]


def test_parses_html_like_a_browser(spark):
    cases = {
        "<title>T</title><script>a='</p>'</script><style>b</style><!-- c -->Seen": "Seen",
        "a &amp;amp; <b>b</b>c&#233;<br>\n d": "a &amp; bcé d",
        "<header>Site</header><article><header><h1>Title</h1></header><p>One<p>Two<aside>More</aside><form>Name</form>"
        "<div class='post-comments'><article>Reply</article></div></article><div>Stray</div>": "Title One Two",
        "<div class='with-sidebar'><div id=cookieNotice>Accept</div><p hidden>No</p><ul><li>A<li>B</ul></div>": "A B",
        "<form><div class='sidebar-layout'><main>Text</main><nav>Menu</nav></div></form>": "Text",
        "<div><a href=/a>Home</a> <a href=/b>About</a></div><p>See <a href=/c>this</a> story.": "See this story.",
        "</p></div><![bogus]>Broken < markup <p": "Broken < markup",
        "<nav>Only a menu</nav>": "",
        "<nav>Unclosed<article><h1>Title</h1>Text</article>": "Title Text",
        "<p hidden>No<p>Se<span style='display: none'><span>never</span> at all</span>en": "Seen",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{make_random_text(0, 100_000)}": make_random_text(0, 100_000),
    }
    texts = extract_texts(
        spark, [(f"host{i}", markup) for i, markup in enumerate(cases)]
    )
    assert [text.removesuffix(" <p") for text in texts] == list(cases.values())


def test_keeps_text_of_page_without_article_tag_when_other_pages_have_one(spark):
    pages = [
        ("tide", f"Notice<article>{make_random_text(seed, 5)}</article>")
        for seed in range(5)
    ]
    assert extract_texts(spark, [*pages, ("tide", "<p>Plain")]) == [
        *(make_random_text(seed, 5) for seed in range(5)),
        "Plain",
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "<p>😀"),
        (2, "http://a/", None),
        (None, "x", ""),
        *[(3, "http://b/", "<div>same</div>")] * 4,
    ]
    result_df = extract_main_text(
        with_clashing_columns(make_dataframe(spark, rows, PAGES_SCHEMA)).selectExpr(
            "*", "1 AS text"
        )
    )
    expected = [
        (1, None, "😀", 1),
        (2, "http://a/", "", 0),
        *[(3, "http://b/", "same", 4)] * 4,
        (None, "x", "", 0),
    ]
    assert sorted_rows(result_df) == expected
    assert extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()
