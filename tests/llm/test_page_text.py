"""Main text of made-up web pages."""

import pytest

from grantlens.llm import page_text
from grantlens.llm.page_text import extract_page_text

SCHEMA = "page_id long, url string, html string"


def texts(spark, pages):
    rows = [(i, "http://a.example/x", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_page_text(spark, spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


@pytest.mark.parametrize(("html", "text"), [
    ("<article><header class='entry-header'><h1>Head</h1></header><p>Story</p></article>", "Head Story"),
    ("<article><p>Story</p><section id='related-work'><h2>Related work</h2><p>Others</p></section></article>",
     "Story Related work Others"),
    ("<article><section id=notice-of-sale><p>For sale</p></section></article>", "For sale"),
    ("<article><p>Story</p><section id='related-posts'><p>Next</p></section><section id='comments'>Hi</section></article>",
     "Story"),
    ("<article><p>Story</p><section class='comment-list' id='talk'><p>First!</p></section></article>", "Story"),
    ("<title-bar>Top</title-bar><article><p>Story</p></article>", "Story"),
    ("<article><p data-id='menu'>Story</p><div data-class='sidebar'>on</div></article>", "Story on"),
    ("<header class='site-header'><p>Site</p></header><article><p>Story</p></article>", "Story"),
])
def test_what_counts_as_the_article(spark, html, text):
    assert texts(spark, [f"<body>{html}</body>"]) == [text]


def test_a_large_host_is_aligned_in_levels(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP", 3)
    pages = [f"<body><nav>Menu</nav><article>{'<p>a</p>' * (i % 2)}<h{i % 6 + 1}>T{i}</h{i % 6 + 1}>{'<ul><li>b</li></ul>' * (i % 5)}"
             f"</article></body>" for i in range(40)]
    assert texts(spark, pages) == [" ".join(["a"] * (i % 2) + [f"T{i}"] + ["b"] * (i % 5)) for i in range(40)]


def test_an_empty_table_gives_no_rows(spark):
    assert extract_page_text(spark, spark.createDataFrame([], SCHEMA)).count() == 0
