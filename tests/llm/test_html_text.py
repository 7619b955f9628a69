"""Main text on pages with a known article and on small made-up pages."""

from __future__ import annotations

import html
import re

import pytest

from eventlens.llm import html_text
from eventlens.session import read_table


@pytest.fixture(scope="module")
def trees(spark, data_dir):
    return spark.sparkContext.broadcast(html_text.fit_extractor(
        html_text.pages_with_documents(spark, f"{data_dir}/sf0.01")))


def _article(page):
    """The blocks of the one article element that these pages have."""
    body = re.search("<article>(.*)</article>", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", body)
    plain = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in blocks]
    return "\n\n".join(b for b in plain if b)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_articles(spark, data_dir, trees, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "pages")
    rows = pages.select("html", html_text.main_text(pages.html, trees).alias("text")).collect()
    assert [r.text for r in rows] == [_article(r.html) for r in rows]


@pytest.mark.parametrize("instead, most_wrong", [(r"<\1div>", 0), ("", 0.2)],
                         ids=["plain div", "no element"])
def test_articles_without_a_telling_element(spark, data_dir, trees, instead, most_wrong):
    """With a plain div every text is right; blocks that lie in the body itself are harder to tell."""
    pages = [r.html for r in read_table(spark, f"{data_dir}/sf0.001", "pages").collect()]
    docs = spark.createDataFrame([(i, re.sub("<(/?)article>", instead, p))
                                  for i, p in enumerate(pages)], "page_id long, html string")
    got = dict(docs.select("page_id", html_text.main_text(docs.html, trees)).collect())
    wrong = [i for i, p in enumerate(pages) if got[i] != _article(p)]
    assert len(wrong) <= most_wrong * len(pages), f"{len(wrong)} of {len(pages)} pages differ"


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([("u", "<p>A text</p>", None)], "url string, html string, text string")
    none = spark.sparkContext.broadcast(html_text.fit_extractor(pages))
    assert [r[0] for r in pages.select(html_text.main_text(pages.html, none)).collect()] == [""]


def test_made_up_pages(spark, trees):
    p = ["First &lt;words&gt; of an article that goes on for a while, as they do.", "Short.",
         "A last\n  paragraph &amp; the end of the article, which says little more than this."]
    body = "".join(f"<p>{x}</p>" for x in p)
    noise = ("<nav><a href=/>Home</a> <a href=/x>News</a></nav>", "<aside class=sidebar><p>Read the "
             "other stories of this week here.</p></aside>", "<div class='cookie-notice'><p>We use "
             "cookies on this site.</p></div>", "<form><p>Sign up for our letter today</p></form>",
             "<div class=comments><p>What a fine text this was, thanks for it!</p></div>")
    page = "<body>%s%s<article>%s</article>%s%s%s<script>var a = '<p>no</p>'</script>" % (
        noise[0], noise[2], body, *[noise[i] for i in (1, 3, 4)])
    docs = spark.createDataFrame([(0, None), (1, ""), (2, page), (3, "<p"), (4, "</p></b>"),
                                  (5, "<div>" * 3000)], "page_id long, html string")
    got = {r.page_id: r.text for r in docs.select(
        "page_id", html_text.main_text(docs.html, trees).alias("text")).collect()}
    assert got[2] == "\n\n".join(" ".join(html.unescape(x).split()) for x in p)
    assert [got[i] for i in (0, 1, 4, 5)] == [""] * 4
