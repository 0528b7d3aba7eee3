"""Main text of pages whose article is known because the test writes it."""

from __future__ import annotations

import html
import re

import pytest

from tests.llm.rows import given, prose
from tierhouse.llm.main_text import Page, extract_main_texts

SCHEMA = "page_id long, url string, html string, text string, host string, paths string"


def pages(spark, rows):
    """Pages with columns named like those that the operator adds."""
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)


def texts(df) -> list[str]:
    return [r["text"] for r in df.orderBy("page_id").collect()]


# A made-up site: no article tag, and numbered class names. {0} is the text, {1} a number.
SITE = (
    '<html><head><title>T</title></head><body class="with-sidebar"><header><h2>Site name</h2></header>'
    '<div class="cookie-notice">We use cookies</div><div class="page p{1}"><div class="post-text id-{1}">{0}</div>'
    '<div class="teasers"><p>{2}</p></div></div><div id="comments"><p>First! ' + "so true " * 300 + '</p></div>'
    "<form>Search <input></form><footer>&copy; us</footer></body></html>"
)


@pytest.mark.parametrize("broadcast_bytes", [64_000_000, 0])
def test_short_pages_use_the_path_of_their_host(spark, broadcast_bytes):
    bodies = [" ".join(prose(60, i).split()) for i in range(8)] + ["Short."]
    rows = [(i, f"https://site.example/{i}", SITE.format(f"<p>{b}<p>{b}", i, "Read this much longer text next")) for i, b in enumerate(bodies)]
    assert Page(rows[-1][2]).main_text([]) != "Short.\n\nShort."  # alone, the teaser wins
    # One host holds nearly all pages; another one has a single page of its own make.
    rows.append((99, "http://user@Other.example:80/", "<p>Just</p> text<br>here <b>and</b>\n there"))
    found = extract_main_texts(pages(spark, rows), broadcast_bytes=broadcast_bytes)
    assert texts(found) == [f"{b}\n\n{b}" for b in bodies] + ["Just\n\ntext here and there"]


def test_markup_inside_an_article(spark):
    body = (
        "<nav>Menu</nav><article><header><h1>A &amp; B</h1></header><p>One&nbsp;<i>t</i>wo <a href='x'>link</a> &lt;b&gt; &#233;"
        "<script>if (a < b) '</p>'</script><p hidden>no</p><div class='share-buttons'>Share</div><ul><li>first<li>second</ul>"
        "<pre>a\n  b</pre><![odd[x]]><aside>Aside</aside><section>Last</section><footer>By me</footer></article><!-- never ends > "
    )
    found = extract_main_texts(pages(spark, [(1, None, body)]))
    assert texts(found) == ["A & B\n\nOne two link <b> é\n\nfirst\n\nsecond\n\na b\n\nLast"]


def test_odd_pages(spark):
    rows = [(1, "no url", None), (2, None, ""), (3, "http://h/", "   "), (4, "http://h/", "plain " * 100_000), (4, "http://h/", "<p>again"),
            (None, "http://h/", "<div>" * 5_000 + "deep"), (6, "http://h/", "<footer>only</footer>"), (7, "http://h/", "1 < 2 <b")]
    found = [tuple(r) for r in extract_main_texts(pages(spark, rows)).collect()]
    assert sorted((r[0] or 0, len(r[2]), r[3]) for r in found) == [(0, 4, 4), (1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 5, 5), (4, 599_999, 599_999), (6, 0, 0), (7, 5, 5)]
    assert extract_main_texts(pages(spark, [])).collect() == []


def test_given_pages_have_the_text_of_their_article(spark):
    given_pages = given(spark, "sf0.01", "pages")
    wanted = {}
    for row in given_pages.collect():
        article = re.search(r"<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        wanted[row["page_id"]] = "\n\n".join(filter(None, blocks))
    assert {r["page_id"]: r["text"] for r in extract_main_texts(given_pages).collect()} == wanted
