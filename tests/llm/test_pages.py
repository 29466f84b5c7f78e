"""Main text and archives of web pages; all pages are made up for the tests."""

from __future__ import annotations

import hashlib

from riskloom.llm.html_text import extract, main_text
from riskloom.llm.warc import page_of, read_captures, write_archives
from riskloom.session import new_run_dir

SCHEMA = "page_id long, url string, html string"
PLAIN = """<html><head><title>T</title><script>if (a<b) { x = "</p>"; }</script><style>p{}</style></head><body>
<header><a href="/">Site</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">We use cookies</div>
<div class="wrap"><div class="post post-17"><h1>Title &amp; more</h1><p>First   <b>bold</b> text &lt;here&gt;<p>Second<br>line&nbsp;two
<div class="ad">Buy</div><ul><li>one<li>two</ul><blockquote>Quote</blockquote></div>
<aside>Aside</aside><div id="comments"><p>A reader's comment that is rather long, longer than the article itself even, to be sure of it.</p></div></div>
<form><p>Search</p></form><footer>&copy; Site</footer></body></html>"""
TEXT = "Title & more\n\nFirst bold text <here>\n\nSecond line two\n\none\n\ntwo\n\nQuote"


def test_article_without_the_rest():
    assert extract(PLAIN) == TEXT
    semantic = "<body><nav>x</nav><article><header><h1>Title</h1></header><p>Text<!-- <p>no --></article><p>after</body>"
    assert extract(semantic) == "Title\n\nText"
    assert [extract(x) for x in ("", "just text", "<p", "a < b > c", "<div title='x", "<script>never closed")] == [
        "", "just text", "<p", "a < b > c", "<div title='x", ""]
    deep = "<div>" * 20_000 + "deep" + "</div>" * 20_000
    assert extract(deep) == "deep"


def test_wrappers_named_like_side_parts_keep_the_article():
    article, text = "<h1>Title</h1><p>The whole story of the day.</p><p>Its end.</p>", "Title\n\nThe whole story of the day.\n\nIts end."
    side = "<div class=sidebar>Most read</div><div id=comments><p>First!</p></div>"
    for page in (f'<div class="content has-sidebar"><article>{article}</article>{side}</div>', f"<form id=f>{article}{side}</form>",
                 f'<form><div class="layout-sidebar">{article}</div>{side}</form>', f'<div class="post no-comments">{article}</div>{side}',
                 f'<div class="related-layout"><main>{article}</main></div>{side}'):
        assert extract(f"<body><nav>Menu</nav>{page}<footer>Site</footer></body>") == text, page


def test_article_parts_with_telling_names_stay():
    inside = ["<h2 id=related-work>Related work</h2>", "<h2 id=menu>The menu</h2>", "<section id=social-impact><p>Impact</p></section>",
              "<div class=share-price-table><p>Shares</p></div>", "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p>"]
    beside = ["<div class=adsbygoogle>Buy</div>", "<div class='alert alert-info'>Mind this</div>", "<div class=relatedPosts>More</div>",
              "<ul class=share-buttons><li>Share</ul>", "<div id=comments>First!</div>", "<div role=alert>Old browser</div>"]
    page = "<body><article><h1>Title</h1><p>Text of the article.</p>" + "".join(map("".join, zip(inside, beside))) + beside[-1] + "</article></body>"
    assert extract(page) == "Title\n\nText of the article.\n\nRelated work\n\nThe menu\n\nImpact\n\nShares\n\nSo x=2"


def test_parts_of_an_article_stay_together():
    intro, story = "How it all began. " * 6, "How it went on. " * 4
    for head in ("<h1>Title</h1>", "<h2>Title</h2>"):
        page = f"<body><div class=content><div class=intro>{head}<p>{intro}</p></div><div class=story><p>{story}</p></div></div></body>"
        assert extract(page) == f"Title\n\n{intro.strip()}\n\n{story.strip()}"
    sections = f"<body><article><p>{intro}</p></article><article><p>{story}</p></article></body>"
    assert extract(sections) == f"{intro.strip()}\n\n{story.strip()}"


def test_pages_of_a_host_agree(spark):
    page = "<body><div class=teaser{}><p>{}</p></div><div class=story><h2>Head</h2><p>{}</p></div></body>"
    rows = [(i, f"http://News.example/{i}", page.format(i, "Read this too", "Some words of the story. " * 9)) for i in range(5)]
    rows += [(5, "http://news.example:80/5", page.format(5, "A teaser that is much longer than its story. " * 3, "Short.")),
             (6, "http://news.example/6", "<p>Other page</p>"), (7, None, PLAIN), (8, "no host", None), (8, "no host", None)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as host", "2 as path")).collect()}
    assert got[5] == "Head\n\nShort." and got[6] == "Other page" and got[7] == TEXT and got[8] == ""
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é 中\r\n\r\nWARC/1.1\r\n" * 30
    rows = [(4, "http://a.example/x?y", long), (2, "http://a.example/2\r\nWARC-Type: x", long), (9, None, long), (5, "http://b.example", "short"),
            (6, "http://b.example", "short"), (7, "http://b.example", None), (8, "", ""), (11, "http://c.example", long + " "),
            (12, "http://c.example", "z" * 2_000_000), (13, "http://d.example", "twice" * 50), (13, "http://d.example", "twice" * 50)]
    for table in (rows, []):
        path = new_run_dir(spark, "archives")
        write_archives(spark.createDataFrame(table, SCHEMA).repartition(3).selectExpr("*", "1 as digest"), path, archive_bytes=10_000)
        captures = read_captures(spark, path)
        got = sorted((r["page_id"], r["response"]["payload_bytes"], r["response"]["payload_digest"], r["response"]["type"], r["first"])
                     for r in captures.withColumn("first", page_of(captures["response.refers_to"])).collect())
        payload = lambda html: (html or "").encode()
        assert got == sorted((i, len(payload(h)), hashlib.sha256(payload(h)).hexdigest(), "revisit" if i in (4, 9) else "response",
                              2 if i in (4, 9) else None) for i, _, h in table)
    assert captures.columns == ["page_id", "url", "request", "response", "metadata"]
