"""Main text of small pages, line differencing, and block lists over time."""

import datetime as dt
import random

from ledgerkit.llm import page_text, url_lists

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div><article><h1>Head &amp; line</h1>
<p><b>One<br>two   three</p><p>fo<i>ur</i>&nbsp;</p><div class="comments">Nice!</div></article><footer>&copy; X</footer>"""


def test_article_and_neighbour(spark):
    plain = "<div>Site name</div><p>{}</p><div>All rights reserved</div>"
    rows = [(1, "http://a.com/1?x", ARTICLE), (2, "http://b.com/p/1", plain.format("first")), (3, "http://b.com/p/2", plain.format("second")),
            (4, "http://b.com/p/3", None), (5, None, ""), (6, "http://b.com/p/4", "x" * 200000), (6, "http://b.com/p/4", "x" * 200000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as id", "'h' as host").coalesce(1)
    texts = [(r.page_id, r.text) for r in page_text.extract_text(pages).collect()]
    assert dict(texts)[1] == "Head & line One two three four"
    assert "second" in dict(texts)[3] and dict(texts)[4] == dict(texts)[5] == ""
    assert texts.count((6, "x" * 200000)) == 2
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_every_page_meets_its_nearest_differing_page(spark):
    plain = "<div>Site</div><p>{}</p><div>Rights</div>"
    texts = {"a.com/": "home", "a.com/n/1": "one", "a.com/n/2": "copy", "a.com/n/3": "copy", "a.com/n/4": "copy", "a.com/n/5": "copy", "b.com/1": "same", "b.com/2": "same", "b.com/3": "last"}
    rows = [(i, f"http://{url}", plain.format(text)) for i, (url, text) in enumerate(texts.items())] + [(9, "http://c.com/", plain.format("alone"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    adaptive, parts = (spark.conf.get(f"spark.sql.{x}") for x in ("adaptive.enabled", "shuffle.partitions"))
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for n in (1, 3, 10):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
            assert got == dict(enumerate(texts.values())) | {9: "Site alone Rights"}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_layout_names_and_open_heads_keep_the_article():
    article = "<article class='post share'><p>Text</p><div class='share'>Send</div></article>"
    for page in (f"<html class='no-sidebar'><body class='right-sidebar'><nav>Menu</nav>{article}", f"<body><main id='menu'>{article}</main>",
                 f"<body><div class='has-sidebar'><main>{article}</main><div>Next</div></div>",
                 "<body><div class='has-sidebar'><article>Text</article></div><footer>X</footer>",
                 f"<head><title>T</title><meta charset='utf-8'><body>{article}", f"<head><title>T</title><style>p{{}}</style>{article}"):
        assert page_text.page_lines(page) == (["Text"], []), page


def test_markup_within_an_article():
    cases = {
        "<p>a</p><svg/><p>b</p>": "a b",
        "<p>a</p><svg-icon>c</svg-icon><title-bar></title-bar><p>b</p>": "a c b",
        "<p>a</p><svg><title>No</title></svg><svg><path d='M0'/></svg><p>b</p>": "a b",
        "<section id='related-work'>a</section><p class='social-history'>b</p>": "a b",
        "<p>a</p><article>No</article><ol class='commentlist'><li>No</ol><div id='disqus_thread'>No</div><p>b</p>": "a b",
        "<p>fo<img src=x>ur": "four",
        '<p class=x">Hello<p title="a>b">you': "Hello you",
        "<p>a</p><noscript>open": "a",
    }
    for inside, text in cases.items():
        lines, _ = page_text.page_lines(f"<title-bar>Bar</title-bar><article>{inside}</article><article class='comment'>No</article>")
        assert " ".join(lines) == text, inside


def test_shared_lines_are_a_longest_common_subsequence():
    pick = random.Random(1)
    for _ in range(300):
        a, b = (pick.choices("abcd", k=pick.randint(0, 9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                best[i + 1][k + 1] = best[i][k] + 1 if x == y else max(best[i][k + 1], best[i + 1][k])
        assert len(page_text.without_shared(a, b)) == len(a) - best[-1][-1]


def test_lists_as_they_stood(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("spam", "Bad.com", day(5), True), ("spam", "bad.com", day(10), False), ("own", "ok.org/x/", day(3), True),
               ("own", "ok.org/x", day(3), True), ("own", None, day(1), True), ("tie", "t.net", day(4), False), ("tie", "t.net", day(4), True)]
    captures = [(1, "http://www.bad.com/a?b", day(4)), (2, "http://www.BAD.com:80/a", day(5)), (3, "https://bad.com", day(10)), (4, "http://ok.org/x/y#z", day(9)),
                (5, "http://ok.org/xy", day(9)), (6, None, day(9)), (7, "http://bad.com", None), (8, "http://notbad.com/", day(6)), (9, "http://t.net/", day(4))]
    entries = spark.createDataFrame(entries, "list string, entry string, changed_at timestamp, active boolean")
    captures = spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp").selectExpr("*", "'x' as entry", "1 as list")
    got = {r.capture_id: r.lists for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {1: [], 2: ["spam"], 3: [], 4: ["own"], 5: [], 6: [], 7: [], 8: [], 9: ["tie"]}
    assert not any(r.blocked for r in url_lists.judge_captures(captures, entries.limit(0)).collect())
