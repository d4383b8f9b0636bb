"""Element table rules, URL resolution and glob patterns on small made-up pages."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tablewright.sources import html
from tablewright.sources.html import parse_page

# Made-up page with the awkward cases: upper-case tags, a valueless attribute,
# markup inside a comment and a script, an unclosed paragraph and a stray end tag.
AWKWARD = (
    "<HTML><body><!-- <img src='hidden.jpg'> -->"
    "<DIV CLASS='Topic-Figure x'><IMG SRC='a.jpg'><img src='b.jpg'></div>"
    "<script>var s = '</p><b>';</script>"
    "<p>one<p>two</span></p>"
    "<input disabled><td class='title'><A HREF='/group/topic/1/'>x &amp; y</A><a href='z'>z</a></td>"
    "</body></html>"
)


def test_tree_rules():
    rows = parse_page(AWKWARD).rows
    tags = [r[1] for r in rows]
    assert "b" not in tags  # markup inside the script body is text
    assert tags.count("img") == 2  # the commented-out image is not markup
    div = next(r for r in rows if r[1] == "div")
    img_a = next(r for r in rows if r[1] == "img")
    assert div[0] in img_a[3]
    assert div[2]["class"] == "Topic-Figure x"
    inp = next(r for r in rows if r[1] == "input")
    assert inp[2] == {"disabled": None}
    first_p, second_p = [r for r in rows if r[1] == "p"]
    assert first_p[0] in second_p[3]  # the unclosed paragraph holds the second
    anchor = next(r for r in rows if r[1] == "a")
    assert anchor[2]["href"] == "/group/topic/1/" and anchor[4] == "x & y"


# Reference resolution examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_CASES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", ";x": "http://a/b/c/;x",
    "g;x": "http://a/b/c/g;x", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/",
    "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
    "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.",
    ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g",
}


def test_robots_filter_against_sql(spark, sf_dir, duck):
    from tablewright.plans import crawl
    from tests.oracle import assert_same

    assert_same(crawl.robots_filter(spark, sf_dir), duck, crawl.ROBOTS_FILTER_SQL)


def test_robots_matches_robotparser(spark):
    import urllib.robotparser

    from tablewright.functions import robots
    from pyspark.sql import functions as F

    text = "User-agent: Spider\nDisallow: /a\n\nUser-agent: *\nAllow: /x/y\nDisallow: /x\nDisallow: /q?z\n"
    urls = ["http://h/a/b", "http://h/x/y/z", "http://h/x/w", "http://h/q?z=1", "http://h/", "http://h", "http://h/b#f"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    for agent in ["Spider/2.0", "other"]:
        rp = urllib.robotparser.RobotFileParser()
        rp.parse(text.splitlines())
        allowed, _ = robots.decide(F.col("url"), robots.rules_for(robots.parse_groups(text), agent))
        got = [r.a for r in df.select(allowed.alias("a")).collect()]
        assert got == [rp.can_fetch(agent, u) for u in urls], agent


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_refetch_changes_against_sql(spark, folder):
    import os

    from tablewright.plans import crawl
    from tests.oracle import assert_same, duck_connection

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = crawl.page_refetch_changes(spark, path)
    assert_same(got, duck_connection(path), crawl.PAGE_REFETCH_CHANGES_SQL)
    assert got.count() > 0
