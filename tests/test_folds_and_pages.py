"""Ordered folds, the paged data source and the crawl queue with a horizon, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from functools import reduce

import pytest

from tablewright.operators.folds import fold_groups
from tablewright.sources.paged import Paging, read_listings
from tablewright.streaming import crawl_stream


@pytest.mark.parametrize("merge", [None, lambda a, b: a + b])
def test_fold_keeps_order(spark, merge):
    """Joining letters depends on their order; one made-up group holds most rows."""
    pick = random.Random(2)
    rows = [(pick.choice([1, 1, 1, 2, 2**60, None]), i % 97, i, pick.choice(["a", "b", None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t int, id int, v string").repartition(7)
    got = fold_groups(df, ["k"], ["t", "id"], ["v", "id"], str, lambda s, r: s + f"{r[0]}{r[1]};", lambda s: (s, len(s)), "s string, n int", merge).collect()
    want = {}
    for k, _, i, v in sorted(rows, key=lambda r: r[1:3]):
        want[k] = want.get(k, "") + f"{v}{i};"
    assert {r.k: (r.s, r.n) for r in got} == {k: (s, len(s)) for k, s in want.items()} and len(got) == len(want)


def test_fold_of_nothing(spark):
    df = spark.createDataFrame([], "k long, t int, v string")
    for merge in (None, max):
        assert fold_groups(df, ["k"], ["t"], ["v"], int, lambda s, r: s + 1, lambda s: (s,), "n int", merge).collect() == []


def test_pages_are_read_up_to_the_bound(spark):
    def fetch(url: str) -> str:
        """A made-up site on which one page fails."""
        if url.endswith("b?start=20"):
            raise TimeoutError("too slow")
        return f"body of {url}"

    pages = read_listings(spark, ["http://site/a", "http://site/b"], fetch, Paging(step=10, bound=45, pages_per_task=2))
    got = {(r.listing[-1], r.page_offset): (r.body, r.error) for r in pages.collect()}
    assert set(got) == {(s, o) for s in "ab" for o in (0, 10, 20, 30, 40)}
    assert got["b", 20] == (None, "TimeoutError: too slow") and got["a", 20] == ("body of http://site/a?start=20", None)
    assert pages.rdd.getNumPartitions() == 6
    assert read_listings(spark, [], fetch).count() == 0


def test_links_come_back_after_the_horizon(spark, tmp_path):
    """Made-up listings over two months, a file for each week, with a restart after every second file."""
    pick, start = random.Random(3), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    cell = lambda n: f'<td class="x TITLE"><a href="http://f/group/topic/{n}/">t</a><a href="http://f/group/topic/9/">other</a></td>'
    rows = []
    for page in range(400):
        at = start + dt.timedelta(hours=3.5 * page + pick.random())
        links = "".join(cell(pick.choice([1, 1, 2, pick.randint(10, 99)])) for _ in range(pick.randint(0, 4)))
        rows.append((page, "http://f/group/g/discussion?start=0", at, 200, f"<table><td class=title>none</td>{links}</table>"))
    last, times, want = {}, {}, set()
    for page, _, at, _, html in rows:
        for link, _ in crawl_stream.topic_links_of(html):
            if link not in last or at - last[link] >= dt.timedelta(days=7):
                last[link], times[link] = at, times.get(link, 0) + 1
                want.add((link, times[link], at.replace(tzinfo=None), page))
    schema = "page_id long, url string, fetched_at timestamp, http_status int, html string"
    for week in range(9):
        some = [r for r in rows if (r[2] - start).days // 7 == week]
        spark.createDataFrame(some, schema).coalesce(1).write.parquet(f"{tmp_path}/in/week={week}")
        if week % 2 == 0:
            crawl_stream.link_queue_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/state", crawl_stream.WEEK_SECONDS, files_per_trigger=1, state_partitions=2)
    got = [(r[0], r[1], r[2].replace(tzinfo=None), r[3]) for r in crawl_stream.queue_view(spark, f"{tmp_path}/out").collect()]
    assert len(got) == len(want) and set(got) == want and max(times.values()) > 5
