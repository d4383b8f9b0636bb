"""The crawler as streams: a link queue, with or without a horizon, and an image worker.

Pages arrive as Parquet files.  What must survive from one micro-batch to the next is
kept per link in Spark's state store, so the cost of a batch does not grow with the
age of the stream, and a restart from the checkpoint queues nothing twice:

* the queue remembers how often a link was queued, and when last.  The time is
  needed only until the horizon has passed; an event-time timer clears it then;
* the image worker remembers which topics are linked, and the images of pages that
  arrived before any listing that links to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tablewright.functions import urls
from tablewright.operators.web import is_listing
from tablewright.sources.html import parse_page
from tablewright.streaming import runner

SIGHTING_SCHEMA = "href string, fetched_at timestamp, fetched_us long, page_id long, pos int"
QUEUE_SCHEMA = "href string, queue_no long, queued_at timestamp, page_id long"
IMAGE_SCHEMA = "topic_url string, page_id long, figure_pos int, src string, suffix string"
#: Timers and several values per key need this state store.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
WEEK_SECONDS = 7 * 86400


def _first_inside(html: str, outer: str, word: str, inner: str, attr: str) -> Iterator[tuple[int, str, int]]:
    """For each ``outer`` element with class ``word`` its number, and ``attr`` and position of the first ``inner`` in it.

    Elements whose first ``inner`` has no such attribute, or an empty one, are numbered but left out.
    """
    rows = parse_page(html, keep=frozenset((outer, inner)), with_text=False).rows
    first: dict[int, tuple[str | None, int]] = {}
    for pos, tag, attrs, ancestors, _ in rows:
        if tag == inner:
            for around in ancestors:
                first.setdefault(around, (attrs.get(attr), pos))
    number = 0
    for pos, tag, attrs, _, _ in rows:
        if tag == outer and word in re.split(r"[ \t-\r]+", (attrs.get("class") or "").lower()):
            value, at = first.get(pos, (None, 0))
            if value:
                yield number, value, at
            number += 1


def topic_links_of(html: str) -> Iterator[tuple[str, int]]:
    """Address and position of the first anchor in each title cell of a listing page, if it leads to a topic."""
    for _, href, at in _first_inside(html, "td", "title", "a", "href"):
        if href.find("group/topic") > 0:
            yield href, at


def _sightings(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        columns = pages["html"], pages["fetched_at"], pages["fetched_us"], pages["page_id"]
        found = [(href, at, us, page, pos) for html, at, us, page in zip(*columns) for href, pos in topic_links_of(html)]
        yield pd.DataFrame(found, columns=["href", "fetched_at", "fetched_us", "page_id", "pos"]).astype({"fetched_at": pages["fetched_at"].dtype})


class LinkQueue(StatefulProcessor):
    """Queues a link when it is first seen, and again when ``horizon_us`` have passed since it was last queued."""

    def __init__(self, horizon_us: int | None):
        self.horizon_us = horizon_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.times = handle.getValueState("times", "n long")
        self.last = handle.getValueState("last", "us long")

    def _timer(self, queued_us: int) -> int:
        return (queued_us + self.horizon_us) // 1000 + 1

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        n = self.times.get()[0] if self.times.exists() else 0
        before = last = self.last.get()[0] if self.last.exists() else None
        if n and self.horizon_us is None:
            return
        for us, page_id, _ in sorted((r.fetched_us, r.page_id, r.pos) for r in rows):
            if last is None or self.horizon_us is not None and us - last >= self.horizon_us:
                n, last = n + 1, us
                yield Row(href=key[0], queue_no=n, queued_us=us, page_id=page_id)
        if last != before:
            self.times.update((n,))
            if self.horizon_us is not None:
                if before is not None:
                    self.handle.deleteTimer(self._timer(before))
                self.last.update((last,))
                self.handle.registerTimer(self._timer(last))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        self.last.clear()
        return iter(())

    def close(self) -> None:
        pass


def link_queue_stream(
    spark: SparkSession,
    pages_path: str,
    out_path: str,
    checkpoint: str,
    horizon_seconds: int | None = None,
    delay: str = "0 seconds",
    files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[dict]:
    """Queue the topic links of the listing pages available now; the queue goes to ``out_path`` batch folders.

    A link is queued once, or again whenever ``horizon_seconds`` have passed since it was
    last queued.  Pages must arrive in ``fetched_at`` order, give or take ``delay``; within a
    micro-batch they are put in order.  Where batches end, and a restart from the
    checkpoint, make no difference.
    """
    at = F.col("fetched_at").cast("timestamp")
    listings = _ok_pages(spark, pages_path, files_per_trigger).where(is_listing(F.col("url")))
    listings = listings.select("page_id", "html", at.alias("fetched_at"), F.unix_micros(at).alias("fetched_us"))
    horizon = None if horizon_seconds is None else horizon_seconds * 1_000_000
    queued = (
        listings.mapInPandas(_sightings, SIGHTING_SCHEMA)
        .withWatermark("fetched_at", delay)
        .groupBy("href")
        .transformWithState(LinkQueue(horizon), "href string, queue_no long, queued_us long, page_id long", "append", "eventTime")
    )
    out = queued.select("href", "queue_no", F.timestamp_micros("queued_us").alias("queued_at"), "page_id")
    return _run(out, out_path, checkpoint, state_partitions)


def _page_parts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of listing pages (``topic_url`` alone) and figures of all pages, as rows of ``IMAGE_SCHEMA``."""
    for pages in batches:
        found = []
        for page_id, url, listing, html in zip(pages["page_id"], pages["url"], pages["listing"], pages["html"]):
            if listing:
                found.extend((href, None, None, None, None) for href in {href for href, _ in topic_links_of(html)})
            for number, src, _ in _first_inside(html, "div", "topic-figure", "img", "src"):
                found.append((url, page_id, number, src, src.rsplit(".", 1)[-1]))
        parts = pd.DataFrame(found, columns=["topic_url", "page_id", "figure_pos", "src", "suffix"])
        yield parts.astype({"page_id": "Int64", "figure_pos": "Int32"})


class TopicImages(StatefulProcessor):
    """Passes on the images of a topic once a listing links to it; until then they wait."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.linked = handle.getValueState("linked", "yes boolean")
        self.waiting = handle.getListState("waiting", "page_id long, figure_pos int, src string, suffix string")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        image = lambda v: Row(topic_url=key[0], page_id=v[0], figure_pos=v[1], src=v[2], suffix=v[3])
        known, linked, held = self.linked.exists(), False, []
        for r in rows:
            if r.page_id is None:
                linked = True
            elif known or linked:
                yield image(tuple(r)[1:])
            else:
                held.append(tuple(r)[1:])
        if known or not linked:
            if held:
                self.waiting.appendList(held)
            return
        self.linked.update((True,))
        if self.waiting.exists():
            yield from map(image, list(self.waiting.get()))
            self.waiting.clear()
        yield from map(image, held)

    def close(self) -> None:
        pass


def page_assets_stream(
    spark: SparkSession,
    pages_path: str,
    out_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 4,
    state_partitions: int | None = None,
) -> list[dict]:
    """For each linked topic page, its images, as listings and pages arrive in any order."""
    pages = _ok_pages(spark, pages_path, files_per_trigger).select(
        "page_id", urls.drop_fragment(F.col("url")).alias("url"), is_listing(F.col("url")).alias("listing"), "html"
    )
    parts = pages.mapInPandas(_page_parts, IMAGE_SCHEMA)
    images = parts.groupBy("topic_url").transformWithState(TopicImages(), IMAGE_SCHEMA, "append", "none")
    return _run(images, out_path, checkpoint, state_partitions)


def _ok_pages(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    return runner.read_stream(spark, path, files_per_trigger).where((F.col("http_status") == 200) & F.col("html").isNotNull())


def _run(out: DataFrame, out_path: str, checkpoint: str, state_partitions: int | None) -> list[dict]:
    writer = out.writeStream.outputMode("append").foreachBatch(runner.batch_writer(out_path))
    return runner.run_until_done(writer, checkpoint, state_partitions=state_partitions, settings=STATE_STORE)


def queue_view(spark: SparkSession, out_path: str) -> DataFrame:
    return runner.read_batches(spark, out_path, QUEUE_SCHEMA).drop("batch_id")


def assets_view(spark: SparkSession, out_path: str) -> DataFrame:
    return runner.read_batches(spark, out_path, IMAGE_SCHEMA).drop("batch_id")
