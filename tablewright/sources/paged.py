"""Read paged listings as a Spark data source, a task per range of pages."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "listing string, page_offset int, url string, body string, error string"


class PageRange(InputPartition):
    def __init__(self, listing: str, offsets: range):
        self.listing, self.offsets = listing, offsets


class Paging(NamedTuple):
    """Pages at 0, ``step``, 2 x ``step`` and so on up to ``bound``, ``pages_per_task`` to a task."""

    step: int = 25
    bound: int = 1000
    pages_per_task: int = 8

    def ranges(self, listing: str) -> Iterator[PageRange]:
        width = self.step * self.pages_per_task
        for low in range(0, self.bound + 1, width):
            yield PageRange(listing, range(low, min(low + width, self.bound + 1), self.step))


class _Reader(DataSourceReader):
    def __init__(self, listings: list[str], paging: Paging, fetch: Callable[[str], str]):
        self.listings, self.paging, self.fetch = listings, paging, fetch

    def partitions(self) -> list[PageRange]:
        return [r for listing in self.listings for r in self.paging.ranges(listing)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for offset in partition.offsets:
            url = f"{partition.listing}?start={offset}"
            try:
                yield partition.listing, offset, url, self.fetch(url), None
            except Exception as exc:  # a page that cannot be read is a row of its own, not the end of the listing
                yield partition.listing, offset, url, None, f"{type(exc).__name__}: {exc}"


def read_listings(spark: SparkSession, listings: Sequence[str], fetch: Callable[[str], str], paging: Paging = Paging()) -> DataFrame:
    """All pages of ``listings`` (addresses without a query), as ``listing, page_offset, url, body, error``.

    ``fetch`` turns the address of a page into its body.  It runs in the tasks and
    travels to them by pickling.  What it raises becomes the row's ``error``, with a NULL
    body.  Pages are fetched when the result is computed, again each time; store it to read them once.
    """

    if not listings:
        return spark.createDataFrame([], SCHEMA)

    class PagedListings(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_listings"

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _Reader(json.loads(self.options["listings"]), paging, fetch)

    spark.dataSource.register(PagedListings)
    return spark.read.format("paged_listings").option("listings", json.dumps(list(listings))).load()
