"""A SQL table function that expands a page into one row per anchor.

Registered with ``spark.udtf.register`` so SQL users can write
``SELECT ... FROM pages, LATERAL page_anchors(page_id, html)``.  Each call
handles one whole page, so the per-row overhead is per page, not per
anchor.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from tablewright.sources.html import parse_page

FUNCTION_NAME = "page_anchors"
_SPACES = re.compile(r"\s+")


@udtf(returnType="page_id bigint, anchor_pos int, href string, text string")
class PageAnchors:
    """Every ``a`` element with an href, numbered from 0 in document order."""

    def eval(self, page_id: int, html: str):
        if html is None:
            return
        n = 0
        for _, _, attrs, _, text in parse_page(html, keep=frozenset(["a"])).rows:
            if "href" not in attrs:
                continue
            yield page_id, n, attrs["href"], _SPACES.sub(" ", text).strip()
            n += 1


def register_anchor_function(spark: SparkSession) -> str:
    spark.udtf.register(FUNCTION_NAME, PageAnchors)
    return FUNCTION_NAME
