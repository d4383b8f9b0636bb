"""Jobs that call out: per-key enrichment, the paged listing source and the image store.

Outside calls run in Arrow batches on executors, once per distinct key or URL,
and their failures become values on rows; nothing is fetched on the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.calls import call_per_key
from tablewright.functions.timecols import MICROS_PER_DAY, utc_timestamp
from tablewright.plans import crawl
from tablewright.sources.tables import new_output_path, read_table, write_parquet

# Funnel stage of each event type; an unknown type is an error of the lookup.
FUNNEL_STAGES = {"view": 1, "click": 2, "signup": 3, "purchase": 4}
LISTING_STEP = 25
LISTING_BOUND = 1000

# First bytes of image formats, in hexadecimal.
IMAGE_HEADERS = [
    ("jpeg", "^FFD8FF"),
    ("png", "^89504E470D0A1A0A"),
    ("gif", "^47494638"),
    ("bmp", "^424D"),
    ("webp", "^52494646.{8}57454250"),
]


def funnel_stage(event_type: str) -> dict:
    """A lookup standing in for an outside service: the funnel stage of an event type."""
    return {"stage": FUNNEL_STAGES[event_type]}


def enrich_by_key(spark: SparkSession, source: str, fn: Callable[..., dict] = funnel_stage) -> DataFrame:
    """Events with the answer of ``fn`` for their event type, called once per distinct type."""
    events = read_table(spark, source, "events").select("event_id", "user_id", "event_type")
    return call_per_key(events, ["event_type"], fn, [("stage", "int")])


def paged_listing_source(
    spark: SparkSession, source: str, step: int = LISTING_STEP, bound: int = LISTING_BOUND
) -> DataFrame:
    """The listing pages of every group at offsets 0, step, 2 x step, ... up to ``bound``.

    Offsets are generated per group and looked up in the crawl store (the
    latest successful fetch of each URL); an offset never fetched gives no row.
    """
    pages = crawl.ok_pages(spark, source)
    listing = F.regexp_extract("url", r"^(.*/group/[^/]+/discussion)\?start=\d+$", 1)
    groups = pages.select(listing.alias("base")).where(F.col("base") != "").distinct()
    wanted = groups.select(
        "base", F.explode(F.sequence(F.lit(0), F.lit(bound), F.lit(step))).alias("page_offset")
    ).withColumn("url", F.concat("base", F.lit("?start="), F.col("page_offset").cast("string")))
    latest = pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("p")
    )
    return wanted.join(latest, "url").select(
        F.regexp_extract("base", r"/group/([^/]+)/discussion$", 1).alias("group_name"),
        "page_offset", "url", F.col("p.page_id").alias("page_id"), F.col("p.fetched_at").alias("fetched_at"),
        F.length("p.html").alias("html_chars"),
    )


def _fetch_batches(batches, fetch):
    for pdf in batches:
        contents, errors = [], []
        for url in pdf["url"]:
            try:
                contents.append(fetch(url))
                errors.append(None)
            except Exception as exc:  # an unreachable image is recorded, not fatal
                contents.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        out = pdf.copy()
        out["content"] = contents
        out["error"] = errors
        yield out


def store_assets(images: DataFrame, fetch: Callable[[str], bytes], path: str) -> DataFrame:
    """Fetch each distinct image URL once and store its bytes with suffix and first source page.

    ``images`` has (src, suffix, page_id, topic_url); relative sources are
    resolved against the topic URL first.
    """
    from tablewright.functions import urls

    absolute = images.select(
        urls.drop_fragment(urls.resolve(F.col("topic_url"), F.col("src"))).alias("url"), "suffix", "page_id"
    )
    once = absolute.groupBy("url").agg(
        F.min_by(F.struct("page_id", "suffix"), F.col("page_id")).alias("first")
    ).select("url", F.col("first.suffix").alias("suffix"), F.col("first.page_id").alias("page_id"))
    fetched = once.mapInPandas(
        lambda it: _fetch_batches(it, fetch),
        "url string, suffix string, page_id bigint, content binary, error string",
    )
    return write_parquet(fetched, path)


def fetched_images(spark: SparkSession, source: str) -> DataFrame:
    """Bytes of the topic images, once per image URL, from the newest fetch that returned an image.

    Answers that are empty or no image (error pages with status 200) do not count;
    images never fetched are left out.  Returns what was stored.
    """
    images = crawl.topic_image_crawl(spark, source).groupBy(F.col("src").alias("url")).agg(
        F.min("page_id").alias("page_id"), F.first("suffix").alias("suffix")
    )
    head = F.hex(F.substring("body", 1, 12))
    kind = F.coalesce(*[F.when(head.rlike(pattern), F.lit(name)) for name, pattern in IMAGE_HEADERS])
    fetches = read_table(spark, source, "image_fetches").where("http_status = 200").withColumn("format", kind).where("format is not null")
    newest = fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("f")).select("url", "f.fetch_id")
    assets = fetches.join(newest, ["url", "fetch_id"], "left_semi").join(images, "url").select(
        "url", "page_id", "suffix", "format", "fetch_id", "fetched_at", F.sha2("body", 256).alias("sha256"), F.length("body").cast("long").alias("n_bytes"), "body"
    )
    return write_parquet(assets, new_output_path(spark, "fetched_images", "assets"))


def storage_age(spark: SparkSession, source: str, as_of: str = "2024-03-29 00:00:00") -> DataFrame:
    """Size times age in years of 365 days per file, cut to an integer, with a total per folder (``file_id`` NULL).

    Files without size or time have NULL and add nothing to the total.
    """
    years = (F.unix_micros(utc_timestamp(as_of)) - F.unix_micros("modified_at")) / (365 * MICROS_PER_DAY)
    files = read_table(spark, source, "stored_files").select("folder", "file_id", "name", (F.col("size_bytes") * years).cast("long").alias("byte_years"))
    totals = files.groupBy("folder").agg(F.sum("byte_years").alias("byte_years"))
    return files.unionByName(totals, allowMissingColumns=True)


ENRICH_BY_KEY_SQL = """
SELECT event_id, user_id, event_type,
       CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'signup' THEN 3 WHEN 'purchase' THEN 4 END AS stage,
       CASE WHEN event_type IS NULL OR event_type NOT IN ('view', 'click', 'signup', 'purchase')
            THEN 'KeyError: ' || CASE WHEN event_type IS NULL THEN 'None' ELSE '''' || event_type || '''' END END AS error
FROM events
"""

PAGED_LISTING_SOURCE_SQL = r"""
WITH ok AS (
  SELECT * FROM crawl_pages WHERE http_status = 200 AND html IS NOT NULL
), g AS (
  SELECT DISTINCT regexp_extract(url, '^(.*/group/[^/]+/discussion)\?start=\d+$', 1) AS base FROM ok
), w AS (
  SELECT base, unnest(range(0, 1001, 25)) AS page_offset FROM g WHERE base <> ''
), latest AS (
  SELECT url, arg_max(struct_pack(page_id := page_id, fetched_at := fetched_at, html := html), (fetched_at, page_id)) AS p
  FROM ok GROUP BY url
)
SELECT regexp_extract(base, '/group/([^/]+)/discussion$', 1) AS group_name, CAST(page_offset AS INTEGER) AS page_offset,
       w.base || '?start=' || CAST(page_offset AS VARCHAR) AS url, p.page_id, p.fetched_at, CAST(length(p.html) AS INTEGER) AS html_chars
FROM w JOIN latest ON latest.url = w.base || '?start=' || CAST(page_offset AS VARCHAR)
"""

STORAGE_AGE_SQL = """
WITH f AS (
  SELECT folder, file_id, name,
         CAST(trunc(size_bytes * ((epoch_us(TIMESTAMP '2024-03-29') - epoch_us(modified_at)) / (365 * 86400000000))) AS BIGINT) AS byte_years
  FROM stored_files
)
SELECT * FROM f UNION ALL SELECT folder, NULL, NULL, sum(byte_years) FROM f GROUP BY folder
"""
