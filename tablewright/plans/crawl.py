"""Jobs over crawled pages: link queues, image catalogues, draw results, link tables, census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import collapse_spaces, strip_ws
from tablewright.functions.timecols import utc_timestamp
from tablewright.functions import urls
from tablewright.operators import web
from tablewright.plans.directory import rank_within
from tablewright.operators.scan import global_row_number
from tablewright.sources import html
from tablewright.sources.tables import cut_lineage, new_output_path, read_table, write_parquet

FRONTIER_CUTOFF = "2024-03-15 00:00"
GLOB_PATTERNS = [
    "*://board.example.test/group/topic/*",
    "*lottery*/draw/20240[0-4]?.html",
    "*?start=[!0]*",
]


def ok_pages(spark: SparkSession, source: str) -> DataFrame:
    """Fetched pages with status 200 and a body; the filter reaches the Parquet scan."""
    return read_table(spark, source, "crawl_pages").where(
        (F.col("http_status") == 200) & F.col("html").isNotNull()
    )


def html_select(spark: SparkSession, source: str, tag: str = "div", word: str = "topic-figure") -> DataFrame:
    """Elements by tag and class word, numbered per page in document order."""
    els = html.elements(ok_pages(spark, source), tags=[tag], with_text=False)
    hits = web.number_within_page(web.with_class(els, tag, word), "elem_pos")
    return hits.select("page_id", "elem_pos", F.col("attrs")["class"].alias("class_attr"))


def _listing_sightings(pages: DataFrame) -> DataFrame:
    listings = pages.where(web.is_listing(F.col("url")))
    els = html.elements(listings, tags=["td", "a"], with_text=False)
    return web.topic_link_sightings(listings, els)


def topic_links(spark: SparkSession, source: str) -> DataFrame:
    """Topic links of listing pages, once each, in fetch-queue order, with sighting counts."""
    sightings = _listing_sightings(ok_pages(spark, source))
    order = F.struct("fetched_at", "page_id", "pos")
    firsts = sightings.groupBy("href").agg(
        F.min_by(F.struct("page_id", "fetched_at", "pos"), order).alias("f"),
        F.count(F.lit(1)).alias("times_seen"),
    ).select(
        "href", F.col("f.page_id").alias("first_page_id"), F.col("f.fetched_at").alias("first_seen"),
        F.col("f.pos").alias("_pos"), "times_seen",
    )
    numbered = global_row_number(firsts, [F.col("first_seen"), F.col("first_page_id"), F.col("_pos")], "queue_pos")
    return numbered.select("href", "first_page_id", "first_seen", "queue_pos", "times_seen")


def _new_links(pages: DataFrame) -> DataFrame:
    sightings = _listing_sightings(pages)
    return sightings.select(urls.drop_fragment(urls.resolve(F.col("url"), F.col("href"))).alias("url")).distinct()


def crawl_frontier(spark: SparkSession, source: str) -> DataFrame:
    """One crawl round: links not visited before, and the enlarged visited set (written)."""
    pages = read_table(spark, source, "crawl_pages")
    cutoff = utc_timestamp(FRONTIER_CUTOFF)
    visited = pages.where(F.col("fetched_at") < cutoff).select(urls.drop_fragment(F.col("url")).alias("url")).distinct()
    fresh = _new_links(
        pages.where((F.col("fetched_at") >= cutoff) & (F.col("http_status") == 200) & F.col("html").isNotNull())
    )
    both = visited.select("url", F.lit(True).alias("_v"), F.lit(False).alias("_n")).unionByName(
        fresh.select("url", F.lit(False).alias("_v"), F.lit(True).alias("_n"))
    )
    out = both.groupBy("url").agg(
        (F.bool_or("_n") & ~F.bool_or("_v")).alias("is_new")
    )
    return write_parquet(out, new_output_path(spark, "crawl_frontier", "visited"))


def _figures(pages: DataFrame) -> DataFrame:
    els = html.elements(pages, tags=["div", "img"], with_text=False)
    figs = web.number_within_page(web.with_class(els.where(F.col("tag") == "div"), "div", "topic-figure"), "figure_pos")
    imgs = els.where(F.col("tag") == "img").select("page_id", "pos", "ancestors", F.col("attrs")["src"].alias("src"))
    first = web.first_inside(figs.select("page_id", "pos", "figure_pos"), imgs, "img_")
    kept = first.where(F.col("img_src").isNotNull() & (F.length("img_src") > 0))
    return kept.select(
        "page_id", "figure_pos", F.col("img_src").alias("src"),
        F.substring_index(F.col("img_src"), ".", -1).alias("suffix"),
    )


def topic_images(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Images of the fetched topic pages whose URL (without fragment) is a kept link."""
    topics = pages.select("page_id", "html", urls.drop_fragment(F.col("url")).alias("topic_url")).join(
        links.select(F.col("href").alias("topic_url")).distinct(), "topic_url", "left_semi"
    )
    figs = _figures(topics.select("page_id", "html"))
    return figs.join(topics.select("page_id", "topic_url"), "page_id").select(
        "topic_url", "page_id", "figure_pos", "src", "suffix"
    )


def topic_image_crawl(spark: SparkSession, source: str) -> DataFrame:
    """Whole crawl: listing links, deduplicated, then images of the fetched topic pages.

    Writes the visited link set and the image catalogue; returns the catalogue.
    """
    pages = ok_pages(spark, source)
    links = topic_links(spark, source)
    write_parquet(links, new_output_path(spark, "topic_image_crawl", "visited"))
    catalogue = topic_images(pages, links)
    return write_parquet(catalogue, new_output_path(spark, "topic_image_crawl", "images"))


def _amount_text(c: Column) -> Column:
    """Text after the last space, cut at the first 元."""
    return F.substring_index(F.substring_index(c, " ", -1), "元", 1)


def _draw_fields(spark: SparkSession, source: str) -> DataFrame:
    pages = ok_pages(spark, source).where(F.instr(F.col("url"), "/draw/") > 0)
    els = html.elements(pages, tags=["b", "span"])
    per_page = els.groupBy("page_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("tag") == "b", F.struct("pos", "text")))).alias("bs"),
        F.array_sort(F.collect_list(F.when(F.col("tag") == "span", F.struct("pos", "text")))).alias("spans"),
        F.array_sort(
            F.collect_list(F.when((F.col("tag") == "span") & F.array_contains(web.class_words(), "red"), F.struct("pos", "text")))
        ).alias("reds"),
        F.array_sort(
            F.collect_list(F.when((F.col("tag") == "span") & F.array_contains(web.class_words(), "blue"), F.struct("pos", "text")))
        ).alias("blues"),
    )
    per_page = pages.select("page_id").join(per_page, "page_id", "left")
    return per_page.select(
        "page_id",
        strip_ws(nth("bs", 1)).alias("issue"),
        strip_ws(nth("bs", 2)).alias("draw_date"),
        F.transform(F.coalesce(F.col("reds"), F.array()), lambda s: s["text"]).alias("red_balls"),
        F.transform(F.coalesce(F.col("blues"), F.array()), lambda s: s["text"]).alias("blue_balls"),
        _amount_text(nth("spans", 19)).alias("sales_text"),
        _amount_text(nth("spans", 20)).alias("pool_text"),
    )


def nth(arr: str, i: int) -> Column:
    """Text of the i-th (from 1) element of a position-sorted list, NULL when absent."""
    return F.try_element_at(F.col(arr), F.lit(i))["text"]


def shown(c: Column) -> Column:
    """A value as the scraper prints it: NULL becomes the word None."""
    return F.coalesce(c, F.lit("None"))


def _to_amount(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("decimal(18,2)")


def draw_results(spark: SparkSession, source: str) -> DataFrame:
    """Issue, date, ball lists and the two amounts of every fetched draw page."""
    f = _draw_fields(spark, source)
    return f.select(
        "page_id", "issue", "draw_date", "red_balls", "blue_balls",
        _to_amount(F.col("sales_text")).alias("sales_amount"),
        _to_amount(F.col("pool_text")).alias("pool_amount"),
    )


def draw_ball_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per ball, how often it was drawn, when last, and how many draws it has been missing since.

    Of several pages with one issue the latest counts.
    """
    times = ok_pages(spark, source).select("page_id", "fetched_at")
    pages = _draw_fields(spark, source).where(F.col("issue").rlike("^[0-9]{1,18}$")).join(times, "page_id")
    latest = pages.groupBy(F.col("issue").cast("long").alias("issue")).agg(
        F.max_by(F.struct(F.col("red_balls").alias("red"), F.col("blue_balls").alias("blue")), F.struct("fetched_at", "page_id")).alias("balls")
    )
    draws = cut_lineage(global_row_number(latest, ["issue"], "draw_no"), "draw_ball_stats")
    total = draws.count()
    names = lambda c: F.array_distinct(F.filter(F.transform(f"balls.{c}", strip_ws), lambda b: b != ""))
    drawn = [draws.select("issue", "draw_no", F.lit(c).alias("colour"), F.explode(names(c)).alias("ball")) for c in ("red", "blue")]
    return drawn[0].unionByName(drawn[1]).groupBy("colour", "ball").agg(
        F.count(F.lit(1)).alias("draws"), (F.count(F.lit(1)) / F.lit(total)).alias("share"),
        F.max("issue").alias("last_issue"), (F.lit(total) - F.max("draw_no")).cast("long").alias("missing"),
    )


def url_uuid(url: Column) -> Column:
    """Version-5 UUID of a URL in the URL namespace."""
    h = F.sha1(F.concat(F.unhex(F.lit("6ba7b8119dad11d180b400c04fd430c8")), F.encode(url, "UTF-8")))
    variant = F.substring(F.lit("89ab"), F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1, F.lit(1))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )


def topic_archive(spark: SparkSession, source: str) -> DataFrame:
    """All crawled topics under a stable id: newest good copy, title, images, fetches and versions; written as a table."""
    url = urls.drop_fragment(F.col("url"))
    site = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*", 0)
    fetches = read_table(spark, source, "crawl_pages").where(urls.url_path(F.col("url")).startswith("/group/topic/")).select(
        F.concat(F.lower(site), F.substring(url, F.length(site) + 1, F.length(url))).alias("topic_url"), "page_id", "fetched_at",
        F.when(F.col("http_status") == 200, F.sha2("html", 256)).alias("version"),
    )
    good = F.when(F.col("version").isNotNull(), F.struct("fetched_at", "page_id"))
    topics = fetches.groupBy("topic_url").agg(
        F.max(good).alias("newest"), F.count(F.lit(1)).alias("fetches"), F.count_distinct("version").alias("versions")
    ).where("newest is not null").select("topic_url", "newest.page_id", "newest.fetched_at", "fetches", "versions")
    topics = cut_lineage(topics, "topic_archive")
    pages = ok_pages(spark, source).join(topics.select("page_id"), "page_id", "left_semi")
    titles = html.elements(pages, tags=["title"]).groupBy("page_id").agg(F.min_by("text", "pos").alias("title"))
    images = _figures(pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("images"))
    archive = topics.join(titles, "page_id", "left").join(images, "page_id", "left").select(
        "topic_url", url_uuid(F.col("topic_url")).alias("topic_uuid"), "page_id", "fetched_at", collapse_spaces(F.col("title")).alias("title"),
        F.coalesce("images", F.lit(0)).cast("int").alias("images"), "fetches", "versions",
    )
    return write_parquet(archive, new_output_path(spark, "topic_archive", "archive"))


def draw_summary_lines(spark: SparkSession, source: str) -> DataFrame:
    """One printable summary line per draw page; missing values print as None."""
    f = _draw_fields(spark, source)
    balls = F.concat(F.array_join("red_balls", " "), F.lit("-"), F.array_join("blue_balls", ""))
    line = F.concat(
        F.lit("第["), shown(F.col("issue")), F.lit("]期 开奖时间["), shown(F.col("draw_date")),
        F.lit("] 号码["), balls, F.lit("] 本期销量["), shown(F.col("sales_text")),
        F.lit("] 奖池金额["), shown(F.col("pool_text")), F.lit("]"),
    )
    return f.select("page_id", line.alias("line"))


def link_resolve(spark: SparkSession, source: str) -> DataFrame:
    """Absolute link table of page anchors: resolved URL, parts, lower-cased host, no fragment."""
    pages = ok_pages(spark, source)
    anchors = web.anchor_rows(html.elements(pages, tags=["a"], with_text=False))
    anchors = anchors.join(pages.select("page_id", F.col("url").alias("base")), "page_id")
    href = F.col("href")
    skip = (strip_ws(href) == "") | F.lower(strip_ws(href)).rlike("^(javascript|mailto):")
    resolved = F.when(~skip, urls.resolve(F.col("base"), href))
    r = anchors.withColumn("url", resolved)
    p = urls.parts(F.col("url"))
    has_host = p["authority"].isNotNull()
    path = F.when(has_host & (p["path"] == ""), F.lit("/")).otherwise(p["path"])
    host = urls.host_of(p["authority"])
    return r.select(
        "page_id", "anchor_pos", "href",
        F.when(F.col("url").isNotNull(), F.concat(
            F.lower(p["scheme"]), F.lit(":"), F.when(has_host, F.concat(F.lit("//"), p["authority"])).otherwise(F.lit("")), path,
            F.when(p["query"].isNotNull(), F.concat(F.lit("?"), p["query"])).otherwise(F.lit("")),
        )).alias("url"),
        F.lower(p["scheme"]).alias("scheme"),
        F.when(F.col("url").isNotNull(), host).alias("host"),
        F.when(F.col("url").isNotNull(), urls.port_of(p["authority"])).alias("port"),
        F.when(F.col("url").isNotNull(), path).alias("path"),
        F.when(F.col("url").isNotNull(), p["query"]).alias("query"),
        F.when(F.col("url").isNotNull(), F.concat(
            host, path, F.when(path.endswith("/"), F.lit("index.html")).otherwise(F.lit(""))
        )).alias("mirror_path"),
    )


def expand_documents(spark: SparkSession, source: str) -> DataFrame:
    """Anchors of every page through a table function registered for SQL."""
    from tablewright.sources.html_udtf import register_anchor_function

    name = register_anchor_function(spark)
    pages = ok_pages(spark, source).select("page_id", "html")
    return spark.sql(
        f"SELECT a.page_id, a.anchor_pos, a.href, a.text FROM {{pages}} p, LATERAL {name}(p.page_id, p.html) a",
        pages=pages,
    )


def markup_census(spark: SparkSession, source: str) -> DataFrame:
    """Start-tag counts by element name and by attribute name, with a TOTAL row per kind."""
    els = html.elements(ok_pages(spark, source), tags=None, with_text=False)
    by_tag = els.groupBy(F.col("tag").alias("name")).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("element"))
    by_attr = (
        els.select(F.explode(F.map_keys("attrs")).alias("name"))
        .groupBy("name").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("attribute"))
    )
    counts = by_tag.unionByName(by_attr)
    totals = counts.groupBy("kind").agg(F.sum("n").alias("n")).withColumn("name", F.lit("TOTAL"))
    return counts.unionByName(totals).select("kind", "name", F.col("n").cast("long"))


def html_text(spark: SparkSession, source: str) -> DataFrame:
    """Title and visible text of every fetched page, entities decoded and white space collapsed."""
    texts = html.page_texts(ok_pages(spark, source))
    return texts.select("page_id", collapse_spaces(F.col("title")).alias("title"), collapse_spaces(F.col("text")).alias("text"))


def url_query_params(spark: SparkSession, source: str) -> DataFrame:
    """One row per query parameter of every crawled URL, repeats kept in order."""
    pages = read_table(spark, source, "crawl_pages").select("page_id", "url")
    query = F.regexp_extract(F.col("url"), r"^[^?#]*\?([^#]*)", 1)
    has_q = F.col("url").rlike(r"^[^?#]*\?")
    fields = F.when(has_q, F.split(query, "[&;]", -1))
    kept = F.filter(fields, lambda f: (f != "") & (F.instr(f, "=") > 0))
    exploded = pages.select("page_id", F.posexplode(kept).alias("pos", "field"))
    name = F.substring_index(F.col("field"), "=", 1)
    value = F.expr("substr(field, instr(field, '=') + 1)")
    return exploded.select(
        "page_id", F.col("pos").cast("int"),
        urls.decode_component(name).alias("name"), urls.decode_component(value).alias("value"),
    )


def url_glob_filter(spark: SparkSession, source: str) -> DataFrame:
    """Crawled URLs that wholly match one of the shell-style patterns, with the first match."""
    pages = read_table(spark, source, "crawl_pages").select("page_id", "url")
    first = F.lit(None).cast("int")
    for i, pattern in reversed(list(enumerate(GLOB_PATTERNS, start=1))):
        first = F.when(F.col("url").rlike(urls.glob_regex(pattern)), F.lit(i)).otherwise(first)
    return pages.select("page_id", "url", first.alias("pattern_no")).where(F.col("pattern_no").isNotNull())


def page_path_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Total page bytes under each host/path prefix, siblings ranked by size then name."""
    pages = read_table(spark, source, "crawl_pages").where(F.col("html").isNotNull())
    segs = F.filter(F.split(urls.url_path(F.col("url")), "/"), lambda s: s != "")
    parts = F.concat(F.array(urls.url_host(F.col("url"))), segs)
    sized = pages.select(F.octet_length("html").cast("long").alias("size"), parts.alias("parts"))
    prefixes = sized.select(
        "size", F.posexplode(F.col("parts")).alias("i", "_p"), "parts"
    ).select("size", (F.col("i") + 1).alias("depth"), F.slice("parts", 1, F.col("i") + 1).alias("pp"))
    totals = prefixes.groupBy("pp", "depth").agg(F.sum("size").alias("total"))
    totals = totals.select(
        F.array_join("pp", "/").alias("prefix"), F.col("depth").cast("int"), "total",
        F.array_join(F.slice("pp", 1, F.col("depth") - 1), "/").alias("_parent"),
    )
    siblings = totals.withColumn("_siblings", F.struct("_parent", "depth"))
    ranked = rank_within(siblings, "_siblings", [F.col("total").desc(), F.col("prefix").desc()], "rank")
    return ranked.select("prefix", "depth", "total", F.col("rank").cast("int"))


# Crawl rules used by robots_filter unless the caller passes its own.
DEFAULT_ROBOTS = """\
User-agent: archiver
Disallow: /

User-agent: *
Disallow: /group/topic/
Allow: /group/
Disallow: /help
"""


def robots_filter(
    spark: SparkSession, source: str, robots_txt: str = DEFAULT_ROBOTS, agent: str = "tablewright/1.0"
) -> DataFrame:
    """Allow or deny each crawled URL for ``agent`` by the crawl rules, with the rule that decided."""
    from tablewright.functions import robots

    rules = robots.rules_for(robots.parse_groups(robots_txt), agent)
    allowed, rule = robots.decide(F.col("url"), rules)
    return read_table(spark, source, "crawl_pages").select("page_id", "url", allowed.alias("allowed"), rule.alias("rule"))


ROBOTS_FILTER_SQL = r"""
WITH t AS (
  SELECT page_id, url, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)', 1) AS rest FROM crawl_pages
), p AS (
  SELECT page_id, url, CASE WHEN rest = '' THEN '/' WHEN starts_with(rest, '?') THEN '/' || rest ELSE rest END AS target FROM t
)
SELECT page_id, url,
       CASE WHEN starts_with(target, '/group/topic/') THEN false WHEN starts_with(target, '/group/') THEN true
            WHEN starts_with(target, '/help') THEN false ELSE true END AS allowed,
       CASE WHEN starts_with(target, '/group/topic/') THEN 'Disallow: /group/topic/'
            WHEN starts_with(target, '/group/') THEN 'Allow: /group/'
            WHEN starts_with(target, '/help') THEN 'Disallow: /help' END AS rule
FROM p
"""


def page_refetch_changes(spark: SparkSession, source: str) -> DataFrame:
    """Every fetch of a URL after its first: the previous fetch and whether the html changed.

    Content is compared by MD5 digest, NULL-safe (a missing body differs from a
    present one).  The previous fetch is a bucketed scan per URL (daily buckets),
    so a URL fetched very often does not gather in one task.
    """
    from tablewright.operators.scan import carry_last
    from tablewright.functions.timecols import time_bucket

    pages = read_table(spark, source, "crawl_pages").select(
        "url", "page_id", "fetched_at", F.md5(F.col("html")).alias("digest")
    )
    d = pages.withColumn("_f", F.struct("page_id", "fetched_at", "digest"))
    d = carry_last(d, ["url"], ["fetched_at", "page_id"], "_f", time_bucket(F.col("fetched_at"), 86_400), "_prev")
    return d.where(F.col("_prev").isNotNull()).select(
        "url", "page_id", "fetched_at",
        F.col("_prev.page_id").alias("prev_page_id"), F.col("_prev.fetched_at").alias("prev_fetched_at"),
        (~F.col("digest").eqNullSafe(F.col("_prev.digest"))).alias("changed"),
    )


PAGE_REFETCH_CHANGES_SQL = """
WITH p AS (
  SELECT url, page_id, fetched_at, md5(html) AS digest,
         lag(page_id) OVER w AS prev_page_id, lag(fetched_at) OVER w AS prev_fetched_at, lag(md5(html)) OVER w AS prev_digest,
         row_number() OVER w AS rn
  FROM crawl_pages WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT url, page_id, fetched_at, prev_page_id, prev_fetched_at, digest IS DISTINCT FROM prev_digest AS changed
FROM p WHERE rn > 1
"""
