"""Judge URLs by rules and, where no rule fits, by the labels of similar paths."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Comments, scripts, styles and tags; an unclosed one runs to the end, so that each is read once.
#: The kinds share their first character, so that other characters are tested once and not for each kind.
MARKUP = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1[^>]*(?:>|\z)|\z)|[a-z/!?][^>]*(?:>|\z))"
#: Symbols as shown to a reader: other character references stand for letters or punctuation.
#: The look-ahead passes over letters in one test.
SYMBOL = r"(?=[*$%|<>#&])(?:[*$%|<>]|(?<!&)#|&(?:amp|lt|gt);|&(?!#?\w{1,31};))"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def readable(html: Column, min_letters: int = 100, max_symbols: float = 0.03) -> Column:
    """Whether a page shows text: enough letters of any script, and few symbols per letter; NULL for NULL."""
    text = F.regexp_replace(html, MARKUP, " ")
    letters = F.length(F.regexp_replace(F.regexp_replace(text, r"&#?\w{1,31};", ""), r"[^\p{L}\p{M}]+", ""))
    return (letters >= min_letters) & (F.regexp_count(text, F.lit(SYMBOL)) <= max_symbols * letters)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, NULL where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame, min_share: float) -> DataFrame:
    """Generalise rare segments of ``host, shape`` (with counts ``n, allow, block``).

    A segment stays literal when at least ``min_share`` of its host's URLs have it
    at that depth, which bounds the branches of a node; any other becomes ``*``.
    Adds ``parent`` and ``last``: the template without its last segment, and that segment.
    """
    pieces = paths.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("depth", "piece"))
    counts = pieces.groupBy("host", "depth", "piece").agg(F.sum("n").alias("with_piece"))
    depths = counts.groupBy("host", "depth").agg(F.sum("with_piece").alias("at_depth"))
    literal = (
        counts.join(depths, ["host", "depth"])
        .where(F.col("with_piece") >= min_share * F.col("at_depth"))
        .select("host", "depth", "piece", F.col("piece").alias("kept"))
    )
    built = (
        pieces.join(literal, ["host", "depth", "piece"], "left")
        .groupBy("host", "shape")
        .agg(F.sort_array(F.collect_list(F.struct("depth", F.coalesce("kept", F.lit("*")).alias("piece")))).alias("t"))
        .withColumn("t", F.col("t.piece"))
    )
    return paths.join(built, ["host", "shape"]).select(
        *paths.columns,
        F.array_join(F.slice("t", F.lit(1), F.size("t") - 1), "/").alias("parent"),
        F.element_at("t", -1).alias("last"),
    )


def merged_purity(templates: DataFrame, prior: float, strength: float, z: float) -> DataFrame:
    """Pool sibling templates whose shares of allowed labels do not differ clearly.

    ``templates`` has ``host, parent, last, allow, block``.  Siblings with labels are
    ordered by smoothed purity; a new pool starts where two neighbours differ by
    more than ``z`` standard errors.  Adds ``purity``, the smoothed share of allowed
    labels in the pool, or in the template alone where that differs as clearly from
    its pool (small templates can link a bad and a clean one); templates without
    labels keep the prior.
    """
    smoothed = lambda allow, seen: (allow + strength * prior) / (seen + strength)
    t = templates.withColumn("seen", F.col("allow") + F.col("block")).withColumn("own", smoothed(F.col("allow"), F.col("seen")))
    t = t.withColumn("labelled", F.col("seen") > 0)
    t = t.withColumn("variance", F.col("own") * (1 - F.col("own")) / (F.col("seen") + strength))
    siblings = Window.partitionBy("host", "parent", "labelled").orderBy("own", "last")
    gap = F.col("own") - F.lag("own").over(siblings)
    apart = gap > z * F.sqrt(F.col("variance") + F.lag("variance").over(siblings))
    t = t.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0))).withColumn("pool", F.sum("apart").over(siblings))
    pool = Window.partitionBy("host", "parent", "labelled", "pool")
    t = t.withColumn("pooled", smoothed(F.sum("allow").over(pool), F.sum("seen").over(pool)))
    alone = F.abs(F.col("own") - F.col("pooled")) > z * F.sqrt("variance")
    purity = F.when(~F.col("labelled"), F.lit(prior)).when(alone, F.col("own")).otherwise(F.col("pooled"))
    return t.select("host", "parent", "last", purity.alias("purity"))


def judge_urls(
    urls: DataFrame,
    id_col: str,
    url_col: str,
    rules: Sequence[Rule],
    good: Column | None = None,
    min_share: float = 0.02,
    prior: float = 0.5,
    strength: float = 2.0,
    z: float = 1.96,
    threshold: float = 0.3,
) -> DataFrame:
    """Allow or block every URL: by the longest fitting rule, else by its path template.

    ``good`` labels the URLs, such as by what their pages hold; where it is NULL or not
    given, the verdict of the fitting rule is the label.  Per host, runs of digits and
    rare path segments are generalised, sibling templates with similar labels are
    pooled, and a URL that no rule fits is blocked when the smoothed share of allowed
    labels is below ``threshold``.  Templates without any label are allowed.

    Returns ``id_col, host, path, rule, verdict, purity``, one row per input row.  A
    NULL URL or one without ``://`` has an empty host and path; repeated rows and NULL
    ids are kept; an empty table gives an empty result; other columns are not carried.
    """
    host, path = url_parts(F.col(url_col))
    good = F.lit(None).cast("boolean") if good is None else good
    u = urls.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"), good.alias("good"))
    u = u.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    u = u.withColumn("shape", F.regexp_replace("path", "[0-9]+", "0"))
    label = F.coalesce(F.when(F.col("good"), "allow").when(~F.col("good"), "block"), F.col("found.verdict"), F.lit(""))
    labelled = lambda verdict: F.sum((F.col("label") == verdict).cast("long"))
    shapes = u.withColumn("label", label).groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), labelled("allow").alias("allow"), labelled("block").alias("block")
    )
    # Stored, as several steps read them and each would scan the URLs again.
    shapes = path_templates(cut_lineage(shapes, "url_templates"), min_share)
    node = ["host", "parent", "last"]
    templates = shapes.groupBy(*node).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    purity = shapes.join(merged_purity(templates, prior, strength, z), node).select("host", "shape", "purity")
    learned = F.when(F.col("purity") < threshold, "block").otherwise("allow")
    return u.join(purity, ["host", "shape"], "left").select(
        F.col("_id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), learned).alias("verdict"), "purity",
    )
