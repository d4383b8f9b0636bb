"""INI files as one table of effective settings.

Lines come from :func:`tablewright.sources.files.text_lines`.  Each line is
classified with regular expressions (section header, ``key = value`` or
``key: value``, comment, blank); a line's section is the last header above it
in its file.  Keys keep their case, and the last assignment wins.  Every
section inherits the keys of its file's ``DEFAULT`` section that it does not
set itself.  Values are then expanded: ``%(name)s`` takes the value of ``name``
in the same section, repeatedly up to a depth limit, and ``%%`` is a literal
percent sign.  The expansion looks names up in a map of the section's own
settings, so it is a handful of array expressions per value, not a join per
reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SECTION = "DEFAULT"
MAX_DEPTH = 10
_REF = r"%\(([^)]*)\)s"
_PERCENT = "\u0000"


def _expand_once(v: Column, settings: Column) -> Column:
    names = F.regexp_extract_all(v, F.lit(_REF), 1)
    return F.aggregate(
        names,
        v,
        lambda acc, n: F.replace(
            acc,
            F.concat(F.lit("%("), n, F.lit(")s")),
            F.coalesce(F.try_element_at(settings, n), F.concat(F.lit("%("), n, F.lit(")s"))),
        ),
    )


def effective_settings(lines: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``(file, section, key, value, raw, error)`` for every section except DEFAULT.

    ``error`` names the problem when a reference is missing or nests deeper
    than ``max_depth``; ``value`` then keeps the unexpanded references.
    """
    line = F.col("line")
    header = F.regexp_extract(line, r"^\[([^\]]+)\]\s*$", 1)
    is_comment = line.rlike(r"^\s*[#;]")
    pair = r"^([^=:\s\[][^=:]*?)\s*[=:]\s*(.*?)\s*$"
    d = lines.select(
        "file", "line_no",
        F.when(header != "", header).alias("_header"),
        F.when(~is_comment & line.rlike(pair), F.regexp_extract(line, pair, 1)).alias("key"),
        F.regexp_extract(line, pair, 2).alias("raw"),
    )
    # A file is one configuration, so ordering its lines in one window is bounded by its size.
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("section", F.last("_header", ignorenulls=True).over(w))
    assigned = (
        d.where(F.col("key").isNotNull() & F.col("section").isNotNull())
        .groupBy("file", "section", "key")
        .agg(F.max_by("raw", "line_no").alias("raw"))
    )
    defaults = assigned.where(F.col("section") == DEFAULT_SECTION).select(
        "file", "key", F.col("raw").alias("_default")
    )
    sections = d.where(F.col("section").isNotNull() & (F.col("section") != DEFAULT_SECTION)).select(
        "file", "section"
    ).distinct()
    own = assigned.where(F.col("section") != DEFAULT_SECTION)
    inherited = sections.join(defaults, "file").join(own, ["file", "section", "key"], "left_anti").select(
        "file", "section", "key", F.col("_default").alias("raw")
    )
    effective = own.unionByName(inherited)
    maps = effective.groupBy("file", "section").agg(F.map_from_entries(F.collect_list(F.struct("key", "raw"))).alias("_m"))
    v = F.replace(F.col("raw"), F.lit("%%"), F.lit(_PERCENT))
    m = F.transform_values("_m", lambda _, x: F.replace(x, F.lit("%%"), F.lit(_PERCENT)))
    joined = effective.join(maps, ["file", "section"]).withColumn("_m", m).withColumn("_v", v)
    for _ in range(max_depth):
        joined = joined.withColumn("_v", _expand_once(F.col("_v"), F.col("_m")))
    unresolved = F.regexp_extract(F.col("_v"), _REF, 1)
    known = F.array_contains(F.map_keys("_m"), unresolved)
    error = F.when(
        F.col("_v").rlike(_REF),
        F.when(known, F.lit("interpolation too deep")).otherwise(F.concat(F.lit("missing option: "), unresolved)),
    )
    return joined.select(
        "file", "section", "key", F.replace(F.col("_v"), F.lit(_PERCENT), F.lit("%")).alias("value"), "raw",
        error.alias("error"),
    )
