"""Guessing the dialect of delimited text files from their lines.

Input is a line table ``(file, line_no, line)`` such as
:func:`tablewright.sources.files.text_lines` gives.  For every candidate
delimiter the count per line is tallied per file; a candidate is consistent
when one non-zero count covers at least ``threshold`` of the file's lines, and
the earliest consistent candidate in preference order wins.  Whether the first
row is a header is decided by types: it is, when some column's values in later
rows are mostly numbers and the first row's field there is not one.  All of it
is per-line expressions and two levels of grouped aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate delimiters in order of preference: comma, tab, semicolon, space, colon.
CANDIDATES = [",", "\t", ";", " ", ":"]

_INT = r"^[-+]?\d+$"
_FLOAT = r"^[-+]?(\d+\.\d*|\.\d+|\d+)([eE][-+]?\d+)?$"


def _kind(v: Column) -> Column:
    return F.when(v.rlike(_INT), F.lit("int")).when(v.rlike(_FLOAT), F.lit("float")).otherwise(F.lit("str"))


def _fits(v: Column, kind: Column) -> Column:
    return (
        F.when(kind == "int", v.rlike(_INT)).when(kind == "float", v.rlike(_FLOAT)).otherwise(F.lit(True))
    )


def _split_by(line: Column, delim: Column, candidates: Sequence[str]) -> Column:
    out = None
    for c in candidates:
        part = F.split(line, re.escape(c), -1)
        out = F.when(delim == c, part) if out is None else out.when(delim == c, part)
    return out


def profile(lines: DataFrame, candidates: Sequence[str] = CANDIDATES, threshold: float = 0.9) -> DataFrame:
    """Per file: ``delimiter`` (NULL when no candidate is consistent) and ``has_header``."""
    rows = lines.where(F.length("line") > 0).select("file", "line_no", "line")
    totals = rows.groupBy("file").agg(F.count(F.lit(1)).alias("_lines"))
    counts = rows.select(
        "file",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pref"),
                        F.lit(c).alias("cand"),
                        (F.length("line") - F.length(F.replace(F.col("line"), F.lit(c), F.lit("")))).alias("n"),
                    )
                    for i, c in enumerate(candidates)
                ]
            )
        ),
    ).where(F.col("n") > 0)
    tally = counts.groupBy("file", "pref", "cand", "n").agg(F.count(F.lit(1)).alias("lines_with"))
    best = tally.groupBy("file", "pref", "cand").agg(F.max("lines_with").alias("mode_lines"))
    chosen = (
        best.join(totals, "file")
        .where(F.col("mode_lines") >= F.lit(threshold) * F.col("_lines"))
        .groupBy("file")
        .agg(F.min_by("cand", "pref").alias("delimiter"))
    )
    files = totals.select("file").join(chosen, "file", "left")

    fields = rows.join(chosen, "file").select(
        "file", "line_no", F.posexplode(_split_by(F.col("line"), F.col("delimiter"), candidates)).alias("col", "v")
    )
    first_line = rows.groupBy("file").agg(F.min("line_no").alias("_first"))
    typed = fields.join(first_line, "file").withColumn("is_first", F.col("line_no") == F.col("_first"))
    later = (
        typed.where(~F.col("is_first"))
        .groupBy("file", "col", _kind(F.col("v")).alias("kind"))
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("file", "col")
        .agg(F.max_by("kind", "k").alias("kind"))
    )
    header_votes = (
        typed.where("is_first")
        .join(later, ["file", "col"])
        .groupBy("file")
        .agg(F.bool_or((F.col("kind") != "str") & ~_fits(F.col("v"), F.col("kind"))).alias("has_header"))
    )
    return files.join(header_votes, "file", "left").select(
        "file", "delimiter", F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header")
    )
