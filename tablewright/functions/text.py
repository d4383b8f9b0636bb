"""Text column expressions built from Spark's JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only the space character)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def word_count(c: Column) -> Column:
    """Number of runs of non-white-space characters."""
    return F.regexp_count(c, F.lit(r"\S+"))


def newline_lines(c: Column) -> Column:
    """Newline characters, plus one when the text is non-empty and lacks a final newline."""
    n = F.regexp_count(c, F.lit("\n"))
    tail = F.when((F.length(c) > 0) & ~c.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return n + tail


def has_nul(c: Column) -> Column:
    return F.instr(c, "\u0000") > 0


def normalize_whitespace(c: Column) -> Column:
    """Line endings to LF, trailing blanks per line dropped, inner blank runs to one space, trimmed."""
    lf = F.regexp_replace(c, "\r\n?", "\n")
    no_trailing = F.regexp_replace(lf, "[ \t]+(?=\n|$)", "")
    collapsed = F.regexp_replace(no_trailing, "[ \t]+", " ")
    return strip_ws(collapsed)


def collapse_spaces(c: Column) -> Column:
    """Runs of white space to one space, trimmed."""
    return strip_ws(F.regexp_replace(c, r"\s+", " "))
