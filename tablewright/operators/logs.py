"""Application log lines as columns: bracketed-field parsing, pattern search, numbering.

The log format is ``[time] [pid] [thread] [file:line] [function] [level] message``
with padding spaces inside the brackets.  Parsing is one JVM-side regular
expression per line, so it stays inside whole-stage code generation and runs
at scan speed on any number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.timecols import utc_day
from tablewright.operators.scan import global_row_number

# One bracketed log line: time, pid, thread, source file, source line, function, level, message.
LINE_PATTERN = (
    r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] "
    r"\[ *(\d+) *\] "
    r"\[ *([^\]]*?) *\] "
    r"\[ *([^\]]*?) *: *(\d+) *\] "
    r"\[ *([^\]]*?) *\] "
    r"\[ *([^\]]*?) *\] "
    r"(.*)$"
)
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

PARSED_FIELDS = [
    "log_time", "day", "pid", "thread", "src_file", "src_line", "function", "level", "message",
]


def parse_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Add ``parsed`` and the fields of each bracketed log line.

    A line is parsed when the whole format matches and its time, pid and
    source line are valid; otherwise every field is NULL.  The full pattern
    is tested once per line; the fields are then cut out with ``split`` on the
    bracket separators (exact once the pattern has matched), which is far
    cheaper than one regular-expression search per field.
    """
    c = F.col(line)
    matched = c.rlike(LINE_PATTERN)
    parts = F.split(c, r"\] \[", 6)
    level_and_message = F.get(parts, 5)
    src = F.get(parts, 3)
    # Times carry no zone; they are read as UTC whatever the session's time zone is.
    ts = F.try_to_timestamp(
        F.concat(F.substring(F.get(parts, 0), 2, 23), F.lit(" +00:00")), F.lit(LOG_TIME_FORMAT + " XXX")
    )
    pid = F.trim(F.get(parts, 1)).try_cast("int")
    src_line = F.regexp_extract(src, r":\s*(\d+)\s*$", 1).try_cast("int")
    ok = F.coalesce(matched & ts.isNotNull() & pid.isNotNull() & src_line.isNotNull(), F.lit(False))

    def keep(v: Column) -> Column:
        return F.when(ok, v)

    return logs.select(
        "*",
        ok.alias("parsed"),
        keep(ts).alias("log_time"),
        keep(utc_day(ts)).alias("day"),
        keep(pid).alias("pid"),
        keep(F.trim(F.get(parts, 2))).alias("thread"),
        keep(F.regexp_extract(src, r"^ *(.*?) *: *\d+ *$", 1)).alias("src_file"),
        keep(src_line).alias("src_line"),
        keep(F.trim(F.get(parts, 4))).alias("function"),
        keep(F.trim(F.substring_index(level_and_message, "]", 1))).alias("level"),
        keep(F.regexp_extract(level_and_message, r"^[^\]]*\] (.*)$", 1)).alias("message"),
    )


def first_matching(text: Column, patterns: Sequence[str], ignore_case: bool = True) -> Column:
    """Number (from 1) of the first pattern found anywhere in ``text``, NULL when none is."""
    flag = "(?i)" if ignore_case else ""
    return F.coalesce(
        *[F.when(text.rlike(flag + p), F.lit(i)) for i, p in enumerate(patterns, start=1)],
        F.lit(None).cast("int"),
    )


def number_lines(logs: DataFrame, file_cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``file_line`` (from 1 within a file), ``global_line`` and ``first_line``.

    Files are ordered by ``file_cols`` and lines within a file by ``order``
    (a total order).  Numbering is a range-partitioned global row number, and
    each file's offset is the smallest global number of its lines, so a very
    large file never lands in a single task.
    """
    keys = list(file_cols)
    numbered = global_row_number(logs, keys + list(order), "global_line")
    starts = numbered.groupBy(*keys).agg(F.min("global_line").alias("_file_start"))
    return (
        numbered.join(starts, keys)
        .withColumn("file_line", F.col("global_line") - F.col("_file_start") + 1)
        .withColumn("first_line", F.col("file_line") == 1)
        .drop("_file_start")
    )


def first_bracket(line: Column) -> Column:
    """Text inside the first bracket pair at the start of a line, NULL when absent."""
    inner = F.regexp_extract(line, r"^\[([^\]]*)\]", 1)
    return F.when(line.rlike(r"^\[[^\]]*\]"), inner)


def parse_local_time(text: Column, formats: Sequence[tuple[str, str]], offset_minutes: int) -> Column:
    """Parse ``text`` by the first (regex, datetime pattern) pair whose regex matches the whole
    string, read it as local time ``offset_minutes`` east of UTC and return the instant.

    The fixed offset is written into the text and parsed with it, so the result
    does not depend on the session's time zone.
    """
    sign = "+" if offset_minutes >= 0 else "-"
    zone = f" {sign}{abs(offset_minutes) // 60:02d}:{abs(offset_minutes) % 60:02d}"
    return F.coalesce(
        *[
            F.when(text.rlike(rx), F.try_to_timestamp(F.concat(text, F.lit(zone)), F.lit(fmt + " XXX")))
            for rx, fmt in formats
        ]
    )


def floor_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")
