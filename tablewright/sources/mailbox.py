"""Mailbox files (mbox) as one row per message.

A message starts at a line beginning with ``From `` and its headers end at
the first blank line after that.  With lines numbered per file, the message
number of a line is the count of ``From `` lines at or before it (a running
sum), and each message's fields are conditional aggregates over its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.scan import running_sum


def messages(lines: DataFrame, bucket_lines: int = 100_000) -> DataFrame:
    """``(file, msg_no, from_line, subject, header_lines, body_lines)`` per message.

    The running count is bucketed by line number, so one very large mailbox
    still spreads over many tasks.
    """
    starts = F.col("line").startswith("From ")
    numbered = running_sum(
        lines.select("file", "line_no", "line"),
        ["file"],
        ["line_no"],
        starts.cast("long"),
        (F.col("line_no") / F.lit(bucket_lines)).cast("long"),
        "msg_no",
    ).where(F.col("msg_no") > 0)
    blank = numbered.where(F.col("line") == "").groupBy("file", "msg_no").agg(F.min("line_no").alias("_blank"))
    marked = numbered.join(blank, ["file", "msg_no"], "left").withColumn(
        "in_header", F.col("_blank").isNull() | (F.col("line_no") < F.col("_blank"))
    )
    subject = F.when(F.col("in_header") & F.lower(F.col("line")).startswith("subject:"), F.col("line"))
    return marked.groupBy("file", "msg_no").agg(
        F.min_by(F.when(starts, F.col("line")), F.when(starts, F.col("line_no"))).alias("from_line"),
        F.trim(F.substr(F.min_by(subject, F.when(subject.isNotNull(), F.col("line_no"))), F.lit(9))).alias("subject"),
        F.sum(F.when(F.col("in_header") & ~starts, 1).otherwise(0)).cast("long").alias("header_lines"),
        F.sum(F.when(~F.col("in_header") & (F.col("line_no") > F.col("_blank")), 1).otherwise(0)).cast("long").alias("body_lines"),
    )
