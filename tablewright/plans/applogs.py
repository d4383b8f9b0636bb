"""Jobs over application logs: parsing, search, numbering, daily levels, error digests, file stats.

Lines come from the ``app_logs`` table (host, file, line_no, line); a file is
the pair (host, file).  Everything is expressed with JVM-side string functions,
so the jobs scale with the number of executors and never collect lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws, word_count
from tablewright.operators import logs
from tablewright.operators.relational import keep_rows
from tablewright.operators.scan import carry_last, running_sum
from tablewright.sources.tables import cut_lineage, new_output_path, read_table, write_parquet

# Patterns searched by log_grep, in priority order: timeouts, 4xxxx API error codes, tracebacks.
GREP_PATTERNS = [r"timed out", r"errcode\[4\d{4}\]", r"Traceback"]

# Accepted log time formats: with milliseconds, and without.
LOG_TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}$", "yyyy-MM-dd HH:mm:ss,SSS"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]
LOG_UTC_OFFSET_MINUTES = 8 * 60  # log times are written in UTC+8

# Error digest rules, first match wins: (rule name, pattern on the message,
# group holding the address, reason text or a group number holding it).
ERROR_RULES = [
    ("kv_failure", r"^(set|get|delete) key\[([^\]]*)\] db\[\d+\] fail", 2, 1),
    ("api_error", r"ret\[(\d+)\] errcode\[(\d+)\]", 1, 2),
    ("sql_error", r"^select .* from (\w+) where", 1, "query failed"),
    ("other", r"^(\S*)", 1, "unclassified"),
]
DIGEST_LEVELS = ["ERROR", "CRITICAL"]

# What makes messages of one kind differ: name of the count, pattern, replacement.
SHAPE_RULES = [("brackets", r"\[[^\]]*\]", "[*]"), ("numbers", "[0-9]+", "#"), ("words", "[\u4e00-\u9fff]+", "~")]


def _logs(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "app_logs")


def parsed_logs(spark: SparkSession, source: str) -> DataFrame:
    return logs.parse_lines(_logs(spark, source).select("log_id", "host", "file", "line_no", "line"))


def log_parse(spark: SparkSession, source: str) -> DataFrame:
    """Every log line with its fields; parsed lines are stored partitioned by day and
    unparsed lines are written to a quarantine folder."""
    fields = ["log_id", "parsed", *logs.PARSED_FIELDS]
    parsed = parsed_logs(spark, source)
    stored = write_parquet(
        keep_rows(parsed, F.col("parsed")).select(*fields), new_output_path(spark, "log_parse", "parsed"), ["day"]
    )
    quarantine = write_parquet(
        keep_rows(parsed, ~F.col("parsed")).select("log_id", "host", "file", "line_no", "line"),
        new_output_path(spark, "log_parse", "quarantine"),
    )
    nulls = [F.lit(None).cast(stored.schema[f].dataType).alias(f) for f in logs.PARSED_FIELDS]
    rejected = quarantine.select("log_id", F.lit(False).alias("parsed"), *nulls)
    return stored.select(*fields).unionByName(rejected)


def log_grep(spark: SparkSession, source: str) -> DataFrame:
    """Lines matching any of GREP_PATTERNS (case ignored), with the first pattern that matches."""
    found = _logs(spark, source).withColumn(
        "pattern_no", logs.first_matching(F.col("line"), GREP_PATTERNS)
    )
    return found.where(F.col("pattern_no").isNotNull()).select(
        "log_id", "host", "file", "line_no", "pattern_no", "line"
    )


def log_line_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Line number within each (host, file) and across all files in (host, file, line_no, log_id) order."""
    rows = _logs(spark, source).select("log_id", "host", "file", "line_no")
    numbered = logs.number_lines(rows, ["host", "file"], ["line_no", "log_id"])
    return numbered.select("log_id", "file_line", "global_line", "first_line")


def log_level_daily(spark: SparkSession, source: str) -> DataFrame:
    """Parsed lines per host, day and level, with distinct functions and the latest time."""
    return (
        keep_rows(parsed_logs(spark, source), F.col("parsed"))
        .groupBy("host", "day", "level")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("function").alias("functions"),
            F.max("log_time").alias("latest"),
        )
    )


def log_error_digest(spark: SparkSession, source: str) -> DataFrame:
    """Error and critical lines classified by the first matching ERROR_RULES entry.

    One row per (rule, address, reason) with the number of lines and the first
    and last time seen, plus one row per rule with address and reason NULL and
    one TOTAL row over all of them.  PARSED, WARNING and UNPARSED count the lines of all
    levels, those skipped as warnings, and those that are no log lines.
    """
    lines = parsed_logs(spark, source)
    is_error = F.col("parsed") & F.col("level").isin(DIGEST_LEVELS)
    msg = F.col("message")
    rule_no = F.coalesce(
        *[F.when(msg.rlike(rx), F.lit(i)) for i, (_, rx, _, _) in enumerate(ERROR_RULES)]
    )
    name = F.element_at(F.array(*[F.lit(r[0]) for r in ERROR_RULES]), rule_no + 1)
    address = F.coalesce(
        *[F.when(rule_no == i, F.regexp_extract(msg, rx, g)) for i, (_, rx, g, _) in enumerate(ERROR_RULES)]
    )
    reason = F.coalesce(
        *[
            F.when(
                rule_no == i,
                F.regexp_extract(msg, rx, why) if isinstance(why, int) else F.lit(why),
            )
            for i, (_, rx, _, why) in enumerate(ERROR_RULES)
        ]
    )
    skipped = F.when(~F.col("parsed"), "UNPARSED").when(F.col("level") == "WARNING", "WARNING").otherwise("PARSED")
    classified = lines.select(
        F.when(is_error, name).otherwise(skipped).alias("rule"), F.when(is_error, address).alias("address"),
        F.when(is_error, reason).alias("reason"), "log_time", is_error.alias("is_error"),
    )
    counted = classified.groupBy("is_error", "rule", "address", "reason").agg(
        F.count(F.lit(1)).alias("errors"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
    )
    counted = cut_lineage(counted, "log_error_digest")
    detail = counted.where("is_error").drop("is_error")
    sums = [F.sum("errors").alias("errors"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    parsed = counted.where("rule != 'UNPARSED'").agg(*sums).select(F.lit("PARSED").alias("rule"), "errors", "first_seen", "last_seen")
    others = counted.where("rule in ('UNPARSED', 'WARNING')").select("rule", "errors", "first_seen", "last_seen")
    # Totals are rolled up from the detail rows, which are far fewer than the lines.
    per_rule = detail.groupBy("rule").agg(
        F.sum("errors").alias("errors"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    total = per_rule.agg(
        F.sum("errors").alias("errors"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    ).select(F.lit("TOTAL").alias("rule"), "errors", "first_seen", "last_seen")
    blank = [F.lit(None).cast("string").alias("address"), F.lit(None).cast("string").alias("reason")]
    cols = ["rule", "address", "reason", "errors", "first_seen", "last_seen"]
    return (
        detail.select(*cols)
        .unionByName(per_rule.select("rule", *blank, "errors", "first_seen", "last_seen"))
        .unionByName(total.select("rule", *blank, "errors", "first_seen", "last_seen"))
        .unionByName(parsed.unionByName(others).select("rule", *blank, "errors", "first_seen", "last_seen"))
    )


def error_bursts(spark: SparkSession, source: str, gap_seconds: int = 300) -> DataFrame:
    """Bursts of error and critical lines per host: a burst ends when the next such line
    comes more than ``gap_seconds`` later.  One row per (host, burst_no) with the first and
    last time, the lines, the distinct functions and the first log_id.

    The previous error time and the burst counter are bucketed scans (hourly
    buckets), so one host that logs a third of all errors still spreads over
    many tasks.
    """
    errors = keep_rows(parsed_logs(spark, source), F.col("level").isin(DIGEST_LEVELS)).select(
        "host", "log_id", "log_time", "function"
    )
    bucket = (F.unix_seconds("log_time") / F.lit(3600)).cast("long")
    order = ["log_time", "log_id"]
    d = errors.withColumn("_t", F.struct(F.unix_micros("log_time").alias("us")))
    d = carry_last(d, ["host"], order, "_t", bucket, "_prev")
    starts = F.when(
        F.col("_prev").isNull() | (F.unix_micros("log_time") - F.col("_prev.us") > F.lit(gap_seconds * 1_000_000)), 1
    ).otherwise(0)
    d = running_sum(d, ["host"], order, starts, bucket, "burst_no")
    return d.groupBy("host", F.col("burst_no").cast("long").alias("burst_no")).agg(
        F.min("log_time").alias("first_time"),
        F.max("log_time").alias("last_time"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("function").alias("functions"),
        F.min_by("log_id", F.struct("log_time", "log_id")).alias("first_log_id"),
    )


def log_file_stats(spark: SparkSession, source: str) -> DataFrame:
    """Files, bytes, lines, words and empty lines per service (file name before the last
    underscore), plus a TOTAL row.  A file's content is its lines joined by newlines with a
    final newline, so each line adds its UTF-8 length plus one byte."""
    per_file = (
        _logs(spark, source)
        .groupBy("host", "file")
        .agg(
            F.sum(F.octet_length("line") + 1).alias("bytes"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(word_count(F.col("line"))).alias("words"),
            F.sum(F.when(F.col("line") == "", 1).otherwise(0)).alias("empty_lines"),
        )
        .withColumn("grp", F.regexp_extract("file", r"^(.*)_[^_]*$", 1))
    )
    sums = [
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("lines").alias("lines"),
        F.sum("words").alias("words"),
        F.sum("empty_lines").alias("empty_lines"),
    ]
    cols = ["grp", "files", "bytes", "lines", "words", "empty_lines"]
    groups = per_file.groupBy("grp").agg(*sums).select(*cols)
    total = per_file.agg(*sums).select(F.lit("TOTAL").alias("grp"), *cols[1:])
    return groups.unionByName(total)


def normalize_log_times(spark: SparkSession, source: str) -> DataFrame:
    """The time in each line's first bracket read as UTC+8, as UTC, epoch seconds and a stamp."""
    text = logs.first_bracket(F.col("line"))
    utc = logs.parse_local_time(text, LOG_TIME_FORMATS, LOG_UTC_OFFSET_MINUTES)
    return _logs(spark, source).select(
        "log_id",
        utc.alias("utc_ts"),
        logs.floor_epoch_seconds(utc).alias("epoch_s"),
        F.date_format(F.convert_timezone(None, F.lit("UTC"), utc), "yyyy-MM-dd HH:mm:ss").alias("stamp"),
    )


def records(lines: DataFrame, lines_per_bucket: int = 10_000) -> DataFrame:
    """Join the lines of each (host, file) into records, which start at lines with a bracketed time.

    Lines before the first such line form a record of their own.  ``error`` is the last
    line of a record with a traceback.  Long files are scanned in buckets of lines.
    """
    stamp = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]"
    marked = lines.select("log_id", "host", "file", "line_no", "line", F.when(F.col("line").rlike(stamp), F.col("log_id")).alias("start"))
    bucket = F.floor(F.col("line_no") / lines_per_bucket)
    opened = carry_last(marked, ["host", "file"], ["line_no", "log_id"], "start", bucket, "opener", include_current=True)
    place = F.struct("line_no", "log_id")
    last = F.max_by("line", F.when(F.col("line").rlike(r"\S"), place))
    return opened.groupBy("host", "file", "opener").agg(
        F.min_by("log_id", place).alias("log_id"), F.count(F.lit(1)).alias("lines"),
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "log_id", "line")))["line"], "\n").alias("text"),
        F.when(F.bool_or(F.col("line").startswith("Traceback (most recent call last):")), strip_ws(last)).alias("error"),
    ).select("log_id", "host", "file", F.col("opener").isNotNull().alias("stamped"), "lines", "text", "error")


def log_records(spark: SparkSession, source: str) -> DataFrame:
    """Whole log records: a stamped line with the traceback and other lines that follow it."""
    return records(_logs(spark, source))


def log_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Messages that differ only in values, counted by shape.

    Bracketed text, then digits, then Chinese words are replaced, and the replacements counted.
    """
    shaped = keep_rows(parsed_logs(spark, source), F.col("parsed")).withColumn("shape", F.col("message"))
    for name, pattern, put in SHAPE_RULES:
        shaped = shaped.withColumn(name, F.regexp_count("shape", F.lit(pattern))).withColumn("shape", F.regexp_replace("shape", pattern, put))
    return shaped.groupBy("level", "shape").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(name).alias(name) for name, _, _ in SHAPE_RULES], F.count_distinct("host").alias("hosts"),
        F.min("log_time").alias("first_time"), F.max("log_time").alias("last_time"), F.min("log_id").alias("sample_id"),
    )


_PARSE_DUCK = r"""
WITH m AS (
  SELECT log_id, host, line,
         regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \[ *(\d+) *\] \[ *([^\]]*?) *\] \[ *([^\]]*?) *: *(\d+) *\] \[ *([^\]]*?) *\] \[ *([^\]]*?) *\] (.*)$',
           ['t', 'pid', 'thread', 'src_file', 'src_line', 'function', 'level', 'message']) AS g,
         regexp_matches(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})\] \[ *(\d+) *\] \[ *([^\]]*?) *\] \[ *([^\]]*?) *: *(\d+) *\] \[ *([^\]]*?) *\] \[ *([^\]]*?) *\] (.*)$') AS matched
  FROM app_logs
), v AS (
  SELECT *, try_strptime(g.t, '%Y-%m-%d %H:%M:%S,%g') AS ts, TRY_CAST(g.pid AS INTEGER) AS pid_i,
         TRY_CAST(g.src_line AS INTEGER) AS src_line_i
  FROM m
), p AS (
  SELECT log_id, host,
         coalesce(matched AND ts IS NOT NULL AND pid_i IS NOT NULL AND src_line_i IS NOT NULL, false) AS ok,
         ts, pid_i, g
  FROM v
)
SELECT log_id, host, ok AS parsed,
       CASE WHEN ok THEN ts END AS log_time, CASE WHEN ok THEN CAST(ts AS DATE) END AS day,
       CASE WHEN ok THEN pid_i END AS pid, CASE WHEN ok THEN g.thread END AS thread,
       CASE WHEN ok THEN g.src_file END AS src_file,
       CASE WHEN ok THEN TRY_CAST(g.src_line AS INTEGER) END AS src_line,
       CASE WHEN ok THEN g.function END AS function, CASE WHEN ok THEN g.level END AS level,
       CASE WHEN ok THEN g.message END AS message
FROM p
"""

LOG_PARSE_SQL = f"SELECT * EXCLUDE (host) FROM ({_PARSE_DUCK})"

LOG_GREP_SQL = r"""
SELECT log_id, host, file, line_no,
       CASE WHEN regexp_matches(line, 'timed out', 'i') THEN 1
            WHEN regexp_matches(line, 'errcode\[4\d{4}\]', 'i') THEN 2
            WHEN regexp_matches(line, 'Traceback', 'i') THEN 3 END AS pattern_no,
       line
FROM app_logs
WHERE regexp_matches(line, 'timed out|errcode\[4\d{4}\]|Traceback', 'i')
"""

LOG_LINE_NUMBERS_SQL = """
SELECT log_id,
       row_number() OVER (PARTITION BY host, file ORDER BY line_no, log_id) AS file_line,
       row_number() OVER (ORDER BY host, file, line_no, log_id) AS global_line,
       row_number() OVER (PARTITION BY host, file ORDER BY line_no, log_id) = 1 AS first_line
FROM app_logs
"""

LOG_LEVEL_DAILY_SQL = f"""
SELECT host, day, level, count(*) AS lines, count(DISTINCT function) AS functions, max(log_time) AS latest
FROM ({_PARSE_DUCK}) WHERE parsed
GROUP BY host, day, level
"""

LOG_FILE_STATS_SQL = r"""
WITH f AS (
  SELECT host, file, regexp_extract(file, '^(.*)_[^_]*$', 1) AS grp,
         CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, count(*) AS lines,
         CAST(sum(len(regexp_extract_all(line, '\S+'))) AS BIGINT) AS words,
         CAST(sum(CASE WHEN line = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_lines
  FROM app_logs GROUP BY host, file
)
SELECT grp, count(*) AS files, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(words) AS BIGINT) AS words, CAST(sum(empty_lines) AS BIGINT) AS empty_lines
FROM f GROUP BY grp
UNION ALL
SELECT 'TOTAL', count(*), CAST(sum(bytes) AS BIGINT), CAST(sum(lines) AS BIGINT), CAST(sum(words) AS BIGINT),
       CAST(sum(empty_lines) AS BIGINT)
FROM f
"""

NORMALIZE_LOG_TIMES_SQL = r"""
WITH b AS (
  SELECT log_id,
         CASE WHEN regexp_matches(line, '^\[[^\]]*\]') THEN regexp_extract(line, '^\[([^\]]*)\]', 1) END AS t
  FROM app_logs
), p AS (
  SELECT log_id,
         CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}$') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S,%g')
              WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
         END - INTERVAL 8 HOUR AS utc_ts
  FROM b
)
SELECT log_id, utc_ts, CAST(floor(epoch_us(utc_ts) / 1000000) AS BIGINT) AS epoch_s,
       strftime(utc_ts, '%Y-%m-%d %H:%M:%S') AS stamp
FROM p
"""

LOG_RECORDS_SQL = r"""
WITH m AS (
  SELECT *, last_value(CASE WHEN regexp_matches(line, '^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]') THEN log_id END IGNORE NULLS)
    OVER (PARTITION BY host, file ORDER BY line_no, log_id ROWS UNBOUNDED PRECEDING) AS opener
  FROM app_logs
)
SELECT arg_min(log_id, (line_no, log_id)) AS log_id, host, file, opener IS NOT NULL AS stamped, count(*) AS lines,
       string_agg(line, chr(10) ORDER BY line_no, log_id) AS text,
       CASE WHEN bool_or(starts_with(line, 'Traceback (most recent call last):'))
            THEN regexp_replace(arg_max(line, (line_no, log_id)) FILTER (regexp_matches(line, '\S')), '^\s+|\s+$', '', 'g') END AS error
FROM m GROUP BY host, file, opener
"""

LOG_SHAPES_SQL = f"""
WITH a AS (SELECT *, regexp_replace(message, '\\[[^\\]]*\\]', '[*]', 'g') AS s1 FROM ({_PARSE_DUCK}) WHERE parsed),
b AS (SELECT *, regexp_replace(s1, '[0-9]+', '#', 'g') AS s2 FROM a)
SELECT level, regexp_replace(s2, '[一-鿿]+', '~', 'g') AS shape, count(*) AS n,
       sum(len(regexp_extract_all(message, '\\[[^\\]]*\\]'))) AS brackets, sum(len(regexp_extract_all(s1, '[0-9]+'))) AS numbers,
       sum(len(regexp_extract_all(s2, '[一-鿿]+'))) AS words, count(DISTINCT host) AS hosts,
       min(log_time) AS first_time, max(log_time) AS last_time, min(log_id) AS sample_id
FROM b GROUP BY 1, 2
"""
