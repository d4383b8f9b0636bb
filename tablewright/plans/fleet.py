"""Jobs over the service fleet: online reports, health, first beats and status runs.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs with a side output write it below the session's
output folder (see :mod:`tablewright.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import fleet
from tablewright.sources.tables import new_output_path, read_table, write_parquet

SPAN_START = "2024-03-01"
SPAN_END = "2024-03-28"


def daily_online(spark: SparkSession, source: str) -> DataFrame:
    """Distinct instances with any beat, and the latest beat, per region, node type and UTC day."""
    return fleet.daily_online(read_table(spark, source, "heartbeats"), read_table(spark, source, "instances"))


def online_report(spark: SparkSession, source: str) -> DataFrame:
    """daily_online with the change against exactly one and seven days earlier.

    The report is written partitioned by day and returned from the written table.
    """
    daily = daily_online(spark, source)
    report = fleet.period_deltas(
        daily, ["region", "node_type"], "online", {"day_delta": 1, "week_delta": 7}
    ).select("region", "node_type", "day", "online", "latest_ts", "day_delta", "week_delta")
    written = write_parquet(report, new_output_path(spark, "online_report"), ["day"])
    return written.select("region", "node_type", "day", "online", "latest_ts", "day_delta", "week_delta")


def approx_daily_online(spark: SparkSession, source: str) -> DataFrame:
    """daily_online with approximate distinct counts (HyperLogLog++, 2% relative error)."""
    return fleet.approx_daily_online(
        read_table(spark, source, "heartbeats"), read_table(spark, source, "instances")
    )


def calendar_fill_online(spark: SparkSession, source: str) -> DataFrame:
    """Online instances per trimmed region for every day of the span, with calendar fields."""
    daily = fleet.daily_online(
        read_table(spark, source, "heartbeats"), read_table(spark, source, "instances"), dims=["region"]
    )
    return fleet.calendar_fill(daily, ["region"], "online", SPAN_START, SPAN_END)


def online_report_grid(spark: SparkSession, source: str, page_size: int = 20) -> DataFrame:
    """The online report rendered as text grids, one per day and page of rows."""
    daily = daily_online(spark, source)
    report = fleet.period_deltas(
        daily, ["region", "node_type"], "online", {"day_delta": 1, "week_delta": 7}
    ).withColumn("latest", F.date_format("latest_ts", "yyyy-MM-dd HH:mm:ss"))
    return fleet.text_grids(
        report,
        group=["day"],
        order=["region", "node_type"],
        cells=["region", "node_type", "online", "latest", "day_delta", "week_delta"],
        page_size=page_size,
    )


def heartbeat_gaps(spark: SparkSession, source: str, gap_seconds: int = 3600) -> DataFrame:
    """Stretches of more than ``gap_seconds`` without a beat between two beats of an instance.

    One row per gap: instance_id, the last beat before it, the first beat after it
    and the length in seconds.  The previous beat is a bucketed scan (daily
    buckets), so the instance that sends a tenth of all beats is spread over tasks.
    """
    from tablewright.functions.timecols import time_bucket
    from tablewright.operators.scan import carry_last

    beats = read_table(spark, source, "heartbeats").select("instance_id", "beat_id", "ts").distinct()
    d = beats.withColumn("_t", F.struct(F.col("ts").alias("ts")))
    d = carry_last(d, ["instance_id"], ["ts", "beat_id"], "_t", time_bucket(F.col("ts"), 86_400), "_prev")
    length = F.unix_micros("ts") - F.unix_micros("_prev.ts")
    gaps = d.where(F.col("_prev").isNotNull() & (length > F.lit(gap_seconds * 1_000_000)))
    return gaps.select(
        "instance_id",
        F.col("_prev.ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (length / F.lit(1_000_000)).alias("seconds"),
    )


def healthy_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Address of every instance whose health checks all pass (an empty list passes)."""
    return fleet.healthy_instances(read_table(spark, source, "instances")).select(
        "instance_id", "service", "address"
    )


def beat_first_seen(spark: SparkSession, source: str) -> DataFrame:
    """The earliest heartbeat of each instance, ties to the smaller beat id."""
    beats = read_table(spark, source, "heartbeats").select(
        "instance_id", "beat_id", "ts", "received_at", "status", "latency_ms", "cpu_pct"
    )
    return fleet.first_row_per_key(beats, "instance_id", ["ts", "beat_id"])


def status_runs(spark: SparkSession, source: str) -> DataFrame:
    """Runs of consecutive equal status per instance, resent beats dropped first."""
    return fleet.status_runs(read_table(spark, source, "heartbeats"))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

DAILY_ONLINE_SQL = """
SELECT regexp_replace(i.region, '^\\s+|\\s+$', '', 'g') AS region,
       lower(i.node_type) AS node_type,
       CAST(timezone('UTC', h.ts) AS DATE) AS day,
       COUNT(DISTINCT h.instance_id) AS online,
       MAX(h.ts) AS latest_ts
FROM heartbeats h JOIN instances i USING (instance_id)
GROUP BY ALL
"""

ONLINE_REPORT_SQL = f"""
WITH d AS ({DAILY_ONLINE_SQL})
SELECT d.*, d.online - p1.online AS day_delta, d.online - p7.online AS week_delta
FROM d
LEFT JOIN d p1 ON p1.region IS NOT DISTINCT FROM d.region AND p1.node_type = d.node_type
              AND p1.day = d.day - INTERVAL 1 DAY
LEFT JOIN d p7 ON p7.region IS NOT DISTINCT FROM d.region AND p7.node_type = d.node_type
              AND p7.day = d.day - INTERVAL 7 DAY
"""

CALENDAR_FILL_ONLINE_SQL = """
WITH d AS (
  SELECT regexp_replace(i.region, '^\\s+|\\s+$', '', 'g') AS region,
         CAST(timezone('UTC', h.ts) AS DATE) AS day,
         COUNT(DISTINCT h.instance_id) AS online
  FROM heartbeats h JOIN instances i USING (instance_id) GROUP BY ALL),
cal AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2024-03-01', DATE '2024-03-29', INTERVAL 1 DAY) t(x)),
g AS (SELECT DISTINCT region FROM d)
SELECT g.region, cal.day, COALESCE(d.online, 0) AS online,
       CAST(isodow(cal.day) - 1 AS INTEGER) AS weekday,
       CAST(day(last_day(cal.day)) AS INTEGER) AS month_days,
       (year(cal.day) % 4 = 0 AND (year(cal.day) % 100 <> 0 OR year(cal.day) % 400 = 0)) AS leap
FROM g CROSS JOIN cal LEFT JOIN d ON d.region IS NOT DISTINCT FROM g.region AND d.day = cal.day
"""

HEALTHY_ADDRESSES_SQL = """
SELECT instance_id, service, address FROM instances
WHERE checks IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM unnest(checks) t(c) WHERE c.status IS DISTINCT FROM 'passing')
"""

BEAT_FIRST_SEEN_SQL = """
SELECT instance_id, beat_id, ts, received_at, status, latency_ms, cpu_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY ts, beat_id) AS rn FROM heartbeats)
WHERE rn = 1
"""

STATUS_RUNS_SQL = """
WITH b AS (SELECT DISTINCT beat_id, instance_id, ts, status FROM heartbeats),
s AS (SELECT *, CASE WHEN lag(status) OVER w IS NOT DISTINCT FROM status
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS st
      FROM b WINDOW w AS (PARTITION BY instance_id ORDER BY ts, beat_id)),
r AS (SELECT *, SUM(st) OVER (PARTITION BY instance_id ORDER BY ts, beat_id
                               ROWS UNBOUNDED PRECEDING) AS run_no FROM s)
SELECT instance_id, CAST(run_no AS BIGINT) AS run_no, arg_min(status, (ts, beat_id)) AS status,
       MIN(ts) AS run_start, MAX(ts) AS run_end, COUNT(*) AS beats
FROM r GROUP BY instance_id, run_no
"""

HEARTBEAT_GAPS_SQL = """
WITH b AS (SELECT DISTINCT instance_id, beat_id, ts FROM heartbeats),
p AS (SELECT instance_id, ts, lag(ts) OVER (PARTITION BY instance_id ORDER BY ts, beat_id) AS prev FROM b)
SELECT instance_id, prev AS gap_start, ts AS gap_end, (epoch_us(ts) - epoch_us(prev)) / 1000000.0 AS seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(ts) - epoch_us(prev) > CAST(3600 AS BIGINT) * 1000000
"""
