"""Jobs over CI job definitions and service manifests.

Job definitions arrive as a change log (put with the whole XML, or delete).
The state of the job table at any time is the last change per job at or before
it, found with one ``max_by`` aggregate, which Spark computes partially on the
map side, so a job with very many changes never gathers its rows in one task.
Manifests are YAML; their ``exec`` entries are parsed once in Arrow batches and
everything after that is joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.timecols import utc_timestamp
from tablewright.operators.relational import snapshot_diff, upsert
from tablewright.sources import structured_text as st
from tablewright.sources.tables import cut_lineage, new_output_path, read_table, write_parquet

UPSERT_CUTOFF = "2024-03-15 00:00:00"
HISTORY_LEFT = "2024-03-10 00:00:00"
HISTORY_RIGHT = "2024-03-20 00:00:00"

# Fields read from a job definition: each path step takes the first descendant of that name;
# "*.*" takes the first descendant whose name holds a dot (a plugin class name).
JOB_FIELD_PATHS = [
    ("description", ["description"]),
    ("spec", ["triggers", "*.*", "spec"]),
    ("command", ["builders", "*.*", "command"]),
]

def _changes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "job_changes")


def last_change(changes: DataFrame) -> DataFrame:
    """The last change per job_name by (changed_at, change_id): action, xml and change_id."""
    return changes.groupBy("job_name").agg(
        F.max_by(F.struct("action", "xml", "change_id"), F.struct("changed_at", "change_id")).alias("last")
    ).select("job_name", "last.action", "last.xml", "last.change_id")


def state_at(changes: DataFrame, at: Column, inclusive: bool = True) -> DataFrame:
    """Job table at a time: jobs whose last change at (or strictly before) ``at`` is a put."""
    cut = F.col("changed_at") <= at if inclusive else F.col("changed_at") < at
    return last_change(changes.where(cut)).where(F.col("action") == "put").select("job_name", "xml")


def job_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The job table as of UPSERT_CUTOFF with every later change applied; the new version of
    the table (jobs that still exist) is written as a new Parquet folder."""
    changes = _changes(spark, source)
    cutoff = utc_timestamp(UPSERT_CUTOFF)
    target = state_at(changes, cutoff, inclusive=False)
    result = upsert(target, changes.where(F.col("changed_at") >= cutoff), ["job_name"], ["changed_at", "change_id"], "action", "xml")
    written = write_parquet(result, new_output_path(spark, "job_upsert", "actions"))
    write_parquet(
        written.where(F.col("action").isin("unchanged", "replaced", "created")).select("job_name", "xml"),
        new_output_path(spark, "job_upsert", "jobs"),
    )
    return written


def job_fields(spark: SparkSession, source: str) -> DataFrame:
    """Description, trigger schedule and build command of every put definition."""
    puts = _changes(spark, source).where(F.col("action") == "put")
    f = st.xml_fields(F.col("xml"), JOB_FIELD_PATHS)
    return puts.select("change_id", "job_name", f.alias("f")).select(
        "change_id", "job_name", "f.malformed", "f.description", "f.spec", "f.command"
    )


def schedule_values(field: Column, low: int, high: int) -> Column:
    """The values of a schedule field (``*``, numbers, ranges, steps, comma-separated), or NULL when it is not of that form."""
    form = r"^(?:(\*)|([0-9]+)-([0-9]+))(?:/([0-9]+))?$|^([0-9]+)$"
    number = lambda part, i: F.regexp_extract(part, form, i).try_cast("decimal(38,0)")

    def span(part: Column) -> Column:
        every, one = F.regexp_extract(part, form, 1) == "*", number(part, 5)
        step = F.when(F.regexp_extract(part, form, 4) == "", 1).otherwise(number(part, 4))
        first = F.when(every, low).otherwise(F.coalesce(one, number(part, 2)))
        last = F.when(every, high).otherwise(F.coalesce(one, number(part, 3)))
        good = part.rlike(form) & (first >= low) & (first <= last) & (last <= high) & (step >= 1)
        return F.when(good, F.filter(F.sequence(F.lit(low), F.lit(high)), lambda v: (v >= first) & (v <= last) & ((v - first) % step == 0)))

    spans = F.transform(F.split(field, ",", -1), span)
    return F.when(F.forall(spans, lambda s: s.isNotNull()), F.flatten(spans))


def schedule_load(specs: DataFrame) -> DataFrame:
    """Add ``starts`` to rows with a ``spec``: the (weekday, hour) pairs in which it starts a job, Monday being 0; NULL if unusable."""
    parts = F.split(F.regexp_replace("spec", r"^\s+|\s+$", ""), r"\s+")
    fields = specs.withColumn("_f", F.when((F.size(parts) == 5) & (parts[2] == "*") & (parts[3] == "*"), parts))
    hours, days = schedule_values(F.col("_f")[1], 0, 23), schedule_values(F.col("_f")[4], 0, 7)
    pairs = F.flatten(F.transform(days, lambda d: F.transform(hours, lambda h: F.struct(((d + 6) % 7).alias("weekday"), h.alias("hour")))))
    return fields.withColumn("starts", F.array_distinct(pairs)).drop("_f")


def job_schedule_load(spark: SparkSession, source: str) -> DataFrame:
    """Jobs that start in each hour of the week; jobs without a usable schedule are written aside."""
    jobs = last_change(_changes(spark, source)).where("action = 'put'").select("job_name", st.xml_fields(F.col("xml"), JOB_FIELD_PATHS).alias("f"))
    jobs = cut_lineage(schedule_load(jobs.select("job_name", F.when(~F.col("f.malformed"), F.col("f.spec")).alias("spec"))), "job_schedule_load")
    write_parquet(jobs.where("starts is null").select("job_name", "spec"), new_output_path(spark, "job_schedule_load", "unscheduled"))
    week = spark.range(168).select((F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    counts = jobs.select(F.inline("starts")).groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("jobs"))
    return week.join(counts, ["weekday", "hour"], "left").select("weekday", "hour", F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"))


def standby_edits(changes: DataFrame) -> DataFrame:
    """Edits that put each job on standby: a yearly schedule, no publishers, and who changed it last as description."""
    edits = [("triggers/*.*/spec", F.lit("H H 1 1 *")), ("publishers", F.lit("")), ("description", F.concat(F.lit("On standby, last changed by "), "author"))]
    steps = F.array(*[F.struct(F.lit(i).alias("seq"), F.lit(path).alias("path"), value.alias("value")) for i, (path, value) in enumerate(edits)])
    return changes.select("change_id", F.inline(steps))


def job_xml_patch(spark: SparkSession, source: str) -> DataFrame:
    """Every put definition with its standby edits applied.

    One row per put change: the patched XML (NULL when the definition is not
    well-formed) and how many edits changed it.
    """
    puts = _changes(spark, source).where(F.col("action") == "put")
    return st.patch_documents(puts.select("change_id", "job_name", "xml"), standby_edits(puts), "change_id", "xml")


def job_history_diff(spark: SparkSession, source: str) -> DataFrame:
    """Job definitions at HISTORY_LEFT against HISTORY_RIGHT, per job name."""
    changes = _changes(spark, source)
    left = state_at(changes, utc_timestamp(HISTORY_LEFT))
    right = state_at(changes, utc_timestamp(HISTORY_RIGHT))
    return snapshot_diff(left, right, ["job_name"]).select(
        "job_name", "status", "old_xml", "new_xml"
    )


def _manifests(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "manifests")


def parsed_manifests(manifests: DataFrame) -> DataFrame:
    return manifests.withColumn("parsed", st.manifest_exec(F.col("body")))


def entries(parsed: DataFrame) -> DataFrame:
    """One row per exec entry: manifest_id, service, pos (from 0), port, type."""
    return parsed.select(
        "manifest_id", "service", F.posexplode("parsed.entries").alias("pos", "e")
    ).select("manifest_id", "service", "pos", "e.port", "e.type")


def manifest_entries(spark: SparkSession, source: str) -> DataFrame:
    """Exec entries of every manifest in order; manifests that fail to parse are listed aside."""
    parsed = parsed_manifests(_manifests(spark, source))
    # Parse once: the parsed rows are stored, then both outputs read the stored copy.
    stored = write_parquet(
        parsed.select("manifest_id", "service", "file", "committed_at", "parsed"),
        new_output_path(spark, "manifest_entries", "parsed"),
    )
    write_parquet(
        stored.where(~F.col("parsed.ok")).select("manifest_id", "service", "file", "committed_at"),
        new_output_path(spark, "manifest_entries", "failed"),
    )
    return entries(stored)


def port_map(entry_rows: DataFrame) -> DataFrame:
    """Per (manifest_id, port): the type of the last entry for that port and the entry count."""
    return entry_rows.where(F.col("port").isNotNull()).groupBy("manifest_id", "port").agg(
        F.max_by("type", "pos").alias("type"), F.count(F.lit(1)).cast("int").alias("entries")
    )


def endpoint_map(spark: SparkSession, source: str) -> DataFrame:
    """Port-to-type map of each manifest, the last entry for a port winning."""
    return port_map(entries(parsed_manifests(_manifests(spark, source))))


def service_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Ports and types in the latest manifest of each service."""
    manifests = _manifests(spark, source)
    latest = manifests.groupBy("service").agg(
        F.max_by("manifest_id", F.struct("committed_at", "manifest_id")).alias("manifest_id")
    )
    chosen = manifests.join(latest, ["service", "manifest_id"], "left_semi")
    ports = port_map(entries(parsed_manifests(chosen)))
    return ports.join(latest, "manifest_id").select("service", "port", "type", "manifest_id")


def port_declared(instances: DataFrame, entry_rows: DataFrame) -> DataFrame:
    """Per instance, whether one entry has both its service and its port.

    The distinct (service, port) pairs are few, so the semi-join's build side
    stays small however many instances there are.
    """
    declared = entry_rows.select("service", "port").distinct()
    hits = instances.join(declared, ["service", "port"], "left_semi").select(
        "instance_id", F.lit(True).alias("declared")
    )
    return instances.join(hits, "instance_id", "left").select(
        "instance_id", F.coalesce(F.col("declared"), F.lit(False)).alias("declared")
    )


def instance_port_declared(spark: SparkSession, source: str) -> DataFrame:
    """Whether some manifest entry of the instance's service declares the instance's port."""
    instances = read_table(spark, source, "instances").select("instance_id", "service", "port")
    return port_declared(instances, entries(parsed_manifests(_manifests(spark, source))))


_STATE_DUCK = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY changed_at DESC, change_id DESC) AS rk
  FROM job_changes WHERE changed_at {op} TIMESTAMP '{at}'
)
SELECT job_name, xml FROM ranked WHERE rk = 1 AND action = 'put'
"""

JOB_UPSERT_SQL = f"""
WITH t AS ({_STATE_DUCK.format(op="<", at=UPSERT_CUTOFF)}),
c AS (
  SELECT job_name, action, xml FROM (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY changed_at DESC, change_id DESC) AS rk
    FROM job_changes WHERE changed_at >= TIMESTAMP '{UPSERT_CUTOFF}'
  ) WHERE rk = 1
)
SELECT coalesce(t.job_name, c.job_name) AS job_name,
       CASE WHEN c.action IS NULL THEN 'unchanged'
            WHEN c.action = 'put' AND t.job_name IS NOT NULL THEN 'replaced'
            WHEN c.action = 'put' THEN 'created'
            WHEN t.job_name IS NOT NULL THEN 'deleted' ELSE 'ignored' END AS action,
       CASE WHEN c.action IS NULL THEN t.xml WHEN c.action = 'put' THEN c.xml END AS xml
FROM t FULL OUTER JOIN c ON t.job_name = c.job_name
"""

JOB_HISTORY_DIFF_SQL = f"""
WITH l AS ({_STATE_DUCK.format(op="<=", at=HISTORY_LEFT)}),
r AS ({_STATE_DUCK.format(op="<=", at=HISTORY_RIGHT)})
SELECT coalesce(l.job_name, r.job_name) AS job_name,
       CASE WHEN r.job_name IS NULL THEN 'left_only' WHEN l.job_name IS NULL THEN 'right_only'
            WHEN l.xml IS NOT DISTINCT FROM r.xml THEN 'same' ELSE 'different' END AS status,
       l.xml AS old_xml, r.xml AS new_xml
FROM l FULL OUTER JOIN r ON l.job_name = r.job_name
"""
