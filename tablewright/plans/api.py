"""Jobs over chat-API responses: the acceptance gate, unnested lists, JSON ingest, envelopes.

A response is usable only when its HTTP status is 200, its body is one whole
JSON object and the API's own ``errcode`` is the number 0.  Rejected responses
are written aside with their reason, so a failed upstream call is never
silently mixed into the department or user tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.timecols import MICROS_PER_DAY, utc_day
from tablewright.operators import jsondocs
from tablewright.operators.relational import keep_rows
from tablewright.operators.scan import carry_last, running_sum
from tablewright.sources.tables import cut_lineage, new_output_path, read_table, write_parquet

SUCCESS_INFO = "成功"  # rsp_info text for a successful response
FAILURE_INFO = "failed"


def _responses(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "api_responses")


def gate(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``accepted``, ``reason``, ``errcode``, ``errmsg`` and ``items``."""
    doc = jsondocs.parse_object(F.col("body"))
    d = responses.withColumn("doc", doc)
    errcode = jsondocs.field(F.col("doc"), "$.errcode", "bigint")
    api_ok = jsondocs.is_number(F.col("doc"), "$.errcode") & (jsondocs.field(F.col("doc"), "$.errcode", "double") == 0)
    reason = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("bad_status"))
        .when(F.col("doc").isNull(), F.lit("bad_body"))
        .when(~api_ok, F.lit("api_error"))
    )
    items = F.coalesce(
        jsondocs.array_length(F.col("doc"), "$.department"),
        jsondocs.array_length(F.col("doc"), "$.userlist"),
        F.lit(0),
    )
    return d.select(
        "*",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        errcode.alias("errcode"),
        jsondocs.field(F.col("doc"), "$.errmsg", "string").alias("errmsg"),
        F.when(reason.isNull(), items).otherwise(F.lit(0)).alias("items"),
    )


def api_response_gate(spark: SparkSession, source: str) -> DataFrame:
    """Accepted or rejected, with the reason, per response; rejects are quarantined."""
    gated = gate(_responses(spark, source))
    cols = ["request_id", "endpoint", "accepted", "reason", "errcode", "errmsg", "items"]
    rejects = keep_rows(gated, ~F.col("accepted")).select(
        "request_id", "endpoint", "status", "reason", "body", "sent_at"
    )
    write_parquet(rejects, new_output_path(spark, "api_response_gate", "quarantine"))
    return gated.select(*cols)


def accepted(spark: SparkSession, source: str, endpoint: str) -> DataFrame:
    gated = gate(_responses(spark, source).where(F.col("endpoint") == endpoint))
    return keep_rows(gated, F.col("accepted"))


def api_department_rows(spark: SparkSession, source: str) -> DataFrame:
    """One row per department listed in an accepted department-list response."""
    items = jsondocs.explode_array(
        accepted(spark, source, "department/list"), "doc", "$.department", ["request_id"]
    )
    item = F.col("item")
    return items.select(
        "request_id",
        "pos",
        jsondocs.field(item, "$.id", "bigint").alias("id"),
        jsondocs.field(item, "$.name", "string").alias("name"),
        jsondocs.field(item, "$.parentid", "bigint").alias("parentid"),
        jsondocs.field(item, "$.order", "bigint").alias("order"),
    )


def api_user_rows(spark: SparkSession, source: str) -> DataFrame:
    """One row per user listed in an accepted user-list response."""
    items = jsondocs.explode_array(accepted(spark, source, "user/list"), "doc", "$.userlist", ["request_id"])
    item = F.col("item")
    return items.select(
        "request_id",
        "pos",
        jsondocs.field(item, "$.userid", "string").alias("userid"),
        jsondocs.field(item, "$.name", "string").alias("name"),
        jsondocs.field(item, "$.department", "array<bigint>").alias("department"),
    )


def api_json_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Bodies loaded as records of their top-level keys; corrupt bodies are written aside."""
    rows = (
        _responses(spark, source)
        .where(F.col("body").isNotNull())
        .withColumn("doc", jsondocs.parse_object(F.col("body")))
        .withColumn("corrupt", F.col("doc").isNull())
    )
    write_parquet(
        keep_rows(rows, F.col("corrupt")).select("request_id", "endpoint", "status", "body"),
        new_output_path(spark, "api_json_ingest", "corrupt"),
    )
    doc = F.col("doc")
    return rows.select(
        "request_id",
        "corrupt",
        jsondocs.field(doc, "$.errcode", "bigint").alias("errcode"),
        jsondocs.field(doc, "$.errmsg", "string").alias("errmsg"),
        jsondocs.field(doc, "$.access_token", "string").alias("access_token"),
        jsondocs.field(doc, "$.expires_in", "bigint").alias("expires_in"),
    )


def wrap_responses(spark: SparkSession, source: str) -> DataFrame:
    """Each response's JSON payload wrapped with an ``rsp_head`` of code and info."""
    code = F.coalesce(F.col("status"), F.lit(0)).cast("int")
    info = F.when(code == 200, F.lit(SUCCESS_INFO)).otherwise(F.lit(FAILURE_INFO))
    head = F.to_json(F.struct(code.alias("rsp_code"), info.alias("rsp_info")))
    return _responses(spark, source).select(
        "request_id", code.alias("code"), jsondocs.envelope(F.col("body"), head, "rsp_head").alias("envelope")
    )


def api_health_report(spark: SparkSession, source: str) -> DataFrame:
    """Daily calls per endpoint: accepted, rejected by reason, timeouts, response times, commonest error code.

    The percentiles are exact; Spark keeps one counter per distinct millisecond value.
    """
    calls = gate(_responses(spark, source))
    percentile = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY elapsed_ms)").cast("int")
    return calls.groupBy("endpoint", utc_day("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("accepted").alias("accepted"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("bad_status", "bad_body", "api_error")],
        F.count_if(F.col("status").isNull()).alias("timeouts"), percentile(0.5).alias("p50_ms"), percentile(0.95).alias("p95_ms"),
        F.mode(F.when(F.col("reason") == "api_error", F.col("errcode")), True).alias("top_errcode"),
    )


def api_recovery(spark: SparkSession, source: str) -> DataFrame:
    """For each rejected call, the next accepted one of the same endpoint and department.

    Calls are scanned from the last to the first in buckets of a day, so an endpoint
    that takes most of the calls spreads over many tasks.
    """
    calls = cut_lineage(
        gate(_responses(spark, source)).select(
            "request_id", "endpoint", "dept_id", "sent_at", "accepted", "reason",
            (-F.unix_micros("sent_at")).alias("back"), (-F.col("request_id")).alias("back_id"),
        ),
        "api_recovery",
    )
    kind, order, day = ["endpoint", "dept_id"], ["back", "back_id"], F.floor(F.col("back") / MICROS_PER_DAY)
    counted = running_sum(calls, kind, order, F.when(F.col("accepted"), 0).otherwise(1), day, "failed")
    counted = counted.withColumn("good", F.when(F.col("accepted"), F.struct("request_id", "back", "failed")))
    found = carry_last(counted, kind, order, "good", day, "next")
    return found.where("not accepted").select(
        "request_id", "endpoint", "reason", F.col("next.request_id").alias("next_id"),
        F.floor((F.col("back") - F.col("next.back")) / 1000).alias("wait_ms"),
        (F.col("failed") - 1 - F.coalesce("next.failed", F.lit(0))).cast("long").alias("failed_between"),
    )


def member_changes(listings: DataFrame) -> DataFrame:
    """Who joined and who left between one listing (``request_id, dept_id, sent_at, members``) and the next of a department."""
    listings = listings.withColumn("members", F.filter("members", lambda m: m["userid"].isNotNull()))
    listings = listings.withColumn("listing", F.struct("request_id", "members"))
    day = F.floor(F.unix_micros("sent_at") / MICROS_PER_DAY)
    pairs = carry_last(listings, ["dept_id"], ["sent_at", "request_id"], "listing", day, "before").where("before is not null")
    named = lambda members, ids, change: F.transform(
        ids, lambda u: F.struct(u.alias("userid"), F.lit(change).alias("change"), F.filter(members, lambda m: m["userid"] == u)[0]["name"].alias("name"))
    )
    new, old = F.col("members"), F.col("before.members")
    changes = F.concat(
        named(new, F.array_except(new["userid"], old["userid"]), "joined"), named(old, F.array_except(old["userid"], new["userid"]), "left")
    )
    return pairs.select("request_id", "dept_id", F.col("sent_at").alias("changed_at"), F.col("before.request_id").alias("previous_id"), F.inline(changes)).select(
        "request_id", "userid", "dept_id", "changed_at", "change", "name", "previous_id"
    )


def directory_changes(spark: SparkSession, source: str) -> DataFrame:
    """Members who joined or left each department, from accepted member listings in time order."""
    users = jsondocs.field(F.col("doc"), "$.userlist", "array<variant>")
    member = lambda v: F.struct(jsondocs.field(v, "$.userid", "string").alias("userid"), jsondocs.field(v, "$.name", "string").alias("name"))
    listings = accepted(spark, source, "user/list").select("request_id", "dept_id", "sent_at", F.transform(users, member).alias("members"))
    return member_changes(cut_lineage(listings, "directory_changes").where("dept_id is not null and members is not null"))


_GATE_DUCK = """
WITH p AS (
  SELECT *, CASE WHEN regexp_matches(body, '^\\s*\\{') AND json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM api_responses
), g AS (
  SELECT *,
         CASE WHEN status IS NULL OR status <> 200 THEN 'bad_status'
              WHEN doc IS NULL THEN 'bad_body'
              WHEN coalesce(json_type(doc, '$.errcode') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) = false
                   OR TRY_CAST(json_extract(doc, '$.errcode') AS BIGINT) <> 0 THEN 'api_error'
         END AS reason
  FROM p
)
"""

API_RESPONSE_GATE_SQL = _GATE_DUCK + """
SELECT request_id, endpoint, reason IS NULL AS accepted, reason,
       TRY_CAST(json_extract(doc, '$.errcode') AS BIGINT) AS errcode,
       json_extract_string(doc, '$.errmsg') AS errmsg,
       CASE WHEN reason IS NULL THEN CAST(coalesce(json_array_length(doc, '$.department'),
                                                   json_array_length(doc, '$.userlist'), 0) AS INTEGER)
            ELSE 0 END AS items
FROM g
"""

API_DEPARTMENT_ROWS_SQL = _GATE_DUCK + """
, e AS (
  SELECT request_id, unnest(range(CAST(json_array_length(doc, '$.department') AS BIGINT))) AS pos, doc
  FROM g WHERE reason IS NULL AND endpoint = 'department/list'
)
SELECT request_id, CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract(doc, '$.department[' || pos || '].id') AS BIGINT) AS id,
       json_extract_string(doc, '$.department[' || pos || '].name') AS name,
       TRY_CAST(json_extract(doc, '$.department[' || pos || '].parentid') AS BIGINT) AS parentid,
       TRY_CAST(json_extract(doc, '$.department[' || pos || '].order') AS BIGINT) AS "order"
FROM e
"""

API_USER_ROWS_SQL = _GATE_DUCK + """
, e AS (
  SELECT request_id, unnest(range(CAST(json_array_length(doc, '$.userlist') AS BIGINT))) AS pos, doc
  FROM g WHERE reason IS NULL AND endpoint = 'user/list'
)
SELECT request_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(doc, '$.userlist[' || pos || '].userid') AS userid,
       json_extract_string(doc, '$.userlist[' || pos || '].name') AS name,
       CAST(json_extract(doc, '$.userlist[' || pos || '].department') AS BIGINT[]) AS department
FROM e
"""

API_JSON_INGEST_SQL = """
WITH p AS (
  SELECT request_id, CASE WHEN regexp_matches(body, '^\\s*\\{') AND json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM api_responses WHERE body IS NOT NULL
)
SELECT request_id, doc IS NULL AS corrupt,
       TRY_CAST(json_extract(doc, '$.errcode') AS BIGINT) AS errcode,
       json_extract_string(doc, '$.errmsg') AS errmsg,
       json_extract_string(doc, '$.access_token') AS access_token,
       TRY_CAST(json_extract(doc, '$.expires_in') AS BIGINT) AS expires_in
FROM p
"""

API_HEALTH_REPORT_SQL = f"""
WITH g AS (
  SELECT r.endpoint, CAST(r.sent_at AS DATE) AS day, r.status, r.elapsed_ms, q.accepted, q.reason, q.errcode
  FROM api_responses r JOIN ({API_RESPONSE_GATE_SQL}) q USING (request_id)
), top AS (
  SELECT endpoint, day, errcode, row_number() OVER (PARTITION BY endpoint, day ORDER BY count(*) DESC, errcode) AS k
  FROM g WHERE reason = 'api_error' AND errcode IS NOT NULL GROUP BY endpoint, day, errcode
)
SELECT g.endpoint, g.day, count(*) AS calls, count(*) FILTER (accepted) AS accepted, count(*) FILTER (reason = 'bad_status') AS bad_status,
       count(*) FILTER (reason = 'bad_body') AS bad_body, count(*) FILTER (reason = 'api_error') AS api_error, count(*) FILTER (status IS NULL) AS timeouts,
       quantile_disc(elapsed_ms, 0.5) AS p50_ms, quantile_disc(elapsed_ms, 0.95) AS p95_ms, any_value(top.errcode) AS top_errcode
FROM g LEFT JOIN top ON top.endpoint = g.endpoint AND top.day = g.day AND top.k = 1 GROUP BY g.endpoint, g.day
"""

API_RECOVERY_SQL = f"""
WITH g AS (
  SELECT r.request_id, r.endpoint, r.dept_id, r.sent_at, q.accepted, q.reason
  FROM api_responses r JOIN ({API_RESPONSE_GATE_SQL}) q USING (request_id)
), n AS (
  SELECT *, row_number() OVER w AS k, count_if(NOT accepted) OVER w AS failed FROM g
  WINDOW w AS (PARTITION BY endpoint, dept_id ORDER BY sent_at, request_id ROWS UNBOUNDED PRECEDING)
), f AS (
  SELECT *, first_value(CASE WHEN accepted THEN struct_pack(id := request_id, t := sent_at, failed := failed) END IGNORE NULLS) OVER l AS nx,
         max(failed) OVER (PARTITION BY endpoint, dept_id) AS all_failed
  FROM n WINDOW l AS (PARTITION BY endpoint, dept_id ORDER BY k ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT request_id, endpoint, reason, nx.id AS next_id, (epoch_us(nx.t) - epoch_us(sent_at)) // 1000 AS wait_ms,
       coalesce(nx.failed, all_failed) - failed AS failed_between
FROM f WHERE NOT accepted
"""
