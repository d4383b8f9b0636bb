"""Jobs over the staff directory: department membership through the tree, message batches.

Departments form a tree by ``parent_id``.  Its closure (each department with
every department above it) has at most departments x height rows, so joining
it to staff is a join against a small table that Spark may broadcast once its
measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import graph
from tablewright.operators.scan import global_row_number
from tablewright.sources.tables import read_table

AGENT_ID = 1000002
NOTICE_TEXT = "daily report ready"
BATCH_SIZE = 1000


def department_members(spark: SparkSession, source: str, fetch_child: bool = True) -> DataFrame:
    """Members of each department; with ``fetch_child`` also those of every department below it,
    ``depth`` counting the parent steps between the member's department and this one."""
    staff = read_table(spark, source, "staff").where(F.col("dept_id").isNotNull()).select("member_id", "dept_id")
    departments = read_table(spark, source, "departments")
    own = departments.select(F.col("dept_id").alias("node"), F.col("dept_id").alias("ancestor"), F.lit(0).alias("depth"))
    links = own
    if fetch_child:
        tree = departments.select(F.col("dept_id").alias("node"), F.col("parent_id").alias("parent"))
        links = own.unionByName(graph.ancestors(tree))
    return staff.join(links, staff["dept_id"] == links["node"]).select(
        F.col("ancestor").alias("dept_id"), "member_id", F.col("depth").cast("int").alias("depth")
    )


def rank_within(df: DataFrame, key: str, order: list[str | Column], out: str) -> DataFrame:
    """Number rows from 1 within each ``key`` in ``order`` without sending a key to one task."""
    numbered = global_row_number(df, [key, *order], "_g")
    starts = numbered.groupBy(key).agg(F.min("_g").alias("_start"))
    return numbered.join(starts, key).withColumn(out, F.col("_g") - F.col("_start") + 1).drop("_g", "_start")


def notify_batches(spark: SparkSession, source: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One text-message request per department and batch of at most ``batch_size`` active
    direct members in (sort_order, member_id) order; recipients are joined by ``|``."""
    staff = read_table(spark, source, "staff").where(F.col("active") & F.col("dept_id").isNotNull())
    ranked = rank_within(staff.select("dept_id", "sort_order", "member_id", "userid"), "dept_id", ["sort_order", "member_id"], "rank")
    batched = ranked.withColumn("batch_no", ((F.col("rank") - 1) / batch_size).cast("int") + 1)
    # A batch holds at most batch_size members, so each collected list is bounded.
    grouped = batched.groupBy("dept_id", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("rank", "userid"))).alias("members")
    )
    touser = F.array_join(F.transform("members", lambda m: m["userid"]), "|")
    message = F.to_json(
        F.struct(
            touser.alias("touser"),
            F.lit("text").alias("msgtype"),
            F.lit(AGENT_ID).alias("agentid"),
            F.struct(F.lit(NOTICE_TEXT).alias("content")).alias("text"),
            F.lit(0).alias("safe"),
        )
    )
    return grouped.select(
        "dept_id", "batch_no", F.size("members").alias("recipients"), touser.alias("touser"), message.alias("message")
    )


DEPARTMENT_MEMBERS_SQL = """
WITH RECURSIVE up(node, ancestor, depth) AS (
  SELECT dept_id, dept_id, 0 FROM departments
  UNION ALL
  SELECT up.node, d.parent_id, up.depth + 1 FROM up JOIN departments d ON d.dept_id = up.ancestor
  WHERE d.parent_id IS NOT NULL
)
SELECT up.ancestor AS dept_id, s.member_id, CAST(up.depth AS INTEGER) AS depth
FROM staff s JOIN up ON s.dept_id = up.node
"""

NOTIFY_BATCHES_SQL = """
WITH r AS (
  SELECT dept_id, userid,
         row_number() OVER (PARTITION BY dept_id ORDER BY sort_order, member_id) AS rk
  FROM staff WHERE active AND dept_id IS NOT NULL
), b AS (
  SELECT dept_id, CAST((rk - 1) // 1000 + 1 AS INTEGER) AS batch_no, rk, userid FROM r
)
SELECT dept_id, batch_no, CAST(count(*) AS INTEGER) AS recipients,
       string_agg(userid, '|' ORDER BY rk) AS touser
FROM b GROUP BY dept_id, batch_no
"""
