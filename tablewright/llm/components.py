"""Connected components of a graph that no single task or the driver could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest among them and itself.

    ``edges`` holds ``u > v``.  The large star moves a node's larger neighbours, the
    small star the smaller ones and the node itself; both keep components as they are.
    """
    around = edges.select("u", "v")
    if large:
        around = around.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    moved = around.join(least, "u").where(F.col("v") > F.col("u") if large else F.col("v") != F.col("least"))
    out = moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not large:
        out = out.unionByName(least.select("u", F.col("least").alias("v")))
    return out.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def components(edges: DataFrame, job: str) -> DataFrame:
    """Label the nodes of ``edges`` (``a, b``: integer ids) with the smallest id they reach.

    Returns ``node, component`` without the smallest nodes themselves, which keep
    their own id.  Large and small stars alternate until nothing moves, which takes
    a number of rounds that grows with the logarithm of the size; each round is
    stored, so that a lost executor costs one round at most.  Loops and edges with
    NULL are ignored.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    sign = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 31))).first()
    now = cut_lineage(now, job)
    before = sign(now)
    while before[0]:
        now = cut_lineage(_star(cut_lineage(_star(now, True), job), False), job)
        after = sign(now)
        if after == before:
            break
        before = after
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
