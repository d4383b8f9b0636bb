"""Dependency graphs as edge tables: reachability and reverse adjacency."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import cut_lineage


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All ``(src, dst)`` pairs with ``dst`` reachable from ``src`` by one or more edges.

    Semi-naive evaluation: each round joins only the pairs found in the previous
    round with the edge table, and keeps those not seen before.  Each round's
    new pairs are stored once (see :func:`cut_lineage`) and the result is the
    union of the stored rounds, so no round rewrites what earlier rounds found
    and lineage stays one round deep.  Adds ``cyclic``: the source reaches
    itself.  The pairs are finite, so the rounds end.
    """
    base = cut_lineage(edges.select("src", "dst").dropna().distinct(), "closure")
    rounds = [base]
    frontier = base
    while True:
        seen = functools.reduce(DataFrame.unionByName, rounds)
        step = (
            frontier.alias("f")
            .join(base.alias("e"), F.col("f.dst") == F.col("e.src"))
            .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst"))
            .distinct()
        )
        fresh = cut_lineage(step.join(seen, ["src", "dst"], "left_anti"), "closure")
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        frontier = fresh
    reach = functools.reduce(DataFrame.unionByName, rounds)
    loops = reach.where(F.col("src") == F.col("dst")).select("src", F.lit(True).alias("cyclic"))
    return reach.join(loops, "src", "left").select(
        "src", "dst", F.coalesce(F.col("cyclic"), F.lit(False)).alias("cyclic")
    )


def inverted_index(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For every node, the sorted list of nodes with an edge to it (empty when none)."""
    incoming = edges.groupBy(F.col("dst").alias("node")).agg(
        F.array_sort(F.collect_set("src")).alias("pointed_by")
    )
    return nodes.select("node").distinct().join(incoming, "node", "left").select(
        "node", F.coalesce(F.col("pointed_by"), F.array().cast("array<bigint>")).alias("pointed_by")
    )


def ancestors(tree: DataFrame) -> DataFrame:
    """``(node, ancestor, depth)`` for every node of a parent table ``(node, parent)`` and each
    node above it, depth 1 being the parent.

    Walks up one level per round, joining only the last level found with the
    parent table, and cuts lineage each round.  The rounds equal the tree's
    height; a node that meets itself is on a cycle, which raises.
    """
    parents = tree.select("node", "parent").where(F.col("parent").isNotNull()).distinct()
    level = cut_lineage(parents.select("node", F.col("parent").alias("ancestor"), F.lit(1).alias("depth")), "ancestors")
    found = level
    while True:
        nxt = (
            level.alias("l")
            .join(parents.alias("p"), F.col("l.ancestor") == F.col("p.node"))
            .select(F.col("l.node").alias("node"), F.col("p.parent").alias("ancestor"), (F.col("l.depth") + 1).alias("depth"))
        )
        nxt = cut_lineage(nxt, "ancestors")
        if nxt.isEmpty():
            return found
        if not nxt.where("node = ancestor").isEmpty():
            raise ValueError("the parent table has a cycle")
        found = found.unionByName(nxt)
        level = nxt
