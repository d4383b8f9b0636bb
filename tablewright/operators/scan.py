"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  When a single key holds a large share of a table (one busy instance, one
hot cache key) that task becomes the whole job.  The scans here split each key
into time buckets and run in two levels:

1. the window runs per ``(key, bucket)``, so a hot key spreads over many tasks;
2. a per-bucket summary (one row per key and bucket, pre-aggregated map-side)
   is scanned per key to give each bucket what came before it, and is joined
   back on ``(key, bucket)``.

The summary has ``keys x buckets`` rows, independent of how many rows a key has,
so the second level stays small.  Results are exact for any bucket width; the
width only trades task size against summary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import cut_lineage

_B = "_scan_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL (a NULL key or time bucket is still one group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def carry_last(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    value: str,
    bucket: Column,
    out: str,
    include_current: bool = False,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` before each row in ``order`` per ``by``.

    With ``include_current`` the row itself counts.  ``bucket`` must be
    non-decreasing along ``order`` within a key (a time bucket of the first
    order column).  Ties in ``order`` must be broken by the caller.
    """
    by = list(by)
    d = df.withColumn(_B, bucket)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*by, _B).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    inner = d.withColumn("_scan_in", F.last(F.col(value), ignorenulls=True).over(w))

    order_struct = F.struct(*[c.alias(f"_k{i}") for i, c in enumerate(_cols(order))])
    per_bucket = (
        d.where(F.col(value).isNotNull())
        .groupBy(*by, _B)
        .agg(F.max_by(F.col(value), order_struct).alias("_scan_last"))
    )
    buckets = d.select(*by, _B).distinct()
    wb = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        _join_keys(buckets, per_bucket, by + [_B], "left")
        .withColumn("_scan_carry", F.last("_scan_last", ignorenulls=True).over(wb))
        .select(*by, _B, "_scan_carry")
    )
    return (
        _join_keys(inner, carry, by + [_B], "left")
        .withColumn(out, F.coalesce(F.col("_scan_in"), F.col("_scan_carry")))
        .drop("_scan_in", "_scan_carry", _B)
    )


def running_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` up to and including each row."""
    by = list(by)
    d = df.withColumn(_B, bucket).withColumn("_scan_v", value)
    w = Window.partitionBy(*by, _B).orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inner = d.withColumn("_scan_in", F.sum("_scan_v").over(w))
    wb = Window.partitionBy(*by).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        d.groupBy(*by, _B)
        .agg(F.sum("_scan_v").alias("_scan_total"))
        .withColumn("_scan_off", F.coalesce(F.sum("_scan_total").over(wb), F.lit(0)))
        .select(*by, _B, "_scan_off")
    )
    return (
        _join_keys(inner, offsets, by + [_B], "left")
        .withColumn(out, F.col("_scan_in") + F.col("_scan_off"))
        .drop("_scan_in", "_scan_off", "_scan_v", _B)
    )


def store_in_order(df: DataFrame, order: Sequence[str | Column], part: str, seq: str, job: str) -> DataFrame:
    """Sort ``df`` by ``order`` over range partitions and store it once with its place.

    ``part`` is the range partition (rising along ``order``) and ``seq`` rises
    within it.  Everything computed from the result reads the stored rows, so
    counts per partition and places within it always agree; sorting again would
    sample new range boundaries.
    """
    cols = _cols(order)
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    placed = ranged.withColumn(part, F.spark_partition_id()).withColumn(
        seq, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    return cut_lineage(placed, job)


def global_row_number(df: DataFrame, order: Sequence[str | Column], out: str) -> DataFrame:
    """Number all rows from 1 in ``order`` without a single-partition window.

    The rows are stored in order (:func:`store_in_order`); a row's number is its
    place in its range partition plus the row counts of the earlier partitions,
    a table of one row per partition.  ``order`` must be a total order for the
    result to be deterministic.
    """
    stored = store_in_order(df, order, "_rn_part", "_rn_seq", "row_number")
    wp = Window.orderBy("_rn_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.groupBy("_rn_part")
        .agg(F.count(F.lit(1)).alias("_rn_n"))
        .select("_rn_part", F.coalesce(F.sum("_rn_n").over(wp), F.lit(0)).alias("_rn_off"))
    )
    return (
        stored.join(F.broadcast(offsets), "_rn_part")
        .withColumn(out, F.col("_rn_seq") + F.col("_rn_off") + 1)
        .drop("_rn_part", "_rn_seq", "_rn_off")
    )


def scan_sorted_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    fn,
    schema: str,
) -> DataFrame:
    """Run ``fn(key, rows)`` over each group of ``by`` with its rows in ``order``.

    For sequential logic that no window can express.  Rows are hash-partitioned
    by ``by`` and sorted within partitions, then one ``mapInPandas`` pass walks
    each partition, cutting it into groups where the key changes; so the cost
    is one function call per Arrow batch, not per group, however many small
    groups there are.  ``rows`` is a list of tuples of ``columns``; ``fn``
    returns a list of output tuples matching ``schema``.  Callers split
    very large keys into independent segments first (see :func:`carry_last`).
    """
    import pandas as pd

    by, columns = list(by), list(columns)
    names = [f.strip().split(" ")[0].strip("`") for f in schema.split(",")]

    def run(batches):
        key, buf = None, []
        for pdf in batches:
            out = []
            for k, r in zip(pdf[by].itertuples(index=False, name=None), pdf[columns].itertuples(index=False, name=None)):
                if k != key:
                    if buf:
                        out.extend(fn(key, buf))
                    key, buf = k, []
                buf.append(r)
            if out:
                yield pd.DataFrame(out, columns=names)
        if buf:
            yield pd.DataFrame(fn(key, buf), columns=names)

    ordered = df.select(*dict.fromkeys([*by, *columns])).repartition(*by).sortWithinPartitions(*by, *order)
    return ordered.mapInPandas(run, schema)
