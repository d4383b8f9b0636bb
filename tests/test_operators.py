"""Small operators: keeping rows without a filter, row numbers, cycles, sorted group scans, NULL-safe scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators.graph import ancestors
from tablewright.operators.relational import keep_rows
from tablewright.operators.scan import carry_last, global_row_number, scan_sorted_groups


def test_keep_rows_equals_filter(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "k long, v string")
    cond = F.col("v").isin("a", "d") | (F.col("k") > 2)
    got = sorted(keep_rows(df, cond).collect(), key=repr)
    assert got == sorted(df.where(cond).collect(), key=repr)
    assert keep_rows(df, cond).columns == df.columns
    assert "Filter" not in keep_rows(df, cond)._jdf.queryExecution().optimizedPlan().toString()


def test_row_numbers_with_other_columns(spark):
    """Wide rows and default partitions: every number from 1 occurs once, in order."""
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") * 7919 % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("a"), F.lit("x").alias("b"))
    wrong = global_row_number(rows, ["k"], "no").agg(F.count(F.lit(1)), F.sum((F.col("no") != F.col("k") + 1).cast("int"))).first()
    assert tuple(wrong) == (n, 0)


def test_ancestors_reject_a_cycle(spark):
    with pytest.raises(ValueError):
        ancestors(spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "node long, parent long"))


def test_scan_sorted_groups_sees_each_group_in_order(spark):
    rows = [(k, i) for k in ("a", "b", "c") for i in (3, 1, 2)] * 1
    df = spark.createDataFrame(rows, "k string, i long")

    def fn(key, group):
        return [(key[0], ",".join(str(r[0]) for r in group))]

    got = sorted(tuple(r) for r in scan_sorted_groups(df, ["k"], ["i"], ["i"], fn, "k string, seq string").collect())
    assert got == [("a", "1,2,3"), ("b", "1,2,3"), ("c", "1,2,3")]


def test_carry_last_with_null_key_and_bucket(spark):
    # Made-up sequence: NULL times sort first and form their own bucket.
    df = spark.createDataFrame(
        [(None, None, 1, "x"), (None, None, 2, "y"), (None, 10, 3, "z"), ("k", None, 1, "p"), ("k", 20, 2, "q")],
        "key string, t long, i long, v string",
    )
    out = carry_last(df, ["key"], ["t", "i"], "v", (F.col("t") / 10).cast("long"), "prev")
    got = {(r.key, r.i): r.prev for r in out.collect()}
    assert got == {(None, 1): None, (None, 2): "x", (None, 3): "y", ("k", 1): None, ("k", 2): "p"}
