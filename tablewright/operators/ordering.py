"""Sorting jobs: stable merges, field sorting, pagination and seeded samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.scan import global_row_number


def sorted_merge(inputs: Sequence[DataFrame], order: Sequence[Column], tiebreak: Sequence[str], out: str = "rank") -> DataFrame:
    """Stable merge of several inputs: rows ordered by ``order``, ties by input number then ``tiebreak``.

    Numbering uses a range-partitioned sort, never a single-partition window.
    """
    tagged = None
    for i, df in enumerate(inputs):
        t = df.withColumn("_input_no", F.lit(i))
        tagged = t if tagged is None else tagged.unionByName(t)
    full = list(order) + [F.col("_input_no").asc()] + [F.col(c).asc() for c in tiebreak]
    return global_row_number(tagged, full, out).drop("_input_no")


def sort_fields(line: Column) -> Column:
    """Reorder the space-separated ``name=number`` fields of a line by (number, text).

    A field's number is the integer after its first ``=``; a missing or
    non-numeric one counts as 0.
    """
    fields = F.filter(F.split(line, " "), lambda f: f != "")
    keyed = F.transform(fields, lambda f: F.struct(field_number(f).alias("n"), f.alias("f")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["f"]), " ")


def field_number(field: Column) -> Column:
    """Integer after the first ``=`` of a field, 0 when absent or not an integer."""
    tail = F.when(F.instr(field, "=") > 0, F.substr(field, F.instr(field, "=") + 1))
    number = F.when(tail.rlike(r"^[+-]?[0-9]+$"), tail.try_cast("long"))
    return F.coalesce(number, F.lit(0).cast("long"))


def paginate(df: DataFrame, order: Sequence[Column], start: int, size: int, pos: str = "pos") -> DataFrame:
    """Rows ``start + 1`` to ``start + size`` of ``df`` in ``order``, with their position.

    ``orderBy().limit()`` becomes a top-k (TakeOrderedAndProject): each
    partition keeps only ``start + size`` rows, so no full sort is done.
    """
    head = df.orderBy(*order).limit(start + size)
    w = Window.orderBy(*order)
    return head.withColumn(pos, F.row_number().over(w).cast("long")).where(F.col(pos) > start)


def seeded_sample(df: DataFrame, by: Sequence[str], key: str, k: int, seed: str) -> DataFrame:
    """Exactly ``k`` rows per group (all when fewer), chosen by MD5 of ``seed:key``.

    Returns one row per group with ``picked`` and the chosen keys sorted
    ascending and joined by commas.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    w = Window.partitionBy(*by).orderBy(h, F.col(key))
    chosen = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return chosen.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("picked"),
        F.array_join(F.array_sort(F.collect_list(F.col(key))).cast("array<string>"), ",").alias("keys"),
    )
