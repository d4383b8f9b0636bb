"""Sequential decisions per key as chains of pointers, so that one busy key spreads over many tasks.

Some logs are decided one row after the other: whether a row counts depends on the
last row that did.  When a row that counts determines by itself which row counts
next, each row gets a pointer to that row, whether it counts or not.  The rows that
count are those a chain from the first one reaches, and doubling the pointers finds
them in a number of rounds that grows with the logarithm of the chain's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.scan import carry_last
from tablewright.sources.tables import cut_lineage

#: Comes before every id at the same time.
BEFORE_ALL = -(2**62)
BUCKET_MICROS = 6 * 3600 * 1_000_000


def place(ts_us: Column, op_id: Column | int) -> Column:
    """A place in a log ordered by time and id."""
    return F.struct(ts_us.alias("t"), (F.lit(op_id) if isinstance(op_id, int) else op_id).cast("long").alias("i"))


def first_after(probes: DataFrame, rows: DataFrame, by: list[str]) -> DataFrame:
    """For each of ``probes`` (``by``, ``at``, ``id``) the first of ``rows`` (``by``, ``at``) of its group after ``at``.

    Both ``at`` come from :func:`place`.  Returns ``id, found``.
    """
    both = probes.select(*by, "at", "id", F.lit(0).alias("_row"), F.lit(None).cast("struct<t:bigint,i:bigint>").alias("_at")).unionByName(
        rows.select(*by, "at", F.lit(None).cast("long").alias("id"), F.lit(1).alias("_row"), F.col("at").alias("_at"))
    )
    back = [-F.col("at.t"), -F.col("at.i"), F.col("_row")]  # from the end; a row is not after itself
    found = carry_last(both, by, back, "_at", F.floor(-F.col("at.t") / BUCKET_MICROS), "found")
    return found.where("_row = 0").select("id", "found")


def reached(starts: DataFrame, links: DataFrame, job: str) -> DataFrame:
    """All ids that chains of ``links`` (``id, next``) reach from ``starts`` (``id``), these included."""
    links = cut_lineage(links.where("next is not null").select("id", "next"), job)
    found = cut_lineage(starts.select("id"), job)
    while True:
        ahead = cut_lineage(found.join(links, "id").select(F.col("next").alias("id")), job)
        if ahead.isEmpty():
            return found.distinct()
        found = found.unionByName(ahead)
        onward = links.select(F.col("id").alias("_id"), F.col("next").alias("_next"))
        links = cut_lineage(links.join(onward, F.col("next") == F.col("_id")).select("id", F.col("_next").alias("next")), job)


def split_long(rows: DataFrame, by: list[str], most: int, busiest: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups with at most ``most`` rows, and those of longer groups (None when ``busiest`` rules them out)."""
    if busiest <= most:
        return rows, None
    rows = cut_lineage(rows, "long_groups")
    long_ = rows.groupBy(*by).count().where(F.col("count") > most).select(*by)
    return rows.join(long_, by, "left_anti"), rows.join(long_, by, "left_semi")


def busiest_key(rows: DataFrame, key: str) -> int:
    return rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
