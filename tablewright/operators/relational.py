"""Keyed-record reconciliation: as-of lookups, snapshot diffs, upserts, sets, bands.

These are the lookup loops of small scripts stated as joins and aggregates, so
Catalyst chooses the physical join and every step stays parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.scan import carry_last


def asof_lookup(
    probes: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    on: str,
    tiebreak: str,
    values: Sequence[str],
    bucket: Callable[[Column], Column],
    inclusive: bool,
    prefix: str = "match_",
) -> DataFrame:
    """For each probe, the candidate of the same ``by`` with the largest ``(on, tiebreak)``
    strictly before the probe's ``on`` (or at or before it with ``inclusive``).

    Probes and candidates are stacked and scanned once in order; the scan is
    bucketed (``bucket`` maps the ``on`` column to a bucket number), so a key with very many
    rows stays spread over many tasks.  Adds ``prefix + value`` columns, NULL
    when no candidate exists.
    """
    by = list(by)
    probe_cols = probes.columns
    # Candidates sort before probes at equal ``on`` when they count as "before".
    cand_rank, probe_rank = (0, 1) if inclusive else (1, 0)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    p = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col(on).alias("_on"),
        F.lit(probe_rank).alias("_kind"),
        F.lit(None).cast("long").alias("_tie"),
        F.lit(None).cast(packed_type(candidates, values)).alias("_val"),
    )
    c = candidates.select(
        *[F.lit(None).cast(probes.schema[col].dataType).alias(col) for col in probe_cols if col not in by],
        *[F.col(b) for b in by],
        F.col(on).alias("_on"),
        F.lit(cand_rank).alias("_kind"),
        F.col(tiebreak).cast("long").alias("_tie"),
        packed.alias("_val"),
    ).select(*p.columns)
    stacked = p.unionByName(c)
    scanned = carry_last(stacked, by, ["_on", "_kind", "_tie"], "_val", bucket(F.col("_on")), "_hit")
    return scanned.where(F.col("_kind") == probe_rank).select(
        *probe_cols, *[F.col(f"_hit.{v}").alias(prefix + v) for v in values]
    )


def packed_type(df: DataFrame, values: Sequence[str]) -> str:
    return "struct<" + ",".join(f"`{v}`:{df.schema[v].dataType.simpleString()}" for v in values) + ">"


def snapshot_diff(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify each key as ``left_only``, ``right_only``, ``same`` or ``different``.

    All non-key columns are compared NULL-safe.  Returns the keys, ``status``,
    and every value column twice as ``old_<col>`` and ``new_<col>``.
    """
    keys = list(keys)
    values = [c for c in left.columns if c not in keys]
    lt = left.select(*keys, *[F.col(v).alias(f"old_{v}") for v in values], F.lit(True).alias("_in_l"))
    rt = right.select(*keys, *[F.col(v).alias(f"new_{v}") for v in values], F.lit(True).alias("_in_r"))
    j = lt.join(rt, keys, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    status = (
        F.when(F.col("_in_r").isNull(), "left_only")
        .when(F.col("_in_l").isNull(), "right_only")
        .when(same, "same")
        .otherwise("different")
    )
    return j.select(*keys, status.alias("status"), *[f"old_{v}" for v in values], *[f"new_{v}" for v in values])


def set_membership(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` and ``b`` with ``in_a`` and ``in_b`` flags.

    One tagged union and one aggregate: each side is de-duplicated map-side, and
    NULL compares equal to NULL as set semantics require.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(True).alias("_a"), F.lit(False).alias("_b")).unionByName(
        b.select(*cols, F.lit(False).alias("_a"), F.lit(True).alias("_b"))
    )
    return tagged.groupBy(*cols).agg(F.bool_or("_a").alias("in_a"), F.bool_or("_b").alias("in_b"))


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def set_symmetric_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in exactly one of ``a`` and ``b``, with ``only_a``."""
    m = set_membership(a, b)
    return m.where(F.col("in_a") != F.col("in_b")).select(*a.columns, F.col("in_a").alias("only_a"))


def set_containment(a: DataFrame, b: DataFrame, by: Sequence[str], item: str) -> DataFrame:
    """Per group: is the item set of ``a`` a subset of ``b``'s, and a superset?

    Groups present on either side are reported; an empty set is a subset of
    every set.
    """
    by = list(by)
    m = set_membership(a.select(*by, item), b.select(*by, item))
    return m.groupBy(*by).agg(
        F.bool_and(~F.col("in_a") | F.col("in_b")).alias("subset"),
        F.bool_and(~F.col("in_b") | F.col("in_a")).alias("superset"),
    )


def range_label(value: Column, breakpoints: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by breakpoints; a value equal to a breakpoint goes to the upper band.

    The label index is the number of breakpoints at or below the value.  The
    breakpoints are a literal list, so no join or broadcast is needed.
    """
    if len(labels) != len(breakpoints) + 1:
        raise ValueError("need exactly one more label than breakpoints")
    bps = F.array(*[F.lit(b) for b in breakpoints])
    idx = F.size(F.filter(bps, lambda b: b <= value))
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The whole row with the largest ``order`` per key, by a map-side combined ``max_by``."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str],
           action_col: str, payload: str) -> DataFrame:
    """Apply the last change per key to a keyed target table.

    ``action_col`` holds ``put`` or ``delete``.  Returns one row per key in either
    input with ``action`` (created, replaced, deleted, ignored, unchanged) and the
    resulting ``payload`` (NULL when the key is absent afterwards).
    """
    keys = list(keys)
    last = latest_per_key(changes.select(*keys, *order, action_col, payload), keys, order)
    t = target.select(*keys, F.col(payload).alias("_old"), F.lit(True).alias("_in_t"))
    c = last.select(*keys, F.col(action_col).alias("_act"), F.col(payload).alias("_new"))
    j = t.join(c, keys, "full_outer")
    in_t = F.col("_in_t").isNotNull()
    action = (
        F.when(F.col("_act").isNull(), "unchanged")
        .when((F.col("_act") == "put") & ~in_t, "created")
        .when(F.col("_act") == "put", "replaced")
        .when(in_t, "deleted")
        .otherwise("ignored")
    )
    result = F.when(F.col("_act").isNull(), F.col("_old")).when(F.col("_act") == "put", F.col("_new"))
    return j.select(*keys, action.alias("action"), result.alias(payload))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows per group in ``order``, numbered from 1.

    Spark plans a per-partition group limit before the shuffle, so only ``n``
    rows per group and partition cross the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """The rows of ``df`` where ``cond`` holds, computed without a Filter node.

    Spark pushes a filter below the projection that defines its columns and
    substitutes their expressions into the condition, so a costly column (a
    parsed JSON body, a regular-expression match) would be computed once for
    the test and again for the output.  A generator is opaque to that rewrite:
    each row is emitted by exploding a one-element array when ``cond`` holds
    and nothing otherwise, so every column is computed once.
    """
    packed = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(packed))))
