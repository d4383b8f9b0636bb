"""Link vectors with a high cosine by random-hyperplane signatures."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.packs import per_dest, per_row
from tablewright.sources.tables import cut_lineage

#: Vectors that one task compares with each other; larger buckets are split into pairs of blocks.
BLOCK = 4096


def table_sizes(n: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per signature, so that a bucket holds about 64 of ``n`` vectors, and tables for the wished recall."""
    bits = min(31, max(8, math.ceil(math.log2(max(n, 1) / 64))))
    alike = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - alike))


def _record(tables: int, size: int, number: type) -> np.dtype:
    """A vector as it travels: smallest id, number of rows, code in each table, and the ``size`` numbers of the input."""
    return np.dtype([("id", np.int64), ("members", np.int64), ("codes", np.int32, (tables,)), ("x", number, (size,))])


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` nodes reaches by the links ``a, b``."""
    root = np.arange(n)
    while a.size:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    return root


def link_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, least_cosine: float, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Count each vector's links and find the groups that links form.

    Two vectors link when their cosine, in double precision, is at least
    ``least_cosine``.  Equal vectors count as one with several members.  Signs against
    random hyperplanes put vectors in a bucket of each table; all pairs in a bucket are
    checked exactly, and a pair counts in the first table where it meets only.  A pair
    with just ``least_cosine`` is found with a probability of ``recall``, closer ones
    more surely.  Tasks return counts and a spanning tree of their links, not the links.

    Returns ``id_col, n_links, component_id`` (the smallest id reachable), a row per input
    row.  Vectors that are NULL, zero or hold NULL, NaN or infinity, and rows without
    id, link with nothing; vectors of different length never link; rows that share an id
    are separate members; an empty table gives an empty result; other columns are not carried.
    """
    v = F.col("_v")
    usable = (
        F.col("_id").isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(v, lambda x: x != 0)
    )
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind, number = ("array<float>", np.float32) if single else ("array<double>", np.float64)
    rows = vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).cast(kind).alias("_v"))
    rows = rows.withColumn("_v", F.when(usable, v))
    distinct = rows.where("_v is not null").groupBy("_v").agg(F.min("_id").alias("id"), F.count(F.lit(1)).alias("members"))
    distinct = cut_lineage(distinct, "vectors")
    bits, tables = table_sizes(distinct.count(), least_cosine, recall)

    def sign(row: dict) -> Iterator[tuple]:
        x = np.array(row["_v"])
        key = x.size
        if key not in planes:
            planes[key] = np.random.default_rng([seed, key]).normal(size=(tables * bits, key))
        codes = (planes[key] @ x > 0).reshape(tables, bits) @ (1 << np.arange(bits))
        buckets = ((key * tables + np.arange(tables)) << 31) | codes
        yield row["id"], buckets, np.array((row["id"], row["members"], codes, x), _record(tables, key, number)).tobytes()

    planes: dict[int, np.ndarray] = {}

    def compare(_: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        if len(held) == 1:
            return
        origin = np.array([o for o, _ in held])
        table, side = int(origin[0]) // 3, origin % 3
        size = (len(held[0][1]) - _record(tables, 0, number).itemsize) // np.dtype(number).itemsize
        r = np.frombuffer(b"".join([d for _, d in held]), _record(tables, size, number))
        ids, members, codes, x = r["id"], r["members"], r["codes"][:, :table], r["x"].astype(np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt(np.vecdot(x, x))[:, None]
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(held), 512):
            a, b = np.nonzero(x[at : at + 512] @ x.T >= least_cosine)
            a = a + at
            once = np.where(side[a] == side[b], (a < b) & (side[a] == 2), side[a] < side[b])
            a, b = a[once], b[once]
            first = ~(codes[a] == codes[b]).any(axis=1)
            found.append(np.stack([a[first], b[first]]))
        a, b = np.concatenate(found, axis=1)
        if a.size:
            links = np.bincount(a, members[b], ids.size) + np.bincount(b, members[a], ids.size)
            root = ids[_roots(ids.size, a, b)]
            linked = np.flatnonzero(links)
            yield from zip(ids[linked].tolist(), root[linked].tolist(), links[linked].astype(np.int64).tolist())

    signed = cut_lineage(per_row(distinct, sign, "id long, buckets array<long>, data binary"), "vectors")
    placed = signed.select("id", "data", F.posexplode("buckets").alias("table", "bucket"))
    # Stored, so that the plan knows how few they are and does not shuffle the vectors to look them up.
    large = cut_lineage(placed.groupBy("bucket").count().where(F.col("count") > BLOCK).select(F.col("bucket").alias("_large"), "count"), "vectors")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own, other = F.col("_own"), F.col("_other")
    # A vector meets its own block (side 2) and every other one (side 0 in the lower block, 1 in the upper).
    spread = (
        placed.join(large, F.col("bucket") == F.col("_large"), "left")
        .withColumn("_own", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select(
            F.when(F.col("_large").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))).alias("dest"),
            (3 * F.col("table") + F.when(own == other, 2).when(own < other, 0).otherwise(1)).cast("long").alias("origin"),
            "data",
        )
    )
    links = cut_lineage(per_dest(spread, compare, "a long, b long, links long"), "vectors")
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(links, "vectors")
    # Vectors without links and copies need no row here: the join's defaults are right for them.
    about = (
        distinct.join(counts, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
        .where("links is not null or members > 1")
        .select(F.xxhash64("_v").alias("_same_hash"), F.col("_v").alias("_same"), (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    # Sorting compares hashes; whole vectors only where those are equal.
    is_same = (F.col("_hash") == F.col("_same_hash")) & (F.col("_v") == F.col("_same"))
    return rows.withColumn("_hash", F.xxhash64("_v")).join(about, is_same, "left").select(
        F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "_id").alias("component_id")
    )
