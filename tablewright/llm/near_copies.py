"""Link documents whose sets of word shingles overlap, and find the groups that links form."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import components
from tablewright.llm.hashing import ASCII_LOWER, Words, shingles
from tablewright.llm.packs import (
    KEY_BITS, MESSAGE_SCHEMA, NO_ID, Pack, as_messages, bucket_bits, expand_sorted, from_message,
    key_parts, pack_texts, per_dest, per_row, read_pack, runs, squeeze_sorted,
)
from tablewright.sources.tables import cut_lineage

SETS_SCHEMA = "id long, n long, same_as long, matches long, often long, prefix array<long>, shared array<long>"
#: What comparing two whole sets costs, in list entries read while looking for candidates.
VERIFY_COST = 50
#: Shingles of at most so many documents are rare: one in common makes a pair a candidate.
RARE = 128


def shingle_sets(pack: Pack, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in rising order, one text after the other, and the size of each set."""
    value, text = shingles(Words(pack, ASCII_LOWER), width)
    cuts = np.searchsorted(text, np.arange(pack.ids.size + 1))
    sets = [np.unique(value[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([s.size for s in sets], np.int64)


def set_keys(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One key per set, equal for equal sets."""
    ends = np.cumsum(sizes)
    return np.array([xxhash.xxh3_64_intdigest(values[e - n : e].tobytes()) for e, n in zip(ends, sizes)], np.uint64)


def choose_prefix(frequency: np.ndarray, unique: int, percent: int) -> tuple[int, int]:
    """How many matches to ask for, and how many shared shingles the prefix then holds.

    ``frequency`` counts the documents of each shared shingle, rising.  With ``k``
    matches the prefix is ``k - 1`` shingles longer: more entries to read, but fewer
    candidates, at most one in ``k`` entries.  The cheapest ``k`` wins.
    """
    n = unique + frequency.size
    overlap = -(-percent * n // 100)
    longest = min(overlap, 8)
    lengths = np.maximum(0, n - overlap + np.arange(1, longest + 1) - unique)
    entries = np.concatenate([[0], np.cumsum(frequency - 1)])[lengths]
    best = int(np.argmin(entries + VERIFY_COST * entries / np.arange(1, longest + 1)))
    return best + 1, int(lengths[best])


def prefix_sets(packs: DataFrame, width: int, percent: int, rare: int) -> DataFrame:
    """A row per document: size of its set, the first document with the same set, and its prefix.

    ``shared`` holds the shingles that other documents have too; ``often`` of them are not rare.
    """
    bits = bucket_bits(packs)
    shift = np.uint64(64 - bits - KEY_BITS)

    def ask(row: dict) -> Iterator[tuple]:
        values, sizes = shingle_sets(pack := read_pack(row), width)
        keys = set_keys(values, sizes)
        values = np.sort(values >> shift)
        at = runs(values)
        values, counts = values[at[:-1]], np.diff(at).astype(np.uint32)
        cuts = np.searchsorted(values >> np.uint64(KEY_BITS), np.arange((1 << bits) + 1))
        owner = np.where((sizes > 0) & (pack.ids != NO_ID), (keys >> np.uint64(64 - bits)).astype(np.int64), -1)
        by_owner = np.argsort(owner, kind="stable")
        own_cuts = np.searchsorted(owner[by_owner], np.arange((1 << bits) + 1))
        for b in np.flatnonzero(np.diff(cuts) + np.diff(own_cuts)).tolist():
            part, mine = slice(cuts[b], cuts[b + 1]), by_owner[own_cuts[b] : own_cuts[b + 1]]
            body = squeeze_sorted(values[part]), zstandard.compress(counts[part].tobytes(), 1), keys[mine], pack.ids[mine], mine
            yield b, row["pack"], pickle.dumps(body)

    def answer(bucket: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        asked = [pickle.loads(data) for _, data in held]
        keys = [expand_sorted(a[0]) for a in asked]
        counts = [np.frombuffer(zstandard.decompress(a[1]), np.uint32) for a in asked]
        totals = _totals(np.concatenate(keys), np.concatenate(counts))
        sets, ids = np.concatenate([a[2] for a in asked]), np.concatenate([a[3] for a in asked])
        order = np.lexsort((ids, sets))
        at = runs(sets[order])
        first = np.empty_like(ids)
        first[order] = np.repeat(ids[order][at[:-1]], np.diff(at))
        k = s = 0
        for (pack, _), own, a in zip(held, keys, asked):
            total, same = totals[k : k + own.size], first[s : s + a[3].size]
            k, s = k + own.size, s + a[3].size
            often, copy = total > 1, same != a[3]
            if often.any() or copy.any():
                yield pack, bucket, pickle.dumps((squeeze_sorted(own[often]), zstandard.compress(total[often].tobytes(), 1), a[4][copy], same[copy]))

    def finish(_: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        pack = from_message(held[0][1])
        values, sizes = shingle_sets(pack, width)
        answers = [pickle.loads(data) for _, data in held[1:]]
        common = np.concatenate([np.zeros(0, np.uint64), *[expand_sorted(a[0]) for a in answers]])
        total = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(zstandard.decompress(a[1]), np.int64) for a in answers]])
        same_as = pack.ids.copy()
        for a in answers:
            same_as[a[2]] = a[3]
        frequency = np.ones(values.size, np.int64)
        if common.size:
            place = np.minimum(np.searchsorted(common, values >> shift), common.size - 1)
            frequency = np.where(common[place] == values >> shift, total[place], 1)
        end = 0
        for i, n in enumerate(sizes.tolist()):
            end += n
            doc, first = int(pack.ids[i]), int(same_as[i])
            matches, often_shared, prefix, shared = 0, 0, None, None
            if n and doc == first and doc != NO_ID:
                often = frequency[end - n : end] > 1
                shared, f = values[end - n : end][often], frequency[end - n : end][often]
                order, often_shared = np.argsort(f, kind="stable"), int((f > rare).sum())
                matches, length = choose_prefix(f[order], n - shared.size, percent)
                prefix = shared[order[:length]].view(np.int64)
                shared = shared.view(np.int64) if length else None
            yield doc, n, first, matches, often_shared, prefix, shared

    asked = per_row(packs, ask, MESSAGE_SCHEMA)
    answers = per_dest(asked, answer, MESSAGE_SCHEMA)
    return per_dest(as_messages(packs).unionByName(answers), finish, SETS_SCHEMA)


def _totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each key the sum of ``counts`` over equal keys."""
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    out = np.zeros(keys.size, np.int64)
    if keys.size:
        out[order] = np.repeat(np.add.reduceat(counts[order].astype(np.int64), at[:-1]), np.diff(at))
    return out


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole sets overlap enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"set_{x}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
        .select("a", "b")
    )


def leader_pairs(tokens: DataFrame) -> DataFrame:
    """Up to two pairs per document: with the first or last document of its prefix lists that it meets most often.

    In a large group of near copies most documents link to these, which joins the
    group without comparing all of its pairs.
    """
    ends = tokens.groupBy("token").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    met = tokens.join(ends, "token").select("id", F.explode(F.array("lo", "hi")).alias("leader")).where("id != leader")
    best = met.groupBy("id", "leader").count().groupBy("id").agg(
        F.max_by("leader", F.struct("count", "leader")).alias("x"), F.max_by("leader", F.struct("count", -F.col("leader"))).alias("y")
    )
    return best.select(F.col("id").alias("a"), F.explode(F.array_distinct(F.array("x", "y"))).alias("b"))


def candidates(tokens: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different groups that can be similar, by the shingles in both prefixes.

    Pairs with a rare shingle in common come from short lists.  When both prefixes hold
    all rare shingles of their documents, the overlap is at most the rare ones found plus
    the smaller number of frequent ones; else all matches asked for are rare.  Pairs
    without a rare one overlap in frequent shingles alone, so the long lists need only
    documents that have enough of these, which leaves out most heavily edited copies.
    """
    enough = lambda common, n: (100 + percent) * common >= percent * n
    least = lambda c: F.least(c, f"{c}_b")
    columns = ("id", "n", "common", "often", "matches", "whole", "component")
    tokens = (
        tokens.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
        .withColumn("whole", F.col("length") >= F.col("common") - F.col("often"))
        .withColumn("is_rare", F.col("place") < F.col("common") - F.col("often"))
        .withColumn("bound", F.when(F.col("is_rare"), F.col("common")).otherwise(F.col("often")))
    )
    split = tokens.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.min("n").alias("least_n"))
    left = tokens.join(split.where("x < y"), "token").where(enough(F.col("bound"), F.col("n") + F.col("least_n")))
    left = cut_lineage(left.select("token", "bound", "is_rare", *columns), "near_copies")
    other = left.select("token", *[F.col(c).alias(f"{c}_b") for c in ("bound", *columns)])
    met = (
        left.join(other, "token")
        .where("id < id_b and component != component_b")
        .where(enough(least("bound"), F.col("n") + F.col("n_b")))
        .where(100 * least("n") >= percent * F.greatest("n", "n_b"))
        .groupBy("id", "id_b").agg(
            F.count_if("is_rare").alias("rare"), F.count(F.lit(1)).alias("met"), F.min(least("matches")).alias("asked"),
            F.first(F.col("whole") & F.col("whole_b")).alias("whole"), F.first(least("often")).alias("often"), F.first(F.col("n") + F.col("n_b")).alias("n"),
        )
    )
    similar = F.when(F.col("rare") == 0, F.col("met") >= F.col("asked")).when(F.col("whole"), enough(F.col("rare") + F.col("often"), F.col("n")))
    return met.where(similar.otherwise(F.col("rare") >= F.col("asked"))).select(F.col("id").alias("a"), F.col("id_b").alias("b"))


def near_copy_groups(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 75, rare: int = RARE) -> DataFrame:
    """Group documents that share at least ``percent`` of the distinct ``width``-word shingles of both.

    Words are lower-cased (A to Z).  Shingles are ordered by how many documents hold
    them, rare ones first.  Two similar documents must share some of their first
    shingles; each document picks how many matches to ask for, and lengthens its
    prefix accordingly.  Documents with equal sets are one from there on.  First every
    document is compared with the leaders of its lists; then every pair that can still
    be similar and is not yet in one group.  All links are checked on whole sets.
    ``rare`` divides short lists from long ones; it changes the work, not the result.

    Returns ``id_col, n_shingles, component_id`` (the smallest id reachable by links),
    a row per input row.  Texts without words and rows without id link with nothing; a text
    shorter than ``width`` words is one shingle; rows that share an id are one
    document in links; an empty table gives an empty result; other columns are not carried.
    """
    packs = cut_lineage(pack_texts(docs, id_col, text_col), "near_copies")
    sets = cut_lineage(prefix_sets(packs, width, percent, rare), "near_copies")
    linked = sets.where("shared is not null")
    tokens = linked.select(
        "id", "n", F.size("shared").alias("common"), "often", "matches", F.size("prefix").alias("length"), F.posexplode("prefix").alias("place", "token")
    )

    close = cut_lineage(verified(leader_pairs(tokens), linked, percent), "near_copies")
    groups = components(close, "near_copies")

    rest = candidates(tokens, groups, percent)
    links = close.unionByName(verified(rest, linked, percent))
    groups = components(links, "near_copies")
    named = F.when(F.col("id") != NO_ID, F.coalesce("component", "same_as"))
    return sets.join(groups, F.col("same_as") == F.col("node"), "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), F.col("n").alias("n_shingles"), named.alias("component_id")
    )
