"""Deal rows out to shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.hashing import mixed
from tablewright.operators.scan import store_in_order

#: Places of each shard on the ring; the more, the less overflows.
PLACES = 256


def ring(shards: int, places: int = PLACES) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shards in order, and the shard at each; a new shard leaves the others' places as they are."""
    at = mixed(mixed(np.arange(shards * places, dtype=np.uint64) + np.uint64(1))).view(np.int64)
    order = np.argsort(at, kind="stable")
    return at[order], order // places


def shares(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows of each shard: ``1 + slack`` times an equal share, at most one apart, and enough for all."""
    total = math.ceil(rows * (1 + slack))
    return [total * (i + 1) // shards - total * i // shards for i in range(shards)]


def fill(arcs: Iterable[int], owner: np.ndarray, room: list[int]) -> list[tuple[int, int, int]]:
    """Place the rows of all arcs, given their numbers, in shards with ``room``.

    Each arc ends at a place of the ring; its first rows go to the shard there.
    Rows that find it full ask at the next place clockwise, together with those of all other
    arcs that are as far from theirs.  Returns pieces ``(arc, shard, rows)`` in order along an arc.
    """
    room, pieces, step = list(room), [], 0
    waiting = [(arc, n) for arc, n in enumerate(arcs) if n]
    while waiting:
        left = []
        for arc, n in waiting:
            shard = int(owner[(arc + step) % owner.size])
            taken = min(n, room[shard])
            if taken:
                room[shard] -= taken
                pieces.append((arc, shard, taken))
            if n > taken:
                left.append((arc, n - taken))
        waiting, step = left, step + 1
    return sorted(pieces, key=lambda p: p[0])


def assign_shards(rows: DataFrame, key_col: str, shards: int, slack: float = 0.0, places: int = PLACES) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's number within its shard (gapless from 0).

    Rows lie on a ring by the hash of ``key_col`` and go to the shard at the next place
    clockwise; where that is full they go on to the next.  A shard holds at most
    ``1 + slack`` times its equal share, so without slack numbers of rows differ by
    one at most.  Only rows that overflow, or that a new shard takes, move when
    shards are added.

    Rows are stored once in ring order, and a plan with a few entries per place turns
    a row's number into its shard, so only numbers per place reach the driver.  NULL is
    a key like any other; rows that share a key are told apart by their other columns;
    an empty table gives an empty result; columns named ``shard`` or ``slot`` are replaced.  Give
    narrow rows, not whole texts.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    named = rows.select(F.xxhash64(key_col).alias("_at"), F.struct(*kept).alias("_row"))
    stored = store_in_order(named, ["_at", F.xxhash64("_row")], "_part", "_seq", "shards")
    at, owner = ring(shards, places)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arc, part = np.searchsorted(at, batch.column(0).to_numpy()), batch.column(1).to_numpy()
            pairs, n = np.unique(np.stack([part, arc]), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (*pairs, n)], names=["part", "arc", "n"])

    found = stored.select("_at", "_part").mapInArrow(count, "part long, arc long, n long")
    per_arc = {r.arc: r.n for r in found.groupBy("arc").agg(F.sum("n").alias("n")).collect()}
    per_part = {r.part: r.n for r in found.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    pieces = fill([per_arc.get(i, 0) for i in range(at.size + 1)], owner, shares(sum(per_arc.values()), shards, slack))
    taken, slot = [0] * shards, []
    for _, shard, n in pieces:
        slot.append(taken[shard])
        taken[shard] += n
    shard_of, slot_of = np.array([p[1] for p in pieces], np.int32), np.array(slot, np.int64)
    piece_end = np.cumsum([p[2] for p in pieces])
    before = np.zeros(max(per_part, default=0) + 2, np.int64)
    for part, n in per_part.items():
        before[part + 1] = n
    before = np.cumsum(before)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = before[batch.column(0).to_numpy()] + batch.column(1).to_numpy()
            piece = np.searchsorted(piece_end, number, side="right")
            start = np.where(piece > 0, piece_end[piece - 1], 0)
            columns = [batch.column(2), pa.array(shard_of[piece]), pa.array(slot_of[piece] + number - start)]
            yield pa.RecordBatch.from_arrays(columns, names=["_row", "shard", "slot"])

    ordered = stored.select("_part", "_seq", "_row")
    schema = ordered.select("_row", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).schema
    return ordered.mapInArrow(place, schema).select("_row.*", "shard", "slot")
