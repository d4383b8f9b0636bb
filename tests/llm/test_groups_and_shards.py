"""Spelling variants, whitening and sharding against plain versions on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import eigen
from tablewright.llm.sharding import assign_shards, ring
from tablewright.llm.spellings import group_spellings
from tablewright.llm.whitening import identity_error, learn_whitening, whiten


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("broadcast_blocks", [1, 1 << 20])
def test_spellings(spark, broadcast_blocks):
    """One block at a time sends the filter in many parts."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abéÀ", k=pick.randint(6, 9))) for _ in range(60)] + ["x" * 40, "x" * 41, "short"]
    words += [w[:3] + w[4:] for w in words[:20]] + [w[:2] + pick.choice("abÿ") + w[2:] for w in words[:20]]
    counts = {w: pick.choice([1, 4, 5, 6, 26, 140, 800]) for w in words} | {"kettle": 800, "kettles": 140, "kettless": 26, "kettlesss": 5}
    flat = [w for w, n in counts.items() for _ in range(n)]
    pick.shuffle(flat)
    texts = [" ".join(flat[i : i + 50]) for i in range(0, len(flat), 50)]
    texts = [t.upper().replace("É", "é").replace("Ÿ", "ÿ") if i % 3 else t.replace(" ", "1\n") for i, t in enumerate(texts)] + [None, "", "1 2"]
    rows = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")

    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    want = {}
    for w, n in kept.items():
        near = sorted((-m, v) for v, m in kept.items() if one_edit(v, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[w] = [form, w, n, len(near), kept.get(form)]
    for w in want:
        while want[want[w][1]][0]:
            want[w][1] = want[want[w][1]][0]
    got = group_spellings(rows, "text", broadcast_blocks=broadcast_blocks)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: list(r[1:]) for r in got.collect()} == want
    assert sum(v[0] is not None for v in want.values()) > 5 and any(v[0] and v[0] != v[1] for v in want.values())


def test_no_words(spark):
    for rows in ([], [(None,), ("",), ("few",)]):
        assert group_spellings(spark.createDataFrame(rows, "text string"), "text").count() == 0


@pytest.mark.parametrize("kind", ["random", "equal", "clusters", "flat"])
def test_eigenpairs(spark, kind):
    draw, n = np.random.default_rng(3), 60
    values = {"random": draw.random(n), "equal": np.repeat([5.0, 1.0, 0.0], 20), "clusters": np.repeat([9.0, 4.0, 1.0], 20) + 1e-7 * draw.random(n), "flat": np.ones(n)}[kind]
    q, _ = np.linalg.qr(draw.normal(size=(n, n)))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    got, vectors = eigen.top_eigenpairs(spark, a, 32)
    assert np.allclose(got, np.sort(values)[::-1][:32], atol=1e-12)
    assert np.allclose(a @ vectors, vectors * got, atol=1e-12) and np.allclose(vectors.T @ vectors, np.eye(32), atol=1e-12)
    slices = eigen.spectrum_slices(a, 32)
    assert all(inside == ((values > low) & (values < high)).sum() for low, high, inside in slices)


def test_whitening(spark):
    draw = np.random.default_rng(6)
    x = (draw.normal(size=(400, 12)) * np.linspace(5, 90, 12)).astype(np.int64) + 1_000_000
    x[:, 3] = 7  # no variance, so 11 components are left
    rows = [(i, v, "other") for i, v in enumerate(x.tolist())] + [(None, x[0].tolist(), None), (5, x[1].tolist(), None)]
    odd = [(900, None, None), (901, [], None), (902, [None] * 12, None), (903, [1, 2], None)]
    vectors = spark.createDataFrame(rows + odd, "id long, v array<long>, whitened string").repartition(5)
    x = np.array([r[1] for r in rows])
    model = learn_whitening(vectors, "id", "v", 32)
    n, sums, centred = len(x), x.sum(axis=0), x - x.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1][:11]
    assert (model.n, model.sums.tolist()) == (n, sums.tolist())
    assert np.allclose(model.values, values, rtol=1e-12) and np.isclose(model.trace, np.trace(centred.T @ centred / n))
    got = whiten(vectors, "id", "v", model).collect()
    assert Counter(r.id for r in got) == Counter(r[0] for r in rows)
    white = np.array([r.whitened for r in got])
    assert np.abs(white.T @ white / n - np.eye(11)).max() < 1e-9 and identity_error(vectors, "id", "v", model) < 1e-9
    exact = Counter((i, sum((n * a - int(s)) ** 2 for a, s in zip(v, sums))) for i, v, _ in rows)
    assert Counter((r.id, r.deviation) for r in got) == exact


def test_whitening_of_little(spark):
    schema = "id long, v array<long>"
    for rows, components in (([], 0), ([(1, [3, 4])], 0), ([(1, [3, 4]), (2, [3, 5])], 1), ([(1, [2**40]), (2, [-(2**40)])], 1)):
        vectors = spark.createDataFrame(rows, schema)
        model = learn_whitening(vectors, "id", "v")
        got = whiten(vectors, "id", "v", model).collect()
        assert sorted(r.id for r in got) == [r[0] for r in rows] and {len(r.whitened) for r in got} <= {components}
    assert [r.deviation for r in got] == [None, None]  # 2 ** 82 each


def test_shards(spark):
    rows = [(i * 7, i % 3, "s") for i in range(3000)] + [(None, k, None) for k in range(500)] + [(21, 0, "s")] * 3
    table = spark.createDataFrame(rows, "id long, n int, shard string").repartition(7)

    def shards(n: int, **options) -> dict[int, int]:
        got = assign_shards(table, "id", n, **options).collect()
        assert Counter((r.id, r.n) for r in got) == Counter(r[:2] for r in rows)
        slots = {}
        for r in got:
            slots.setdefault(r.shard, []).append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(slots) < n
        sizes = [len(slots.get(i, [])) for i in range(n)]
        most = -(-len(rows) * (1 + options.get("slack", 0)) // n) + 1
        assert max(sizes) <= most and (options or max(sizes) - min(sizes) <= 1)
        return {r.id: r.shard for r in got if r.id not in (None, 21)}

    first = shards(40)
    assert first == shards(40)
    # On a ring few rows move; the remainder of a hash would move 39 of 40.
    for options, most in (({}, 0.35), ({"slack": 0.25}, 0.2)):
        before, after = shards(40, **options), shards(41, **options)
        assert np.mean([before[i] != after[i] for i in before]) < most


def test_rows_go_clockwise(spark):
    """With room for all, each row lies in the shard at the next place of the ring."""
    table = spark.range(2000)
    at, owner = ring(5, 8)
    got = assign_shards(table.withColumn("hash", F.xxhash64("id")), "id", 5, slack=5.0, places=8).collect()
    assert all(r.shard == owner[np.searchsorted(at, r.hash) % 40] for r in got)


def test_no_rows_to_shard(spark):
    assert assign_shards(spark.range(0), "id", 3).collect() == []
    assert sorted(r.shard for r in assign_shards(spark.range(2), "id", 5).collect())[0] >= 0
