"""N-gram counts against a plain count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablewright.operators import ngrams


def plain_counts(paragraphs: list[str | None], n: int) -> Counter:
    counts = Counter()
    for paragraph in paragraphs:
        words = [w.decode() for w in (paragraph or "").encode().split()]
        framed = [""] * (n - 1) + words + [None]
        counts.update(tuple(framed[i : i + n]) for i in range(len(words) + 1) if words)
    return counts


@pytest.mark.parametrize("n", [2, 4])
def test_counts_and_shares(spark, monkeypatch, n):
    """The texts are made up; small packs and blocks make every step merge and deal out."""
    monkeypatch.setattr(ngrams, "PACK_BYTES", 2000)
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 1000)
    rng = random.Random(n)
    texts = [rng.choice(["", " ", "\t"]) + rng.choice([" ", "\x0b\n"]).join(rng.choices(["a", "b", "é", "x　y", "\x00"], k=rng.randrange(9))) for _ in range(600)]
    texts += [None, "", " \n ", "same words here", *["a b"] * 300, "long " * 20_000]
    names = [f"w{i}" for i in range(n)]
    rows = ngrams.ngram_counts(spark.createDataFrame([(t,) for t in texts], "text string"), "text", names, 30_000).collect()
    expected = plain_counts(texts, n)
    assert {tuple(r[w] for w in names): r["n"] for r in rows} == dict(expected) and len(rows) == len(expected)
    totals = Counter()
    for gram, count in expected.items():
        totals[gram[:-1]] += count
    assert all(r["p"] == r["n"] / totals[tuple(r[w] for w in names[:-1])] for r in rows)


def test_no_texts(spark):
    for rows in ([], [(None,)], [(" ",)]):
        assert ngrams.ngram_counts(spark.createDataFrame(rows, "text string"), "text", ["a", "b"], 0).count() == 0
