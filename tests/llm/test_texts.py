"""Operators on texts against plain versions on small, odd rows that the tests make up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tablewright.llm.byte_bpe import SPLIT_PATTERN, decode_tokens, encode_texts
from tablewright.llm.grading import grade_texts, learn_grades
from tablewright.llm.near_copies import near_copy_groups
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.repetition import check_quality

SCHEMA = "doc_id long, text string, component_id string, n long"


def made_up_texts() -> list[tuple]:
    """Invented words in texts with copies, shared passages, repeats, NULL, empty and very long rows."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß漢", k=pick.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    base, passage = text(120), text(30)
    texts = [None, "", " \n\t ", "one two", "One TWO", base, base, base.upper(), text(30_000), "ab " * 500, "  a\u00a0 b\x1c c\u3000 \n"]
    for _ in range(40):
        own = base.split(" ")
        for _ in range(pick.randint(0, 8)):
            own[pick.randrange(len(own))] = pick.choice(words)
        texts += [" ".join(own), text(60) + passage + text(20), text(pick.randint(1, 40)) + "\n" + passage[:60] + "\n" + passage[:60]]
    return [(i * 3 % 131, t, "other", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats(texts):
    rows = sorted((i, (t or "").encode()) for i, t, *_ in made_up_texts())
    first: dict[bytes, int] = {}
    for i, b in rows:
        for k in range(len(b) - 49):
            first.setdefault(b[k : k + 50], i)
    got = {r.doc_id: r for r in remove_repeats(texts, "doc_id", "text").collect()}
    for i, b in rows:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < i:
                gone[k : k + 50] = b"x" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want = len(b), sum(map(bool, gone)), len(re.findall(b"x+", gone)), hashlib.sha256(kept).hexdigest()
        assert tuple(got[i][1:5]) == want
        assert got[i].kept == kept.decode("utf-8", "ignore")


@pytest.mark.parametrize("rare", [6, 128])
def test_near_copies(texts, rare):
    sets = {}
    for i, t, *_ in made_up_texts():
        w = [re.sub("[A-Z]", lambda c: c[0].lower(), x) for x in words_of(t)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(texts, "doc_id", "text", rare=rare).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_byte_bpe(texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        vocabulary = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = decode_tokens(encode_texts(texts, "doc_id", "text", vocabulary), "token_ids", vocabulary, "decoded").collect()
    got = {r.doc_id: r for r in got}
    for i, t, *_ in made_up_texts():
        assert got[i].token_ids == plain.encode_ordinary(t or "")
        assert bytes(got[i].decoded) == (t or "").encode()


def test_repetition(texts):
    got = {r.doc_id: r for r in check_quality(texts, "doc_id", "text").collect()}
    for i, t, *_ in made_up_texts():
        w, seen, inside = words_of(t), {}, set()
        for k in range(len(w) - 7):
            seen.setdefault(tuple(w[k : k + 8]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                inside.update(k + j for k in places for j in range(8))
        lines = [x for x in (t or "").split("\n") if words_of(x)]
        want = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(inside)
        assert tuple(got[i][1:6]) == want
        assert got[i].base_failed == (len(w) < 20 or 100 * len(inside) > 30 * len(w))


def test_grades_on_held_out_rows(spark):
    """Two made-up bad words, one worse, must be found in texts that the model has not seen."""
    pick = random.Random(1)
    rows = []
    for i in range(1500):
        w = pick.choices([f"w{k}" for k in map(chr, range(97, 123))], k=30)
        grade = pick.choice([0, 1, 2, 2, 2])
        if grade < 2:
            w[pick.randrange(30)] = ("awful", "dull")[grade]
        rows.append((i, " ".join(w), grade))
    docs = spark.createDataFrame(rows, "id long, text string, grade int")
    model = learn_grades(docs, "id", "text", docs.where("id < 1000"), "grade", 3)
    held = grade_texts(docs.where("id >= 1000"), "id", "text", model).join(docs, "id")
    right = held.agg(F.avg((F.col("kept") == (F.col("grade") == 2)).cast("int")), F.corr("expected_grade", "grade")).first()
    assert right[0] > 0.98 and right[1] > 0.8


def test_empty_and_missing(spark):
    """Empty tables give empty results, and rows without id or text are kept."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        vocabulary = f.read()
    model = learn_grades(spark.createDataFrame([], SCHEMA), "doc_id", "text", spark.createDataFrame([], "doc_id long, g int"), "g", 3)
    jobs = [
        lambda d: remove_repeats(d, "doc_id", "text"), lambda d: near_copy_groups(d, "doc_id", "text"),
        lambda d: encode_texts(d, "doc_id", "text", vocabulary), lambda d: check_quality(d, "doc_id", "text"),
        lambda d: grade_texts(d, "doc_id", "text", model),
    ]
    odd = [(None, None, None, None), (None, "a b c d e f", None, None), (4, "a b c d e f", None, None), (4, "a b c d e f", None, None)]
    for job in jobs:
        assert job(spark.createDataFrame([], SCHEMA)).count() == 0
        assert sorted(str(r.doc_id) for r in job(spark.createDataFrame(odd, SCHEMA)).collect()) == ["4", "4", "None", "None"]
