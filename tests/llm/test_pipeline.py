"""The rows that each stage of the training-data pipeline keeps, on small texts that the tests make up."""

from __future__ import annotations

import base64
import os
import random

import pytest
import tiktoken

import corpus_pipeline
from tablewright.llm.byte_bpe import SPLIT_PATTERN

SCHEMA = "doc_id long, text string, source string, n_chars long, _id long, _kept string, id int, kept string, doc string, rows int"


def documents(spark, texts: dict, source: str = "s"):
    """Documents with columns named like those that the stages use inside."""
    rows = [(i, t, source, 0, -1, "x", 2, "y", "z", 3) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))


def checked(rows, docs) -> dict:
    assert rows.columns == docs.columns
    got = rows.collect()
    assert all(tuple(r)[4:] == (-1, "x", 2, "y", "z", 3) for r in got)
    return {r.doc_id: r.text for r in got}


def test_good_documents_stay(spark, tmp_path):
    texts = {i: prose(i, 30) + (" dreadful" if i % 3 == 0 else "") for i in range(600)} | {None: "dreadful", 9999: None}
    labels = [(i, int(i % 3 > 0), 0) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, texts)
    got = checked(corpus_pipeline.keep_good(spark, docs, str(tmp_path)), docs)
    assert {i for i in got if i is not None and i < 600} == {i for i in range(600) if i % 3} and None not in got


def test_one_copy_stays(spark, tmp_path):
    base = prose(1, 100)
    docs = documents(spark, {5: base, 3: base + " more", 8: base[6:], 1: prose(2, 100), 2: None, 4: "", None: base})
    assert set(checked(corpus_pipeline.keep_one_copy(spark, docs, str(tmp_path)), docs)) == {3, 1, 2, 4, None}


def test_repeats_are_cut(spark, tmp_path):
    passage, own = prose(3, 20), prose(4, 20)
    docs = documents(spark, {1: passage, 2: own + "\n" + passage, 3: passage, 4: None, 5: "few words"})
    got = checked(corpus_pipeline.cut_repeats(spark, docs, str(tmp_path)), docs)
    assert got == {1: passage, 2: own + "\n", 4: None, 5: "few words"}
    twice = documents(spark, [(1, passage), (7, passage), (7, passage)])
    assert corpus_pipeline.cut_repeats(spark, twice, str(tmp_path)).count() == 3


def test_mix_takes_whole_words(spark, tmp_path):
    docs = documents(spark, {i: prose(i, 10) for i in range(30)}, "a").union(documents(spark, {i: prose(i, 10) for i in range(30, 90)}, "b"))
    rows = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    words = {s: sum(len(r.text.split()) for r in rows if r.source == s) for s in "ab"}
    assert words == {"a": 300, "b": 600}  # a third and two thirds of all
    assert all(prose(r.doc_id, 10).startswith(r.text.strip()) and r.n_chars == len(r.text) for r in rows)


@pytest.mark.parametrize("texts", [{}, {1: "one two", 2: None, 3: "漢字 " * 30, 4: " " * 1_000_000 + "a"}])
def test_encoding(spark, tmp_path, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r.token_ids for r in corpus_pipeline.encode(spark, documents(spark, texts), str(tmp_path)).collect()}
    # The plain encoder cannot take the long blank whole; the pattern cuts it before its last character.
    want = {i: plain.encode_ordinary(t or "") if i != 4 else plain.encode_ordinary(" ") * 999_999 + plain.encode_ordinary(" a") for i, t in texts.items()}
    assert got == want


def test_empty_documents_pass_through(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, {})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == documents(spark, {}).columns and docs.count() == 0
