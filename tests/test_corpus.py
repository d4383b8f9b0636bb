"""Corpus jobs against DuckDB statements and a direct count."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.plans import corpus
from tests.oracle import assert_same, duck_connection

CASES = {
    "corpus_stats": corpus.CORPUS_STATS_SQL,
    "word_transitions": corpus.WORD_TRANSITIONS_SQL,
    "checksum_groups": corpus.CHECKSUM_GROUPS_SQL,
    "clean_text": corpus.CLEAN_TEXT_SQL,
    "regex_rules": corpus.REGEX_RULES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf_dir, duck, name):
    assert_same(getattr(corpus, name)(spark, sf_dir), duck, CASES[name])


@pytest.mark.parametrize("name", ["corpus_stats", "checksum_groups", "clean_text"])
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(corpus, name)(spark, odd_dir), duck_connection(odd_dir), CASES[name])


def test_edge_texts(spark):
    # Made-up texts exercising NUL, CR line ends, blank lines and blanks.
    rows = [(1, "s", "a\x00b"), (2, "s", ""), (3, "s", "x  y\t \r\nz\r\r\n"), (4, "t", "p q\n\n r s\n")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    from tablewright.functions.text import normalize_whitespace

    cleaned = {r.doc_id: r.c for r in df.select("doc_id", normalize_whitespace(df.text).alias("c")).collect()}
    assert cleaned[3] == "x y\nz"
    assert cleaned[4] == "p q\n\n r s"
    got = {(r.w1, r.w2, r.next): r.n for r in corpus.transitions(df.where("doc_id = 4")).collect()}
    expected = Counter()
    for para in (["p", "q"], ["r", "s"]):
        seq = ["", "", *para, None]
        for i in range(len(seq) - 2):
            expected[tuple(seq[i : i + 3])] += 1
    assert got == dict(expected)


def test_copies_of_a_text_spread_over_tasks(spark, tmp_path, monkeypatch):
    """The documents are made up: 200 copies of one text."""
    docs = spark.range(200).selectExpr("id AS doc_id", "'one text' AS text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    dealt, deal_out = [], corpus.deal_out
    monkeypatch.setattr(corpus, "deal_out", lambda *args: dealt.append(deal_out(*args)) or dealt[-1])
    corpus.word_transitions(spark, str(tmp_path))
    corpus.char_predictions(spark, str(tmp_path))
    tasks = [df.groupBy(F.spark_partition_id()).count().count() for df in dealt]
    assert len(tasks) == 2 and min(tasks) > 4
