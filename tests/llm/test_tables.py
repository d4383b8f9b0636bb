"""Mixing, URL, preference, archive and vector operators on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import io
import random
import zipfile

import numpy as np
import pyarrow as pa

from tablewright.llm import archives, vectors
from tablewright.llm.mixing import mix_sources, take_mix, word_count
from tablewright.llm.preferences import format_preferences
from tablewright.llm.url_templates import Rule, judge_urls, readable
from tablewright.llm.vectors import link_vectors
from tablewright.sources.tables import new_output_path, write_parquet
from pyspark.sql import functions as F


def test_mix_meets_its_targets(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice(["a", "b", "c", None]), " w" * pick.randint(0, 30)) for i in range(400)] + [(900, "d", "x y"), (901, "d", None)]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    mix = mix_sources(docs, "id", "source", word_count(F.col("text")))
    got = mix.collect()
    total, targets = sum(r.size for r in got), {}
    for r in got:
        targets.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert len(got) == len(rows) and abs(sum(t for t, *_ in targets.values()) - total) < 1e-6
    assert all(abs(taken - target) <= 1 for target, _, taken in targets.values())
    assert targets["d"][0] == 3 * targets["d"][1]
    assert targets["b"][0] > targets["a"][0]
    taken = take_mix(docs, mix, "id", "text").select(word_count(F.col("text")).alias("n")).agg(F.sum("n")).first()[0]
    assert taken == sum(r.taken for r in got)
    assert sorted(map(str, mix.collect())) == sorted(map(str, mix_sources(docs.repartition(7), "id", "source", word_count(F.col("text"))).collect()))


def test_urls(spark):
    rules = [Rule("block", "bad.com", "/"), Rule("allow", "com", "/x/"), Rule("block", "shop.net", "/ads/0"), Rule("allow", "shop.net", "/news/")]
    urls = ["http://A.bad.com/x/1?q", "https://notbad.com/x/", "no scheme", None, "http://bad.com", "ftp://h?x#y://z/"]
    urls += [f"http://shop.net/ads/{'0' if i % 2 else 'x'}{i}" for i in range(40)] + [f"http://shop.net/news/{i}" for i in range(40)]
    rows = list(enumerate(urls))
    got = {r.id: r for r in judge_urls(spark.createDataFrame(rows, "id long, url string"), "id", "url", rules).collect()}
    assert [tuple(got[i][1:5]) for i in range(6)] == [
        ("a.bad.com", "/x/1", "bad.com/", "block"), ("notbad.com", "/x/", "com/x/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("bad.com", "", None, "allow"), ("h", "", None, "allow"),
    ]
    assert len(got) == len(rows) and {got[i].verdict for i in range(46, 86)} == {"allow"}


def test_urls_without_a_rule_follow_their_pages(spark):
    """The pages are made up: prose, and the symbols of a broken page."""
    prose, broken = "<p>" + "Plain words of a page. " * 20, "<p>" + "w*** $$$ x### " * 40
    sections = {"junk": (broken, 20), "news": (prose, 20), "en": (prose, 20), "es": (broken, 20), "few": (broken, 1), "one": (prose, 1)}
    rows = [(f"http://a.net/{s}/{i}", html) for s, (html, n) in sections.items() for i in range(n)]
    rows += [("http://a.net/junk/77", prose), ("http://a.net/junk/78", None), ("http://b.net/junk/1", None)]
    linked = ("junk", "few", "one", "news")  # few and one are too small to differ from any neighbour
    rows += [(f"http://c.net/{s}", sections[s][0]) for s in linked for _ in range(sections[s][1])]
    urls = spark.createDataFrame(rows, "url string, html string")
    got = judge_urls(urls, "url", "url", [Rule("block", "net", "/es/")], readable(F.col("html"))).collect()
    blocked = {(r.host, r.path.split("/")[1]) for r in got if r.verdict == "block"}
    assert blocked == {("a.net", "junk"), ("a.net", "es"), ("c.net", "junk")}
    assert {r.verdict for r in got if r.path.startswith("/junk/") and r.host == "a.net"} == {"block"}


def test_readable_pages(spark):
    """The pages are made up."""
    pages = {
        "<script>var a = '***$$$###';" + "$" * 99 + "</script><p>" + "words " * 30: True, "<p>" + "\u6587\u5b57" * 60: True,
        "&eacute;t&#233; words " * 30: True, "<!-- " + "words " * 50 + "-->Not found": False, "<style>" + "words " * 50: False,
        "words &amp;&amp; " * 30: False, "": False, None: None,
    }
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r[0]: r[1] for r in rows.select("html", readable(F.col("html"))).collect()} == pages


def test_odd_markup_and_symbols(spark):
    """The pages are made up: markup that never closes or mixes cases, and references that are cut short."""
    words = "words " * 30
    pages = {
        "<SCRIPT>" + "$" * 99 + "</script x>" + words: True, "<scripts>" + words: True, "<script>" + words: False, words + "<b " + "$" * 99: True,
        words + "<!--" + "$" * 99: True, words + "< $$$ >": False, words + "&#35;" * 9: True, words + "&#" * 5: False, words + "&#" * 4: True,
        words + "&lt;" * 5: False, words + "&LT;" * 5: True, words + "#" * 5: False, "a<b>&a<i>mp;" * 60: False,
    }
    rows = spark.createDataFrame([(p,) for p in pages], "html string")
    assert {r[0]: r[1] for r in rows.select("html", readable(F.col("html"))).collect()} == pages


def test_urls_are_read_once_for_labels_and_once_for_verdicts(spark):
    """The labels are summed before the plan of the verdicts, which has the other scan."""
    urls = write_parquet(spark.createDataFrame([(1, "http://a.net/b/1"), (2, None)], "id long, url string"), new_output_path(spark, "test_urls"))
    judged = judge_urls(urls, "id", "url", [Rule("block", "net", "/b/")])
    scans = [line for line in judged._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line and "url#" in line]
    assert len(scans) == 1 and judged.count() == 2


def test_preferences(spark):
    schema = "pair long, turn int, role string, text string, part string"
    same = [(1, 0, "user", "hi", "p"), (1, 1, "assistant", None, "p"), (2, 0, "user", "a", None), (None, 0, "user", "z", None)]
    chosen = spark.createDataFrame([*same, (1, 2, "assistant", "good", None)], schema)
    rejected = spark.createDataFrame([*same, (1, 2, "assistant", "bad", None), (1, 3, "user", "why", None)], schema)
    rows = format_preferences(chosen, rejected, "pair").collect()
    assert {r.pair for r in rows if r.has_completion} == {1} and {r.pair for r in rows if not r.has_completion} == {2, None}
    got = {(r.pair, r.turn, r.part): r.loss_text for r in rows}
    assert got == {
        (1, 0, "prompt"): None, (1, 1, "prompt"): None, (2, 0, "prompt"): None, (None, 0, "prompt"): None,
        (1, 2, "chosen"): "good<|end|>\n", (1, 2, "rejected"): "bad<|end|>\n", (1, 3, "rejected"): None,
    }


def test_archives_round_trip(spark):
    page = "<p>é</p>\r\n\r\n" * 20
    rows = [(5, "http://a/\n b", page), (2, None, page), (9, "u", page), (3, "v", "short"), (4, "w", "short"), (None, "n", page), (7, "x", None)]
    written = archives.write_archives(spark.createDataFrame(rows, "id long, url string, html string"), "id", "url", "html", new_output_path(spark, "test_archives"))
    got = {r.record_id: r for r in archives.read_archives(written).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        2: ("response", None), 5: ("revisit", 2), 9: ("revisit", 2), None: ("revisit", 2),
        3: ("response", None), 4: ("response", None), 7: ("response", None),
    }
    for i, _, html in rows:
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert bytes(got[2].payload) == page.encode() and bytes(got[7].payload) == b""


def test_zip64_directory(monkeypatch):
    """Members beyond the 32-bit fields are found; the limit is lowered so that a small file needs them."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name in ("a", "b"):
            package.writestr(name, name * 100)
    file = pa.BufferReader(buffer.getvalue())
    for name, member in archives.zip_members(file).items():
        assert file.read_at(member.size, member.start) == name.encode() * 100


def test_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    x = [centres[i % 12] + draw.normal(size=16) * draw.choice([0.05, 0.2, 0.4]) for i in range(300)]
    rows = [(i * 7 % 997, [float(a) for a in v]) for i, v in enumerate(x)] + [(2000 + k, rows) for k, rows in enumerate([[float(a) for a in x[0]]] * 5)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (3004, [1.0, 2.0]), (3005, [float("inf")] * 16)]
    got = {r.id: r for r in link_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", 0.9, recall=0.9999).collect()}
    ids, v = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= 0.9
    group = ids.copy()
    for _ in ids:
        group = np.array([group[n].min() for n in near])
    assert sum(got[i].n_links for i in ids.tolist()) >= 0.99 * (near.sum() - ids.size)
    assert all(got[i].n_links <= n.sum() - 1 for i, n in zip(ids.tolist(), near))
    assert [got[i].component_id for i in ids.tolist()] == group.tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)


def test_large_buckets_give_the_same_links(spark, monkeypatch):
    """Single-precision vectors with copies, signed zeros and repeated ids; buckets are cut into blocks of eight."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = [(i % 150, [float(a) for a in centres[i % 4] + draw.normal(size=6) * 0.2]) for i in range(160)]
    rows += [(500 + i, [0.0 if i % 2 else -0.0, 1.0, 2.0]) for i in range(30)] + [(600, [9.0, 0.0, 0.1]), (None, [0.0, 1.0, 2.0]), (601, None)]
    table = spark.createDataFrame(rows, "id long, v array<float>")
    whole = link_vectors(table, "id", "v", 0.9)
    assert "_same_hash" in whole._jdf.queryExecution().optimizedPlan().toString()  # not sorted by whole vectors
    monkeypatch.setattr(vectors, "BLOCK", 8)
    cut = link_vectors(table, "id", "v", 0.9)
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
    got = {r.id: (r.n_links, r.component_id) for r in whole.collect()}
    assert {got[500 + i] for i in range(30)} == {(29, 500)} and (got[600], got[None], got[601]) == ((0, 600), (0, None), (0, 601))
    assert min(got[i][0] for i in range(150)) > 5
