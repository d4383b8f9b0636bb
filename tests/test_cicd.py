"""Job definition and manifest jobs against DuckDB and plain models."""

from __future__ import annotations

import html
import re
import xml.dom.minidom

import pytest
import yaml

from tablewright.plans import cicd
from tablewright.sources import structured_text
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["job_upsert", "job_history_diff"])
def test_against_sql(spark, sf_dir, duck, name):
    sql = {"job_upsert": cicd.JOB_UPSERT_SQL, "job_history_diff": cicd.JOB_HISTORY_DIFF_SQL}[name]
    assert_same(getattr(cicd, name)(spark, sf_dir), duck, sql)


def _well_formed(x):
    try:
        xml.dom.minidom.parseString(x.encode("utf-8"))
        return True
    except Exception:
        return False


def _inner(x, pattern):
    m = re.search(pattern, x, re.S)
    return None if m is None else html.unescape(m.group(1)).strip()


def test_job_fields(spark, sf_dir, duck):
    rows = duck.sql("SELECT change_id, xml FROM job_changes WHERE action = 'put'").fetchall()
    expected = {}
    for cid, x in rows:
        if not _well_formed(x):
            expected[cid] = (True, None, None, None)
            continue
        expected[cid] = (
            False,
            _inner(x, r"<description>(.*?)</description>"),
            _inner(x, r"<triggers>\s*<[\w]+\.[\w.]+>\s*<spec>(.*?)</spec>"),
            _inner(x, r"<builders>\s*<[\w]+\.[\w.]+>\s*<command>(.*?)</command>"),
        )
    got = {
        r.change_id: (r.malformed, r.description, r.spec, r.command)
        for r in cicd.job_fields(spark, sf_dir).collect()
    }
    assert got == expected
    assert any(v[0] for v in got.values()) and any(not v[0] for v in got.values())


def test_job_xml_patch(spark, sf_dir):
    authors = {r.change_id: r.author for r in spark.read.parquet(f"{sf_dir}/job_changes.parquet").select("change_id", "author").collect()}
    rows = cicd.job_xml_patch(spark, sf_dir).collect()
    described = [r for r in rows if r.xml and "<description>" in r.xml]
    assert described and all(f"<description>On standby, last changed by {authors[r.change_id]}</description>" in r.xml for r in described)
    assert all("<spec>H H 1 1 *</spec>" in r.xml or "<spec>" not in r.xml for r in rows if r.xml)


def test_edits_in_order(spark):
    # Made-up documents.
    docs = spark.createDataFrame([(1, "<p><a>x</a>t<b/><c><d>y</d></c></p>"), (2, "<p><a>x</a></p>"), (3, "<p>"), (4, None), (5, "<p ><a/></p>")], "id int, xml string")
    edits = [
        (1, 3, "a", "last"), (1, 1, "a", "first"), (1, 2, "b", "an empty element stays"), (1, 4, "none", "z"), (1, 5, "d", ""), (1, 6, "c/d", "w"),
        (2, 1, "a", None), (2, 2, "a", "emptied before"), (3, 1, "a", "z"), (5, 1, "a", "z"), (9, 1, "a", "z"),
    ]
    table = spark.createDataFrame(edits, "id int, seq int, path string, value string")
    got = {r.id: (r.xml, r.applied) for r in structured_text.patch_documents(docs, table, "id", "xml").collect()}
    assert got == {
        1: ("<p><a>last</a>t<b /><c><d>w</d></c></p>", 3), 2: ("<p><a /></p>", 1), 3: (None, 0), 4: (None, 0), 5: ("<p ><a/></p>", 0),
    }
    moved = spark.createDataFrame([(1, 1, "a", "")], table.schema)
    assert structured_text.patch_documents(docs, moved, "id", "xml").where("id = 1").first().xml == "<p>t<b /><c><d>y</d></c><a /></p>"


def _model_entries(body):
    try:
        doc = yaml.safe_load(body)
    except yaml.YAMLError:
        return None
    items = doc.get("exec") if isinstance(doc, dict) else None
    if not isinstance(items, list):
        return []
    return [(i, e.get("port"), e.get("type")) for i, e in enumerate(items) if isinstance(e, dict)]


def _manifest_model(duck):
    rows = duck.sql("SELECT manifest_id, service, committed_at, body FROM manifests").fetchall()
    return {mid: (svc, at, _model_entries(body)) for mid, svc, at, body in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_entries(spark, folder):
    from tests.conftest import data_root
    from tests.oracle import duck_connection

    path = f"{data_root()}/{folder}"
    model = _manifest_model(duck_connection(path))
    expected = sorted(
        (mid, svc, pos, port, typ) for mid, (svc, _, es) in model.items() for pos, port, typ in (es or [])
    )
    got = sorted(tuple(r) for r in cicd.manifest_entries(spark, path).collect())
    assert got == expected


def _port_map(es):
    out = {}
    for pos, port, typ in es or []:
        n = out.get(port, (None, 0))[1]
        out[port] = (typ, n + 1)
    return out


def test_endpoint_map(spark, sf_dir, duck):
    model = _manifest_model(duck)
    expected = sorted(
        (mid, port, typ, n) for mid, (_, _, es) in model.items() for port, (typ, n) in _port_map(es).items()
    )
    assert sorted(tuple(r) for r in cicd.endpoint_map(spark, sf_dir).collect()) == expected


def test_service_exposure(spark, sf_dir, duck):
    model = _manifest_model(duck)
    latest = {}
    for mid, (svc, at, _) in model.items():
        if svc not in latest or (at, mid) > latest[svc]:
            latest[svc] = (at, mid)
    expected = sorted(
        (svc, port, typ, mid)
        for svc, (_, mid) in latest.items()
        for port, (typ, _) in _port_map(model[mid][2]).items()
    )
    assert sorted(tuple(r) for r in cicd.service_exposure(spark, sf_dir).collect()) == expected


def test_instance_port_declared(spark, sf_dir, duck):
    model = _manifest_model(duck)
    declared = {(svc, port) for svc, _, es in model.values() for _, port, _ in (es or [])}
    rows = duck.sql("SELECT instance_id, service, port FROM instances").fetchall()
    expected = {iid: (svc, port) in declared for iid, svc, port in rows}
    got = {r.instance_id: r.declared for r in cicd.instance_port_declared(spark, sf_dir).collect()}
    assert got == expected


def test_port_declared_needs_one_entry(spark):
    instances = spark.createDataFrame(
        [(1, "a", 80), (2, "a", 81), (3, "b", 80), (4, "c", 80)], "instance_id long, service string, port int"
    )
    entry_rows = spark.createDataFrame(
        [("a", 80), ("b", 81), ("b", None), ("A", 80)], "service string, port int"
    )
    got = {r.instance_id: r.declared for r in cicd.port_declared(instances, entry_rows).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
