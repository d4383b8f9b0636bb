"""Chat-API response jobs and directory jobs against DuckDB and direct checks."""

from __future__ import annotations

import json

import pytest

from tablewright.plans import api, directory
from tests.oracle import assert_same, duck_connection

CASES = {
    "api_response_gate": (api, api.API_RESPONSE_GATE_SQL),
    "api_department_rows": (api, api.API_DEPARTMENT_ROWS_SQL),
    "api_user_rows": (api, api.API_USER_ROWS_SQL),
    "api_json_ingest": (api, api.API_JSON_INGEST_SQL),
    "department_members": (directory, directory.DEPARTMENT_MEMBERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf_dir, duck, name):
    module, sql = CASES[name]
    assert_same(getattr(module, name)(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name", ["api_response_gate", "api_json_ingest"])
def test_odd_rows(spark, odd_dir, name):
    module, sql = CASES[name]
    assert_same(getattr(module, name)(spark, odd_dir), duck_connection(odd_dir), sql)


def _expected_envelope(status, body):
    code = 0 if status is None else status
    out = {"rsp_head": {"rsp_code": code, "rsp_info": "成功" if code == 200 else "failed"}}
    try:
        doc = json.loads(body) if body is not None and body.lstrip().startswith("{") else None
    except ValueError:
        doc = None
    if isinstance(doc, dict):
        out.update(doc)
    return code, out


def test_wrap_responses(spark, sf_dir, duck):
    rows = duck.sql("SELECT request_id, status, body FROM api_responses").fetchall()
    expected = {rid: _expected_envelope(status, body) for rid, status, body in rows}
    got = {r.request_id: (r.code, json.loads(r.envelope)) for r in api.wrap_responses(spark, sf_dir).collect()}
    assert got == expected


def test_notify_batches(spark, sf_dir, duck):
    got = directory.notify_batches(spark, sf_dir)
    assert_same(got.drop("message"), duck, directory.NOTIFY_BATCHES_SQL)
    for r in got.collect():
        assert json.loads(r.message) == {
            "touser": r.touser,
            "msgtype": "text",
            "agentid": 1000002,
            "text": {"content": "daily report ready"},
            "safe": 0,
        }


def test_notify_batches_split(spark, sf_dir, duck):
    got = directory.notify_batches(spark, sf_dir, batch_size=7)
    sql = directory.NOTIFY_BATCHES_SQL.replace("// 1000", "// 7")
    assert_same(got.drop("message"), duck, sql)
    assert max(r.batch_no for r in got.collect()) > 1
