"""Reports over calls, logs, members, topics, draws and jobs: reference SQL, and small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans import api, applogs, cicd, corpus, crawl, services, staff
from tests.oracle import assert_same, duck_connection

CASES = {
    "api_health_report": (api, api.API_HEALTH_REPORT_SQL),
    "api_recovery": (api, api.API_RECOVERY_SQL),
    "log_records": (applogs, applogs.LOG_RECORDS_SQL),
    "log_shapes": (applogs, applogs.LOG_SHAPES_SQL),
    "contact_check_mail": (staff, staff.CONTACT_CHECK_MAIL_SQL),
    "char_predictions": (corpus, corpus.CHAR_PREDICTIONS_SQL),
    "storage_age": (services, services.STORAGE_AGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd_dir, name):
    module, sql = CASES[name]
    assert_same(getattr(module, name)(spark, odd_dir), duck_connection(odd_dir), sql)


def test_schedule_forms(spark):
    every = set(range(24))
    cases = {
        "H 22 * * 1-5": ({0, 1, 2, 3, 4}, {22}), "0 */6 * * 0,7": ({6}, {0, 6, 12, 18}), " 5  1-7/3 * *  * ": (set(range(7)), {1, 4, 7}),
        "x * * * 2": ({1}, every), "0 24 * * 1": None, "0 5-1 * * 1": None, "0 1/2 * * 1": None, "0 */0 * * 1": None, "0 1, * * 1": None,
        "0 1 2 * 1": None, "0 1 * *": None, "": None, None: None,
    }
    got = cicd.schedule_load(spark.createDataFrame([(k,) for k in cases], "spec string")).collect()
    for r in got:
        want = cases[r.spec]
        assert (r.starts and {(s.weekday, s.hour) for s in r.starts}) == (want and {(d, h) for d in want[0] for h in want[1]}), r.spec


def test_member_changes(spark):
    at = lambda d: dt.datetime(2024, 3, d)
    rows = [
        (1, 7, at(1), [("a", "A"), ("b", "B"), ("b", "later"), (None, "x")]), (2, 7, at(3), [("b", "B"), ("c", "C"), ("c", "later")]),
        (3, 7, at(3), []), (4, 8, at(2), [("a", "A")]),
    ]
    df = spark.createDataFrame(rows, "request_id long, dept_id long, sent_at timestamp, members array<struct<userid:string,name:string>>")
    got = {(r.request_id, r.userid, r.change, r["name"], r.previous_id) for r in api.member_changes(df).collect()}
    assert got == {(2, "a", "left", "A", 1), (2, "c", "joined", "C", 1), (3, "b", "left", "B", 2), (3, "c", "left", "C", 2)}


def test_url_uuid(spark):
    urls = [f"https://board.example.test/group/topic/{i}/é" for i in range(20)]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select("u", crawl.url_uuid(F.col("u")).alias("id"))
    assert {r.u: r.id for r in df.collect()} == {u: str(uuid.uuid5(uuid.NAMESPACE_URL, u)) for u in urls}


def test_strict_template_rejects_unknown_names():
    with pytest.raises(KeyError):
        staff.render_strict("$nobody", {})
