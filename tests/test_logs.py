"""Application log jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tablewright.plans import applogs
from tests.oracle import assert_same

CASES = {
    "log_parse": applogs.LOG_PARSE_SQL,
    "log_grep": applogs.LOG_GREP_SQL,
    "log_line_numbers": applogs.LOG_LINE_NUMBERS_SQL,
    "log_level_daily": applogs.LOG_LEVEL_DAILY_SQL,
    "log_file_stats": applogs.LOG_FILE_STATS_SQL,
    "normalize_log_times": applogs.NORMALIZE_LOG_TIMES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf_dir, duck, name):
    assert_same(getattr(applogs, name)(spark, sf_dir), duck, CASES[name])


def test_parse_odd_rows(spark, odd_dir):
    from tests.oracle import duck_connection

    assert_same(applogs.log_parse(spark, odd_dir), duck_connection(odd_dir), applogs.LOG_PARSE_SQL)


def test_error_digest_totals(spark, sf_dir):
    rows = applogs.log_error_digest(spark, sf_dir).collect()
    lines = applogs.log_parse(spark, sf_dir).where("parsed")
    skipped = {r.rule: r.errors for r in rows if r.rule in ("PARSED", "WARNING", "UNPARSED")}
    every = spark.read.parquet(f"{sf_dir}/app_logs.parquet").count()
    assert skipped == {"PARSED": lines.count(), "WARNING": lines.where("level = 'WARNING'").count(), "UNPARSED": every - lines.count()}
    rows = [r for r in rows if r.rule not in skipped]
    detail = [r for r in rows if r.rule != "TOTAL" and r.address is not None]
    per_rule = {r.rule: r.errors for r in rows if r.rule != "TOTAL" and r.address is None and r.reason is None}
    total = [r for r in rows if r.rule == "TOTAL"]
    assert len(total) == 1
    assert total[0].errors == sum(per_rule.values()) == sum(r.errors for r in detail)
    for rule, n in per_rule.items():
        assert n == sum(r.errors for r in detail if r.rule == rule)
    assert all(r.first_seen <= r.last_seen for r in rows)


@pytest.mark.parametrize("gap", [300, 6 * 3600])
def test_error_bursts_match_a_loop(spark, sf_dir, gap):
    import datetime as dt
    from collections import defaultdict

    rows = (
        applogs.log_parse(spark, sf_dir)
        .where("level IN ('ERROR', 'CRITICAL')")
        .join(spark.read.parquet(f"{sf_dir}/app_logs.parquet").select("log_id", "host"), "log_id")
        .select("host", "log_id", "log_time", "function")
        .collect()
    )
    by_host = defaultdict(list)
    for r in rows:
        by_host[r.host].append(r)
    expected = {}
    for host, rs in by_host.items():
        rs.sort(key=lambda r: (r.log_time, r.log_id))
        n, prev = 0, None
        for r in rs:
            if prev is None or r.log_time - prev > dt.timedelta(seconds=gap):
                n += 1
                expected[(host, n)] = [r.log_time, r.log_time, 0, set(), r.log_id]
            e = expected[(host, n)]
            e[1] = r.log_time
            e[2] += 1
            if r.function is not None:
                e[3].add(r.function)
            prev = r.log_time
    got = {
        (r.host, r.burst_no): (r.first_time, r.last_time, r.lines, r.functions, r.first_log_id)
        for r in applogs.error_bursts(spark, sf_dir, gap_seconds=gap).collect()
    }
    assert got == {k: (a, b, c, len(d), e) for k, (a, b, c, d, e) in expected.items()}
    if gap > 3600:
        assert any(v[2] > 1 for v in got.values())
