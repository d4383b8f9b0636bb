"""Staff jobs against DuckDB statements and the standard library."""

from __future__ import annotations

import hashlib
import hmac
import string

import pytest

from tablewright.plans import staff
from tests.oracle import assert_same, duck_connection

CASES = {
    "assign_codes": staff.ASSIGN_CODES_SQL,
    "sql_dump": staff.SQL_DUMP_SQL,
    "table_mutate": staff.TABLE_MUTATE_SQL,
    "render_templates": staff.RENDER_TEMPLATES_SQL,
    "csv_round_trip": staff.CSV_ROUND_TRIP_SQL,
    "table_lifecycle": staff.TABLE_LIFECYCLE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, sf_dir, duck, name):
    assert_same(getattr(staff, name)(spark, sf_dir), duck, CASES[name])


@pytest.mark.parametrize("name", ["sql_dump", "table_mutate", "render_templates", "csv_round_trip"])
def test_odd_rows(spark, odd_dir, name):
    assert_same(getattr(staff, name)(spark, odd_dir), duck_connection(odd_dir), CASES[name])


def _token(x):
    return None if x is None else hmac.new(b"k-2024", x.encode("utf-8"), hashlib.sha256).hexdigest()


def test_pseudonymize(spark, odd_dir):
    rows = duck_connection(odd_dir).sql("SELECT member_id, userid, mobile, email FROM staff").fetchall()
    expected = {
        m: (_token(u), _token(mo), _token(None if e is None else e.strip().lower())) for m, u, mo, e in rows
    }
    got = {
        r.member_id: (r.userid_token, r.mobile_token, r.email_token)
        for r in staff.pseudonymize_staff(spark, odd_dir).collect()
    }
    assert got == expected


def test_render_matches_safe_substitute(spark):
    from pyspark.sql import functions as F

    # Made-up names and templates.
    template = "a $x ${y} $$z $unknown ${x}y $ $1 end$"
    df = spark.createDataFrame([("X", "Y"), (None, "v$y"), ("p", None)], "x string, y string")
    got = [r.t for r in df.select(staff.render(template, {"x": F.col("x"), "y": F.col("y")}).alias("t")).collect()]
    expected = []
    for x, y in [("X", "Y"), (None, "v$y"), ("p", None)]:
        values = {k: v for k, v in {"x": x, "y": y}.items() if v is not None}
        expected.append(string.Template(template).safe_substitute(values))
    assert got == expected


def test_encrypt_columns_round_trip(spark, odd_dir):
    rows = staff.encrypt_columns(spark, odd_dir).collect()
    assert rows and all(r.round_trip_ok for r in rows)
    assert all((r.mobile_legacy is None) == (r.mobile_enc is None) for r in rows)


def test_legacy_known_answer(spark):
    from pyspark.sql import functions as F

    from tablewright.functions import protect

    # NIST SP 800-38A, F.2.1 CBC-AES128.Encrypt, first block.
    key = bytes.fromhex("2b7e151628aed2a6abf7158809cf4f3c")
    iv = bytes.fromhex("000102030405060708090a0b0c0d0e0f")
    plain = bytes.fromhex("6bc1bee22e409f96e93d7e117393172a")
    df = spark.createDataFrame([(bytearray(plain),)], "b binary")
    enc = df.select(protect.cbc_raw_encrypt(F.col("b"), key, iv).alias("c"))
    assert bytes(enc.first().c).hex() == "7649abac8119b246cee98e9b12e9197d"
    dec = enc.select(protect.cbc_raw_decrypt(F.col("c"), key, iv).alias("p"))
    assert bytes(dec.first().p) == plain


def test_csv_surplus_short_and_blank_rows(spark, tmp_path):
    # Made-up records: surplus fields, an empty and a missing value, a line break and quotes inside values.
    long_ = ",".join(["x", "y", *map(str, range(40))])
    text = f'a,b\n1,"two ""2""\nlines",3,,5\n\n"",\nonly\n{long_}\n'
    (tmp_path / "t.csv").write_text(text, encoding="utf-8")
    got = {(r.a, r.b): r.rest for r in staff.read_csv_records(spark, str(tmp_path), ["a", "b"]).collect()}
    assert got == {("1", 'two "2"\nlines'): ["3", None, "5"], ("", None): [], ("only", None): [], ("x", "y"): [str(i) for i in range(40)]}
