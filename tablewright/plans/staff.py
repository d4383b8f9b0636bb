"""Jobs over the staff table: protection of personal columns, codes, mail merge,
table mutation and lifecycle, and CSV and SQL exports.

Per-row work is built from JVM-side expressions (hashes, AES, string
functions); templates are parsed once on the driver into a concatenation of
literals and column lookups, so rendering costs one ``concat`` per row.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import protect
from tablewright.functions.text import strip_ws
from tablewright.sources.tables import new_output_path, read_table, write_parquet

PSEUDONYM_KEY = b"k-2024"
CODE_SEED = "seed7"
NOTICE_TEMPLATE = "您好 ${name}，您所在的$dept 已更新，费用 $$5，$missing。"

# Example keys for the migration job; real deployments pass keys from their secret store.
LEGACY_KEY = b"legacy-key-0001!"
CURRENT_KEY = b"current-key-0002current-key-0002"


def _staff(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "staff")


def pseudonymize_staff(spark: SparkSession, source: str, key: bytes = PSEUDONYM_KEY) -> DataFrame:
    """Keyed HMAC-SHA256 tokens in place of userid, mobile and e-mail.

    Equal inputs give equal tokens under one key, so tokenised tables still
    join; the e-mail is lower-cased and trimmed first.
    """
    return _staff(spark, source).select(
        "member_id",
        protect.hmac_sha256(F.col("userid"), key).alias("userid_token"),
        protect.hmac_sha256(F.col("mobile"), key).alias("mobile_token"),
        protect.hmac_sha256(F.lower(strip_ws(F.col("email"))), key).alias("email_token"),
    )


def six_digit_code(ident: Column, seed: str) -> Column:
    """Reverse the MD5 hex of ``seed:ident``, write a-f as 65-70, keep the first six characters."""
    s = F.reverse(F.md5(F.concat(F.lit(seed + ":"), ident.cast("string"))))
    for letter, code in zip("abcdef", range(65, 71)):
        s = F.replace(s, F.lit(letter), F.lit(str(code)))
    return F.substring(s, 1, 6)


def assign_codes(spark: SparkSession, source: str, seed: str = CODE_SEED) -> DataFrame:
    """A six-digit code per member and how many other members share it."""
    coded = _staff(spark, source).select("member_id", six_digit_code(F.col("member_id"), seed).alias("code"))
    counts = coded.groupBy("code").agg((F.count(F.lit(1)) - 1).alias("collisions"))
    return coded.join(counts, "code").select("member_id", "code", "collisions")


CONTACT_TEMPLATE = "${name}您好，请确认您在${dept}登记的手机号${mobile}，短信费$$0.1。"


def render(template: str, values: dict[str, Column]) -> Column:
    """A column rendering ``template`` with ``$name`` and ``${name}`` placeholders.

    ``$$`` is a literal ``$``.  Unknown names, and names whose value is NULL,
    stay as written (safe substitution).
    """
    parts: list[Column] = []
    pos = 0
    for m in string.Template.pattern.finditer(template):
        value = values.get(m["named"] or m["braced"])
        written = F.lit("$" if m["escaped"] else m[0])
        parts += [F.lit(template[pos : m.start()]), written if value is None else F.coalesce(value, written)]
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def render_templates(spark: SparkSession, source: str, template: str = NOTICE_TEMPLATE) -> DataFrame:
    """The notice template rendered for each member with their name and department name."""
    staff = _staff(spark, source)
    departments = read_table(spark, source, "departments").select("dept_id", F.col("name").alias("dept_name"))
    joined = staff.join(departments, "dept_id", "left")
    text = render(template, {"name": strip_ws(F.col("name")), "dept": F.col("dept_name")})
    return joined.select("member_id", text.alias("text"))


def render_strict(template: str, values: dict[str, Column]) -> tuple[Column, Column]:
    """The filled template, and the first placeholder without a value; one of the two is NULL.

    A name that ``values`` lacks altogether is an error.
    """
    parts, missing, pos = [], [F.lit(None).cast("string")], 0
    for m in string.Template.pattern.finditer(template):
        name = m["named"] or m["braced"]
        parts += [F.lit(template[pos : m.start()]), values[name] if name else F.lit("$")]
        if name:
            missing.append(F.when(values[name].isNull(), F.lit(name)))
        pos = m.end()
    return F.concat(*parts, F.lit(template[pos:])), F.coalesce(*missing)


def contact_check_mail(spark: SparkSession, source: str) -> DataFrame:
    """A mail to each active member to confirm their contact data; mails with a missing value are also written aside."""
    departments = read_table(spark, source, "departments").select("dept_id", F.col("name").alias("dept"))
    members = _staff(spark, source).where("active and email is not null").join(departments, "dept_id", "left")
    text, missing = render_strict(CONTACT_TEMPLATE, {"name": strip_ws(F.col("name")), "dept": F.col("dept"), "mobile": F.col("mobile")})
    mails = members.select("member_id", F.col("email").alias("mail_to"), text.alias("text"), missing.alias("missing"))
    write_parquet(mails.where("missing is not null"), new_output_path(spark, "contact_check_mail", "held_back"))
    return mails


def sql_literal(c: Column) -> Column:
    """A single-quoted SQL string literal with quotes doubled, or NULL written as NULL."""
    return F.when(c.isNull(), F.lit("NULL")).otherwise(F.concat(F.lit("'"), F.replace(c, F.lit("'"), F.lit("''")), F.lit("'")))


def insert_statements(df: DataFrame, table: str, numeric: list[str], text: list[str]) -> Column:
    """One ``INSERT INTO "table" VALUES(...);`` per row, numbers bare and text quoted."""
    name = '"' + table.replace('"', '""') + '"'
    values = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in numeric] + [sql_literal(F.col(c)) for c in text]
    return F.concat(F.lit(f"INSERT INTO {name} VALUES("), F.concat_ws(",", *values), F.lit(");"))


def sql_dump(spark: SparkSession, source: str) -> DataFrame:
    """The staff table exported as INSERT statements (member_id, userid, name, mobile)."""
    staff = _staff(spark, source)
    return staff.select("member_id", insert_statements(staff, "staff", ["member_id"], ["userid", "name", "mobile"]).alias("stmt"))


def table_mutate(spark: SparkSession, source: str, dept: int = 7) -> DataFrame:
    """Deactivate members of ``dept`` and delete members without mobile that were inactive.

    Parquet tables have no UPDATE, so the new snapshot is written as a new
    version; the rows updated and deleted are written beside it.
    """
    staff = _staff(spark, source)
    hit_update = F.coalesce(F.col("dept_id") == dept, F.lit(False))
    hit_delete = F.coalesce(F.col("mobile").isNull() & ~F.col("active"), F.lit(False))
    flagged = staff.select(
        "member_id", "dept_id", F.when(hit_update, F.lit(False)).otherwise(F.col("active")).alias("active"),
        hit_update.alias("_updated"), hit_delete.alias("_deleted"),
    )
    path = new_output_path(spark, "table_mutate")
    counts = flagged.agg(
        F.sum(F.col("_updated").cast("long")).alias("rows_updated"),
        F.sum(F.col("_deleted").cast("long")).alias("rows_deleted"),
    )
    write_parquet(counts, path + "/affected")
    return write_parquet(flagged.where(~F.col("_deleted")).select("member_id", "dept_id", "active"), path + "/snapshot")


def table_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Create a managed table from departments, append the even dept_id rows again, drop it.

    One row per stage with rows written, rows after the stage and whether
    dept_id is still unique, all counted by Spark from the table itself.
    """
    departments = read_table(spark, source, "departments")
    table = f"tablewright_lifecycle_{uuid.uuid4().hex}"

    def measure() -> tuple[int, bool]:
        r = spark.table(table).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("dept_id").alias("k")).first()
        return r["n"], r["n"] == r["k"]

    stages = []
    departments.write.mode("errorifexists").saveAsTable(table)
    try:
        n, unique = measure()
        stages.append(("created", n, n, unique))
        extra = departments.where(F.col("dept_id") % 2 == 0)
        before = n
        extra.write.mode("append").insertInto(table)
        n, unique = measure()
        stages.append(("appended", n - before, n, unique))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    stages.append(("dropped", 0, None, None))
    return spark.createDataFrame(
        stages, "stage string, rows_written bigint, rows_after bigint, key_unique boolean"
    )


#: Marks an empty value in quotes while a file is read, to tell it from a missing one.
QUOTED_EMPTY = "\u0000"


def read_csv_records(spark: SparkSession, path: str, columns: list[str], surplus: int = 8) -> DataFrame:
    """Read CSV files with a header row: blank rows skipped, short rows filled with NULL,
    surplus fields kept in ``rest``, and empty unquoted fields read as NULL.

    Files are read with ``surplus`` more columns than expected, and again with twice as many while some
    row fills the last of them.  Empty fields at the end of a row are not kept in ``rest``.  A value may hold
    line breaks, so a file is read by one task; the writer side bounds the size of each file.
    """
    while True:
        extra = [f"_extra{i}" for i in range(surplus)]
        schema = ", ".join(f"`{c}` string" for c in [*columns, *extra])
        rows = spark.read.csv(path, schema, header=True, multiLine=True, quote='"', escape='"', emptyValue=QUOTED_EMPTY)
        if rows.where(F.col(extra[-1]).isNotNull()).isEmpty():
            break
        surplus *= 2
    rows = rows.select(*[F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c) for c in rows.columns])
    filled = F.greatest(F.lit(0), *[F.when(F.col(c).isNotNull(), i + 1) for i, c in enumerate(extra)])
    return rows.select(*columns, F.slice(F.array(*extra), F.lit(1), filled).alias("rest"))


def csv_round_trip(spark: SparkSession, source: str, max_records_per_file: int = 500_000) -> DataFrame:
    """Write staff (member_id, userid, name, mobile) as CSV and read it back."""
    cols = ["member_id", "userid", "name", "mobile"]
    path = new_output_path(spark, "csv_round_trip")
    (
        _staff(spark, source)
        .select(*cols)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("maxRecordsPerFile", max_records_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    back = read_csv_records(spark, path + "/*.csv", cols)
    return back.select(F.col("member_id").cast("long"), "userid", "name", "mobile", "rest")


def encrypt_columns(
    spark: SparkSession, source: str, old_key: bytes = LEGACY_KEY, new_key: bytes = CURRENT_KEY
) -> DataFrame:
    """Migrate mobile and e-mail from the legacy cipher format to AES-GCM under a new key.

    The legacy ciphertexts are produced from the staff table (as the old
    system stored them), read back with the old key, and re-encrypted; the
    row reports whether both columns decrypt to their original values.
    """
    staff = _staff(spark, source)
    legacy = staff.select(
        "member_id",
        "mobile",
        "email",
        protect.legacy_encrypt(F.col("mobile"), old_key).alias("mobile_legacy"),
        protect.legacy_encrypt(F.col("email"), old_key).alias("email_legacy"),
    )
    rekeyed = legacy.select(
        "*",
        protect.encrypt(protect.legacy_decrypt(F.col("mobile_legacy"), old_key), new_key).alias("mobile_enc"),
        protect.encrypt(protect.legacy_decrypt(F.col("email_legacy"), old_key), new_key).alias("email_enc"),
    )
    ok = F.coalesce(
        protect.decrypt(F.col("mobile_enc"), new_key).eqNullSafe(F.col("mobile"))
        & protect.decrypt(F.col("email_enc"), new_key).eqNullSafe(F.col("email")),
        F.lit(False),
    )
    return rekeyed.select("member_id", "mobile_legacy", "email_legacy", "mobile_enc", "email_enc", ok.alias("round_trip_ok"))


ASSIGN_CODES_SQL = """
WITH c AS (
  SELECT member_id,
         left(replace(replace(replace(replace(replace(replace(reverse(md5('seed7:' || CAST(member_id AS VARCHAR))),
              'a', '65'), 'b', '66'), 'c', '67'), 'd', '68'), 'e', '69'), 'f', '70'), 6) AS code
  FROM staff
)
SELECT member_id, code, count(*) OVER (PARTITION BY code) - 1 AS collisions FROM c
"""

SQL_DUMP_SQL = """
SELECT member_id,
       'INSERT INTO "staff" VALUES(' || CAST(member_id AS VARCHAR) || ',' ||
       CASE WHEN userid IS NULL THEN 'NULL' ELSE '''' || replace(userid, '''', '''''') || '''' END || ',' ||
       CASE WHEN name IS NULL THEN 'NULL' ELSE '''' || replace(name, '''', '''''') || '''' END || ',' ||
       CASE WHEN mobile IS NULL THEN 'NULL' ELSE '''' || replace(mobile, '''', '''''') || '''' END || ');' AS stmt
FROM staff
"""

TABLE_MUTATE_SQL = """
SELECT member_id, dept_id, CASE WHEN coalesce(dept_id = 7, false) THEN false ELSE active END AS active
FROM staff
WHERE NOT coalesce(mobile IS NULL AND NOT active, false)
"""

RENDER_TEMPLATES_SQL = r"""
SELECT s.member_id,
       '您好 ' || coalesce(regexp_replace(s.name, '^\s+|\s+$', '', 'g'), '${name}') || '，您所在的' ||
       coalesce(d.name, '$dept') || ' 已更新，费用 $5，$missing。' AS text
FROM staff s LEFT JOIN departments d ON s.dept_id = d.dept_id
"""

CSV_ROUND_TRIP_SQL = """
SELECT member_id, userid, name, mobile, CAST([] AS VARCHAR[]) AS rest FROM staff
"""

TABLE_LIFECYCLE_SQL = """
WITH a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE dept_id % 2 = 0) AS e, count(DISTINCT dept_id) AS k FROM departments
)
SELECT 'created' AS stage, n AS rows_written, n AS rows_after, n = k AS key_unique FROM a
UNION ALL SELECT 'appended', e, n + e, n = k AND e = 0 FROM a
UNION ALL SELECT 'dropped', 0, NULL, NULL
"""

CONTACT_CHECK_MAIL_SQL = r"""
WITH v AS (
  SELECT s.member_id, s.email AS mail_to, regexp_replace(s.name, '^\s+|\s+$', '', 'g') AS name, d.name AS dept, s.mobile
  FROM staff s LEFT JOIN departments d USING (dept_id) WHERE s.active AND s.email IS NOT NULL
)
SELECT member_id, mail_to, name || '您好，请确认您在' || dept || '登记的手机号' || mobile || '，短信费$0.1。' AS text,
       CASE WHEN name IS NULL THEN 'name' WHEN dept IS NULL THEN 'dept' WHEN mobile IS NULL THEN 'mobile' END AS missing
FROM v
"""
