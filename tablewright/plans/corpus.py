"""Jobs over a document corpus: size statistics, word transitions, duplicate groups,
whitespace cleaning and rule-based extraction counts.

All of these are per-document column expressions followed by grouped
aggregates, which Spark pre-aggregates on the map side; no job holds a whole
document set, or a whole group, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import collapse_spaces, has_nul, newline_lines, normalize_whitespace, word_count
from tablewright.operators.ngrams import ngram_counts
from tablewright.sources.tables import deal_out, read_table

# Extraction rules, numbered from 1: e-mail addresses, http(s) URLs, digit runs of 11 or more.
EXTRACTION_RULES = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    r"https?://\S+",
    r"\d{11,}",
]
# A literal every match of the rule contains; texts without it skip the regular expression.
RULE_LITERALS = ["@", "http", None]


def _documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents")


def corpus_stats(spark: SparkSession, source: str) -> DataFrame:
    """Documents, bytes, lines, words, empty and binary documents per source, plus TOTAL.

    A document holding a NUL character is binary: it adds to files, bytes and
    binary only.
    """
    docs = _documents(spark, source).select("source", "text")
    text = F.col("text")
    binary = F.coalesce(has_nul(text), F.lit(False))

    def textual(v):
        return F.when(~binary, v).otherwise(F.lit(0))

    sums = [
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("long").alias("bytes"),
        F.sum(textual(F.coalesce(newline_lines(text), F.lit(0)))).cast("long").alias("lines"),
        F.sum(textual(F.coalesce(word_count(text), F.lit(0)))).cast("long").alias("words"),
        F.sum(textual(F.when(text == "", 1).otherwise(0))).cast("long").alias("empty"),
        F.sum(F.when(binary, 1).otherwise(0)).cast("long").alias("binary"),
    ]
    cols = ["files", "bytes", "lines", "words", "empty", "binary"]
    per_source = docs.groupBy("source").agg(*sums)
    total = per_source.agg(*[F.sum(c).cast("long").alias(c) for c in cols]).select(
        F.lit("TOTAL").alias("source"), *cols
    )
    return per_source.select("source", *cols).unionByName(total)


def transitions(texts: DataFrame, text: str = "text", key: str = "doc_id", names: tuple[str, ...] = ("w1", "w2", "next")) -> DataFrame:
    """Counts of each word after those before it over paragraphs of ``text``, with its share ``p``.

    Paragraphs are split at blank lines; each is framed by start markers (empty strings)
    and one end marker (NULL).  As many words are looked at as there are ``names``.  Texts are
    dealt out by ``key``, so that copies of one text spread over all tasks.
    """
    paragraphs = deal_out(texts.select(key, text), key).select(F.explode(F.split(F.col(text), r"\n[ \t\n]*\n")).alias("para"))
    text_bytes = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return ngram_counts(paragraphs, "para", list(names), text_bytes)


def word_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Next-word counts given the previous two words over all documents."""
    return transitions(_documents(spark, source).where(F.col("text").isNotNull()))


def char_predictions(spark: SparkSession, source: str) -> DataFrame:
    """The likeliest next character after each run of up to four, over the paragraphs of all documents.

    The end of a paragraph counts as a next character, NULL.  Runs come from zipping
    the characters with themselves shifted, and are counted with a map-side combine.
    """
    docs = _documents(spark, source).where("text is not null").select("doc_id", "text")
    paragraphs = deal_out(docs, "doc_id").select(F.explode(F.split("text", "\n\n")).alias("p"))
    chars = paragraphs.select(F.split(collapse_spaces(F.col("p")), "").alias("c"), collapse_spaces(F.col("p")).alias("p")).where("p != ''")
    framed = chars.select(F.concat(F.array_repeat(F.lit(""), 4), "c", F.array(F.lit(None).cast("string"))).alias("s"))
    shifted = [F.slice("s", i + 1, F.size("s") - 4).alias(x) for i, x in enumerate(["c4", "c3", "c2", "c1", "next"])]
    seen = framed.select(F.inline(F.arrays_zip(*shifted))).select(F.concat("c4", "c3", "c2", "c1").alias("context"), "next")
    counts = seen.groupBy("context", "next").agg(F.count(F.lit(1)).alias("n"))
    best = F.min_by(F.struct("next", "n"), F.struct(-F.col("n"), F.col("next").isNull(), F.col("next")))
    return counts.groupBy("context").agg(F.sum("n").alias("total"), best.alias("b")).select(
        "context", "total", "b.next", "b.n", (F.col("b.n") / F.col("total")).alias("p")
    )


def checksum_groups(spark: SparkSession, source: str) -> DataFrame:
    """MD5 and size of each document, with the size and first id of its identical-content group.

    The group table (one row per distinct content) is joined back NULL-safe;
    a very common content is a skewed join key that adaptive execution splits.
    """
    docs = _documents(spark, source).select(
        "doc_id", F.md5(F.col("text")).alias("digest"), F.octet_length("text").cast("long").alias("size")
    )
    groups = docs.groupBy("digest", "size").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("group_first")
    )
    g = groups.alias("g")
    d = docs.alias("d")
    cond = F.col("d.digest").eqNullSafe(F.col("g.digest")) & F.col("d.size").eqNullSafe(F.col("g.size"))
    return d.join(g, cond).select("d.doc_id", "d.digest", "d.size", "g.group_size", "g.group_first")


def clean_text(spark: SparkSession, source: str) -> DataFrame:
    """Documents with normalised line endings and blanks; NUL-holding documents are skipped."""
    docs = _documents(spark, source).where(~F.coalesce(has_nul(F.col("text")), F.lit(False)))
    cleaned = normalize_whitespace(F.col("text"))
    return docs.select(
        "doc_id", cleaned.alias("cleaned"), F.coalesce(cleaned != F.col("text"), F.lit(False)).alias("changed")
    )


def rule_hits(
    texts: DataFrame, rules: list[str], text: str = "text", literals: list[str | None] | None = None
) -> DataFrame:
    """Per rule (numbered from 1): total non-overlapping matches and texts with at least one.

    One global aggregate of 2 x rules sums (partial per task), unpivoted to one
    row per rule.  ``literals`` (optional, one per rule) name a substring every
    match contains; a text without it is not searched, which spares the
    backtracking of patterns such as e-mail addresses on most texts.
    """
    literals = literals or [None] * len(rules)
    t = F.col(text)
    counts = []
    for r, lit in zip(rules, literals):
        n = F.coalesce(F.regexp_count(t, F.lit(r)), F.lit(0))
        counts.append(n if lit is None else F.when(F.instr(t, lit) > 0, n).otherwise(F.lit(0)))
    sums = []
    for i, c in enumerate(counts, start=1):
        sums += [F.sum(c).cast("long").alias(f"h{i}"), F.sum(F.when(c > 0, 1).otherwise(0)).cast("long").alias(f"d{i}")]
    totals = texts.agg(*sums)
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("rule_no"), F.col(f"h{i}").alias("hits"), F.col(f"d{i}").alias("docs"))
                    for i in range(1, len(rules) + 1)
                ]
            )
        )
    )


def regex_rules(spark: SparkSession, source: str) -> DataFrame:
    """Matches of each EXTRACTION_RULES pattern over all documents."""
    return rule_hits(_documents(spark, source), EXTRACTION_RULES, literals=RULE_LITERALS)


CORPUS_STATS_SQL = r"""
WITH d AS (
  SELECT source, text, coalesce(contains(text, chr(0)), false) AS bin FROM documents
), s AS (
  SELECT source, count(*) AS files, CAST(sum(coalesce(strlen(text), 0)) AS BIGINT) AS bytes,
         CAST(sum(CASE WHEN bin OR text IS NULL THEN 0 ELSE
                  length(text) - length(replace(text, chr(10), ''))
                  + CASE WHEN text <> '' AND NOT ends_with(text, chr(10)) THEN 1 ELSE 0 END END) AS BIGINT) AS lines,
         CAST(sum(CASE WHEN bin OR text IS NULL THEN 0 ELSE len(regexp_extract_all(text, '\S+')) END) AS BIGINT) AS words,
         CAST(sum(CASE WHEN NOT bin AND text = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty,
         CAST(sum(CASE WHEN bin THEN 1 ELSE 0 END) AS BIGINT) AS "binary"
  FROM d GROUP BY source
)
SELECT * FROM s
UNION ALL
SELECT 'TOTAL', CAST(sum(files) AS BIGINT), CAST(sum(bytes) AS BIGINT), CAST(sum(lines) AS BIGINT),
       CAST(sum(words) AS BIGINT), CAST(sum(empty) AS BIGINT), CAST(sum("binary") AS BIGINT) FROM s
"""

WORD_TRANSITIONS_SQL = r"""
WITH p AS (
  SELECT unnest(regexp_split_to_array(text, '\n[ \t]*(?:\n[ \t]*)*\n')) AS para FROM documents WHERE text IS NOT NULL
), w AS (
  SELECT list_filter(regexp_split_to_array(para, '\s+'), lambda x: x <> '') AS w FROM p
), s AS (
  SELECT ['', ''] || w || [NULL] AS s FROM w WHERE len(w) > 0
), t AS (
  SELECT s[i] AS w1, s[i + 1] AS w2, s[i + 2] AS next FROM (SELECT s, unnest(range(1, len(s) - 1)) AS i FROM s)
), c AS (
  SELECT w1, w2, next, count(*) AS n FROM t GROUP BY ALL
)
SELECT w1, w2, next, n, n / sum(n) OVER (PARTITION BY w1, w2) AS p FROM c
"""

CHECKSUM_GROUPS_SQL = """
SELECT doc_id, md5(text) AS digest, CAST(strlen(text) AS BIGINT) AS size,
       count(*) OVER (PARTITION BY md5(text), strlen(text)) AS group_size,
       min(doc_id) OVER (PARTITION BY md5(text), strlen(text)) AS group_first
FROM documents
"""

CLEAN_TEXT_SQL = r"""
WITH c AS (
  SELECT doc_id, text,
         regexp_replace(
           regexp_replace(
             regexp_replace(regexp_replace(text, '\r\n?', chr(10), 'g'), '[ \t]+(\n|$)', '\1', 'g'),
             '[ \t]+', ' ', 'g'),
           '^\s+|\s+$', '', 'g') AS cleaned
  FROM documents WHERE NOT coalesce(contains(text, chr(0)), false)
)
SELECT doc_id, cleaned, coalesce(cleaned <> text, false) AS changed FROM c
"""

REGEX_RULES_SQL = r"""
WITH c AS (
  SELECT len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS r1,
         len(regexp_extract_all(text, 'https?://\S+')) AS r2,
         len(regexp_extract_all(text, '\d{11,}')) AS r3
  FROM documents WHERE text IS NOT NULL
)
SELECT 1 AS rule_no, CAST(sum(r1) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE r1 > 0) AS BIGINT) AS docs FROM c
UNION ALL SELECT 2, CAST(sum(r2) AS BIGINT), CAST(count(*) FILTER (WHERE r2 > 0) AS BIGINT) FROM c
UNION ALL SELECT 3, CAST(sum(r3) AS BIGINT), CAST(count(*) FILTER (WHERE r3 > 0) AS BIGINT) FROM c
"""

CHAR_PREDICTIONS_SQL = r"""
WITH p AS (
  SELECT trim(regexp_replace(unnest(string_split(text, chr(10) || chr(10))), '[ \t\n\r\x0b\f]+', ' ', 'g')) AS p FROM documents WHERE text IS NOT NULL
), c AS (
  SELECT p, unnest(range(1, length(p) + 2)) AS i FROM p WHERE p <> ''
), n AS (
  SELECT substring(p, greatest(1, i - 4), least(4, i - 1)) AS context, CASE WHEN i <= length(p) THEN substring(p, i, 1) END AS next, count(*) AS n
  FROM c GROUP BY ALL
)
SELECT context, total, next, n, n / total AS p FROM (
  SELECT *, sum(n) OVER (PARTITION BY context) AS total, row_number() OVER (PARTITION BY context ORDER BY n DESC, next NULLS LAST) AS k FROM n
) WHERE k = 1
"""
