"""Prepare ``documents`` for training: grade, de-duplicate, mix and encode them.

``STAGES`` run in order.  Each takes the documents that the previous one kept, and
all but the last return the columns of ``documents``.  ``run`` stores every stage's
result as Parquet below the session's output folder before the next one reads it.

Grades judge every row by its own text.  Documents without ``doc_id`` are no copies of
others, and of documents that share one either all or none are.  NULL texts count as empty
ones, other columns are carried along whatever their names, and an empty table passes through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_bpe import encode_texts
from tablewright.llm.grading import keep_best
from tablewright.llm.jobs import learned_grades
from tablewright.llm.mixing import mix_sources, take_mix, word_count
from tablewright.llm.near_copies import near_copy_groups
from tablewright.llm.repeats import remove_repeats
from tablewright.sources.tables import new_output_path, read_table, write_parquet


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the grades learned from ``labels`` call junk or toxic."""
    return keep_best(docs, "text", learned_grades(docs, read_table(spark, source_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = near_copy_groups(docs, "doc_id", "text").where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document holds, and documents of which nothing is left.

    Documents that share an id stay as they are.
    """
    # What stays of the texts comes back from the operator, so the texts of ``docs`` need not move.  The other
    # columns travel in one, so that none meets a column of the result.
    rest = [F.lit(None).cast("string").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    rows = docs.select(F.struct(*rest).alias("doc"), F.col("text").isNotNull().alias("has_text"))
    kept = remove_repeats(docs, "doc_id", "text").select(F.col("doc_id").alias("id"), "n_removed", "kept")
    shared = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("id"))
    is_shared, some_shared = F.col("doc.doc_id").eqNullSafe(F.col("id")), not shared.isEmpty()
    if some_shared:
        rows = rows.join(shared, is_shared, "left_anti")
    joined = rows.join(kept, F.col("doc.doc_id") == F.col("id")).where("n_removed = 0 or trim(kept) != ''")
    cut = joined.select(F.col("doc").withField("text", F.when(F.col("has_text"), F.col("kept"))).alias("doc"))
    if some_shared:
        cut = cut.unionByName(docs.select(F.struct(*docs.columns).alias("doc")).join(shared, is_shared, "left_semi"))
    cut = cut.select("doc.*")
    return count_chars(cut)


def count_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources have their target shares of words."""
    return count_chars(take_mix(docs, mix_sources(docs, "doc_id", "source", word_count(F.col("text"))), "doc_id", "text"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document by the multilingual vocabulary in the folder $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return encode_texts(docs, "doc_id", "text", f.read())


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, source_dir), new_output_path(spark, "pipeline", name.replace(" ", "_")))
    return docs
