"""The operators applied to whole tables; each job takes a session and a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.byte_bpe import decode_tokens, encode_texts
from tablewright.llm.archives import read_archives, write_archives
from tablewright.llm.grading import Model, grade_texts, learn_grades
from tablewright.llm.mixing import mix_sources, word_count
from tablewright.llm.near_copies import near_copy_groups
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.repetition import check_quality
from tablewright.llm.sharding import assign_shards
from tablewright.llm.url_templates import Rule, judge_urls, readable
from tablewright.llm.vectors import link_vectors
from tablewright.sources.tables import new_output_path, read_table

#: Crawl rules by host and path.
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    docs = read_table(spark, source_dir, "documents")
    return mix_sources(docs, "doc_id", "source", word_count(F.col("text")))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each crawled page by its URL; sections without a rule by how many of their pages are readable."""
    return judge_urls(read_table(spark, source_dir, "pages"), "page_id", "url", URL_RULES, readable(F.col("html")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copy_groups(read_table(spark, source_dir, "documents"), "doc_id", "text")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document loses when 50-byte strings of earlier documents are removed."""
    return remove_repeats(read_table(spark, source_dir, "documents"), "doc_id", "text").drop("kept")


def encoded_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    with open(vocabulary_path, "rb") as f:
        vocabulary = f.read()
    decoded = decode_tokens(encode_texts(docs, "doc_id", "text", vocabulary), "token_ids", vocabulary, "decoded")
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode all documents with the multilingual vocabulary in the folder $TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded_documents(read_table(spark, source_dir, "documents"), vocabulary)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length, symbol and repetition figures of each document, and whether it passes."""
    return check_quality(read_table(spark, source_dir, "documents"), "doc_id", "text")


def learned_grades(docs: DataFrame, labels: DataFrame) -> Model:
    """Grades 0 to 2, a point each for quality and for not being toxic, as learned from the labelled documents."""
    return learn_grades(docs, "doc_id", "text", labels.withColumn("grade", F.col("quality") + 1 - F.col("toxic")), "grade", 3)


def grade_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade all documents; ``kept`` tells which most likely have both points."""
    docs = read_table(spark, source_dir, "documents")
    return grade_texts(docs, "doc_id", "text", learned_grades(docs, read_table(spark, source_dir, "labels")))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list the records as read back from the archives."""
    pages = read_table(spark, source_dir, "pages")
    archives = write_archives(pages, "page_id", "url", "html", new_output_path(spark, "archives"))
    return read_archives(archives).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "target_uri"
    )


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; ``kept`` marks one of each group."""
    links = link_vectors(read_table(spark, source_dir, "embeddings"), "vec_id", "embedding", 0.9)
    return links.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents out to 40 shards, as many to each; ``size`` is the UTF-8 length plus 16 bytes for each record."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, source_dir, "documents")
    sized = docs.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return assign_shards(sized, "doc_id", 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
