"""Message streams: an outbox delivered at least once, and a stateless chat responder.

The outbox reads queued payloads as a stream and, per micro-batch, hands each
to a sender and stores the result log under the batch id (overwritten when a
batch is replayed, so the log never holds a batch twice; the sender itself may
see a payload again, which is what at-least-once means).  The responder maps
each incoming user message to one reply with no history, so it needs no state
and runs as a plain streaming projection into an exactly-once file sink.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.calls import deliver
from tablewright.streaming import runner

LOG_SCHEMA = "key string, attempt int, sent_at timestamp, status int, body string, error string, success boolean"
REPLY_SCHEMA = "conv_id bigint, turn bigint, reply string, error string"


def outbox_stream(
    spark: SparkSession,
    queue_path: str,
    send: Callable[[str, str], tuple[int, str]],
    log_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> list[dict]:
    """Deliver the queued (key, payload) rows available now; log every attempt."""

    def step(batch: DataFrame, batch_id: int) -> None:
        log = deliver(batch.select(F.col("key").cast("string").alias("key"), "payload"), "key", "payload", send)
        log.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    queue = runner.read_stream(spark, queue_path, files_per_trigger)
    return runner.run_until_done(queue.writeStream.foreachBatch(step), checkpoint)


def outbox_log(spark: SparkSession, log_path: str) -> DataFrame:
    return runner.read_batches(spark, log_path, LOG_SCHEMA)


def rule_responder(text: str) -> str:
    """A local stand-in for a chat service: answers with the message's first sentence, as JSON."""
    first = text.strip().split("\n", 1)[0]
    for mark in (".", "。", "!", "?"):
        if mark in first:
            first = first.split(mark, 1)[0] + mark
            break
    return json.dumps({"code": 100000, "text": f"收到: {first}"}, ensure_ascii=False)


def _answer(batches, respond):
    for pdf in batches:
        answers, errors = [], []
        for text in pdf["text"]:
            try:
                answers.append(respond("" if text is None else text))
                errors.append(None)
            except Exception as exc:  # a failed call gives an error row, not a failed stream
                answers.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        yield pd.DataFrame({"conv_id": pdf["conv_id"], "turn": pdf["turn"], "answer": answers, "error": errors})


def replies_stream(
    spark: SparkSession,
    messages_path: str,
    out_path: str,
    checkpoint: str,
    respond: Callable[[str], str] = rule_responder,
    files_per_trigger: int | None = None,
) -> list[dict]:
    """One reply per incoming user message: the ``text`` field of the responder's JSON answer."""
    messages = runner.read_stream(spark, messages_path, files_per_trigger).where(F.col("role") == "user")
    answered = messages.select("conv_id", "turn", "text").mapInPandas(
        lambda it: _answer(it, respond), "conv_id bigint, turn bigint, answer string, error string"
    )
    replies = answered.select(
        "conv_id", "turn", F.get_json_object("answer", "$.text").alias("reply"), "error"
    )
    writer = replies.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return runner.run_until_done(writer, checkpoint)


def replies_view(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(REPLY_SCHEMA).parquet(out_path)
