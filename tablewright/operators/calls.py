"""Calling user functions and outside services from a job, in Arrow batches.

* :func:`call_per_key` calls a function once per distinct key and joins the
  answers back, so a slow lookup is not repeated for every row that shares a
  key; an exception becomes an error value on the rows of that key instead of
  failing the job.
* :func:`deliver` hands each row's payload to a sender and records the result
  of every attempt.  Spark may run a task again after a failure, so a sender
  must tolerate receiving a payload more than once (at-least-once delivery);
  the result log is keyed so repeats can be told apart.
* :class:`FileOutbox` is a sender that writes each payload as a file named by
  its key into a shared folder, which makes repeats harmless; it stands in for
  a message API where none is reachable.
"""

from __future__ import annotations

import itertools
import json
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.storage import write_file


def _answers(batches, keys, fn, out_fields):
    for pdf in batches:
        rows = []
        for key in pdf[keys].itertuples(index=False, name=None):
            key = tuple(None if (isinstance(k, float) and pd.isna(k)) else k for k in key)
            try:
                answer = fn(*key)
                rows.append([*key, *[answer.get(f) for f, _ in out_fields], None])
            except Exception as exc:  # a failing call is reported on its key, not raised
                rows.append([*key, *[None for _ in out_fields], f"{type(exc).__name__}: {exc}"])
        if rows:
            yield pd.DataFrame(rows, columns=[*keys, *[f for f, _ in out_fields], "error"])


def call_per_key(
    df: DataFrame, keys: Sequence[str], fn: Callable[..., dict], out_fields: Sequence[tuple[str, str]]
) -> DataFrame:
    """Add ``out_fields`` (name, Spark type) from ``fn(*key)`` and ``error`` to every row of ``df``."""
    keys = list(keys)
    distinct = df.select(*keys).distinct()
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = key_schema + ", " + ", ".join(f"`{n}` {t}" for n, t in out_fields) + ", error string"
    answers = distinct.mapInPandas(lambda it: _answers(it, keys, fn, list(out_fields)), schema)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(answers[k])
        cond = c if cond is None else cond & c
    return df.join(answers, cond, "left").select(
        df["*"], *[answers[n] for n, _ in out_fields], answers["error"]
    )


class FileOutbox:
    """A sender that stores each payload as ``<folder>/<key>.json`` and answers like a message API."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, key: str, payload: str) -> tuple[int, str]:
        write_file(f"{self.folder}/{key}.json", payload.encode())
        return 200, json.dumps({"errcode": 0, "errmsg": "ok", "invaliduser": ""})


def _accepted(status: int | None, body: str | None) -> bool:
    """Whether an answer has status 200 and ``errcode`` 0."""
    try:
        return status == 200 and json.loads(body)["errcode"] == 0
    except (TypeError, ValueError, KeyError):
        return False


def _deliveries(batches, key_col, payload_col, send, attempts):
    for pdf in batches:
        rows = []
        for key, payload in zip(pdf[key_col], pdf[payload_col]):
            for attempt in range(1, attempts + 1) if attempts else itertools.count(1):
                sent_at = pd.Timestamp.now(tz="UTC")
                try:
                    status, body = send(str(key), payload)
                    error = None
                except Exception as exc:  # transport failures are logged and retried
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                rows.append([key, attempt, sent_at, status, body, error])
                if error is None and _accepted(status, body):
                    break
                time.sleep(min(0.05 * 2 ** min(attempt, 10), 30.0))
        if rows:
            yield pd.DataFrame(rows, columns=[key_col, "attempt", "sent_at", "status", "body", "error"])


def deliver(
    df: DataFrame, key_col: str, payload_col: str, send: Callable[[str, str], tuple[int, str]], attempts: int | None = None
) -> DataFrame:
    """Send each row's payload; one log row per attempt with status, body and ``success``.

    Success is HTTP status 200 with ``errcode`` 0 in the JSON body.  A message is sent
    until it succeeds, with growing pauses, or ``attempts`` times where that is given.
    """
    schema = f"`{key_col}` {df.schema[key_col].dataType.simpleString()}, attempt int, sent_at timestamp, status int, body string, error string"
    log = df.select(key_col, payload_col).mapInPandas(
        lambda it: _deliveries(it, key_col, payload_col, send, attempts), schema
    )
    errcode = F.try_variant_get(F.try_parse_json(F.col("body")), "$.errcode", "bigint")
    return log.withColumn("success", F.coalesce((F.col("status") == 200) & (errcode == 0), F.lit(False)))
