"""Time expressions that do not depend on the session time zone.

Spark renders ``timestamp`` values through ``spark.sql.session.timeZone``; a job
that must group by the UTC calendar day uses these instead so that its answer is
the same whatever the caller's session says.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A ``timestamp`` literal for a UTC wall-clock time ``yyyy-mm-dd[ hh:mm[:ss]]``."""
    fmt = {10: "%Y-%m-%d", 16: "%Y-%m-%d %H:%M", 19: "%Y-%m-%d %H:%M:%S"}[len(text)]
    moment = datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Integer bucket number of an instant for buckets of ``seconds`` width."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")
