"""A plain model of the key-value log, applied one operation at a time."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict


def _us(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def replay(rows):
    """rows: dicts with op_id, key, ts, op, value, ttl_ms, nx, xx. Returns {op_id: (outcome, result)}."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["key"]].append(r)
    out, final = {}, {}
    for key, ops in by_key.items():
        ops.sort(key=lambda r: (_us(r["ts"]), r["op_id"]))
        state = None  # (value, expires_us or None)
        for r in ops:
            t = _us(r["ts"])
            live = state is not None and (state[1] is None or state[1] > t)
            if r["op"] == "set":
                nx, xx = bool(r["nx"]), bool(r["xx"])
                refused = (nx and xx) or (nx and live) or (xx and not live)
                if not refused:
                    exp = None if r["ttl_ms"] is None else t + r["ttl_ms"] * 1000
                    state = (r["value"], exp)
                out[r["op_id"]] = (not refused, None)
            elif r["op"] == "get":
                hit = live and bool(state[0])
                out[r["op_id"]] = (hit, state[0] if hit else None)
            elif r["op"] == "delete":
                out[r["op_id"]] = (live, None)
                state = None
            else:
                out[r["op_id"]] = (False, None)
        final[key] = state
    return out, final


def token_refresh(rows, ttl_s):
    by_key = defaultdict(list)
    for r in rows:
        if r["op"] == "get":
            by_key[r["key"]].append(r)
    out = {}
    for key, ops in by_key.items():
        ops.sort(key=lambda r: (_us(r["ts"]), r["op_id"]))
        expiry, n = None, 0
        for r in ops:
            t = _us(r["ts"])
            fresh = expiry is None or t >= expiry
            if fresh:
                expiry, n = t + ttl_s * 1_000_000, n + 1
            out[r["op_id"]] = (fresh, n)
    return out


def json_type(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"
