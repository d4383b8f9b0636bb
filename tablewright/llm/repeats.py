"""Remove passages that an earlier document already holds."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.hashing import BASE, BYTE_VALUES, PrefixHashes, mixed
from tablewright.llm.packs import (
    KEY_BITS, MESSAGE_SCHEMA, NO_ID, Pack, as_messages, bucket_bits, expand_sorted, from_message,
    key_parts, pack_texts, per_dest, per_row, read_pack, runs, spans, squeeze_sorted,
)
from tablewright.llm.suffixes import SuffixSorter
from tablewright.sources.tables import cut_lineage

#: Bytes of the short strings by which windows find each other; every window has one that depends on its bytes alone.
GRAM = 24
SLICE = 1 << 20
#: Most windows in one piece of text that is sent to be compared; fits a byte.
PIECE = 200
#: Bytes of the corpus per bucket; where all of it repeats, pieces take about five times as much.
BUCKET_BYTES = 2 << 20


def window_keys(data: np.ndarray, width: int) -> np.ndarray:
    """For each ``width``-byte window the smallest hash of the ``GRAM``-byte strings in it."""
    h, hashes, size = BYTE_VALUES[data], {}, 1
    while size <= GRAM:
        hashes[size] = h
        h = h[:-size] * np.uint64(pow(BASE, size, 2**64)) + h[size:]
        size *= 2
    h, at = hashes[16], 16
    h = h[:-8] * np.uint64(pow(BASE, 8, 2**64)) + hashes[8][at : at + h.size - 8]
    low, n, size = mixed(h), width - GRAM + 1, 1
    while 2 * size <= n:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[: low.size - (n - size)], low[n - size :])


def pieces(pack: Pack, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into runs of windows with the same key: key, first window, number of windows, text."""
    keys = np.zeros(pack.data.size, np.uint64)
    for at in range(0, pack.data.size - width + 1, SLICE):
        part = window_keys(pack.data[at : at + SLICE + width - 1], width)
        keys[at : at + part.size] = part
    last = np.maximum(pack.ends - width, np.concatenate([[0], pack.ends[:-1]]))  # first window that leaves its text
    inside = np.ones(keys.size, bool)
    for a, b in zip(last.tolist(), pack.ends.tolist()):
        inside[a:b] = False
    new = inside.copy()
    new[1:] &= (keys[1:] != keys[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    text = np.searchsorted(pack.ends, start, "right")
    count = np.minimum(np.append(start[1:], keys.size), last[text]) - start
    parts = -(-count // PIECE)
    offset = spans(np.zeros(start.size, np.int64), parts) * PIECE
    again = np.repeat(np.arange(start.size), parts)
    return mixed(keys[start[again]]), start[again] + offset, np.minimum(count[again] - offset, PIECE), text[again]


def split_by_owner(same: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id among pieces with the same hash."""
    order = np.argsort(same, kind="stable")
    at = runs(same[order])
    least = np.empty_like(ids)
    if ids.size:
        least[order] = np.repeat(np.minimum.reduceat(ids[order], at[:-1]), np.diff(at))
    return least


def equal_pieces(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Number the distinct byte strings: by hash, then compared byte by byte with the first of their group."""
    value = mixed(PrefixHashes(data).of(start, length) + length.astype(np.uint64))
    order = np.argsort(value, kind="stable")
    at = runs(value[order])
    first = np.empty(start.size, np.int64)
    first[order] = np.repeat(order[at[:-1]], np.diff(at))
    copies = np.flatnonzero(first != np.arange(start.size))
    for some in np.array_split(copies, max(1, int(length[copies].sum()) >> 20)):
        a, n = first[some], length[some]
        ok = n == length[a]
        some, a, n = some[ok], a[ok], n[ok]
        differ = data[spans(start[some], n)] != data[spans(start[a], n)]
        if not ok.all() or differ.any():
            strings = [data[s : s + k].tobytes() for s, k in zip(start.tolist(), length.tolist())]
            return np.unique(np.array(strings, object), return_inverse=True)[1]
    return first


def repeated_ranges(data: np.ndarray, start: np.ndarray, count: np.ndarray, keys: np.ndarray, ids: np.ndarray, width: int):
    """Ranges ``piece, from, to`` (in windows) whose windows also occur in a piece with a smaller id.

    Equal pieces count once, with their smallest id; the windows of different pieces
    with one key are put in suffix order, where equal windows are neighbours.
    """
    string = equal_pieces(data, start, count + width - 1)
    least = split_by_owner(string.astype(np.uint64), ids)
    whole = np.flatnonzero(ids > least)
    first = np.unique(string, return_index=True)[1]
    by_key = first[np.argsort(keys[first], kind="stable")]
    at = runs(keys[by_key])
    several = np.repeat(np.diff(at) > 1, np.diff(at))
    open_ = by_key[several]  # a piece of each kind, where a key has more than one kind
    window = spans(start[open_], count[open_])
    owner = np.repeat(least[open_], count[open_])
    order, at = SuffixSorter(data, width).groups(window)
    place = np.argsort(window, kind="stable")
    place = place[np.searchsorted(window[place], order)]
    found = np.zeros(window.size, bool)
    if window.size:
        smallest = np.minimum.reduceat(owner[place], at[:-1])
        found[place] = np.repeat(smallest, np.diff(at)) < owner[place]
    # Carry what was found for a kind of piece to all its pieces with the smallest id.
    begin = np.full(start.size, -1)
    begin[string[open_]] = np.cumsum(count[open_]) - count[open_] if open_.size else 0
    rest = np.flatnonzero((ids == least) & (begin[string] >= 0))
    flags = found[spans(begin[string[rest]], count[rest])]
    piece = np.repeat(rest, count[rest])
    offset = spans(np.zeros(rest.size, np.int64), count[rest])
    opens = flags & ~(np.append(False, flags[:-1]) & (offset > 0))
    closes = flags & ~(np.append(flags[1:], False) & np.append(offset[1:] > 0, False))
    return (
        np.concatenate([whole, piece[opens]]), np.concatenate([np.zeros(whole.size, np.int64), offset[opens]]),
        np.concatenate([count[whole], offset[closes] + 1]),
    )


def _ranges(start: np.ndarray, end: np.ndarray) -> bytes:
    return zstandard.compress(np.stack([start, end]).astype(np.int64).tobytes(), 1)


def remove_repeats(docs: DataFrame, id_col: str, text_col: str, width: int = 50) -> DataFrame:
    """Remove every byte that lies in a ``width``-byte string which also occurs in a document with a smaller id.

    Strings are judged on the input texts (UTF-8), overlaps count, and a string never
    crosses texts.  Texts are cut at positions that depend on the bytes nearby, so equal
    passages are cut alike; pieces whose key occurs in several documents meet in one
    place, where a suffix sort finds their common strings.

    Returns ``id_col, n_bytes, n_removed, n_spans`` (runs of removed bytes), ``kept_sha256``
    and ``kept`` (the text that stays,
    without characters that were cut in two), a row per input row.  A NULL text is empty; rows
    without id count as one document before all others; rows that share an id never
    remove each other's text; an empty table gives an empty result; other columns are
    not carried.
    """
    packs = cut_lineage(pack_texts(docs, id_col, text_col), "repeats")
    bits = bucket_bits(packs, BUCKET_BYTES)
    shift = np.uint64(64 - bits - KEY_BITS)

    def ask(row: dict) -> Iterator[tuple]:
        keys, _, _, text = pieces(read_pack(row), width)
        keys = keys >> shift
        order = np.lexsort((text, keys))
        keys, text = keys[order], text[order]
        at = runs(keys)
        if keys.size:
            texts = np.add.reduceat(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])), at[:-1], dtype=np.int64)
            keys = keys[at[:-1]]
            cuts = np.searchsorted(keys >> np.uint64(KEY_BITS), np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[b], cuts[b + 1])
                yield b, row["pack"], pickle.dumps((squeeze_sorted(keys[part]), np.packbits(texts[part] > 1)))

    def answer(bucket: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        asked = [pickle.loads(data) for _, data in held]
        keys = [expand_sorted(a[0]) for a in asked]
        every = np.concatenate(keys)
        often = np.concatenate([np.unpackbits(a[1], count=k.size).astype(bool) for a, k in zip(asked, keys)])
        order = np.argsort(every, kind="stable")
        at = runs(every[order])
        shared = np.empty(every.size, bool)
        shared[order] = np.repeat((np.diff(at) > 1) | np.logical_or.reduceat(often[order], at[:-1]), np.diff(at))
        done = 0
        for (pack, _), own in zip(held, keys):
            mine, done = own[shared[done : done + own.size]], done + own.size
            if mine.size:
                yield pack, bucket, squeeze_sorted(mine)

    def send(dest: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        if len(held) == 1:
            return
        pack = from_message(held[0][1])
        shared = np.concatenate([expand_sorted(data) for _, data in held[1:]])
        keys, start, count, text = pieces(pack, width)
        place = np.minimum(np.searchsorted(shared, keys >> shift), shared.size - 1)
        keep = shared[place] == keys >> shift
        keys, start, count, ids = keys[keep], start[keep], count[keep], pack.ids[text[keep]]
        later = ids > split_by_owner(equal_pieces(pack.data, start, count + width - 1).astype(np.uint64), ids)
        if later.any():
            yield dest, 0, _ranges(start[later], start[later] + count[later] + width - 1)
        keys, start, count, ids = keys[~later], start[~later], count[~later], ids[~later]
        bucket = keys >> np.uint64(64 - bits)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
        for b in np.flatnonzero(np.diff(cuts)).tolist():
            some = order[cuts[b] : cuts[b + 1]]
            text = pack.data[spans(start[some], count[some] + width - 1)].tobytes()
            columns = [squeeze_sorted(c.view(np.uint64)) for c in (start[some], ids[some])]
            short = (keys[some] >> shift).astype(np.uint32).tobytes(), count[some].astype(np.uint8).tobytes()
            yield -1 - b, dest, pickle.dumps((*columns, *short, zstandard.compress(text, 3)))

    def compare(dest: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        if dest >= 0:
            yield from ((dest, 0, data) for _, data in held)
            return
        sent = [pickle.loads(data) for _, data in held]
        start, ids = (np.concatenate([expand_sorted(s[i]) for s in sent]).view(np.int64) for i in (0, 1))
        keys = np.frombuffer(b"".join(s[2] for s in sent), np.uint32)
        count = np.frombuffer(b"".join(s[3] for s in sent), np.uint8).astype(np.int64)
        data = np.frombuffer(b"".join(zstandard.decompress(s[4]) for s in sent), np.uint8)
        origin = np.repeat([pack for pack, _ in held], [len(s[3]) for s in sent])
        at = np.cumsum(count + width - 1) - (count + width - 1)
        piece, low, high = repeated_ranges(data, at, count, keys, ids, width)
        order = np.argsort(origin[piece], kind="stable")
        piece, low, high = piece[order], low[order], high[order]
        cuts = runs(origin[piece])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            where = start[piece[a:b]]
            yield int(origin[piece[a]]), 0, _ranges(where + low[a:b], where + high[a:b] + width - 1)

    def finish(_: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        pack = from_message(held[0][1])
        change = np.zeros(pack.data.size + 1, np.int32)
        for _, data in held[1:]:
            start, end = np.frombuffer(zstandard.decompress(data), np.int64).reshape(2, -1)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
        removed = np.cumsum(change[:-1]) > 0
        begin = 0
        for i, end in zip(pack.ids.tolist(), pack.ends.tolist()):
            gone, text = removed[begin : end - 1], pack.data[begin : end - 1]
            n = int(np.count_nonzero(gone))
            kept = text[~gone].tobytes() if n else text.tobytes()
            n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]) if n else 0
            yield None if i == NO_ID else i, end - 1 - begin, n, n_spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")
            begin = end

    answers = per_dest(per_row(packs, ask, MESSAGE_SCHEMA), answer, MESSAGE_SCHEMA)
    sent = per_dest(as_messages(packs).unionByName(answers), send, MESSAGE_SCHEMA)
    found = per_dest(sent, compare, MESSAGE_SCHEMA)
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    return per_dest(as_messages(packs).unionByName(found), finish, schema).withColumnRenamed("id", id_col)
