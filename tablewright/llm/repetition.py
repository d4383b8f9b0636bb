"""Reject texts that repeat themselves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tablewright.llm.hashing import SLICE, SPACE, PrefixHashes, Words, mixed
from tablewright.llm.packs import NO_ID, Pack, pack_texts, per_row, read_pack, runs

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def suffix_order(first: np.ndarray) -> np.ndarray:
    """Sort all suffixes of a sequence by their first 1, 2, 4, ... values, until no two are alike.

    Only suffixes that are still alike are sorted again.
    """
    order = np.argsort(first, kind="stable").astype(np.int32)
    at = runs(first[order])
    rank = np.empty(first.size, np.int32)
    rank[order] = np.repeat(at[:-1], np.diff(at))
    alike, width = order[np.repeat(np.diff(at) > 1, np.diff(at))], 1
    while alike.size:
        # Own rank, then that of what follows; a suffix that ends before comes first.
        key = rank[alike] * np.int64(first.size + 1)
        further = alike < first.size - width
        key[further] += rank[alike[further] + width] + 1
        by = np.argsort(key, kind="stable").astype(np.int32)
        alike, key = alike[by], key[by]
        del by, further
        at = runs(key)
        own = key[at[:-1]] // (first.size + 1)
        sizes = np.diff(at)
        new_group = np.concatenate([[True], own[1:] != own[:-1]])
        place = own + at[:-1] - at[:-1][new_group][np.cumsum(new_group) - 1]
        rank[alike] = np.repeat(place, sizes)
        alike = alike[np.repeat(sizes > 1, sizes)]
        width *= 2
    order[rank] = np.arange(first.size, dtype=np.int32)
    return order


def repeat_lengths(first: np.ndarray, least: int) -> np.ndarray:
    """For each position the longest run of ``least`` values or more from there that also begins at another position (else 0).

    It begins at a neighbour in suffix order too; how far neighbours agree is found by
    binary search over prefix hashes.
    """
    order, hashes = suffix_order(first), PrefixHashes(first)
    out = np.zeros(first.size, np.int32)
    for at in range(0, first.size - 1, SLICE):
        pair = order[at : at + SLICE + 1]
        a, b = pair[:-1], pair[1:]
        most, common = first.size - np.maximum(a, b), np.zeros(a.size, np.int32)
        alike = np.flatnonzero(most >= least)
        alike = alike[hashes.of(a[alike], least) == hashes.of(b[alike], least)]
        common[alike] = least
        for k in range(int(most[alike].max(initial=0)).bit_length() - 1, -1, -1):
            open_ = alike[common[alike] + (1 << k) <= most[alike]]
            more = common[open_] + (1 << k)
            common[open_[hashes.of(a[open_], more) == hashes.of(b[open_], more)]] += 1 << k
        out[b] = common
        out[a] = np.maximum(out[a], common)
    return out


def text_figures(pack: Pack, window: int) -> dict[str, np.ndarray]:
    """Figures of every text of a pack; ``repeated`` counts words inside repeats of ``window`` words or more."""
    words, n = Words(pack), pack.ids.size
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(words.first))
    begin = np.concatenate([[0], pack.ends[:-1]]).astype(np.int64)
    count = lambda flags: np.add.reduceat(flags, begin, dtype=np.int64) if n else np.zeros(0, np.int64)

    lines = Words(pack, blank=np.arange(256) == 0x0A)
    filled = np.searchsorted(words.start, lines.start + lines.length) > np.searchsorted(words.start, lines.start)
    line_text = np.searchsorted(pack.ends, lines.start[filled], "right")
    lines = mixed(lines.hash[filled] + mixed(line_text.astype(np.uint64)))
    duplicates = np.bincount(line_text, minlength=n) - np.bincount(line_text[np.unique(lines, return_index=True)[1]], minlength=n)

    by_text, first, words = words.hash, words.first, None
    by_text += mixed(np.arange(n, dtype=np.uint64))[text]
    lengths = repeat_lengths(mixed(by_text), window)
    long_ = np.flatnonzero(lengths >= window)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, text[long_], lengths[long_])
    change = np.bincount(long_, minlength=text.size + 1) - np.bincount(long_ + lengths[long_], minlength=text.size + 1)
    return {
        "n_words": np.diff(first),
        "word_chars": count(~SPACE[pack.data] & ((pack.data & 0xC0) != 0x80)),
        "n_symbols": count(SYMBOL[pack.data]),
        "n_dup_lines": duplicates,
        "n_repeat_words": np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=n),
        "longest_repeat": longest,
    }


def check_quality(
    docs: DataFrame, id_col: str, text_col: str, window: int = 8, min_words: int = 20,
    percent: int = 30, longest: int = 50,
) -> DataFrame:
    """Judge texts by how much they repeat themselves.

    A suffix array over the words of a text, with the common lengths of neighbours,
    gives all repeats of ``window`` words or more; their spans are united.
    ``base_failed`` marks texts with fewer than ``min_words`` words or more than
    ``percent`` of their words in repeats.  Others are kept unless one repeat is
    longer than ``longest`` words.

    Returns ``id_col, n_words, word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words, longest_repeat,
    base_failed, kept``, a row per input row.  A NULL or empty text has no words and
    fails; NULL and repeated ids are kept; an empty table gives an empty result; other
    columns are not carried.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def judge(row: dict) -> Iterator[tuple]:
        figures = text_figures(pack := read_pack(row), window)
        n, repeated, most = figures["n_words"], figures["n_repeat_words"], figures["longest_repeat"]
        failed = (n < min_words) | (100 * repeated > percent * n)
        kept = ~failed & (most <= longest)
        ids = [None if i == NO_ID else i for i in pack.ids.tolist()]
        yield from zip(ids, *[figures[c].tolist() for c in names], failed.tolist(), kept.tolist())

    schema = ", ".join(["id long", *[f"{c} long" for c in names], "base_failed boolean", "kept boolean"])
    return per_row(pack_texts(docs, id_col, text_col), judge, schema).withColumnRenamed("id", id_col)
