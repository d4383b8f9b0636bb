"""Counts of word n-grams over a corpus, moved between tasks as compressed blocks of integers.

Most n-grams of a large corpus occur once, so counting them as rows of strings moves many
times the corpus.  Here each block of n-grams has a dictionary of its words and holds
only their numbers.  Blocks meet twice: first dealt out by context and next word, so
that the n-grams of a common context are counted in several tasks, then by context,
where only distinct n-grams are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import deal_out

#: Stand for the start and end of a paragraph; no word is empty or holds white space.
START, END = "", "\n"
#: Text that is counted together before it is sent.
PACK_BYTES = 16 << 20
#: Text whose n-grams one task holds at the end.
BLOCK_BYTES = 8 << 20
#: Tasks that share the n-grams of one context while equal ones are added up.
SPREAD = 4
BLOCK_SCHEMA = "dest long, data binary"


class Block(NamedTuple):
    """Distinct n-grams: ``columns[k]`` numbers their k-th words in ``words``."""

    words: pa.Array
    columns: list[np.ndarray]
    counts: np.ndarray


def _number_rows(columns: list[np.ndarray], size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number equal rows of values below ``size`` alike; also the distinct rows by number."""
    codes, distinct = columns[0], [np.arange(size)]
    for column in columns[1:]:
        pairs = pa.array(codes.astype(np.int64) * size + column).dictionary_encode()
        before, last = np.divmod(pairs.dictionary.to_numpy(), size)
        codes, distinct = pairs.indices.to_numpy(), [*(d[before] for d in distinct), last]
    return codes, distinct


def _add_up(words: pa.Array, columns: list[np.ndarray], counts: np.ndarray | None = None) -> Block:
    codes, distinct = _number_rows(columns, len(words))
    return Block(words, distinct, np.bincount(codes, counts, distinct[0].size).astype(np.int64))


def count_block(paragraphs: pa.Array, n: int) -> Block:
    """The n-grams of paragraphs, each with ``n - 1`` start markers before it and an end marker after it."""
    trimmed = pc.ascii_trim_whitespace(paragraphs)
    lists = pc.ascii_split_whitespace(trimmed.filter(pc.not_equal(trimmed, "")))
    lengths = pc.list_value_length(lists).to_numpy()
    coded = pa.concat_arrays([pa.array([START, END], lists.type.value_type), lists.flatten()]).dictionary_encode()
    framed = np.zeros(lengths.sum() + n * lengths.size, np.int64)
    framed[np.cumsum(lengths + n) - 1] = 1
    framed[np.arange(lengths.sum()) + np.repeat(np.arange(lengths.size) * n + n - 1, lengths)] = coded.indices.to_numpy()[2:]
    last = framed[n - 1 :] != 0
    return _add_up(coded.dictionary, [framed[k : framed.size - n + 1 + k][last] for k in range(n)])


def merge_blocks(blocks: list[Block]) -> Block:
    """One block with the sums of the counts."""
    if len(blocks) == 1:
        return blocks[0]
    coded = pa.concat_arrays([b.words for b in blocks]).dictionary_encode()
    numbers = np.split(coded.indices.to_numpy(), np.cumsum([len(b.words) for b in blocks])[:-1])
    columns = [np.concatenate([w[b.columns[k]] for w, b in zip(numbers, blocks)]) for k in range(len(blocks[0].columns))]
    return _add_up(coded.dictionary, columns, np.concatenate([b.counts for b in blocks]))


def _write(block: Block) -> bytes:
    """Sorted by the first two words, so that the first column is nearly constant."""
    order = np.argsort(block.columns[0] * len(block.words) + block.columns[1 % len(block.columns)])
    first, *others = (c[order].astype(np.int32) for c in block.columns)
    numbers = np.stack([np.diff(first, prepend=np.int32(0)), *others])
    planes = numbers.view(np.uint8).reshape(-1, 4).T.tobytes() + block.counts[order].view(np.uint8).reshape(-1, 8).T.tobytes()
    words = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(block.words)], pa.int32()), block.words), " ")[0]
    return zstandard.compress(np.int64(order.size).tobytes() + planes + words.as_buffer().to_pybytes(), 3)


def _read(data: bytes, n: int) -> Block:
    raw = zstandard.decompress(data)
    size = int(np.frombuffer(raw, np.int64, 1)[0])
    numbers = np.frombuffer(raw, np.uint8, 4 * n * size, 8).reshape(4, -1).T
    counts = np.frombuffer(raw, np.uint8, 8 * size, 8 + 4 * n * size).reshape(8, -1).T
    first, *others = np.ascontiguousarray(numbers).view(np.int32).reshape(n, size)
    words = pa.array([raw[8 + (4 * n + 8) * size :]], pa.binary()).cast(pa.string())
    return Block(pc.split_pattern(words, " ").flatten(), [np.cumsum(first), *others], np.ascontiguousarray(counts).view(np.int64).ravel())


def _deal(block: Block, contexts: int) -> Iterator[tuple[int, bytes]]:
    """Cut a block by context, and each part by next word."""
    hashes = pd.util.hash_array(block.words.to_numpy(zero_copy_only=False), categorize=False)
    context = np.zeros(block.counts.size, np.uint64)
    for column in block.columns[:-1]:
        context = context * np.uint64(0x9E3779B97F4A7C15) + hashes[column]
    dest = context % np.uint64(contexts) * np.uint64(SPREAD) + hashes[block.columns[-1]] % np.uint64(SPREAD)
    order = np.argsort(dest, kind="stable")
    names, starts = np.unique(dest[order], return_index=True)
    for name, rows in zip(names.tolist(), np.split(order, starts[1:])):
        used = pa.array(np.concatenate([c[rows] for c in block.columns])).dictionary_encode()
        columns = used.indices.to_numpy().reshape(-1, rows.size).astype(np.int64)
        yield name, _write(Block(block.words.take(used.dictionary), list(columns), block.counts[rows]))


def _merge_all(batches: Iterator[pa.RecordBatch], n: int) -> Block:
    """Merge the blocks of a group as they come; only distinct n-grams are held."""
    held, size, most = [], 0, 1 << 21
    for batch in batches:
        for data in batch.column("data"):
            held.append(_read(data.as_py(), n))
            size += held[-1].counts.size
            if size > most:
                held = [merge_blocks(held)]
                size = held[0].counts.size
                most = max(most, 2 * size)
    return merge_blocks(held)


def _rows(pairs: Iterator[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
    for dest, data in pairs:
        yield pa.RecordBatch.from_pydict({"dest": [dest], "data": [data]})


def ngram_counts(paragraphs: DataFrame, text: str, names: list[str], text_bytes: int) -> DataFrame:
    """Count the n-grams of white-space separated words, ``n`` being the number of ``names`` (2 or more).

    ``text_bytes`` is about the size of all texts; the number of blocks grows with it.

    Returns a row per distinct n-gram: its words under ``names``, ``n``, and ``p``, the
    share among the n-grams with the same words before the last.  Words before the
    start of a paragraph are empty, the one after its end is NULL.  Paragraphs that are
    NULL or blank have none.  The last step holds a context's distinct next words in
    one task, so these are bounded by the vocabulary, not by the size of the corpus.
    """
    n = len(names)
    texts = paragraphs.select(F.col(text).alias("text")).where("text is not null")
    contexts = 1 + text_bytes // BLOCK_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch.column(0))
            if sum(a.nbytes for a in held) >= PACK_BYTES:
                yield from _rows(_deal(count_block(pa.concat_arrays(held), n), contexts))
                held = []
        if held:
            yield from _rows(_deal(count_block(pa.concat_arrays(held), n), contexts))

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _rows(iter([(key[0].as_py() // SPREAD, _write(_merge_all(batches, n)))]))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, columns, counts = _merge_all(batches, n)
        context, _ = _number_rows(columns[:-1], len(words))
        share = counts / np.bincount(context, counts)[context]
        words = pc.if_else(pc.equal(words, END), None, words)
        for i in range(0, counts.size, 50_000):
            part = slice(i, i + 50_000)
            values = [words.take(pa.array(c[part])) for c in columns]
            yield pa.RecordBatch.from_arrays([*values, pa.array(counts[part]), pa.array(share[part])], names=[*names, "n", "p"])

    counted = deal_out(texts.mapInArrow(count, BLOCK_SCHEMA), "dest").groupBy("dest").applyInArrow(add_up, BLOCK_SCHEMA)
    result = ", ".join(f"`{name}` string" for name in names) + ", n long, p double"
    return deal_out(counted, "dest").groupBy("dest").applyInArrow(shares, result)
