"""Group spelling variants: rare words next to a common word that differs in one character."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.hashing import BASE, BASE_INVERSE, mixed, powers
from tablewright.sources.tables import cut_lineage

#: A Latin letter, with or without an accent.
LETTER = "[A-Za-zÀ-ÿ]"
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
#: Edited words that a task tests at once.
EDITS = 1 << 19
#: Filter bits per word.  A block has 512 bits in eight lanes, and a word sets one bit in each lane.
BITS_PER_WORD = 16
#: Blocks that are broadcast at once: 64 MB.
BROADCAST_BLOCKS = 1 << 20


def count_words(docs: DataFrame, text_col: str, least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """Words of at least ``least_chars`` letters that occur ``least_count`` times or more, as ``word, n``.

    A word is an unbroken run of letters; only A-Z are lower-cased.  A NULL text has none.
    """
    word = re.compile(LETTER + "{%d,}" % least_chars)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def close() -> pa.RecordBatch:
            columns = [pa.array([w.translate(ASCII_LOWER) for w in held], pa.string()), pa.array(held.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(word.findall(text.as_py()))
                if len(held) >= COUNTED_WORDS:
                    yield close()
                    held.clear()
        yield close()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    counted = texts.mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Edits(NamedTuple):
    """Words made from others by one edit: hash and length, the original's index, the place and the new character (0: none)."""

    hash: np.ndarray
    length: np.ndarray
    word: np.ndarray
    place: np.ndarray
    char: np.ndarray

    def spell(self, words: list[str], i: int) -> str:
        word, place, char = words[self.word[i]], int(self.place[i]), int(self.char[i])
        return word[:place] + (chr(char) if char else "") + word[place + 1 :]


def _values(chars: np.ndarray) -> np.ndarray:
    return mixed((chars.astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


class Spelled:
    """Words as polynomials of their characters, whose hash after an edit takes one step whatever their length."""

    def __init__(self, words: list[str]):
        self.length = np.array([len(w) for w in words], np.int64)
        self.chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.word = np.repeat(np.arange(len(words)), self.length)
        end = np.cumsum(self.length)
        self.place = np.arange(self.chars.size) - (end - self.length)[self.word]
        self.power = powers(BASE, int(self.length.max(initial=0)) + 1)[self.place]
        self.value = _values(self.chars)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value * self.power)])
        self.start = self.sums[end - self.length]
        self.hash = self.sums[end] - self.start

    def edits(self, alphabet: np.ndarray) -> Iterator[Edits]:
        """All words with one character less, or with one replaced by an earlier one of ``alphabet``.

        Two words that differ in one edit meet in the longer one's deletions, or in the
        replacements of the one with the later character; of a run of equal characters
        only the first is deleted.  So every pair is met once.
        """
        before = self.sums[:-1] - self.start[self.word]
        after = self.hash[self.word] - before - self.value * self.power
        repeated = np.concatenate([[False], self.chars[1:] == self.chars[:-1]]) & (self.place > 0)
        at = np.flatnonzero(~repeated)
        yield Edits(before[at] + after[at] * np.uint64(BASE_INVERSE), self.length[self.word[at]] - 1, self.word[at], self.place[at], np.zeros_like(at))
        values, step = _values(alphabet), max(1, EDITS // max(1, alphabet.size))
        for low in range(0, self.chars.size, step):
            at, new = np.nonzero(alphabet < self.chars[low : low + step, None])
            at += low
            word = self.word[at]
            yield Edits(self.hash[word] + (values[new] - self.value[at]) * self.power[at], self.length[word], word, self.place[at], alphabet[new])


class Shards(NamedTuple):
    """Blocks of the filter by word length: shard ``i`` holds blocks ``first[i]`` to ``first[i + 1]``."""

    lengths: np.ndarray
    first: np.ndarray

    def place(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block of each word (-1: no word has that length), and its bits, six per lane."""
        bits = mixed(hashes + length.astype(np.uint64))
        shard = np.searchsorted(self.lengths, length)
        known = self.lengths[np.minimum(shard, self.lengths.size - 1)] == length
        shard = np.where(known, shard, 0)
        size = (self.first[shard + 1] - self.first[shard]).astype(np.uint64)
        return np.where(known, self.first[shard] + (bits % size).astype(np.int64), -1), mixed(bits)


def _lane(bits: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((bits >> np.uint64(6 * lane)) & np.uint64(63))


def filter_blocks(words: DataFrame, shards: Shards) -> DataFrame:
    """The Bloom filter of ``word`` as a row per block: ``block`` and eight lanes."""
    names = [f"lane{i}" for i in range(8)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = Spelled(batch.column(0).to_pylist())
            block, bits = shards.place(w.hash, w.length)
            yield pa.RecordBatch.from_arrays([pa.array(block)] + [pa.array(_lane(bits, i).view(np.int64)) for i in range(8)], names=["block", *names])

    each = words.select("word").mapInArrow(run, ", ".join(f"{n} long" for n in ["block", *names]))
    return each.groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names])


def near_words(words: DataFrame, broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """Pairs of ``words`` (``word, n``; stored) that differ by one inserted, deleted or replaced character, each once.

    A Bloom filter with a shard per word length tells most edits of a word that are no
    words; what passes is joined with the words themselves.  The filter goes out in
    parts of at most ``broadcast_blocks`` blocks of 64 bytes, however many words there are.
    """
    spark = words.sparkSession
    sizes = words.groupBy(F.length("word").alias("length")).count().orderBy("length").collect()
    blocks = [-(-r["count"] * BITS_PER_WORD // 512) for r in sizes]
    shards = Shards(np.array([r["length"] for r in sizes] or [0]), np.concatenate([[0], np.cumsum(blocks or [1])]))
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r.c) for r in letters.collect()), np.uint32)
    stored = cut_lineage(filter_blocks(words, shards), "spellings")

    def edited(low: int) -> DataFrame:
        part = np.zeros((8, min(broadcast_blocks, int(shards.first[-1]) - low)), np.uint64)
        table = stored.where(F.col("block").between(low, low + part.shape[1] - 1)).toArrow()
        at = table.column("block").to_numpy() - low
        for i in range(8):
            part[i, at] = table.column(f"lane{i}").to_numpy().view(np.uint64)
        shared = spark.sparkContext.broadcast(part)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lanes = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    some = batch.slice(at, 1000)
                    spelled, n = some.column(0).to_pylist(), some.column(1).to_numpy()
                    for e in Spelled(spelled).edits(alphabet):
                        block, bits = shards.place(e.hash, e.length)
                        hits = np.flatnonzero((block >= low) & (block < low + lanes.shape[1]))
                        for i in range(8):
                            hits = hits[(lanes[i, block[hits] - low] & _lane(bits[hits], i)) != 0]
                        source = e.word[hits]
                        columns = [[spelled[k] for k in source], n[source], [e.spell(spelled, k) for k in hits]]
                        kinds = [pa.string(), pa.int64(), pa.string()]
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "n", "near"])

        return words.select("word", "n").repartition(F.col("word")).mapInArrow(run, "word string, n long, near string")

    maybe = edited(0)
    for low in range(broadcast_blocks, int(shards.first[-1]), broadcast_blocks):
        maybe = maybe.unionByName(edited(low))
    return maybe.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the last one, doubling the steps in each round; ``word, root``."""
    now = cut_lineage(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        onward = now.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = now.join(onward, F.col("root") == F.col("_at"), "left")
        now = cut_lineage(moved.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spellings")
        if now.where("moved").isEmpty():
            return now.select("word", "root")


def group_spellings(
    docs: DataFrame, text_col: str, least_chars: int = 6, least_count: int = 5, times: int = 5, broadcast_blocks: int = BROADCAST_BLOCKS
) -> DataFrame:
    """Find the usual spelling of each word of ``docs``.

    Words are counted by :func:`count_words` and are near when one inserted, deleted or
    replaced character tells them apart.  A word's ``form`` is its commonest near word
    (of equally common ones the first in code-point order), if that is at least ``times`` (more than 1) as
    common as the word; ``root`` is where the forms lead in the end, the word itself without one.

    Returns ``word, form, root, n, n_near, form_n``, a row per word.  Texts that are NULL or
    empty have no words, repeated rows count each, an empty table gives an empty
    result, and columns other than ``text_col`` are not read.
    """
    words = cut_lineage(count_words(docs, text_col, least_chars, least_count), "spellings")
    pairs = cut_lineage(near_words(words, broadcast_blocks), "spellings")
    both = pairs.select("word", "n", "near", "near_n").union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    around = both.groupBy(F.col("word").alias("_near_to"), "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    around = cut_lineage(
        around.select("_near_to", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "spellings"
    )
    roots = last_forms(around.where("form is not null").select(F.col("_near_to").alias("word"), "form")).withColumnRenamed("word", "_rooted")
    joined = words.join(around, F.col("word") == F.col("_near_to"), "left").join(roots, F.col("word") == F.col("_rooted"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
