"""Encode texts with a byte-level BPE vocabulary, each distinct word once, and decode the ids."""

from __future__ import annotations

import base64
import functools
import pickle
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.packs import MESSAGE_SCHEMA, NO_ID, per_dest, spans

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from which a word is a single match of the pattern.
LONG_WORD = 32
#: Words in a pack; the more, the fewer of them are distinct.
PACK_WORDS = 3_000_000


@functools.lru_cache(maxsize=2)
def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoding(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=_ranks(vocabulary), special_tokens={})


def words_of(text: str, pattern: str = SPLIT_PATTERN) -> list[str]:
    """Cut a text before every space that follows a non-space, and what is long at every match of ``pattern``.

    No match goes over such a space, so encoding the words one by one gives the ids of
    the text.  Scripts without spaces, line feeds and long blanks are cut as well.
    """
    if re.search(r"\s ", text):
        words = re.split(r"(?<=\S)(?= )", text)
    else:
        first, *rest = text.split(" ")
        words = [first, *[" " + w for w in rest]]
    if max(map(len, words)) <= LONG_WORD:
        return words
    return [p for w in words for p in ([w] if len(w) <= LONG_WORD else regex.findall(pattern, w))]


def _squeeze(x: object) -> bytes:
    return zstandard.compress(pickle.dumps(x), 1)


def _expand(data: bytes) -> object:
    return pickle.loads(zstandard.decompress(data))


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def number_words(docs: DataFrame, id_col: str, text_col: str, buckets: int, pattern: str, places: bool) -> DataFrame:
    """Number the distinct words of packs of texts, and send on one half of the result.

    With ``places`` that is a row per pack with the number of the word at each position,
    otherwise the pack's distinct words, a row per bucket.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, numbers, ids, places_, size = TaskContext.get().partitionId() << 33, _Numbers(), [], [], 0
        # A pack is known by its content, so that a change between two readings shows.

        def close() -> pa.RecordBatch:
            bucket = np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in numbers), np.uint16, len(numbers))
            words = list(numbers)
            words = [words[i] for i in np.argsort(bucket, kind="stable").tolist()]
            planes = np.concatenate(places_).view(np.uint8).reshape(-1, 4).T.tobytes()
            order = pickle.dumps((ids, [p.size for p in places_], bucket.tobytes(), planes))
            name = xxhash.xxh3_64_intdigest(pickle.dumps((pack, words, order))) - 2**63
            if places:
                rows = [(name, -1, zstandard.compress(order, 3))]
            else:
                sizes = np.bincount(bucket, minlength=buckets)
                ends = np.cumsum(sizes).tolist()
                rows = [(b, name, _squeeze(words[ends[b] - sizes[b] : ends[b]])) for b in np.flatnonzero(sizes).tolist()]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["dest", "origin", "data"])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py(), pattern)
                ids.append(i)
                places_.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                size += len(words)
                if size >= PACK_WORDS:
                    yield close()
                    pack, numbers, ids, places_, size = pack + 1, _Numbers(), [], [], 0
        if ids:
            yield close()

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"))
    return texts.mapInArrow(run, MESSAGE_SCHEMA)


def encode_texts(docs: DataFrame, id_col: str, text_col: str, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text, as ``id_col, token_ids``, a row per input row.

    ``vocabulary`` is the content of a ``.tiktoken`` rank file.  Distinct words go to
    buckets by hash, where each is encoded once whatever the number of texts that
    hold it; the ids return to the positions of the words.  Special tokens are ordinary
    text.  A NULL or empty text has no tokens; NULL and repeated ids are kept; an empty
    table gives an empty result; other columns are not carried.

    ``docs`` is read twice and must give its rows in the same order, as files do; the
    job fails if it does not.  Store the result of joins or aggregates first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    buckets = min(1 << 16, max(256, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    words, orders = (number_words(docs, id_col, text_col, buckets, pattern, places) for places in (False, True))

    def encode(bucket: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        short, long_ = (_encoding(shared.value, p).encode_ordinary for p in (pattern, r"[\s\S]+"))
        known: dict[str, list[int]] = {}
        for pack, data in held:
            words = _expand(data)
            for w in words:
                if w not in known:
                    known[w] = short(w) if len(w) <= LONG_WORD else long_(w)
            ids = [known[w] for w in words]
            flat = np.fromiter((t for x in ids for t in x), np.int32)
            yield pack, bucket, _squeeze((np.fromiter(map(len, ids), np.int32, len(ids)), flat))

    def place(_: int, held: list[tuple[int, bytes]]) -> Iterator[tuple]:
        if held[0][0] != -1 or len(held) == 1:
            raise RuntimeError("the documents came in another order when they were read again; store them first")
        ids, lengths, bucket, planes = _expand(held[0][1])
        order = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
        answers = [_expand(data) for _, data in held[1:]]
        sizes = np.concatenate([a[0] for a in answers]).astype(np.int64)
        flat = np.concatenate([a[1] for a in answers])
        number = np.argsort(np.frombuffer(bucket, np.uint16), kind="stable")
        count, start = np.empty_like(sizes), np.empty_like(sizes)
        count[number], start[number] = sizes, np.cumsum(sizes) - sizes
        end = 0
        for i, n in zip(ids, lengths):
            end += n
            here = order[end - n : end]
            yield None if i == NO_ID else i, flat[spans(start[here], count[here])]

    encoded = per_dest(words, encode, MESSAGE_SCHEMA)
    return per_dest(orders.unionByName(encoded), place, "id long, token_ids array<int>").withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, tokens_col: str, vocabulary: bytes, out: str) -> DataFrame:
    """Add ``out``, the bytes that the token ids of each row stand for; NULL for NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: piece for piece, rank in _ranks(shared.value).items()}
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(tokens_col))
            texts = [None if ids is None else b"".join(map(token.__getitem__, ids)) for ids in (x.as_py() for x in column)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, out])

    return encoded.mapInArrow(run, encoded.withColumn(out, F.lit(None).cast("binary")).schema)
