"""Texts in packs: many documents as one byte array, so that numpy and Spark's shuffle both work on large pieces.

Work that needs all occurrences of a key together runs in two shuffles.  Every pack
sends its distinct keys to buckets of the key space, one row per pack and bucket; a
bucket sees all packs and answers each; the answers meet their packs again.  A key
that most documents hold costs one entry per pack, never one per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a NULL id inside packs; it sorts before all others.
NO_ID = -(2**63)
PACK_BYTES = 6 << 20
PACK_SCHEMA = "pack long, n_bytes long, ids binary, ends binary, data binary"
MESSAGE_SCHEMA = "dest long, origin long, data binary"
#: Bits of a key that are kept inside a bucket.
KEY_BITS = 36


class Pack(NamedTuple):
    """Texts one after the other in ``data``, each followed by a line feed; ``ends`` are the positions after it."""

    ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def pack_texts(docs: DataFrame, id_col: str, text_col: str, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Compress the texts of ``docs`` (integer ids) into packs of about ``pack_bytes``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze, part = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        made, ids, lengths, texts, size = 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            columns = [
                pa.array([(part << 33) + made]), pa.array([size]), pa.array([np.array(ids, np.int64).tobytes()]),
                pa.array([np.cumsum(lengths, dtype=np.int64).tobytes()]), pa.array([squeeze.compress(b"".join(texts))]),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["pack", "n_bytes", "ids", "ends", "data"])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes() + b"\n"
                ids.append(i)
                lengths.append(len(text))
                texts.append(text)
                size += len(text)
                if size >= pack_bytes:
                    yield close()
                    made, ids, lengths, texts, size = made + 1, [], [], [], 0
        if ids:
            yield close()

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text")).mapInArrow(run, PACK_SCHEMA)


def read_pack(row: dict) -> Pack:
    data = zstandard.ZstdDecompressor().decompress(row["data"], max_output_size=max(1, row["n_bytes"]))
    return Pack(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["ends"], np.int64), np.frombuffer(data, np.uint8))


def per_row(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that ``fn`` makes of each row of ``df``, one input row at a time."""
    return df.mapInArrow(lambda batches: _batches((out for b in batches for row in _rows(b) for out in fn(row)), schema), schema)


def per_dest(messages: DataFrame, fn: Callable[[int, Iterator[tuple[int, bytes]]], Iterable[tuple]], schema: str) -> DataFrame:
    """Bring the rows of each ``dest`` together and make rows of them with ``fn(dest, [(origin, data)])``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            dest, held = None, []
            for b in batches:
                for row in _rows(b):
                    if row["dest"] != dest:
                        if held:
                            yield from fn(dest, held)
                        dest, held = row["dest"], []
                    held.append((row["origin"], row["data"]))
            if held:
                yield from fn(dest, held)

        return _batches(results(), schema)

    return messages.repartition("dest").sortWithinPartitions("dest", "origin").mapInArrow(run, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    for i in range(batch.num_rows):
        yield {n: batch.column(k)[i].as_py() for k, n in enumerate(names)}


def _batches(rows: Iterable[tuple], schema: str, most_bytes: int = 8 << 20, most_rows: int = 5000) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "double": pa.float64(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [f.strip().split(" ") for f in schema.split(",")]
    arrow = pa.schema([(n, kinds[k]) for n, k in fields])
    held, size = [], 0

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    for row in rows:
        held.append(row)
        size += sum(len(x) if isinstance(x, (bytes, str)) else 8 * getattr(x, "size", 1) for x in row)
        if size >= most_bytes or len(held) >= most_rows:
            yield close()
            held, size = [], 0
    if held:
        yield close()


def as_messages(packs: DataFrame) -> DataFrame:
    """Packs as rows that :func:`per_dest` can bring together with the answers to them, packs first."""
    head = F.concat(*[F.unhex(F.lpad(F.hex(c), 16, "0")) for c in (F.col("n_bytes"), F.length("ids").cast("long"))])
    return packs.select(F.col("pack").alias("dest"), F.lit(-1).cast("long").alias("origin"), F.concat(head, "ids", "ends", "data").alias("data"))


def from_message(data: bytes) -> Pack:
    n_bytes, n = np.frombuffer(data, ">i8", 2).tolist()
    return read_pack({"n_bytes": n_bytes, "ids": data[16 : 16 + n], "ends": data[16 + n : 16 + 2 * n], "data": data[16 + 2 * n :]})


def bucket_bits(packs: DataFrame, bytes_per_bucket: int = 32 << 20) -> int:
    """Bits of the key space that number the buckets, so that a bucket's share of the corpus stays the same."""
    total = packs.agg(F.sum("n_bytes")).first()[0] or 0
    return max(4, int(total // bytes_per_bucket).bit_length())


def squeeze_sorted(keys: np.ndarray) -> bytes:
    """Compress 64-bit integers that mostly rise: differences, byte planes, zstd."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def expand_sorted(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def key_parts(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket, and what is kept of a 64-bit key inside it."""
    short = keys >> np.uint64(64 - bits - KEY_BITS)
    return short >> np.uint64(KEY_BITS), short & np.uint64((1 << KEY_BITS) - 1)


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, with the length at the end."""
    n = sorted_values.size
    if not n:
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [n]])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
