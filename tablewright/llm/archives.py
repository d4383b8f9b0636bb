"""Web archives in ZIP packages: write pages as WARC records, and read single records in place.

A package holds two members that are stored, not compressed: ``archive/data.warc.gz``,
with each record compressed for itself, and ``indexes/index.cdx``, with the place of
each record.  A reader needs the directory at the end of the file, the index, and then
only the bytes of the records it wants.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.packs import per_row
from tablewright.sources.tables import cut_lineage

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Compressed bytes of records in one package, and of records that are read at once.
PACKAGE_BYTES, READ_BYTES = 64 << 20, 4 << 20
RECORD_SCHEMA = (
    "record_id long, target_uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


class Member(NamedTuple):
    """A member of a ZIP file: where its bytes lie, and how they are compressed (0: stored)."""

    start: int
    size: int
    method: int


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or of an absolute path; ``file:/x`` as Hadoop writes it is understood."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!//)/*", "file:///", path))


def zip_members(file: pa.NativeFile) -> dict[str, Member]:
    """Read the central directory of a ZIP file, with ZIP64 sizes and offsets."""
    size = file.size()
    tail = file.read_at(min(size, 65_557 + 20), max(0, size - 65_557 - 20))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    n_bytes, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        n_bytes, start = struct.unpack_from("<QQ", file.read_at(56, at), 40)
    directory, at, members = file.read_at(n_bytes, start), 0, {}
    while at < len(directory):
        method, packed, plain, name_size, extra_size, note_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values of just those fields that overflow, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + length :]
        local = struct.unpack("<HH", file.read_at(4, header + 26))
        members[name] = Member(header + 30 + sum(local), packed, method)
        at += 46 + name_size + extra_size + note_size
    return members


def make_record(row: dict, date: str) -> bytes:
    """One compressed record: the page as an HTTP response, or a revisit without its body."""
    body = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    again = row["refers_to"] is not None
    name = lambda i: f"<urn:x-record:{'' if i is None else i}>"
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: {name(row['id'])}", f"WARC-Date: {date}"]
    if row["url"] is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"]))
    if again:
        lines += [f"WARC-Refers-To: {name(row['refers_to'])}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if again else http + body
    lines += [f"WARC-Payload-Digest: sha256:{row['digest']}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> tuple:
    """The fields of :data:`RECORD_SCHEMA` of one compressed record; a revisit has no payload."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    n_bytes = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    number = lambda name: int(found) if (found := fields.get(name, ":>").rpartition(":")[2][:-1]) else None
    again = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), n_bytes, digest, None if again else body


def write_archives(pages: DataFrame, id_col: str, url_col: str, text_col: str, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write a record per row into packages below ``folder``; returns their paths as ``path``.

    Of rows with the same payload (the text in UTF-8) of at least ``least_bytes``, the one
    with the smallest id holds it and the others are revisits that refer to it.  A NULL
    text is an empty payload; rows that share the smallest id, and rows without id where
    no other has one, all hold their payload; an empty table makes no package.

    ``folder`` must be storage that all executors share, by a URI that Arrow can open.  A
    task that runs again writes new packages; only those of the attempt that succeeded are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.length("payload") >= least_bytes).groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(repeated, F.col("digest") == F.col("_digest"), "left").select(
        "id", "url", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_path(folder)
        data, index = io.BytesIO(), []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.wacz"
            system.create_dir(base, recursive=True)
            with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(DATA, data.getvalue())
                package.writestr(INDEX, "".join(f"{at} {size}\n" for at, size in index))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])

        for batch in batches:
            for i in range(batch.num_rows):
                record = make_record({n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}, date)
                index.append((data.tell(), len(record)))
                data.write(record)
                if data.tell() >= PACKAGE_BYTES:
                    yield close()
                    data, index = io.BytesIO(), []
        if index:
            yield close()

    return cut_lineage(rows.mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the packages in ``path``, with the columns of :data:`RECORD_SCHEMA`.

    One pass reads directories and indexes and deals out byte ranges; the next reads
    each range in place.  Nothing is unpacked to disk.
    """

    def locate(row: dict) -> Iterator[tuple]:
        system, path = open_path(row["path"])
        with system.open_input_file(path) as file:
            members = zip_members(file)
            if members[DATA].method or members[INDEX].method:
                raise ValueError(f"{row['path']}: members must be stored")
            index = file.read_at(members[INDEX].size, members[INDEX].start).split()
        begin, sizes = members[DATA].start, []
        for at, size in zip(map(int, index[::2]), map(int, index[1::2])):
            if sizes and sum(sizes) + size > READ_BYTES:
                yield row["path"], begin, sizes
                sizes = []
            if not sizes:
                begin = members[DATA].start + at
            sizes.append(size)
        if sizes:
            yield row["path"], begin, sizes

    def read(row: dict) -> Iterator[tuple]:
        system, path = open_path(row["path"])
        with system.open_input_file(path) as file:
            data = memoryview(file.read_at(sum(row["sizes"]), row["start"]))
        at = 0
        for size in row["sizes"]:
            yield parse_record(data[at : at + size])
            at += size

    ranges = per_row(archives, locate, "path string, start long, sizes array<long>")
    # A fixed number, as ranges are tiny rows that Spark would else gather in one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return per_row(ranges.repartition(tasks, "path", "start"), read, RECORD_SCHEMA)
