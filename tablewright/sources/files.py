"""Plain text files as tables.

``spark.read.text`` splits files into lines but drops their position, gathers the
names of all files on the driver and takes milliseconds to open each, which is most
of the time when the files are small.  Here tasks list the folders and read the files
through Arrow, thousands of small ones or one block of a large one each.  No file is
held as one value; compressed files (``.gz``, ``.bz2``) are read as a stream by one
task.  Where only Spark can open the path, its own reader is used.
"""

from __future__ import annotations

import codecs
import io
import math
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.storage import file_system
from tablewright.sources.tables import cut_lineage

FILES_PER_TASK = 2000
LISTING_TASKS = 32
NAMES_PER_BATCH = 10_000
BATCH_BYTES = 1 << 23
COMPRESSED = r"\.(gz|bz2)$"
#: Names that Spark's readers pass over, as of files still being written.
HIDDEN = re.compile(r"/(\.|_[^=/]*(/|$))")
#: Characters that ``_metadata.file_path`` escapes.
ESCAPED = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7F]')
BLOCK_LINES = pa.schema(
    [("file", pa.string()), ("start", pa.int64()), ("cut", pa.bool_()), ("n", pa.int64()), ("line", pa.binary())]
)


def text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """(file, line_no from 1, line) for every line of every text file under ``path``, at any depth.

    Lines end at LF only; a final LF does not start a new line.  The lines are stored
    once with their places in their block; only files of several blocks need the counts
    of the blocks before.
    """
    if not _opens_in_tasks(path, glob):
        return _lines_by_spark(spark, path, glob)
    files = cut_lineage(_files(spark, path, glob), "text_lines")
    block = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    n_files, n_bytes = files.agg(F.count("place"), F.coalesce(F.sum("size"), F.lit(0))).first()
    starts = F.when(F.col("place").rlike(COMPRESSED), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block).cast("long"))
    )
    blocks = files.select("place", (F.size(starts) > 1).alias("cut"), F.explode(starts).alias("start"))
    dealt = blocks.repartition(math.ceil(n_bytes / block + n_files / FILES_PER_TASK) or 1, "place", "start")
    root = re.sub(r"^(file:)?/+", "file:///", path.rstrip("/"))
    store = root.removesuffix(file_system(path)[1].rstrip("/"))
    lines = cut_lineage(
        dealt.mapInArrow(
            partial(_read_blocks, path=path, store=store, size=block), "file string, start long, cut boolean, n long, line binary"
        ).withColumn("line", F.col("line").cast("string")),
        "text_lines",
    )
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.where("cut").groupBy("file", "start").agg(F.count(F.lit(1)).alias("lines"))
    shifts = counts.select("file", "start", F.sum("lines").over(before).alias("shift"))
    return lines.join(F.broadcast(shifts), ["file", "start"], "left").select(
        "file", (F.col("n") + F.coalesce("shift", F.lit(0))).alias("line_no"), "line"
    )


def _opens_in_tasks(path: str, glob: str | None) -> bool:
    """Whether Arrow finds the path; it knows fewer stores than Spark, and no patterns with braces or escapes."""
    try:
        system, place = file_system(path)
        return system.get_file_info(place).type != fs.FileType.NotFound and not re.search(r"[{\\^]", glob or "")
    except (OSError, ValueError):
        return False


def _bytes(size: str) -> int:
    """A size as Spark's settings write it (``134217728b``, ``128m``, ``128MB``) in bytes."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)i?b?\s*", size.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def _files(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    """(place, size) of each file with content; one task lists the top folder, many those within it."""
    system, place = file_system(path)
    top = system.get_file_info(place)
    row = (place, top.type == fs.FileType.Directory, top.size or 0)
    schema = "place string, folder boolean, size long"
    found = spark.createDataFrame([row], schema).mapInPandas(partial(_open_folders, path=path, glob=glob, deep=False), schema)
    found = found.repartition(LISTING_TASKS, "place").mapInPandas(partial(_open_folders, path=path, glob=glob, deep=True), schema)
    return found.where("size > 0").select("place", "size")


def _open_folders(rows: Iterator[pd.DataFrame], path: str, glob: str | None, deep: bool) -> Iterator[pd.DataFrame]:
    """Put each folder's entries in its place, with ``deep`` all files below it."""
    system, root = file_system(path)
    for batch in rows:
        yield batch[~batch["folder"]]
        for folder in batch.loc[batch["folder"], "place"]:
            found = system.get_file_info(fs.FileSelector(folder, recursive=deep))
            for i in range(0, len(found), NAMES_PER_BATCH):
                inside = [
                    (f.path, f.type == fs.FileType.Directory, f.size or 0)
                    for f in found[i : i + NAMES_PER_BATCH]
                    if not HIDDEN.search(f.path, len(root.rstrip("/")))
                ]
                kept = [f for f in inside if (not deep if f[1] else not glob or fnmatchcase(f[0].rsplit("/", 1)[1], glob))]
                yield pd.DataFrame(kept, columns=batch.columns)


def _read_blocks(batches: Iterator[pa.RecordBatch], path: str, store: str, size: int) -> Iterator[pa.RecordBatch]:
    """The lines of each block, numbered from 1 within it, under the file's address as Spark writes it."""
    system, _ = file_system(path)
    rows, held = [], 0
    for batch in batches:
        for block in batch.to_pylist():
            place, start, cut = block["place"], block["start"], block["cut"]
            file = store + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", place)
            for n, line in enumerate(_block_lines(system, place, start, start + size), 1):
                rows.append((file, start, cut, n, line.removesuffix(b"\n")))
                held += len(line) + len(file)
                if held >= BATCH_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), BLOCK_LINES.types)], schema=BLOCK_LINES
    )


def _block_lines(system: fs.FileSystem, place: str, start: int, end: int) -> Iterator[bytes]:
    """The lines that start within a block, with their LF; all lines of a compressed file."""
    if re.search(COMPRESSED, place):
        with io.BufferedReader(system.open_input_stream(place, compression="detect")) as file:
            yield from _without_mark(file)
        return
    with io.BufferedReader(system.open_input_file(place), min(end - start, 1 << 20)) as file:
        at = start
        if start:
            at = file.seek(start - 1)
            while at < end and (part := file.readline(1 << 20)):
                at += len(part)
                if part.endswith(b"\n"):
                    break
            else:
                return
        for line in file if start else _without_mark(file):
            if at >= end:
                return
            at += len(line)
            yield line


def _without_mark(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Drop a byte order mark at the start of a file."""
    first = next(lines, b"").removeprefix(codecs.BOM_UTF8)
    if first:
        yield first
    yield from lines


def _lines_by_spark(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    """The same lines by Spark's reader: each keeps the start of its block and its place among its task's rows."""
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    placed = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    )
    lines = cut_lineage(placed, "text_lines")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("file", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
        .select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    )
    return lines.join(blocks, ["file", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")
