"""Text files as numbered lines."""

from __future__ import annotations

import gzip

from tablewright.sources.files import text_lines


def test_lines_of_files_read_in_blocks(spark, tmp_path):
    """Blocks of 1,000 bytes stand for those of large files; the texts are made up."""
    texts = {
        "long.txt": "".join(f"line {i}{'.' * (i % 90)}\n" for i in range(2000)), "one.txt": "x" * 5000 + "\ny",
        "marks.txt": "a\r\n\n\rb\n\n", "empty.txt": "", "packed.txt.gz": "p é\n" * 3000,
    }
    for name, text in texts.items():
        data = text.encode()
        (tmp_path / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    sizes = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        read = text_lines(spark, str(tmp_path))
        one_file = text_lines(spark, str(tmp_path), "long.txt")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = sorted((r.file.rsplit("/", 1)[1], r.line_no, r.line) for r in read.collect())
    want = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text]
    assert got == sorted(want)
    assert len(one_file.inputFiles()) > 10, "one large file is read by many tasks"


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    """The texts are made up; names starting with a dot or underscore are passed over."""
    for i in range(600):
        folder = tmp_path / str(i // 100)
        folder.mkdir(exist_ok=True)
        (folder / f"a {i}.txt").write_bytes(f"{i}\nend".encode())
    (tmp_path / "empty").mkdir()
    (tmp_path / "hidden").mkdir()
    for name in ("_SUCCESS", ".part", "5/_left", "5/.x", "hidden/_only"):
        (tmp_path / name).write_text("hidden")
    read = text_lines(spark, str(tmp_path))
    got = sorted((r.line_no, r.line) for r in read.collect())
    assert got == sorted([(1, str(i)) for i in range(600)] + [(2, "end")] * 600)
    assert len(read.inputFiles()) <= 2, "opening a file must not cost a share of a task"


def test_stores_that_only_spark_opens(spark, tmp_path):
    """A mount point known to Hadoop alone gives the same lines and file names; the texts are made up."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a b.txt").write_bytes(b"\xef\xbb\xbfmark\n\nlast \xff")
    (tmp_path / "in" / "é%20.txt.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "in" / "mark.txt").write_bytes(b"\xef\xbb\xbf\nx")
    link = "fs.viewfs.mounttable.lines.link./m"
    spark.conf.set(link, f"file://{tmp_path}/in")
    try:
        mounted = text_lines(spark, "viewfs://lines/m").selectExpr("file", "line_no", "hex(line) AS line").collect()
    finally:
        spark.conf.unset(link)
    direct = text_lines(spark, str(tmp_path / "in")).selectExpr("file", "line_no", "hex(line) AS line").collect()
    assert len(direct) == 7
    assert sorted((r.file.replace("viewfs://lines/m", f"file://{tmp_path}/in"), r.line_no, r.line) for r in mounted) == sorted(map(tuple, direct))
