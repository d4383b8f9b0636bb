"""Files on whatever storage the session uses, opened from tasks through Arrow."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path within it; ``file:/x``, as Hadoop writes it, is understood."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def write_file(path: str, data: bytes, compression: str | None = None) -> None:
    """Write one file whole, with its folder where that is missing."""
    system, place = file_system(path)
    system.create_dir(place.rsplit("/", 1)[0])
    with system.open_output_stream(place, compression=compression) as f:
        f.write(data)
