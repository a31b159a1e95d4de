"""Byte ranges of files on any file system that the cluster shares."""

from __future__ import annotations

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Hadoop writes them, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def read_range(path: str, start: int, length: int) -> bytes:
    """``length`` bytes of a file from ``start`` on, or what there is of them."""
    system, name = locate(path)
    with system.open_input_file(name) as file:
        return file.read_at(length, start)
