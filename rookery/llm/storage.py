"""Byte access to files in the folders that all executors share."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, size) of the folder's files; hidden and unfinished files are left out.
    A folder that no task has written to has none."""
    system, inner = opened(folder)
    found = system.get_file_info(fs.FileSelector(inner, recursive=True, allow_not_found=True))
    rows = [(f"{folder.rstrip('/')}/{f.path[len(inner):].lstrip('/')}", f.size) for f in found if f.type == fs.FileType.File and f.base_name[0] not in "._"]
    return spark.createDataFrame(rows, "path string, size long")


class FileSink:
    """A file that appears under its name only when it is complete, so that a
    task that is lost or run twice leaves no partial file in the way."""

    def __init__(self, folder: str, name: str):
        self.system, inner = opened(folder)
        self.system.create_dir(inner, recursive=True)
        self.target, self.draft = f"{inner}/{name}", f"{inner}/_{name}-{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.draft, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def finish(self) -> None:
        self.stream.close()
        self.system.move(self.draft, self.target)


class Window:
    """Random reads of a file through one buffer."""

    def __init__(self, path: str, ahead: int = 4 << 20):
        system, inner = opened(path)
        self.file, self.ahead = system.open_input_file(inner), ahead
        self.size, self.base, self.data = self.file.size(), 0, b""

    def at(self, start: int, least: int) -> memoryview:
        """The bytes from ``start`` on: ``least`` or more, fewer at the file's end."""
        if not (self.base <= start and min(start + least, self.size) <= self.base + len(self.data)):
            self.base, self.data = start, self.file.read_at(max(least, self.ahead), start) if start < self.size else b""
        return memoryview(self.data)[start - self.base :]

    def pieces(self, start: int, size: int = 1 << 16) -> Iterator[bytes]:
        while start < self.size:
            part = bytes(self.at(start, size)[:size])
            start += len(part)
            yield part
