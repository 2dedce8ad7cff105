"""Log files that are read while they grow, as a streaming source of finished lines.

The stream's position is one byte offset per file, kept in the query's checkpoint. It never passes the
last line feed, so a line is held back until it is finished, and every line comes once, wherever a
job stops. Long additions are read by several tasks, each taking the lines that start in its range;
short ones share a task, so that the work grows with what was written and not with the number of files.

Files may only grow. One that has become shorter raises an error; move rotated files out of the folder.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from io import BufferedReader

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Sources run on executors; shipping them by value means that those do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "path string, range_start long, line_in_range int, value binary"
RANGE_BYTES = 64 << 20
OPEN_BYTES = 256 << 10  # what opening a file counts as, when ranges are put together
_BLOCK_BYTES = 64 << 10


@dataclass
class _Range:
    path: str
    start: int
    end: int
    first: int  # where the file's unread lines begin


@dataclass
class _Ranges(InputPartition):
    ranges: list[_Range]


class _Reader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self._folder = folder
        self._seen: dict[str, tuple[int, int]] = {}  # each file's size and the end of its last line

    def _finished(self, store, path: str, size: int) -> int:
        """The offset behind the last line feed."""
        with store.open_input_file(path) as source:
            while size:
                start = max(0, size - _BLOCK_BYTES)
                source.seek(start)
                last = source.read(size - start).rfind(b"\n")
                if last >= 0:
                    return start + last + 1
                size = start
        return 0

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, folder = FileSystem.from_uri(self._folder)
        files = store.get_file_info(FileSelector(folder, recursive=True))
        seen = {}
        for info in files:
            if info.type == FileType.File and not info.base_name.startswith((".", "_")):
                size, end = self._seen.get(info.path, (0, 0))
                if info.size != size:
                    end = self._finished(store, info.path, info.size)
                seen[info.path] = info.size, end
        self._seen = seen
        return {path[len(folder.rstrip("/")) + 1:]: end for path, (_, end) in seen.items()}

    def partitions(self, start: dict, end: dict) -> list[_Ranges]:
        parts, room = [], 0
        for path, last in end.items():
            first = start.get(path, 0)
            if last < first:
                raise ValueError(f"{path} is shorter than what was read of it")
            for at in range(first, last, RANGE_BYTES):
                part = _Range(path, at, min(at + RANGE_BYTES, last), first)
                cost = part.end - at + OPEN_BYTES
                if cost > room:
                    parts.append(_Ranges([]))
                    room = RANGE_BYTES
                parts[-1].ranges.append(part)
                room -= cost
        return parts

    def read(self, partition: _Ranges) -> Iterator[tuple]:
        store, folder = FileSystem.from_uri(self._folder)
        for part in partition.ranges:
            with BufferedReader(store.open_input_file(f"{folder}/{part.path}")) as source:
                at = part.start
                if at > part.first:  # a line that starts before belongs to the range before
                    source.seek(at - 1)
                    at += len(source.readline()) - 1
                source.seek(at)
                number = 0
                while at < part.end:
                    line = source.readline()
                    at, number = at + len(line), number + 1
                    yield part.path, part.start, number, line[:-1]


class GrowingLogs(DataSource):
    """Format ``growing_logs``; option ``path``, a folder that all executors reach."""

    @classmethod
    def name(cls) -> str:
        return "growing_logs"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"])


def growing_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Finished lines of the files in ``folder`` as a stream: ``path`` within the folder,
    ``range_start`` and ``line_in_range``, which order them, and ``value`` without line feed."""
    spark.dataSource.register(GrowingLogs)
    return spark.readStream.format("growing_logs").load(folder)
