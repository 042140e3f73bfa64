"""A streaming source for text files that are still being written.

Spark's file source reads each file once, when it appears. This one remembers how many bytes of each file it has delivered and goes
on from there, so lines added later arrive too. A line is delivered when its line feed has been written. How far every
file had come is part of the query's offsets: a restart goes on in the middle of a file, without losing or repeating a line.

Files are read through Arrow's file systems (local and network folders, HDFS, object stores). Long stretches are read in
parallel, and short ones share a task. A file that becomes shorter is not read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Bytes that one task reads, and bytes looked through at a time for the beginning of a line.
STRETCH, STEP = 1 << 25, 1 << 14
#: A line with its place in the file and in its stretch, which begins at byte `stretch` and has `lines` lines.
LINES = "path string, stretch long, lines long, no long, start_byte long, line string"


@dataclass
class Stretch:
    path: str
    first: int
    end: int


@dataclass
class Stretches(InputPartition):
    """What one task reads: part of a long file, or what many short ones have gained."""

    stretches: list[Stretch]


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str, stretch: int):
        self.folder, self.suffix, self.stretch = folder, suffix, stretch

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The size of every file."""
        system, root = fs.FileSystem.from_uri(self.folder)
        found = system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True))
        return {f.path[len(root.rstrip("/")) + 1 :]: f.size for f in sorted(found, key=lambda f: f.path) if f.is_file and f.path.endswith(self.suffix)}

    def partitions(self, start: dict, end: dict) -> list[Stretches]:
        tasks, room = [], 0
        for path, size in end.items():
            for a in range(start.get(path, 0), size, self.stretch):
                piece = Stretch(path, a, min(a + self.stretch, size))
                if piece.end - a > room:
                    tasks.append(Stretches([]))
                    room = self.stretch
                tasks[-1].stretches.append(piece)
                room -= piece.end - a
        return tasks

    def read(self, partition: Stretches) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(self.folder)
        for piece in partition.stretches:
            yield from self.lines(system, root, piece)

    def lines(self, system: fs.FileSystem, root: str, piece: Stretch) -> Iterator[pa.RecordBatch]:
        """The lines whose line feed lies in the stretch. The first of them may begin before it."""
        with system.open_input_file(f"{root.rstrip('/')}/{piece.path}") as file:
            begin, feed = piece.first, -1
            while begin and feed < 0:
                size = min(STEP, begin)
                feed = file.read_at(size, begin - size).rfind(b"\n")
                begin -= size if feed < 0 else size - feed - 1
            lines = file.read_at(piece.end - begin, begin).split(b"\n")[:-1]
        n = len(lines)
        starts = begin + np.r_[0, np.cumsum([len(x) + 1 for x in lines], dtype=np.int64)][:n]
        for a in range(0, n, 10_000):
            some = [x.decode("utf-8", "replace") for x in lines[a : a + 10_000]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece.path] * len(some)), *(pa.array(np.full(len(some), x)) for x in (piece.first, n)), pa.array(np.arange(a, a + len(some)) + 1),
                 pa.array(starts[a : a + len(some)]), pa.array(some)], names=["path", "stretch", "lines", "no", "start_byte", "line"])


class GrowingFiles(DataSource):
    """Options: path (a folder), suffix (of the files to read), stretch (bytes that one task reads)."""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return LINES

    def streamReader(self, schema) -> GrowingFilesReader:
        return GrowingFilesReader(self.options["path"], self.options.get("suffix", ""), int(self.options.get("stretch", STRETCH)))
