"""Tables that a stream appends to and that can be compacted meanwhile.

Every write is a folder of its own, named for the micro-batches whose rows it holds::

    <path>/_appends/<first>-<last>-<n>/*.parquet   write n: micro-batches first to last
    <path>/_appends/<first>-<last>-<n>/_SUCCESS    written last

A micro-batch is appended as one such folder.  Compaction writes the rows of several
neighbouring folders into one with few large files.  That folder covers the micro-batches
of the others, so from its marker on readers take it in their place: they find every
row exactly once at any moment.  A write that breaks off has no marker and is passed over.

Folders with files of a fair size are left alone as long as the table keeps to its number
of files, so old data is not written again and again as it grows.  As one task writes a
file, a compaction uses as many files as it may.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stay_analytics.sources.storage import SUCCESS_FILE, _jvm_path, path_exists

APPENDS_DIR = "_appends"
FILE_BYTES = 128 * 1024 * 1024

# Parquet row groups of this size (before compression) let several tasks read one file.
ROW_GROUP_BYTES = 32 * 1024 * 1024

# Files written together often take less room than apart; fewer of them stay large enough.
ROOM = 0.9


class Folder(NamedTuple):
    """One committed write: the micro-batches it covers and its number."""

    first: int
    last: int
    number: int

    @property
    def name(self) -> str:
        return f"{self.first}-{self.last}-{self.number}"


class AppendedTable:
    """A table of ``schema`` at ``path`` with one stream appending and one compaction at a time.

    Use one instance for both: it removes only replaced folders that it wrote itself.
    Those of earlier runs are no longer read, either; :meth:`replaced` lists them for
    the table's owner.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, file_bytes: int = FILE_BYTES) -> None:
        self.spark, self.schema, self.file_bytes = spark, schema, file_bytes
        self.base = f"{path.rstrip('/')}/{APPENDS_DIR}"
        self._written: set[Folder] = set()

    def _listed(self) -> list[Folder]:
        fs, base = _jvm_path(self.spark, self.base)
        names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
        return [Folder(*map(int, name.split("-"))) for name in names]

    def _sorted_out(self) -> tuple[list[Folder], list[Folder]]:
        """Committed folders that hold the table now, in order of micro-batches, and those replaced."""
        held, replaced = [], []
        committed = [f for f in self._listed() if path_exists(self.spark, f"{self.base}/{f.name}/{SUCCESS_FILE}")]
        for folder in sorted(committed, key=lambda f: (f.first, -f.last, -f.number)):
            covered = bool(held) and folder.last <= held[-1].last
            (replaced if covered else held).append(folder)
        return held, replaced

    def folders(self) -> list[str]:
        """The folders that hold the table now."""
        return [f"{self.base}/{f.name}" for f in self._sorted_out()[0]]

    def replaced(self) -> list[str]:
        """Folders whose rows a compaction has written elsewhere."""
        return [f"{self.base}/{f.name}" for f in self._sorted_out()[1]]

    def read(self) -> DataFrame:
        """All rows appended so far."""
        return self._read(self._sorted_out()[0])

    def _read(self, folders: list[Folder]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.base}/{f.name}" for f in folders])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; one that is there already is left as it is, so it may be repeated.

        A stream numbers its micro-batches in its checkpoint: keep the two together.
        """
        if not any(f.first <= batch_id <= f.last for f in self._sorted_out()[0]):
            self._write(rows.select(*self.schema.fieldNames()), batch_id, batch_id)

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        number = max((f.number for f in self._listed()), default=-1) + 1
        folder = Folder(first, last, number)
        target = f"{self.base}/{folder.name}"
        writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(target)
        fs, marker = _jvm_path(self.spark, f"{target}/{SUCCESS_FILE}")
        fs.create(marker, False).close()
        self._written.add(folder)

    def _size(self, folder: Folder) -> tuple[int, int]:
        """Data files of a folder and their bytes."""
        fs, path = _jvm_path(self.spark, f"{self.base}/{folder.name}")
        summary = fs.getContentSummary(path)
        return summary.getFileCount() - 1, summary.getLength()  # the marker is no data file

    def _to_merge(self, sizes: list[tuple[int, int]]) -> tuple[int, int]:
        """First folder to merge with all after it, and into how many files; ``sizes`` as by :meth:`_size`.

        The latest start that takes in every folder of small files and leaves the table
        few enough; at the earliest the first folder that is not full.
        """
        not_full = next(k for k, (files, size) in enumerate(sizes) if files > size // self.file_bytes)
        small = (k for k, (files, size) in enumerate(sizes) if 2 * size < files * self.file_bytes)
        for start in range(next(small, len(sizes) - 1), not_full - 1, -1):
            kept = sum(n for n, _ in sizes[:start])
            merged = ROOM * sum(size for _, size in sizes[start:])
            allowed = math.ceil((sum(size for _, size in sizes[:start]) + merged) / self.file_bytes) - kept
            if allowed > 0:
                return start, min(allowed, math.ceil(merged / self.file_bytes))
        return not_full, 1

    def compact(self) -> bool:
        """Leave at most one data file per started ``file_bytes``; say whether anything was rewritten.

        First removes what earlier compactions replaced.  What this one replaces stays
        until the next, for readers that have begun.
        """
        self.remove_replaced()
        rewritten = False
        while True:
            held = self._sorted_out()[0]
            sizes = [self._size(f) for f in held]
            if sum(n for n, _ in sizes) <= -(-sum(b for _, b in sizes) // self.file_bytes):
                return rewritten
            start, files = self._to_merge(sizes)
            self._write(self._read(held[start:]).coalesce(files), held[start].first, held[-1].last)
            rewritten = True

    def remove_replaced(self) -> None:
        """Remove replaced folders that this instance wrote; none may still be being read."""
        for folder in self._sorted_out()[1]:
            if folder in self._written:
                fs, gone = _jvm_path(self.spark, f"{self.base}/{folder.name}")
                fs.delete(gone, True)
                self._written.discard(folder)
