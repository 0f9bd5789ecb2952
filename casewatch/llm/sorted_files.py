"""Large lookup tables as files of sorted numbers that workers map into memory.

A table of 64-bit keys and a few numbers each is cut into buckets of neighbouring
keys.  A worker maps only the files it looks into, and the operating system keeps
one copy of their pages for all workers of a machine."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def even_starts(n_keys: int, low: int, high: int, bucket_keys: int) -> np.ndarray:
    """Lowest keys of buckets that share a range evenly, about ``bucket_keys`` in each."""
    n = n_keys // bucket_keys + 1
    width = -(-(high - low) // n)
    return np.array([key for i in range(n) if (key := low + width * i) < high], np.int64)


@dataclass
class SortedFiles:
    """``folder`` has a file for each bucket and column.  Keys have 64 bits, the
    columns' numbers are of type ``kind``.  ``starts`` are the lowest keys of the
    buckets, in order."""

    folder: str
    columns: tuple[str, ...]
    starts: np.ndarray
    kind: type = np.int64
    _open: dict[tuple[int, str], np.ndarray] = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, keys, "right") - 1

    def column(self, bucket: int, name: str) -> np.ndarray:
        if (bucket, name) not in self._open:
            self._open[bucket, name] = _mapped(self.folder, f"{bucket}-{name}", self._kind(name))
        return self._open[bucket, name]

    def _kind(self, name: str) -> type:
        return np.int64 if name == "key" else self.kind

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """For keys in ascending order: their numbers, 0 where the table lacks them."""
        found = {name: np.zeros(len(keys), self.kind) for name in self.columns}
        edges = np.searchsorted(keys, self.starts[1:])
        for bucket, (low, high) in enumerate(zip([0, *edges], [*edges, len(keys)], strict=True)):
            if low < high and len(stored := self.column(bucket, "key")):
                at = np.minimum(np.searchsorted(stored, keys[low:high]), len(stored) - 1)
                there = stored[at] == keys[low:high]
                for name in self.columns:
                    found[name][low:high][there] = self.column(bucket, name)[at[there]]
        return found

    def bucketed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``bucket`` of their ``key``, for buckets of even width."""
        if len(self.starts) == 1:
            return rows.withColumn("bucket", F.lit(0))
        width = int(self.starts[1]) - int(self.starts[0])
        return rows.withColumn("bucket", F.expr(f"CAST((CAST(key AS DECIMAL(20, 0)) - CAST('{self.starts[0]}' AS DECIMAL(20, 0))) div CAST('{width}' AS DECIMAL(20, 0)) AS INT)"))

    def store(self, bucket: int, keys: np.ndarray, **columns: np.ndarray) -> None:
        """Write a whole bucket, keys in ascending order.  Written again, it is replaced
        by an equal one."""
        streams = [_create(self.folder, f"{bucket}-{name}") for name in ("key", *self.columns)]
        for name, (_, stream, _, _) in zip(("key", *self.columns), streams, strict=True):
            stream.write(np.ascontiguousarray(keys if name == "key" else columns[name], self._kind(name)))
        _finish(streams)

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` (``bucket``, ``key`` and the columns, each key once, all
        rows of a bucket in one partition) as they pass through.  A task that runs
        again replaces its files by equal ones."""

        def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            current, streams = None, []
            for batch in batches:
                buckets = batch["bucket"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
                for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                    if low < high and buckets[low] != current:
                        _finish(streams)
                        current = buckets[low]
                        streams = [_create(self.folder, f"{current}-{name}") for name in ("key", *self.columns)]
                    for name, (_, stream, _, _) in zip(("key", *self.columns), streams, strict=False):
                        stream.write(np.ascontiguousarray(batch[name].to_numpy()[low:high], self._kind(name)).tobytes())
                yield batch
            _finish(streams)

        return rows.sortWithinPartitions("bucket", "key").mapInArrow(passing, rows.schema)


def _create(folder: str, name: str) -> tuple:
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    return files, files.open_output_stream(part), part, f"{path}/{name}"


def _finish(streams: list[tuple]) -> None:
    for files, stream, part, path in streams:
        stream.close()
        files.move(part, path)


def _mapped(folder: str, name: str, kind: type) -> np.ndarray:
    files, path = FileSystem.from_uri(folder)
    info = files.get_file_info(f"{path}/{name}")
    if info.type == FileType.NotFound or not info.size:
        return np.zeros(0, kind)
    if isinstance(files, LocalFileSystem):
        return np.memmap(info.path, kind, "r")
    # A remote file is mapped from a local copy, which goes with the mapping.
    descriptor, copy = tempfile.mkstemp()
    with os.fdopen(descriptor, "wb") as target, files.open_input_stream(info.path) as source:
        while block := source.read(1 << 24):
            target.write(block)
    mapped = np.memmap(copy, kind, "r")
    os.unlink(copy)
    return mapped
