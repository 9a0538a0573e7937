"""Bulk renames of files and folders under one root, distributed across the executors."""

from __future__ import annotations

import math
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.session import run_concurrently
from lakeferry.storage.location import Location

# As the last segment of a source path, matches the single part file that Spark wrote to that folder.
PART_FILE_GLOB = "part-*"
ROWS_PER_TASK = 256
# Maximum tasks per core; beyond this limit, each task processes more rows instead.
TASKS_PER_CORE = 2
# File systems on which Arrow renames folders atomically. On all others, renames run on the driver.
ARROW_SCHEMES = ("file", "hdfs", "viewfs")

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def move_all(
    root: Location,
    rows: DataFrame,
    *moves: tuple[Column, Column],
    optional: bool = False,
) -> None:
    """Execute ``moves`` in order for each row. Each move is a (source, target) pair of paths relative to ``root``.

    Moves never overwrite and completed moves are skipped, so task retries are safe. A missing source
    or an existing target otherwise raises an error, unless ``optional`` is set.
    """
    moves_col = F.array(
        *(
            F.struct(source.alias("source"), target.alias("target"))
            for source, target in moves
        )
    )
    for_each_row(
        root,
        rows.select(moves_col.alias("moves")),
        lambda files, row: execute_moves(files, row["moves"], optional),
    )


def for_each_row(root: Location, rows: DataFrame, act: RowAction) -> None:
    """Call ``act`` with a file client for ``root`` and each row. Tasks may be retried, so it must be idempotent."""
    num_tasks = min(
        math.ceil(rows.count() / ROWS_PER_TASK),
        TASKS_PER_CORE * root.spark.sparkContext.defaultParallelism,
    )
    if not num_tasks:
        return
    address = root.qualified_path()
    if ArrowFileClient.can_reach(address):
        rows.repartition(num_tasks).mapInArrow(
            partial(_apply_to_batches, address, act), "unused int"
        ).collect()
        return
    files = HadoopFileClient(root)
    for chunk in batched(rows.toLocalIterator(), ROWS_PER_TASK):
        run_concurrently(
            root.spark, lambda row: act(files, row.asDict(True)), chunk, 16
        )


def _apply_to_batches(
    address: str, act: RowAction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = ArrowFileClient(address)
    for batch in batches:
        for row in batch.to_pylist():
            act(files, row)
    return iter(())


def execute_moves(
    files: FileClient, moves: Iterable[Mapping[str, str]], optional: bool = False
) -> None:
    """Move each ``source`` to its ``target``, with the semantics described in :func:`move_all`."""
    for move in moves:
        source, target = move["source"], move["target"]
        folder, name = posixpath.split(source)
        if name == PART_FILE_GLOB:
            source = next(
                (
                    f"{folder}/{file_name}"
                    for file_name in files.names(folder)
                    if file_name.startswith("part-")
                ),
                source,
            )
        try:
            if not files.exists(source):
                raise FileNotFoundError(source)
            files.move(source, target)
        except OSError:
            target_exists, source_missing = files.exists(target), not files.exists(
                source
            )
            if not (
                target_exists or source_missing
                if optional
                else target_exists and source_missing
            ):
                raise


class ArrowFileClient:
    """PyArrow file client for use on executors. Paths are relative to a root."""

    def __init__(self, address: str) -> None:
        scheme, _, path = address.partition(":")
        authority, _, path = (
            path[2:].partition("/") if path.startswith("//") else ("", "", path[1:])
        )
        self._system = fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]
        self._root = f"/{path}/"

    @classmethod
    def can_reach(cls, address: str) -> bool:
        try:
            return address.partition(":")[0] in ARROW_SCHEMES and cls(address).exists(
                ""
            )
        except (OSError, pa.ArrowException):
            return False

    def exists(self, path: str) -> bool:
        return (
            self._system.get_file_info(self._root + path).type != fs.FileType.NotFound
        )

    def names(self, folder: str) -> list[str]:
        file_infos = self._system.get_file_info(
            fs.FileSelector(self._root + folder, allow_not_found=True)
        )
        return [info.base_name for info in file_infos]

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self._system.create_dir(posixpath.dirname(self._root + target))
        self._system.move(self._root + source, self._root + target)

    def open(self, path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._root + path)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream that writes the file atomically, overwriting output from an earlier task attempt."""
        folder = posixpath.dirname(self._root + path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        self._system.create_dir(folder)
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._system.move(temp_path, self._root + path)

    def read_text(self, path: str) -> str:
        with self.open(path) as stream:
            return stream.read().decode()

    def write_text(self, path: str, text: str) -> None:
        with self.create(path) as stream:
            stream.write(text.encode())


class HadoopFileClient:
    """Driver-side counterpart of :class:`ArrowFileClient` that works on any Hadoop file system."""

    def __init__(self, root: Location) -> None:
        self._root = root

    def exists(self, path: str) -> bool:
        return (self._root / path).exists()

    def names(self, folder: str) -> list[str]:
        return [child.name for child in (self._root / folder).children()]

    def move(self, source: str, target: str) -> None:
        (self._root / source).move_to(self._root / target)

    def read_text(self, path: str) -> str:
        return (self._root / path).read_text()

    def write_text(self, path: str, text: str) -> None:
        (self._root / path).write_text(text)


FileClient = ArrowFileClient | HadoopFileClient
RowAction = Callable[[FileClient, dict[str, Any]], None]
