"""Share a large read-only value with all tasks without copying it into each Python worker."""

from __future__ import annotations

import mmap
import pickle
from functools import cached_property

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from lakeferry.session import new_workspace

# Smaller arrays are serialized inline with the task.
MIN_MAPPED_BYTES = 1 << 16


class MemoryMappedValue[T]:
    """Like a broadcast variable, but NumPy and Arrow arrays are shipped as files that the workers memory-map."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        workspace = new_workspace(spark, "arrays")
        self._files: list[str] = []

        def offload_large_buffer(buffer: pickle.PickleBuffer) -> bool:
            if buffer.raw().nbytes < MIN_MAPPED_BYTES:
                return True
            file = workspace.fresh("array-")
            file.write_bytes(buffer.raw())
            spark.sparkContext.addFile(file.qualified_path())
            self._files.append(file.name)
            return False

        self._outline = pickle.dumps(
            value, protocol=5, buffer_callback=offload_large_buffer
        )

    @cached_property
    def value(self) -> T:
        return pickle.loads(self._outline, buffers=map(_mmap_spark_file, self._files))


def _mmap_spark_file(name: str) -> mmap.mmap:
    with open(SparkFiles.get(name), "rb") as file:
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
