"""Helpers for corpus operators to run Python in Spark tasks and materialize intermediate results."""

from __future__ import annotations

import io
import json
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import lakeferry
from lakeferry.functions.names import column
from lakeferry.llm.arrays import split_by_size
from lakeferry.session import new_workspace
from lakeferry.storage.location import Location

# Approximate bytes of text a task processes at a time, regardless of Spark's batch size. Longer texts are not split.
SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()
# The cleanup setting is session-wide, so concurrent writes are reference-counted and the last to finish restores it.
_active_writes: Counter[SparkSession] = Counter()
_original_cleanup_settings: dict[SparkSession, str] = {}
_active_writes_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python processes, once per application."""
    sc = spark.sparkContext
    if sc in _contexts_with_library:
        return
    package_dir = Path(lakeferry.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    zip_file = new_workspace(spark, "code") / f"lakeferry-{uuid.uuid4().hex}.zip"
    zip_file.write_bytes(buffer.getvalue())
    sc.addPyFile(zip_file.qualified_path())
    _contexts_with_library.add(sc)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices for the rest of the session, unless a size is already configured.

    The JVM and the Python worker each hold a batch in memory, and Spark's default is eight times as large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def text_of(name: str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return sanitize_text(column(name))


def sanitize_text(col: Column) -> Column:
    return F.coalesce(F.make_valid_utf8(col.cast("string")), F.lit(""))


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string, binary or list array into slices of about ``limit`` bytes or list elements."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return split_by_size(sizes.fill_null(0).to_numpy().astype(np.int64) + 1, limit)


def add_computed_columns(
    rows: DataFrame,
    source: Column,
    schema: str,
    work: Callable[[pa.Array], Mapping[str, Sequence[Any]]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``work`` to slices of ``source``.

    Only ``source`` is sent to Python, and no shuffle is needed. Existing columns with the same names are replaced.
    """
    distribute_library(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    build_batch = make_batch_builder(schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch, slice_bytes):
                yield build_batch(work(batch[part])).to_struct_array()

    # Mark as nondeterministic to prevent filter pushdown on the new columns, which would evaluate the UDF twice.
    compute_udf = F.arrow_udf(compute, result_type).asNondeterministic()
    temp_col = f"__{uuid.uuid4().hex}"
    computed_df = rows.withColumn(temp_col, compute_udf(source))
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in result_type.names}
    ).drop(temp_col)


def map_batches(
    rows: DataFrame,
    schema: str,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
) -> DataFrame:
    """Run ``mapInArrow`` with a ``work`` function that yields mappings of column name to values."""
    distribute_library(rows.sparkSession)
    build_batch = make_batch_builder(schema)
    return rows.mapInArrow(lambda batches: map(build_batch, work(batches)), schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    schema: str,
    work: Callable[[pa.Table], Mapping[str, Any]],
) -> DataFrame:
    """Run ``applyInArrow`` with a ``work`` function that returns columns by name. Callers must bound the group size."""
    distribute_library(rows.sparkSession)
    build_batch = make_batch_builder(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(work(group))]), schema
    )


def make_batch_builder(schema: str) -> Callable[[Mapping[str, Any]], pa.RecordBatch]:
    """Return a function that builds a record batch with ``schema`` from lists, NumPy arrays or Arrow arrays."""
    arrow_schema = pa.schema(list(to_arrow_type(StructType.fromDDL(schema))))
    return lambda columns: pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def materialize(rows: DataFrame, folder: Location) -> DataFrame:
    """Write ``rows`` to a new ``folder`` on shared storage and read it back, so the result survives executor loss."""
    with shuffles_released(rows.sparkSession):
        rows.write.parquet(folder.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize_once(
    compute: Callable[[], DataFrame], folder: Location, source: str
) -> DataFrame:
    """Return the table committed in ``folder``, first materializing the result of ``compute`` if there is none.

    Each attempt writes to its own subfolder and a manifest records the successful one, so output from interrupted
    attempts is neither read nor deleted. Raises ``ValueError`` if the table was built from a different ``source``.
    """
    manifest_file = folder / "receipt.json"
    if not manifest_file.exists():
        attempt_dir = folder / f"attempt-{uuid.uuid4().hex}"
        schema = materialize(compute(), attempt_dir).schema
        manifest_file.write_text(
            json.dumps(
                {
                    "source": source,
                    "attempt": attempt_dir.name,
                    "schema": schema.jsonValue(),
                }
            )
        )
    manifest = json.loads(manifest_file.read_text())
    if manifest["source"] != source:
        raise ValueError(
            f"{folder.path} was made from {manifest['source']}, not from {source}"
        )
    table_dir = folder / manifest["attempt"]
    return folder.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
        table_dir.path
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a write's shuffle files as soon as it finishes instead of waiting for garbage collection."""
    with _active_writes_lock:
        _active_writes[spark] += 1
        _original_cleanup_settings.setdefault(
            spark, spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_KEY, _original_cleanup_settings.pop(spark)
                )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
