"""Read and write Parquet partition folders on the executors, one folder per key value.

Spark's built-in writer and reader add milliseconds of overhead per file, and the driver commits and lists
every folder, which dominates the runtime for many small batches. Here Spark distributes the rows or files,
and each task does the I/O with Arrow. The layout matches ``partitionBy``, so Spark can read it natively.
File systems and column types that Arrow doesn't support fall back to Spark's writer and reader.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lakeferry.functions.names import column
from lakeferry.storage.location import Location
from lakeferry.storage.moves import (
    PART_FILE_GLOB,
    ArrowFileClient,
    for_each_row,
    move_all,
)

# Approximate per-task buffer sizes for writing and reading, respectively.
ROW_GROUP_BYTES = 64 << 20
READ_BYTES = 4 << 20
# Below this row count, dictionary encoding and column statistics cost more than they save.
SMALL_FILE_ROWS = 256

_MAX_SPLITS = 1024
_ROWS_PER_READ = 4096
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_CODECS = {
    "uncompressed": "none",
    "none": "none",
    "snappy": "snappy",
    "gzip": "gzip",
    "zstd": "zstd",
}
_ARROW_COMPATIBLE_TYPES = (
    NumericType,
    BooleanType,
    BinaryType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def partition_folder_name(key: str, value: Column | None = None) -> Column:
    """Return the ``key=value`` partition folder name. ``value`` defaults to the column named ``key``."""
    return F.concat(
        F.lit(f"{key}="),
        F.coalesce(
            column(key) if value is None else value, F.lit(_NULL_PARTITION_VALUE)
        ),
    )


def write_partition_folders(df: DataFrame, key: str, root: Location) -> None:
    """Write ``df`` to the staging folder ``root``, partitioned by ``key``, a column of path-safe strings.

    A skewed key is split across several tasks and files. If the write fails, ``root`` is left incomplete.
    """
    root.create_folder()
    rebalanced_df = df.hint("rebalance", key)
    address = root.qualified_path()
    schema = df.drop(key).schema.toNullable()
    codec = _CODECS.get(
        root.spark.conf.get("spark.sql.parquet.compression.codec").lower()
    )
    if not (
        codec and _is_arrow_compatible(schema) and ArrowFileClient.can_reach(address)
    ):
        rebalanced_df.write.partitionBy(key).parquet(root.path, mode="append")
        return
    value_columns = (
        column(name).alias(f"value_{index}") for index, name in enumerate(schema.names)
    )
    sorted_df = rebalanced_df.sortWithinPartitions(key).select(
        partition_folder_name(key).alias("folder"), *value_columns
    )
    write_fn = partial(
        _write_partition,
        address,
        to_arrow_schema(schema),
        {_SPARK_SCHEMA_METADATA_KEY: schema.json()},
        codec,
    )
    sorted_df.mapInArrow(write_fn, "unused int").collect()


def write_text_files(
    df: DataFrame, key: str, content: Column, root: Location, name: str
) -> None:
    """Write ``content`` as a one-line file called ``name`` in each partition folder. Expects one row per ``key``."""
    path = F.concat(partition_folder_name(key), F.lit(f"/{name}"))
    if ArrowFileClient.can_reach(root.qualified_path()):
        lines_df = df.select(path.alias("path"), content.alias("line"))
        for_each_row(
            root,
            lines_df,
            lambda files, row: files.write_text(row["path"], row["line"] + "\n"),
        )
        return
    with root.staging() as staging_dir:
        lines_df = df.select(key, content).repartition(
            root.spark.sparkContext.defaultParallelism
        )
        lines_df.write.partitionBy(key).text(staging_dir.path, compression="none")
        staged_glob = F.concat_ws(
            "/",
            F.lit(staging_dir.path.removeprefix(f"{root.path}/")),
            partition_folder_name(key),
            F.lit(PART_FILE_GLOB),
        )
        move_all(root, df, (staged_glob, path))


def read_partition_folders(
    root: Location, keys_df: DataFrame, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns and the partition key from the partitions listed in the single-column ``keys_df``.

    A key without a folder yields no rows, and columns missing from a file are null. Files are listed lazily,
    when the result is computed.
    """
    [key], spark, address = keys_df.columns, root.spark, root.qualified_path()
    output_schema = StructType([*schema.toNullable(), StructField(key, StringType())])
    if not (_is_arrow_compatible(output_schema) and ArrowFileClient.can_reach(address)):
        filter_df = keys_df.toDF("__wanted")
        return (
            spark.read.schema(output_schema)
            .parquet(root.path)
            .join(filter_df, column(key).eqNullSafe(filter_df[0]), "left_semi")
        )
    num_partitions = spark.sparkContext.defaultParallelism
    folders_df = (
        keys_df.repartition(num_partitions, key)
        .distinct()
        .select(column(key).alias("key"), partition_folder_name(key).alias("folder"))
    )
    files_df = folders_df.mapInArrow(
        partial(_list_partition_files, address), "key string, path string"
    )
    return files_df.repartition(num_partitions).mapInArrow(
        partial(_read_files, address, to_arrow_schema(output_schema)), output_schema
    )


def _is_arrow_compatible(data_type: DataType) -> bool:
    """Return whether Arrow and Spark store this type the same way."""
    if isinstance(data_type, StructType):
        return len(data_type) > 0 and all(
            _is_arrow_compatible(field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return _is_arrow_compatible(data_type.elementType)
    if isinstance(data_type, MapType):
        return _is_arrow_compatible(data_type.keyType) and _is_arrow_compatible(
            data_type.valueType
        )
    return isinstance(data_type, _ARROW_COMPATIBLE_TYPES) or data_type == StringType()


def _write_partition(
    address: str,
    schema: pa.Schema,
    footer: dict[str, str],
    codec: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one Spark partition. File names depend only on the partition, so a retried task overwrites its own files."""
    files = ArrowFileClient(address)
    partition_id = TaskContext.get().partitionId()
    for file_index, (folder, splits) in enumerate(
        groupby(_split_batches_by_folder(batches, schema), itemgetter(0))
    ):
        row_groups = _coalesce_batches(map(itemgetter(1), splits), ROW_GROUP_BYTES)
        first_row_group = next(row_groups)
        is_large = len(first_row_group) >= SMALL_FILE_ROWS
        options = {
            "use_dictionary": is_large,
            "write_statistics": is_large,
            "store_schema": False,
        }
        with (
            files.create(
                f"{folder}/part-{partition_id:05d}-{file_index}.parquet"
            ) as stream,
            pq.ParquetWriter(stream, schema, compression=codec, **options) as writer,
        ):
            writer.add_key_value_metadata(footer)
            for row_group in chain([first_row_group], row_groups):
                writer.write_table(row_group)
    return iter(())


def _split_batches_by_folder(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        data_batch = pa.RecordBatch.from_arrays(batch.columns[1:], schema=schema)
        encoded_folders = pc.run_end_encode(batch["folder"])
        end_offsets = encoded_folders.run_ends.to_pylist()
        for folder, start, end in zip(
            encoded_folders.values.to_pylist(), [0, *end_offsets], end_offsets
        ):
            yield folder, data_batch.slice(start, end - start)


def _list_partition_files(
    address: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = ArrowFileClient(address)
    for batch in batches:
        data_files = [
            {"key": row["key"], "path": f"{row['folder']}/{name}"}
            for row in batch.to_pylist()
            for name in files.names(row["folder"])
            if not name.startswith((".", "_"))
        ]
        if data_files:
            yield pa.RecordBatch.from_pylist(
                data_files, pa.schema({"key": pa.string(), "path": pa.string()})
            )


def _read_files(
    address: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = ArrowFileClient(address)
    data_batches = (
        data_batch
        for batch in batches
        for row in batch.to_pylist()
        for data_batch in _read_file_batches(files, schema, **row)
    )
    for table in _coalesce_batches(data_batches, READ_BYTES):
        yield from table.combine_chunks().to_batches()


def _read_file_batches(
    files: ArrowFileClient, schema: pa.Schema, key: str | None, path: str
) -> Iterator[pa.RecordBatch]:
    """Read a file using ``schema``, whose last column is the partition key. Names are case-insensitive, as in Spark."""
    column_types = {field.name.lower(): field.type for field in list(schema)[:-1]}
    with files.open(path) as stream:
        parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        matched_columns = [
            name
            for name in parquet_file.schema_arrow.names
            if name.lower() in column_types
        ]
        for batch in parquet_file.iter_batches(
            _ROWS_PER_READ, columns=matched_columns, use_threads=False
        ):
            arrays_by_name = dict(
                zip(map(str.lower, batch.schema.names), batch.columns)
            )
            arrays = [
                (
                    arrays_by_name[name]
                    if name in arrays_by_name
                    else pa.nulls(len(batch), data_type)
                )
                for name, data_type in column_types.items()
            ]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array([key] * len(batch), pa.string())], schema=schema
            )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= max_bytes or len(buffer) >= _MAX_SPLITS:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
