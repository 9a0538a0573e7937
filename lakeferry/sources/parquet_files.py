"""List the Parquet files in a directory as a DataFrame, and read a subset of them.

A plain directory read infers its schema from one file and silently drops columns that were added in
other files. Here each file is assigned a compatible ``file_schema``, and a scan includes all columns
of the files it reads.
"""

from __future__ import annotations

import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.times import EPOCH, MICROSECOND
from lakeferry.operators.watermark import count_rows
from lakeferry.storage.increments import parse_schema
from lakeferry.storage.location import Location
from lakeferry.storage.widening import (
    resolve_common_schema,
    is_readable_as,
    create_empty_df,
    union_with_schema_evolution,
)

# Spark looks up each explicit path individually. Above this limit, select files by modification time instead.
MAX_NAMED_FILES = 100_000

# A file that is rewritten at the same path is treated as a new file.
FILE_IDENTITY_COLUMNS = ["file_path", "file_size", "file_modified_at"]

_ARRIVAL_ORDER = ["file_modified_at", "file_path"]


class ParquetFiles:
    """The non-hidden files under ``folder``, in either partition directories or plain subdirectories."""

    def __init__(self, folder: Location) -> None:
        self._spark = folder.spark
        self._folder = folder

    def listing(self) -> DataFrame:
        """Return the :data:`FILE_IDENTITY_COLUMNS` of the current files without opening them."""
        files = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._folder.path)
        )
        return files.selectExpr(
            "_metadata.file_path", "length", "unix_micros(modificationTime)"
        ).toDF(*FILE_IDENTITY_COLUMNS)

    def describe(self, files: DataFrame) -> DataFrame | None:
        """Add a ``file_schema`` column to ``files`` by reading footers on the executors. Return None if it is empty.

        Files share one schema where Spark can merge theirs. If a column's type changes, the files are bisected
        in arrival order until the merge succeeds, so each change costs a logarithmic number of attempts.
        """
        file_count, min_mtime, max_mtime = files.agg(
            count_rows(), F.min("file_modified_at"), F.max("file_modified_at")
        ).first()
        if not file_count:
            return None
        reader = self._reader().options(mergeSchema=True, recursiveFileLookup=True)
        try:
            df = (
                self._arrived(reader, min_mtime, max_mtime)
                if file_count > MAX_NAMED_FILES
                else self._named(reader, files)
            )
        except Exception as error:
            if file_count == 1 or "CANNOT_MERGE" not in str(error):
                raise
            pivot_mtime, pivot_path = (
                files.select(_ARRIVAL_ORDER)
                .orderBy(_ARRIVAL_ORDER)
                .offset(file_count // 2)
                .first()
            )
            is_before_pivot = F.struct(*_ARRIVAL_ORDER) < F.struct(
                F.lit(pivot_mtime).cast("long"), F.lit(pivot_path)
            )
            return self.describe(files.where(is_before_pivot)).union(
                self.describe(files.where(~is_before_pivot))
            )
        return files.withColumn("file_schema", F.lit(df.schema.json()))

    def read(
        self,
        file_schemas_df: DataFrame | None = None,
        file_filter: Column | None = None,
    ) -> DataFrame:
        """Union the :meth:`scans`, of all files by default, filling missing columns with null and widening types."""
        return union_with_schema_evolution(
            self.scans(file_schemas_df or self.describe(self.listing()), file_filter)
        )

    def scans(
        self, file_schemas_df: DataFrame | None, file_filter: Column | None = None
    ) -> list[DataFrame]:
        """Return scans that read each file matching ``file_filter`` once: a single scan unless a type can't be widened.

        If more than :data:`MAX_NAMED_FILES` match, other files in the same modification time range may be read too.
        If none match, the result is one empty scan with the schema of the newest file.
        """
        file_filter = F.lit(True) if file_filter is None else file_filter
        schema_stats = (
            _summarize_schemas(file_schemas_df, file_filter).collect()
            if file_schemas_df
            else []
        )
        if not schema_stats:
            raise FileNotFoundError(
                f"{self._folder.path} holds no file, so not even its columns are known"
            )
        schemas = {
            row.file_schema: parse_schema(row.file_schema) for row in schema_stats
        }
        matched_stats = sorted(
            (row for row in schema_stats if row.files),
            key=lambda row: (row.first, row.file_schema),
        )
        if not matched_stats:
            newest = max(schema_stats, key=lambda row: row.newest)
            return [
                create_empty_df(
                    self._spark, self._with_levels(schemas[newest.file_schema])
                )
            ]

        files = file_schemas_df.where(file_filter)
        common_schema = resolve_common_schema(
            self._spark, [schemas[row.file_schema] for row in matched_stats]
        )
        if not all(
            is_readable_as(schema, common_schema) for schema in schemas.values()
        ):
            files_by_schema = [
                (row.file_schema, files.where(F.col("file_schema") == row.file_schema))
                for row in matched_stats
            ]
            return [
                self._named(self._reader_of(schemas[schema_json]), group_df)
                for schema_json, group_df in files_by_schema
            ]
        if sum(row.files for row in matched_stats) > MAX_NAMED_FILES:
            return [
                self._arrived(
                    self._reader_of(common_schema),
                    matched_stats[0].first,
                    max(row.last for row in matched_stats),
                )
            ]
        return [self._named(self._reader_of(common_schema), files)]

    def _named(self, reader: DataFrameReader, files: DataFrame) -> DataFrame:
        uris = files.select("file_path").collect()
        return reader.parquet(
            *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in uris)
        )

    def _arrived(self, reader: DataFrameReader, first: int, last: int) -> DataFrame:
        after, before = (
            (EPOCH + micros * MICROSECOND).isoformat()
            for micros in (first - 1, last + 1)
        )
        return reader.options(modifiedAfter=after, modifiedBefore=before).parquet(
            self._folder.path
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("timeZone", "UTC")

    def _reader_of(self, schema: StructType) -> DataFrameReader:
        layout_options = (
            {"basePath": self._folder.path}
            if self._levels
            else {"recursiveFileLookup": True}
        )
        return (
            self._reader().schema(self._with_levels(schema)).options(**layout_options)
        )

    def _with_levels(self, schema: StructType) -> StructType:
        partition_columns = {name.lower() for name in self._levels.names}
        return StructType(
            [
                *(
                    field
                    for field in schema
                    if field.name.lower() not in partition_columns
                ),
                *self._levels,
            ]
        )

    @cached_property
    def _levels(self) -> StructType:
        """The partition schema, inferred from all directory names so that it doesn't depend on the selected files."""
        return self._reader().schema(StructType()).parquet(self._folder.path).schema


def _summarize_schemas(file_schemas_df: DataFrame, file_filter: Column) -> DataFrame:
    """Return each schema's ``newest`` mtime, plus the count and ``first``/``last`` mtime of its matching ``files``."""
    matched_mtime = F.when(file_filter, F.col("file_modified_at"))
    return file_schemas_df.groupBy("file_schema").agg(
        F.max("file_modified_at").alias("newest"),
        F.count(matched_mtime).alias("files"),
        F.min(matched_mtime).alias("first"),
        F.max(matched_mtime).alias("last"),
    )
