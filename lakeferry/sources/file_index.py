"""Parquet sources with file-level data skipping: a run only opens files that may contain the requested rows.

Spark does no data skipping on ``timestamp_ntz`` columns, and for other types still opens every file's footer.
An index therefore stores each file's schema and min/max change timestamp. Indexing reads each file once, and
only that column. This is effective when files arrive roughly in timestamp order, as exports and logs do.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.times import utc_literal
from lakeferry.model import Run, TableSpec
from lakeferry.operators.watermark import count_rows, to_utc_timestamp
from lakeferry.sources.base import Source
from lakeferry.sources.parquet_files import FILE_IDENTITY_COLUMNS, ParquetFiles
from lakeferry.storage.layout import folder_name, table_path
from lakeferry.storage.location import Location
from lakeferry.storage.stored_table import StoredTable
from lakeferry.storage.widening import union_with_schema_evolution

_FILE_PATH_COLUMN = "lakeferry_file_path"


class FileIndex:
    """A min/max index on one timestamp column of the Parquet files under ``data_dir``, stored in ``index_dir``."""

    def __init__(
        self, data_dir: Location, index_dir: Location, timestamp_column: str
    ) -> None:
        self._files = ParquetFiles(data_dir)
        self._stored = StoredTable(index_dir)
        self._stamp_column = timestamp_column

    def extend(self, run_id: str) -> DataFrame:
        """Index any new files and return the entries for all files that currently exist.

        Each entry has ``file_path``, ``file_schema``, ``row_count``, ``undated_rows`` (the null timestamp count),
        ``min_stamp`` and ``max_stamp`` (in UTC, null if the file has no timestamps), and ``indexed_by``
        (the run that indexed it). An interrupted update leaves the index unchanged.
        """
        listing_df = self._files.listing()
        new_files_df = (
            listing_df.join(self._stored.read(), FILE_IDENTITY_COLUMNS, "left_anti")
            if self._stored.exists()
            else listing_df
        )
        if file_schemas_df := self._files.describe(new_files_df):
            entries_df = file_schemas_df.join(
                self._measured(file_schemas_df), "file_path", "left"
            )
            entries_df = entries_df.fillna(
                {"row_count": 0, "undated_rows": 0}
            ).withColumn("indexed_by", F.lit(run_id))
            self._stored.upsert(entries_df.hint("rebalance"))
        return self._entries_of(listing_df)

    def entries(self) -> DataFrame:
        """Return all stored entries, including those for files that no longer exist."""
        return self._stored.read()

    def prune(self) -> None:
        """Remove entries for deleted or rewritten files so that the index doesn't outgrow its source."""
        if self._stored.exists():
            self._stored.replace(self._entries_of(self._files.listing()))

    def read_between(
        self, entries_df: DataFrame, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        """Read all rows of the files in ``entries_df`` that may contain a timestamp in ``(since, until]``.

        Both bounds are optional, and null timestamps sort first.
        """
        file_filter = (
            F.lit(True) if since is None else F.col("max_stamp") > utc_literal(since)
        )
        if until is not None:
            needed_for_nulls = F.lit(since is None) & (F.col("undated_rows") > 0)
            file_filter &= (F.col("min_stamp") <= utc_literal(until)) | needed_for_nulls
        return self._files.read(entries_df, file_filter)

    def _entries_of(self, listing_df: DataFrame) -> DataFrame:
        # Deduplicate because concurrent runs may have indexed the same file.
        return (
            self._stored.read()
            .join(listing_df, FILE_IDENTITY_COLUMNS, "left_semi")
            .dropDuplicates(FILE_IDENTITY_COLUMNS)
        )

    def _measured(self, file_schemas_df: DataFrame) -> DataFrame:
        scans = self._files.scans(file_schemas_df)
        df = union_with_schema_evolution(
            [
                scan.withColumn(
                    _FILE_PATH_COLUMN, scan.metadataColumn("_metadata")["file_path"]
                )
                for scan in scans
            ]
        )
        change_ts = to_utc_timestamp(df, self._stamp_column)
        return df.groupBy(F.col(_FILE_PATH_COLUMN).alias("file_path")).agg(
            count_rows().alias("row_count"),
            F.count_if(change_ts.isNull()).alias("undated_rows"),
            F.min(change_ts).alias("min_stamp"),
            F.max(change_ts).alias("max_stamp"),
        )


class IndexedSource(Source):
    """A source of Parquet tables in ``<tables>/<schema>/<table>``, with their indexes under ``index_root``."""

    def __init__(self, tables: Location, index_root: Location) -> None:
        self._tables = tables
        self._indexes = index_root

    def index(self, spec: TableSpec) -> FileIndex:
        index_dir = (
            self._indexes / table_path(spec.name) / folder_name(spec.watermark_column)
        )
        return FileIndex(
            self._tables / table_path(spec.name), index_dir, spec.watermark_column
        )

    def read(self, spec: TableSpec, run: Run) -> DataFrame:
        return self.read_between(spec, run)

    def read_between(
        self,
        spec: TableSpec,
        run: Run,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        if not spec.is_incremental:
            return ParquetFiles(self._tables / table_path(spec.name)).read()
        index = self.index(spec)
        return index.read_between(index.extend(run.run_id), since, until)
