"""Read any number of a table's increments in a single scan.

Each increment writes a metadata record with its schema before its folder is published. A reader joins
these records to the ledger and finds the distinct schemas in one aggregation. It then scans the
partitioned folder with their common schema, semi-joined to the committed runs so that Spark prunes the
partitions of all other runs. No Parquet footers are read up front, and no run is processed outside Spark.

If the files can't share a scan, each schema is scanned separately over the date partitions that contain it.
A metadata record also stores the min and max change timestamp, so time-range reads can skip other runs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeferry.functions.times import epoch_micros, utc_literal
from lakeferry.model import INCREMENTAL, TableName
from lakeferry.storage.layout import (
    DATE_PARTITION_KEY,
    INCREMENTS_FOLDER,
    RECORDS_FOLDER,
    RUN_PARTITION_KEY,
    SHARED_RECORDS_FOLDER,
    folder_name,
    folder_name_column,
    partition_value,
    run_folder,
    table_path,
)
from lakeferry.storage.location import Location
from lakeferry.storage.widening import (
    resolve_common_schema,
    is_readable_as,
    union_with_schema_evolution,
)

# ``file_schema`` is Spark schema JSON. ``notes`` holds state that a load needs later, such as its cursor.
RECORD_SCHEMA = """
    run_id string, file_schema string, notes map<string, string>,
    stamps struct<stamp_column: string, min_micros: bigint, max_micros: bigint>"""
# Maximum number of run IDs to broadcast. Above this, the scan uses a shuffle join.
MAX_BROADCAST_RUNS = 1_000_000


@dataclass(frozen=True)
class Scan:
    """The rows of one or more batches, with the start time of the earliest run."""

    rows: DataFrame
    started_at: datetime


@dataclass(frozen=True)
class TimestampRange:
    """The min and max change timestamp of a batch, in epoch microseconds; None if it has no timestamps."""

    stamp_column: str | None
    min_micros: int | None
    max_micros: int | None


class MissingIncrementMetadataError(Exception):
    """Raised when some increments have no metadata record, so their schemas must be inferred per folder."""


class IncrementStore:
    """Manages a table's increment folders and their metadata records."""

    def __init__(self, root: Location, table: TableName) -> None:
        self.folder = root / table_path(table) / INCREMENTS_FOLDER
        self.records_folder = root / table_path(table) / RECORDS_FOLDER
        self._shared_records = root / SHARED_RECORDS_FOLDER / folder_name(table.table)
        self._table = table
        self._spark = root.spark

    def run_folders(self) -> list[Location]:
        return [
            run_dir
            for date_dir in self.folder.children()
            for run_dir in date_dir.children()
        ]

    def record(
        self,
        run_id: str,
        schema: StructType,
        notes: Mapping[str, str] | None = None,
        stamps: TimestampRange | None = None,
    ) -> None:
        """Write the metadata record for an increment about to be published. A run ID can only be used once."""
        json_line = _serialize_record(
            run_id, schema, notes=notes, stamps=stamps and asdict(stamps)
        )
        try:
            (self.records_folder / f"{run_folder(run_id)}.json").write_text(json_line)
        except FileExistsError:
            raise FileExistsError(
                f"run {run_id} has landed before; every attempt needs a new run id"
            ) from None

    def record_all(self, runs: DataFrame, schema: StructType) -> None:
        """Write metadata records for externally written increments, one per ``run_id`` in ``runs``."""
        metadata_df = (
            runs.select("run_id")
            .distinct()
            .withColumn("file_schema", F.lit(schema.toNullable().json()))
        )
        with self.records_folder.staging() as staging_dir:
            metadata_df.write.json(staging_dir.path)
            staging_dir.move_to(self.records_folder / staging_dir.name)

    def records(self) -> DataFrame:
        """Return one metadata row per increment, committed or not."""
        reader = self._spark.read.schema(RECORD_SCHEMA).options(
            mode="FAILFAST", recursiveFileLookup=True
        )
        metadata_df = reader.json(
            [self.records_folder.path] if self.records_folder.exists() else []
        )
        if not self._shared_records.exists():
            return metadata_df
        table_run_id = F.concat("run_id", shared_run_suffix(*map(F.lit, self._table)))
        return metadata_df.union(
            reader.json(self._shared_records.path).withColumn("run_id", table_run_id)
        )

    def runs_outside(
        self, timestamp_column: str, start: datetime, end: datetime
    ) -> DataFrame:
        """Return the ``run_id`` of each increment whose metadata shows it has no timestamps in ``[start, end)``.

        Increments with no recorded range, or with a range for a different column, are never returned.
        """
        start_micros, end_micros = (
            epoch_micros(utc_literal(bound)) for bound in (start, end)
        )
        overlaps_period = (F.col("stamps.max_micros") >= start_micros) & (
            F.col("stamps.min_micros") < end_micros
        )
        ranges_df = self.records().where(
            F.col("stamps.stamp_column") == timestamp_column
        )
        return ranges_df.where(~F.coalesce(overlaps_period, F.lit(False))).select(
            "run_id"
        )

    def describe(self, commits: DataFrame) -> DataFrame:
        """Return ``run_id``, ``load_timestamp``, ``path`` and any recorded ``file_schema`` for the increments in ``commits``."""
        committed_df = self._folders(_filter_nonempty_increments(commits)).where(
            F.col("run_id").isNotNull()
        )
        path = F.concat_ws("/", F.lit(self.folder.path), "day", "folder").alias("path")
        return committed_df.select("run_id", "load_timestamp", path, "file_schema")

    def scan(self, commits: DataFrame) -> Scan | None:
        """Scan the increments for the given SUCCESS ledger rows, or return None if there are none.

        Raises :class:`MissingIncrementMetadataError` if any of them has no metadata record.
        """
        date_dirs = self.folder.children()
        commits = _filter_nonempty_increments(commits)
        schema_usage = self._schema_usage(commits).collect() if date_dirs else []
        committed_schemas = sorted(
            (row for row in schema_usage if row.runs), key=lambda row: row.first
        )
        if not committed_schemas:
            return None
        if any(row.file_schema is None for row in committed_schemas):
            raise MissingIncrementMetadataError("some have no record of their schema")
        run_ids_df = commits.select("run_id")
        if sum(row.runs for row in committed_schemas) <= MAX_BROADCAST_RUNS:
            run_ids_df = F.broadcast(run_ids_df)
        schema = resolve_common_schema(
            self._spark, [parse_schema(row.file_schema) for row in committed_schemas]
        )
        shadowed_columns = {DATE_PARTITION_KEY, RUN_PARTITION_KEY} & set(
            map(str.lower, schema.names)
        )
        if shadowed_columns or not all(
            is_readable_as(parse_schema(row.file_schema), schema)
            for row in schema_usage
        ):
            return self._scan_each_schema(commits, run_ids_df)

        started_at = committed_schemas[0].first.load_timestamp
        paths = [
            date_dir.path
            for date_dir in date_dirs
            if date_dir.name >= f"{DATE_PARTITION_KEY}={started_at.date().isoformat()}"
        ]
        partition_fields = [
            StructField(name, StringType())
            for name in (DATE_PARTITION_KEY, RUN_PARTITION_KEY)
        ]
        reader = self._spark.read.schema(
            StructType([*schema, *partition_fields])
        ).option("basePath", self.folder.path)
        run_ids_df = run_ids_df.select(
            partition_value(F.col("run_id")).alias(RUN_PARTITION_KEY)
        )
        return Scan(
            reader.parquet(*paths)
            .join(run_ids_df, RUN_PARTITION_KEY, "left_semi")
            .drop(DATE_PARTITION_KEY, RUN_PARTITION_KEY),
            started_at,
        )

    def _scan_each_schema(
        self, commits: DataFrame, run_ids_df: DataFrame
    ) -> Scan | None:
        """Scan each schema separately, for types the Parquet reader can't widen or columns a partition key would shadow.

        A date partition is scanned whole if all its runs are selected and share a schema. Otherwise its
        run folders are listed individually.
        """
        date_window = Window.partitionBy("day")
        schema_json = F.coalesce("file_schema", F.lit(""))
        is_uniform = F.min(schema_json).over(date_window) == F.max(schema_json).over(
            date_window
        )
        path = F.when(is_uniform, F.col("day")).otherwise(
            F.concat_ws("/", "day", "folder")
        )
        selected_df = (
            self._folders(commits)
            .withColumn("path", path)
            .where(F.col("file_schema").isNotNull())
        )
        first_run = F.min(F.struct("load_timestamp", "run_id")).alias("first")
        schema_groups = (
            selected_df.groupBy("file_schema")
            .agg(first_run, F.collect_set("path").alias("paths"))
            .collect()
        )
        schema_groups.sort(key=lambda group: group.first)
        # The semi-join excludes runs that land in these date partitions after this point.
        folders_df = run_ids_df.select(_run_folder_column().alias("folder"))
        dfs = []
        for group in schema_groups:
            reader = self._spark.read.schema(parse_schema(group.file_schema)).option(
                "recursiveFileLookup", True
            )
            df = reader.parquet(
                *((self.folder / relative_path).path for relative_path in group.paths)
            )
            dfs.append(
                df.join(
                    folders_df,
                    _ancestor_folder_name(df, 1) == folders_df["folder"],
                    "left_semi",
                )
            )
        return (
            Scan(
                union_with_schema_evolution(dfs), schema_groups[0].first.load_timestamp
            )
            if schema_groups
            else None
        )

    def _folders(self, commits: DataFrame) -> DataFrame:
        """Return the ``day`` and ``folder`` of every increment, with its commit and metadata if it is in ``commits``.

        Spark lists the files without opening them.
        """
        reader = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.folder.path] if self.folder.exists() else [])
        folders_df = files_df.select(
            _ancestor_folder_name(files_df, 2).alias("day"),
            _ancestor_folder_name(files_df, 1).alias("folder"),
        ).distinct()
        runs = commits.join(self.records(), "run_id", "left").groupBy("run_id")
        runs = runs.agg(
            *(F.max(name).alias(name) for name in ("load_timestamp", "file_schema"))
        )
        return folders_df.join(
            runs.withColumn("folder", _run_folder_column()), "folder", "left"
        )

    def _schema_usage(self, commits: DataFrame) -> DataFrame:
        """Return each recorded schema (null if missing) with its run count (``runs``) and earliest run (``first``) in ``commits``."""
        is_committed = F.col("load_timestamp").isNotNull()
        first_run = F.min(F.when(is_committed, F.struct("load_timestamp", "run_id")))
        runs_by_schema = (
            self.records().join(commits, "run_id", "full").groupBy("file_schema")
        )
        return runs_by_schema.agg(
            F.count_if(is_committed).alias("runs"), first_run.alias("first")
        )


def record_shared_load(
    root: Location, table: str, run_id: str, schema: StructType
) -> None:
    """Write one metadata record shared by all increments of a multi-schema load of ``table``."""
    (root / SHARED_RECORDS_FOLDER / folder_name(table)).fresh().write_text(
        _serialize_record(run_id, schema)
    )


def shared_run_suffix(catalog: Column, schema: Column, table: Column) -> Column:
    """Return the suffix appended to a multi-schema load's ID to form one table's run ID."""
    return F.concat(
        F.lit("-"),
        F.substring(F.sha2(F.to_json(F.array(catalog, schema, table)), 256), 1, 24),
    )


def parse_schema(text: str) -> StructType:
    return StructType.fromJson(json.loads(text))


def _filter_nonempty_increments(commits: DataFrame) -> DataFrame:
    return commits.where(f"load_type = '{INCREMENTAL}' AND rows_loaded > 0").select(
        "run_id", "load_timestamp"
    )


def _run_folder_column() -> Column:
    return F.concat(F.lit(f"{RUN_PARTITION_KEY}="), folder_name_column(F.col("run_id")))


def _ancestor_folder_name(files: DataFrame, levels: int) -> Column:
    """Return the folder name ``levels`` above each row's file. Spark reports a URI, where ``+`` is literal, not a space."""
    encoded_name = F.element_at(
        F.split(files.metadataColumn("_metadata")["file_path"], "/"), -1 - levels
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _serialize_record(
    run_id: str, schema: StructType, **extra_fields: Mapping | None
) -> str:
    return (
        json.dumps(
            {
                "run_id": run_id,
                "file_schema": schema.toNullable().json(),
                **extra_fields,
            }
        )
        + "\n"
    )
