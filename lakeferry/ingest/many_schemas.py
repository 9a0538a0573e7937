"""Single-pass load of a table that exists in many schemas, such as one per district or tenant.

Separate runs would scan the source once per schema. Instead, one join attaches each schema's watermark
and run to its rows, one write stores all batches, and one ledger append commits them. Each schema still
gets its own folder, manifest and ledger row, exactly as if it had been loaded separately. Executors write
the folders and manifests, compute their metrics and move them, so the driver does no per-schema work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from lakeferry.functions.names import column
from lakeferry.functions.secrets import describe_error
from lakeferry.functions.times import utc_literal
from lakeferry.ingest.load import only_logging
from lakeferry.model import (
    FAILED,
    FULL,
    INCREMENTAL,
    LOAD_TYPES,
    SUCCESS,
    Run,
    SharedTable,
    SpecError,
)
from lakeferry.operators.audit import stamp
from lakeferry.operators.joins import lookup
from lakeferry.operators.watermark import count_rows, pending_rows, to_utc_timestamp
from lakeferry.session import materialize, new_workspace
from lakeferry.storage.folders import (
    write_text_files,
    partition_folder_name,
    read_partition_folders,
    write_partition_folders,
)
from lakeferry.storage.increments import record_shared_load, shared_run_suffix
from lakeferry.storage.lake import Lake
from lakeferry.storage.layout import (
    PENDING_FOLDER,
    REPLACED_FOLDER,
    batch_path_column,
    folder_name_column,
)
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, succeeded, get_table_watermarks
from lakeferry.storage.location import Location
from lakeferry.storage.manifest import MANIFEST_FILE, manifest_json_column
from lakeferry.storage.moves import move_all
from lakeferry.storage.snapshots import INCOMING_PREFIX, OUTGOING_PREFIX

_BATCH_COLUMN = "lakeferry_batch"


def ingest_schemas(
    lake: Lake,
    df: DataFrame,
    table: SharedTable,
    run: Run | None = None,
    load_type: str = INCREMENTAL,
) -> DataFrame:
    """Load every schema in ``df``, either in full or incrementally from its own watermark.

    Returns the new ledger rows, with each schema's ``previous_watermark``. A schema's run id is
    derived from that of ``run``. If anything fails, or another run of one of the tables commits
    concurrently, all schemas are recorded as FAILED.
    """
    if load_type not in LOAD_TYPES:
        raise SpecError(
            f"{table.table}: load type {load_type!r} is not one of {LOAD_TYPES}"
        )
    schema = F.coalesce(
        column(table.schema_column).cast("string"),
        F.raise_error(F.lit("a row names no schema")),
    )
    entries_df = build_shared_table_entries(
        df.select(schema.alias("source_schema")).distinct(), table, F.lit(load_type)
    )
    return ingest_entries(
        lake, df, column(table.schema_column), entries_df, [table.watermark_column], run
    )


def build_shared_table_entries(
    schemas_df: DataFrame, table: SharedTable, load_type: Column
) -> DataFrame:
    """Build a table list with one entry of ``table`` for each ``source_schema``."""
    return schemas_df.select(
        F.lit(table.catalog).alias("source_catalog"),
        "source_schema",
        F.lit(table.table).alias("source_table"),
        F.lit(table.pk_columns).alias("pk_columns"),
        F.lit(table.watermark_column).alias("watermark_column"),
        load_type.alias("load_type"),
    )


def get_timestamp_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampType | TimestampNTZType)
    ]


def ingest_entries(
    lake: Lake,
    df: DataFrame,
    schema: Column,
    entries_df: DataFrame,
    timestamp_columns: list[str],
    run: Run | None = None,
) -> DataFrame:
    """Like :func:`ingest_schemas`, but for the table list entries of one table, with at most one per schema.

    Each entry has its own load type, key and watermark column, which is one of ``timestamp_columns`` or null.
    A schema without rows loads nothing and succeeds. New snapshots replace the old ones only after the commit.
    Extra columns of ``entries_df`` are passed through to the result.
    """
    run = run or Run()
    workspace = new_workspace(lake.spark, "schemas")
    plans_df = _init_ledger_rows(lake, entries_df, run)
    try:
        ledger_position = lake.ledger.position()
        observation = Observation()
        plans_df = materialize(
            _join_watermarks(lake, plans_df).observe(observation, *_plan_aggregates()),
            workspace / "plans",
        )
        plan_stats = observation.get
        if len(timestamp_columns) == 1:
            # The minimum watermark is a valid bound for all schemas, and as a literal it is pushed down to the source.
            df = pending_rows(df, timestamp_columns[0], plan_stats["lowest_watermark"])
        with lake.root.staging() as staging_dir:
            batches_df = _build_batches(df, schema, plans_df, timestamp_columns, run)
            write_partition_folders(batches_df, _BATCH_COLUMN, staging_dir)
            results_df = materialize(
                _add_batch_metrics(
                    plans_df, batches_df, staging_dir, timestamp_columns
                ),
                workspace / "results",
            )
            if plan_stats["incremental_table"] is not None:
                record_shared_load(
                    lake.root,
                    plan_stats["incremental_table"],
                    run.run_id,
                    batches_df.drop(_BATCH_COLUMN).schema,
                )
            _stage_batches(lake, staging_dir, results_df.where("rows_loaded > 0"))
        committed_df = _with_status(
            results_df, SUCCESS, F.col("new_watermark"), F.lit(None)
        )
        lake.ledger.append(committed_df, ledger_position)
    except Exception as error:
        with only_logging(
            "the failure of a load of many schemas could not be recorded"
        ):
            lake.ledger.append(_mark_failed(plans_df, F.lit(describe_error(error))))
        raise
    with only_logging(
        f"load {run.run_id} is committed, but tidying up after it failed"
    ):
        if plan_stats["has_snapshots"]:
            _promote_snapshots(
                lake, staging_dir.name, results_df.where(_is_snapshot()), run
            )
        lake.ledger.checkpoint_if_due()
    return committed_df.withColumnRenamed("last_watermark", "previous_watermark").drop(
        _BATCH_COLUMN, "new_watermark"
    )


def record_failures(
    lake: Lake, entries_df: DataFrame, error_message: Column, run: Run
) -> None:
    """Record a FAILED run for each of the given entries, whose loads could not be started."""
    lake.ledger.append(
        _mark_failed(_init_ledger_rows(lake, entries_df, run), error_message)
    )


def _init_ledger_rows(lake: Lake, entries_df: DataFrame, run: Run) -> DataFrame:
    """Add the ledger columns that are known before any data is read."""
    suffix = shared_run_suffix(*map(F.col, TABLE_KEY_COLUMNS))
    run_id = F.concat(F.lit(run.run_id), suffix)
    schema, table, run_name = map(
        folder_name_column, (F.col("source_schema"), F.col("source_table"), run_id)
    )
    path = batch_path_column(
        schema,
        table,
        F.col("load_type"),
        F.lit(run.started_at.date().isoformat()),
        run_name,
    )
    return entries_df.withColumns(
        {
            "run_id": run_id,
            "load_timestamp": utc_literal(run.started_at),
            "landing_path": F.concat(F.lit(f"{lake.root.path}/"), path),
            _BATCH_COLUMN: suffix,
        }
    )


def _join_watermarks(lake: Lake, runs: DataFrame) -> DataFrame:
    last_watermark = F.when(F.col("load_type") == INCREMENTAL, F.col("watermark"))
    watermarks_df = get_table_watermarks(lake.ledger.read())
    return (
        runs.join(watermarks_df, TABLE_KEY_COLUMNS, "left")
        .withColumn("last_watermark", last_watermark)
        .drop("watermark")
    )


def _plan_aggregates() -> list[Column]:
    return [
        F.when(
            F.every(F.col("last_watermark").isNotNull()), F.min("last_watermark")
        ).alias("lowest_watermark"),
        F.max(F.when(F.col("load_type") == INCREMENTAL, F.col("source_table"))).alias(
            "incremental_table"
        ),
        F.bool_or(F.col("load_type") == FULL).alias("has_snapshots"),
    ]


def _select_timestamp_by_name(name: str, timestamps: dict[str, Column]) -> Column:
    """For each row, select the entry of ``timestamps`` whose key equals the value of column ``name``."""
    return F.coalesce(
        *(F.when(F.col(name) == key, value) for key, value in timestamps.items()),
        utc_literal(None),
    )


def _build_batches(
    df: DataFrame,
    schema: Column,
    plans_df: DataFrame,
    timestamp_columns: list[str],
    run: Run,
) -> DataFrame:
    """Return the rows above their schema's watermark, with audit columns for that schema's run."""
    lookup_df = plans_df.selectExpr(
        "source_schema AS __schema",
        "last_watermark AS __since",
        "watermark_column AS __stamp",
        "struct(run_id, load_type, concat_ws('.', source_catalog, source_schema, source_table) AS name) AS __run",
        _BATCH_COLUMN,
    )
    row_timestamp = _select_timestamp_by_name(
        "__stamp", {name: to_utc_timestamp(df, name) for name in timestamp_columns}
    )
    is_new = F.col("__since").isNull() | (row_timestamp > F.col("__since"))
    joined_df = lookup(
        df.withColumn("__schema", schema.cast("string")),
        lookup_df,
        ["__schema"],
        "inner",
        where=is_new,
    )
    run_info = F.col("__run")
    audited_df = stamp(
        joined_df,
        run_info["run_id"],
        utc_literal(run.started_at),
        run_info["load_type"],
        run_info["name"],
    )
    return audited_df.drop("__schema", "__since", "__stamp", "__run")


def _add_batch_metrics(
    plans_df: DataFrame,
    batches_df: DataFrame,
    staging_dir: Location,
    timestamp_columns: list[str],
) -> DataFrame:
    """Add each batch's row count and new watermark to the plans, computed from the written files."""
    written_df = read_partition_folders(
        staging_dir,
        plans_df.select(_BATCH_COLUMN),
        batches_df.select(*map(column, timestamp_columns)).schema,
    )
    max_aliases = {
        name: f"__high_{index}" for index, name in enumerate(timestamp_columns)
    }
    metrics_df = written_df.groupBy(_BATCH_COLUMN).agg(
        count_rows().alias("__rows"),
        *(
            F.max(to_utc_timestamp(written_df, name)).alias(alias)
            for name, alias in max_aliases.items()
        ),
    )
    high_watermark = _select_timestamp_by_name(
        "watermark_column", {name: F.col(alias) for name, alias in max_aliases.items()}
    )
    metric_columns = {
        "rows_loaded": F.coalesce("__rows", F.lit(0)),
        "new_watermark": F.greatest(high_watermark, "last_watermark"),
    }
    return (
        plans_df.join(metrics_df, _BATCH_COLUMN, "left")
        .withColumns(metric_columns)
        .drop("__rows", *max_aliases.values())
    )


def _stage_batches(lake: Lake, staging_dir: Location, results_df: DataFrame) -> None:
    """Write each batch's manifest and move the batch to its pre-commit location."""
    write_text_files(
        results_df, _BATCH_COLUMN, manifest_json_column(), staging_dir, MANIFEST_FILE
    )
    staging_path = F.concat_ws(
        "/",
        F.lit(staging_dir.path.removeprefix(f"{lake.root.path}/")),
        partition_folder_name(_BATCH_COLUMN),
    )
    target_path = F.when(
        _is_snapshot(), _pending(INCOMING_PREFIX + staging_dir.name)
    ).otherwise(lake.relative_path())
    move_all(lake.root, results_df, (staging_path, target_path))


def _promote_snapshots(
    lake: Lake, load_name: str, snapshots_df: DataFrame, run: Run
) -> None:
    """Swap in the committed snapshots, with the same steps as a single-table load. Recovery completes a partial swap."""
    current_path = lake.relative_path()
    outgoing_path = _pending(OUTGOING_PREFIX + load_name)
    move_all(lake.root, snapshots_df, (current_path, outgoing_path), optional=True)
    move_all(
        lake.root, snapshots_df, (_pending(INCOMING_PREFIX + load_name), current_path)
    )
    is_newer_snapshot = (
        succeeded()
        & _is_snapshot()
        & (F.col("load_timestamp") > utc_literal(run.started_at))
    )
    latest_df = snapshots_df.join(
        lake.ledger.read().where(is_newer_snapshot), TABLE_KEY_COLUMNS, "left_anti"
    )
    replaced_dir = f"{REPLACED_FOLDER}/{load_name}"
    move_all(
        lake.root,
        latest_df,
        (outgoing_path, F.concat(F.lit(f"{replaced_dir}/snapshot"), _BATCH_COLUMN)),
        optional=True,
    )
    lake.discard(lake.root / replaced_dir)


def _is_snapshot() -> Column:
    return (F.col("load_type") == FULL) & (F.col("rows_loaded") > 0)


def _pending(name: str) -> Column:
    path_segments = (
        folder_name_column(F.col(key_column)) for key_column in TABLE_KEY_COLUMNS
    )
    return F.concat_ws("/", F.lit(PENDING_FOLDER), *path_segments, F.lit(name))


def _mark_failed(plans_df: DataFrame, error_message: Column) -> DataFrame:
    return _with_status(
        plans_df.withColumn("rows_loaded", F.lit(0)), FAILED, F.lit(None), error_message
    )


def _with_status(
    runs: DataFrame, status: str, watermark: Column, error_message: Column
) -> DataFrame:
    message = error_message.cast("string")
    return runs.withColumns(
        {
            "last_watermark_value": watermark,
            "load_status": F.lit(status),
            "error_message": message,
        }
    )
