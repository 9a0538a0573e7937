"""Rerun only the tables whose last run failed or is stale."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.secrets import describe_error
from lakeferry.functions.times import utc_literal
from lakeferry.ingest.many_schemas import (
    ingest_entries,
    record_failures,
    get_timestamp_columns,
)
from lakeferry.model import FULL, INCREMENTAL, Run
from lakeferry.operators.joins import lookup
from lakeferry.session import materialize, new_workspace, run_concurrently
from lakeferry.sources.schemas import SCHEMA_COLUMN, SchemaCatalog
from lakeferry.storage.lake import Lake
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, succeeded

logger = logging.getLogger(__name__)


def find_due_entries(
    table_specs_df: DataFrame, ledger_df: DataFrame, stale_before: datetime
) -> DataFrame:
    """Return the first runnable entry for each table that needs a rerun, with a ``reason`` column.

    The reason is ``failed`` if the table's latest run has no SUCCESS row, or else ``stale`` if that run
    started before ``stale_before``. Tables missing from the ledger have never run and are skipped.
    """
    latest_runs_df = ledger_df.groupBy(*TABLE_KEY_COLUMNS).agg(
        F.max("load_timestamp").alias("started"),
        F.max(F.when(succeeded(), F.col("load_timestamp"))).alias("committed"),
    )
    reason = F.when(~F.col("committed").eqNullSafe(F.col("started")), "failed")
    reason = reason.when(F.col("started") < utc_literal(stale_before), "stale")
    due_df = latest_runs_df.select(*TABLE_KEY_COLUMNS, reason.alias("reason")).dropna(
        subset="reason"
    )

    load_type = F.col("load_type")
    watermark_col = F.nullif("watermark_column", F.lit(""))
    is_runnable = (load_type == FULL) | (
        (load_type == INCREMENTAL) & watermark_col.isNotNull()
    )
    pk_columns = F.coalesce("pk_columns", F.lit(""))
    entry = F.struct(
        "spec_id",
        pk_columns.alias("pk_columns"),
        watermark_col.alias("watermark_column"),
        load_type,
    )
    first_entries_df = (
        table_specs_df.where(is_runnable)
        .groupBy(*TABLE_KEY_COLUMNS)
        .agg(F.min(entry).alias("entry"))
    )
    return first_entries_df.join(due_df, TABLE_KEY_COLUMNS).select(
        *TABLE_KEY_COLUMNS, "entry.*", "reason"
    )


def rerun_entries(
    lake: Lake,
    catalog: SchemaCatalog,
    entries_df: DataFrame,
    run: Run,
    concurrency: int = 4,
) -> DataFrame:
    """Rerun the given entries and return their outcomes, reading each catalog table once for all its schemas.

    A missing source table, an invalid watermark column or a load error is recorded as FAILED and doesn't
    affect other tables.
    """
    timestamp_columns = {
        table_name: get_timestamp_columns(catalog.shape(table_name))
        for table_name in catalog.table_names()
    }
    entries_df = materialize(
        _add_problem_column(entries_df, catalog, timestamp_columns),
        new_workspace(lake.spark, "reruns") / "entries",
    )
    record_failures(lake, entries_df.dropna(subset="problem"), F.col("problem"), run)
    valid_df = entries_df.where("problem IS NULL")

    def load_table(table_name: str) -> None:
        table_entries_df = valid_df.where(F.col("source_table") == table_name)
        try:
            source_df = catalog.read(
                table_name,
                table_entries_df.select(F.col("source_schema").alias(SCHEMA_COLUMN)),
            )
        except Exception as error:
            record_failures(lake, table_entries_df, F.lit(describe_error(error)), run)
            return
        try:
            ingest_entries(
                lake,
                source_df,
                F.col(SCHEMA_COLUMN),
                table_entries_df,
                timestamp_columns[table_name],
                run,
            )
        except Exception as error:
            logger.warning(
                "%s failed, as the ledger records: %s",
                table_name,
                describe_error(error),
            )

    due_tables = [
        row.source_table for row in valid_df.select("source_table").distinct().collect()
    ]
    run_concurrently(lake.spark, load_table, due_tables, concurrency)
    outcomes_df = lake.ledger.read().where(F.col("run_id").startswith(f"{run.run_id}-"))
    outcomes_df = outcomes_df.select(
        *TABLE_KEY_COLUMNS,
        "load_status",
        "rows_loaded",
        "last_watermark_value",
        "error_message",
    )
    return lookup(entries_df.drop("problem"), outcomes_df, TABLE_KEY_COLUMNS)


def _add_problem_column(
    entries_df: DataFrame,
    catalog: SchemaCatalog,
    timestamp_columns: dict[str, list[str]],
) -> DataFrame:
    schemas_df = catalog.schemas().select(
        F.col(SCHEMA_COLUMN).alias("source_schema"), F.lit(True).alias("__exists")
    )
    table = F.col("source_table")
    watermark_col = F.col("watermark_column")
    table_exists = (
        F.col("__exists").isNotNull()
        & (F.col("source_catalog") == catalog.name)
        & table.isin(*timestamp_columns)
    )
    is_valid_watermark = F.array_contains(
        F.array(
            *(
                (table == name) & watermark_col.isin(*columns)
                for name, columns in timestamp_columns.items()
            )
        ),
        True,
    )
    error_message = F.when(
        ~table_exists,
        F.concat(
            F.lit("SourceError: there is no table "),
            F.concat_ws(".", *TABLE_KEY_COLUMNS),
        ),
    )
    error_message = error_message.when(
        watermark_col.isNotNull() & ~is_valid_watermark,
        F.concat(F.lit("SpecError: no timestamp column called "), watermark_col),
    )
    return (
        lookup(entries_df, schemas_df, ["source_schema"])
        .withColumn("problem", error_message)
        .drop("__exists")
    )
