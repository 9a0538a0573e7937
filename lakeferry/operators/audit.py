"""Lineage metadata: the four audit columns that identify the run that ingested each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.times import utc_literal
from lakeferry.model import INCREMENTAL, Run, TableSpec

RUN_ID = "_ingest_run_id"
LOAD_TS = "_ingest_load_ts"
LOAD_TYPE = "_ingest_load_type"
SOURCE_TABLE = "_ingest_source_table"
AUDIT_COLUMNS = [RUN_ID, LOAD_TS, LOAD_TYPE, SOURCE_TABLE]

# Sort columns that put rows with the same key in ingestion order.
LANDING_ORDER = [LOAD_TS, RUN_ID]


def add_audit_columns(df: DataFrame, spec: TableSpec, run: Run) -> DataFrame:
    """Add the audit columns for ``run``, overwriting any source columns with the same names."""
    return stamp(
        df,
        F.lit(run.run_id),
        utc_literal(run.started_at),
        F.lit(spec.load_type),
        F.lit(str(spec.name)),
    )


def stamp(
    df: DataFrame,
    run_id: Column,
    load_ts: Column,
    load_type: Column,
    source_table: Column,
) -> DataFrame:
    """Set the audit columns from expressions, for DataFrames that contain rows from multiple runs."""
    return df.withColumns(
        dict(
            zip(AUDIT_COLUMNS, (run_id, load_ts, load_type, source_table), strict=True)
        )
    )


def with_ingestion_date(landed_df: DataFrame) -> DataFrame:
    """Add each row's ``ingestion_date`` partition value, which is null for snapshots."""
    return landed_df.withColumn(
        "ingestion_date",
        F.when(F.col(LOAD_TYPE) == INCREMENTAL, F.col(LOAD_TS).cast("date")),
    )
