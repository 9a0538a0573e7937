"""Validation and run planning for any number of table specs stored in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import parse_key_columns, parse_slice_count
from lakeferry.model import INCREMENTAL, LOAD_TYPES, Run
from lakeferry.operators.joins import lookup
from lakeferry.storage.layout import batch_path_column
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, get_table_watermarks

OK = "ok"

# Columns that determine a spec's target folder. The catalog is not part of the path.
FOLDER_COLUMNS = ["landing_root", "source_schema", "source_table", "load_type"]


def validate_specs(specs_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each spec's first validation error, or ``ok``.

    If several valid specs target the same folder, the one with the lowest ``spec_id`` is accepted, and
    the others reference it in ``clashes_with``.
    """
    validated_df = specs_df.withColumn("fault", _first_validation_error())
    is_valid = F.col("fault").isNull()
    folder_owners_df = (
        validated_df.where(is_valid)
        .groupBy(*FOLDER_COLUMNS)
        .agg(F.min("spec_id").alias("owner"))
    )
    has_conflict = is_valid & (F.col("owner") < F.col("spec_id"))
    return lookup(validated_df, folder_owners_df, FOLDER_COLUMNS).select(
        *specs_df.columns,
        F.coalesce("fault", F.when(has_conflict, "folder_clash"), F.lit(OK)).alias(
            "verdict"
        ),
        F.when(has_conflict, F.col("owner")).alias("clashes_with"),
    )


def plan_runs(specs_df: DataFrame, ledger_df: DataFrame, run: Run) -> DataFrame:
    """Return the read strategy, watermark and target folder ``run`` would use for each spec with a known load type.

    Target folders show names unescaped; an actual load escapes the few characters that are invalid in folder names.
    """
    keys = parse_key_columns(F.col("pk_columns"))
    num_slices = F.when(
        F.size(keys) > 0,
        F.greatest(parse_slice_count(F.col("num_partitions")), F.lit(1)),
    ).otherwise(1)
    run_date = F.lit(run.started_at.date().isoformat())
    path = batch_path_column(
        F.col("source_schema"),
        F.col("source_table"),
        F.col("load_type"),
        run_date,
        F.lit(run.run_id),
    )
    runnable_df = specs_df.where(F.col("load_type").isin(*LOAD_TYPES))
    return lookup(
        runnable_df, get_table_watermarks(ledger_df), TABLE_KEY_COLUMNS
    ).select(
        "spec_id",
        keys.alias("key_columns"),
        num_slices.alias("slices"),
        F.when(num_slices > 1, "database").otherwise("catalog").alias("read_route"),
        F.when(F.col("load_type") == INCREMENTAL, F.col("watermark")).alias(
            "watermark"
        ),
        F.concat("landing_root", F.lit("/"), path).alias("target_folder"),
    )


def _first_validation_error() -> Column:
    has_missing_field = F.col("pk_columns").isNull()
    for name in (*TABLE_KEY_COLUMNS, "landing_root"):
        has_missing_field |= _is_blank(name)
    num_partitions = F.col("num_partitions")
    return (
        F.when(has_missing_field, "missing_field")
        .when(
            ~F.coalesce(F.col("load_type").isin(*LOAD_TYPES), F.lit(False)),
            "bad_load_type",
        )
        .when(
            (F.col("load_type") == INCREMENTAL) & _is_blank("watermark_column"),
            "no_watermark_column",
        )
        .when(
            num_partitions.isNotNull()
            & (F.coalesce(parse_slice_count(num_partitions), F.lit(0)) < 1),
            "bad_partitions",
        )
    )


def _is_blank(name: str) -> Column:
    return F.coalesce(name, F.lit("")) == ""
