"""Built-in planning jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry import erp
from lakeferry.functions.times import utc_literal
from lakeferry.model import Run, TableSpec
from lakeferry.operators.joins import union_all
from lakeferry.operators.watermark import count_rows, high_watermark, pending_rows
from lakeferry.plans.compaction import plan_compaction_groups
from lakeferry.plans.read_splits import heavy_values, range_cuts
from lakeferry.plans.table_specs import OK, plan_runs, validate_specs
from lakeferry.session import new_workspace, run_concurrently
from lakeferry.sources.history import snapshot_as_of
from lakeferry.storage.stored_table import StoredTable, split_and_store

SLICING_CANDIDATES = {
    "tank_reading": "tank_id",
    "delivery_line_item": "customer_id",
    "tank": "customer_id",
}
HEAVY_HITTER_THRESHOLD = 0.01


def validate_table_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every table spec, and store the rejected specs separately for their owners to fix."""
    validated_df = validate_specs(erp.read(spark, data_dir, "table_spec"))
    workspace = new_workspace(spark, "entries")
    accepted_table = StoredTable(workspace / "accepted")
    rejected_table = StoredTable(workspace / "rejected")
    return split_and_store(
        validated_df, F.col("verdict") == OK, accepted_table, rejected_table
    ).select("spec_id", "verdict", "clashes_with")


def plan_next_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run's read strategy, starting watermark and target folder for each configured table."""
    specs_df = erp.read(spark, data_dir, "table_spec")
    ledger_df = erp.read(spark, data_dir, "ingestion_ledger")
    return plan_runs(specs_df, ledger_df, Run("next", erp.EXPORTED_AT))


def measure_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending rows of each table with history, assuming a last load on 21 March. Nothing is written."""

    def measure_backlog(spec: TableSpec) -> DataFrame:
        history_df = erp.read(spark, data_dir, spec.name.table)
        timestamp_column = spec.watermark_column
        loaded_df = snapshot_as_of(history_df, erp.LOAD_DATES[2])
        watermark = loaded_df.agg(high_watermark(loaded_df, timestamp_column)).first()[
            0
        ]
        pending_df = pending_rows(
            snapshot_as_of(history_df, erp.EXPORTED_AT), timestamp_column, watermark
        )
        return pending_df.agg(
            F.lit(spec.name.table).alias("table_name"),
            utc_literal(watermark).alias("watermark"),
            count_rows().alias("pending_rows"),
            F.coalesce(
                high_watermark(pending_df, timestamp_column), utc_literal(watermark)
            ).alias("next_watermark"),
        )

    return union_all(run_concurrently(spark, measure_backlog, erp.TABLES_WITH_HISTORY))


def plan_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table's small committed files to compaction groups of 64 to 128 MiB, one per output file."""
    return plan_compaction_groups(
        erp.read(spark, data_dir, "landing_file"),
        erp.read(spark, data_dir, "ingestion_ledger"),
    )


def approx_range_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seven timestamps that split the readings into eight range partitions of roughly equal size."""
    return range_cuts(
        erp.read(spark, data_dir, "tank_reading"),
        "reading_timestamp",
        erp.READINGS.slices,
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (1% or more of a column's rows) that would skew reads partitioned by that column alone."""
    return union_all(
        [
            heavy_values(
                erp.read(spark, data_dir, table), key, HEAVY_HITTER_THRESHOLD
            ).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "*"
            )
            for table, key in SLICING_CANDIDATES.items()
        ]
    )
