"""Predefined jobs that read source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry import erp
from lakeferry.model import TableName
from lakeferry.operators.watermark import count_rows
from lakeferry.session import new_workspace
from lakeferry.sources.balancing import SlicePlan
from lakeferry.sources.catalog import read_catalog_table, register_parquet_table
from lakeferry.sources.slices import plan_balanced_slices, read_in_slices


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tank table under identifiers that are SQL reserved words, and read it back from the catalog."""
    table_name = TableName("spark_catalog", "order", "select")
    register_parquet_table(
        spark,
        table_name,
        erp.get_table_path(data_dir, "tank"),
        new_workspace(spark, "schema").path,
    )
    return read_catalog_table(spark, table_name)


def split_by_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to one of four hash slices and count its rows."""
    return _count_rows_by_slice(
        erp.read(spark, data_dir, "delivery_line_item"), ["delivery_id"], 4
    )


def split_by_composite_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading's key to one of eight hash slices. Hashing the full key spreads even the busiest tank."""
    return _count_rows_by_slice(
        erp.read(spark, data_dir, "tank_reading"),
        erp.READINGS.keys,
        erp.READINGS.slices,
    )


def balance_skewed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tank's readings to one of eight slices, balanced by measured row count."""
    readings_df = erp.read(spark, data_dir, "tank_reading")
    return _count_rows_by_slice(
        readings_df,
        ["tank_id"],
        plan_balanced_slices(readings_df, ["tank_id"], erp.READINGS.slices),
    )


def _count_rows_by_slice(
    df: DataFrame, keys: Sequence[str], slices: int | SlicePlan
) -> DataFrame:
    return (
        read_in_slices(df, keys, slices)
        .groupBy(*keys, "slice_no")
        .agg(count_rows().alias("row_count"))
    )
