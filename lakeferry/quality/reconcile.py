"""Reconciliation of landed data against the source and the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.functions.nulls import fingerprint, sum_or_zero
from lakeferry.model import INCREMENTAL, SharedTable
from lakeferry.operators.audit import LANDING_ORDER, LOAD_TYPE, RUN_ID
from lakeferry.operators.committed import filter_committed_rows
from lakeferry.operators.joins import lookup
from lakeferry.operators.latest import latest_per_key
from lakeferry.operators.watermark import count_rows, to_utc_timestamp
from lakeferry.storage.ledger import (
    matches_shared_table,
    get_schema_watermarks,
    succeeded,
)


def compare_with_source(
    source_df: DataFrame,
    landed_df: DataFrame,
    ledger_df: DataFrame,
    table: SharedTable,
    version_column: str,
) -> DataFrame:
    """Return the keys that are ``missing`` from the lake, ``deleted`` from the source, or ``stale`` by ``version_column``.

    ``next_run_mends`` indicates whether the next incremental run will fix the difference; otherwise
    a full load is needed. Keys must be unique in the source.
    """
    keys = table.keys

    def build_version_struct(df: DataFrame) -> Column:
        return F.struct(
            column(version_column).alias("version"),
            to_utc_timestamp(df, table.watermark_column).alias("stamp"),
        )

    committed_df = filter_committed_rows(landed_df, ledger_df).select(
        *map(quoted, keys),
        *LANDING_ORDER,
        build_version_struct(landed_df).alias("landed"),
    )
    current_df = source_df.select(
        *map(quoted, keys),
        column(table.schema_column).alias("source_schema"),
        build_version_struct(source_df).alias("source"),
    )
    joined_df = current_df.join(
        latest_per_key(committed_df, keys, LANDING_ORDER), keys, "full"
    )
    finding = (
        F.when(F.col("landed").isNull(), "missing")
        .when(F.col("source").isNull(), "deleted")
        .when(~F.col("source.version").eqNullSafe(F.col("landed.version")), "stale")
    )
    differences_df = joined_df.withColumn("finding", finding).where(
        "finding IS NOT NULL"
    )
    is_pending = F.col("watermark").isNull() | F.coalesce(
        F.col("source.stamp") > F.col("watermark"), F.lit(False)
    )
    return lookup(
        differences_df, get_schema_watermarks(ledger_df, table), ["source_schema"]
    ).select(
        *map(quoted, keys),
        "finding",
        F.col("source.stamp").alias("source_modified"),
        F.col("landed.stamp").alias("landed_modified"),
        (F.col("source").isNotNull() & is_pending).alias("next_run_mends"),
    )


def reconcile_row_counts(
    landed_df: DataFrame, ledger_df: DataFrame, table: SharedTable
) -> DataFrame:
    """Compare each incremental run's landed row count with the ledger: ``ok``, ``short``, ``excess`` or ``orphan``."""
    commits_df = ledger_df.where(
        matches_shared_table(table) & succeeded() & (F.col("load_type") == INCREMENTAL)
    )
    recorded_counts_df = commits_df.groupBy("run_id").agg(
        F.max("rows_loaded").alias("recorded_rows")
    )
    by_run_and_key = landed_df.where(F.col(LOAD_TYPE) == INCREMENTAL).groupBy(
        RUN_ID, *map(quoted, table.keys)
    )
    landed_counts_df = (
        by_run_and_key.agg(count_rows().alias("__copies"))
        .groupBy(F.col(RUN_ID).alias("run_id"))
        .agg(
            sum_or_zero(F.col("__copies")).alias("landed_rows"),
            count_rows().alias("landed_keys"),
        )
    )
    expected = F.col("recorded_rows")
    actual = F.col("landed_rows")
    verdict = (
        F.when(expected.isNull(), "orphan")
        .when(actual < expected, "short")
        .when(actual > expected, "excess")
    )
    runs_df = recorded_counts_df.join(landed_counts_df, "run_id", "full").fillna(
        0, ["landed_rows", "landed_keys"]
    )
    return runs_df.withColumn("verdict", verdict.otherwise("ok"))


def find_mismatched_days(
    source_df: DataFrame, landed_df: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return the days, by change timestamp, on which an insert-only source and its landed rows differ.

    Each task pre-aggregates to a count and a checksum per day, so neither table is shuffled in full. A day
    is flagged with ``missing_rows`` or ``extra_rows`` in the lake, or ``different_rows`` if only the
    checksums differ. Rows with a null timestamp are compared under a null day.
    """
    # Sum the checksums as decimals to avoid overflow; unlike XOR, a sum detects duplicated rows.
    checksum = fingerprint(source_df.columns).cast("decimal(20,0)")

    def select_signed_checksums(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(
            to_utc_timestamp(df, timestamp_column).cast("date").alias("day"),
            F.lit(is_source).alias("is_source"),
            (checksum if is_source else -checksum).alias("balance"),
        )

    daily_totals_df = (
        select_signed_checksums(source_df, True)
        .unionByName(select_signed_checksums(landed_df, False))
        .groupBy("day")
        .agg(
            F.count_if("is_source").alias("source_rows"),
            F.count_if(~F.col("is_source")).alias("landed_rows"),
            F.sum("balance").alias("balance"),
        )
    )
    finding = (
        F.when(F.col("landed_rows") < F.col("source_rows"), "missing_rows")
        .when(F.col("landed_rows") > F.col("source_rows"), "extra_rows")
        .when(F.col("balance") != 0, "different_rows")
    )
    return daily_totals_df.select(
        "day", "source_rows", "landed_rows", finding.alias("finding")
    ).where("finding IS NOT NULL")
