"""Change data capture that compares column values instead of relying on change timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column, quoted
from lakeferry.operators.audit import LANDING_ORDER, LOAD_TS, RUN_ID
from lakeferry.operators.copies import drop_duplicate_rows
from lakeferry.operators.sequences import (
    OrderedSequences,
    next_row,
    previous_row,
    sum_before,
)


def mark_changes(
    sequences: OrderedSequences, tracked_columns: Sequence[str]
) -> OrderedSequences:
    """Add ``opens_version``, true for each key's first row and whenever a tracked column differs from the previous row."""
    quoted_names = [quoted(name) for name in tracked_columns]
    has_changed = ~F.struct(*quoted_names).eqNullSafe(F.col("previous_values"))
    return sequences.scan(previous_values=previous_row(*quoted_names)).with_columns(
        opens_version=has_changed
    )


def build_scd2_history(
    committed_df: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    watermark_column: str,
) -> DataFrame:
    """Build an SCD Type 2 history of ``tracked_columns``, with validity periods taken from ``watermark_column``.

    Reverting to earlier values creates a new version. Zero-length versions are kept.
    """
    order_by = [watermark_column, *LANDING_ORDER]
    deduped_df = drop_duplicate_rows(
        committed_df.select(*map(quoted, [*keys, *tracked_columns, *order_by]))
    )
    sequences = OrderedSequences.of(deduped_df, keys, order_by, drawn_from=committed_df)
    version_starts = mark_changes(sequences, tracked_columns).where(
        F.col("opens_version")
    )
    versions_df = version_starts.scan(
        earlier=sum_before(F.lit(1)),
        following=next_row(column(watermark_column).alias("start")),
    ).rows
    return versions_df.select(
        *map(quoted, keys),
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        *map(quoted, tracked_columns),
        column(watermark_column).alias("valid_from"),
        F.col("following.start").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
    )


def build_change_feed(
    committed_df: DataFrame, keys: Sequence[str], tracked_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key, run and column that changed since the key's previous run, with old and new values as strings."""
    string_values = F.array(
        *(value.cast("string") for value in tracked_columns.values())
    ).alias("values")
    deduped_df = drop_duplicate_rows(
        committed_df.select(*map(quoted, keys), *LANDING_ORDER, string_values)
    )
    sequences = OrderedSequences.of(
        deduped_df, keys, LANDING_ORDER, drawn_from=committed_df
    )
    lagged_df = sequences.scan(before=previous_row("values")).rows
    value_pairs = F.arrays_zip(
        F.lit(list(tracked_columns)).alias("column_name"),
        F.col("before.values").alias("old_value"),
        F.col("values").alias("new_value"),
    )
    return (
        lagged_df.where(F.col("before.values") != F.col("values"))
        .select(
            *map(quoted, keys),
            F.col(RUN_ID).alias("run_id"),
            F.col(LOAD_TS).alias("load_ts"),
            F.inline(value_pairs),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            *map(quoted, keys),
            "run_id",
            "column_name",
            "load_ts",
            "old_value",
            "new_value",
        )
    )


def diff_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    prefer: str,
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old_df`` to ``new_df``, listing each update's changed columns.

    For duplicate keys on either side, the row with the highest ``prefer`` value is used. A single
    aggregation both deduplicates and matches the two sides.
    """

    def pack_side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*map(quoted, compare_columns)).alias(name)
        return df.select(
            *map(quoted, keys), values, F.struct(quoted(prefer)).alias(f"{name}_rank")
        )

    combined_df = pack_side(old_df, "old").unionByName(
        pack_side(new_df, "new"), allowMissingColumns=True
    )
    matched_df = combined_df.groupBy(*map(quoted, keys)).agg(
        F.max_by("old", "old_rank").alias("old"),
        F.max_by("new", "new_rank").alias("new"),
    )
    before, after = F.col("old"), F.col("new")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = [
        F.when((change_type == "update") & ~before[name].eqNullSafe(after[name]), name)
        for name in compare_columns
    ]
    return matched_df.where(~before.eqNullSafe(after)).select(
        *map(quoted, keys),
        change_type.alias("change_type"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        *(F.coalesce(after, before)[name].alias(name) for name in compare_columns),
    )
