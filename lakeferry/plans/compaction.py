"""Small-file compaction planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.paths import INCREMENT_MARKER, parent_folder
from lakeferry.operators.joins import lookup
from lakeferry.operators.sequences import OrderedSequences, sum_before
from lakeferry.storage.ledger import succeeded

MEBIBYTE = 1 << 20


def plan_compaction_groups(
    files_df: DataFrame,
    ledger_df: DataFrame,
    small_bytes: int = 32 * MEBIBYTE,
    target_bytes: int = 128 * MEBIBYTE,
) -> DataFrame:
    """Assign each committed incremental file smaller than ``small_bytes`` to a compaction group within its table.

    Files are sorted by path, which keeps adjacent dates together, and bucketed by cumulative size every
    ``target_bytes - small_bytes``. A file crosses a bucket boundary by less than ``small_bytes``, so no
    group exceeds the target, and only the last can fall short of it by twice ``small_bytes`` or more.
    """
    if target_bytes < 2 * small_bytes:
        raise ValueError("the target must have room for two small files")
    path = F.col("file_path")
    small_files_df = files_df.where(
        path.contains(INCREMENT_MARKER)
        & path.endswith(".parquet")
        & F.col("size_bytes").between(1, small_bytes - 1)
    )
    committed_paths_df = ledger_df.where(succeeded()).select("landing_path").distinct()
    table_files_df = small_files_df.select(
        path,
        F.substring_index(path, INCREMENT_MARKER, 1).alias("table_folder"),
        "size_bytes",
    )
    candidates_df = lookup(
        table_files_df.withColumn("landing_path", parent_folder(path)),
        committed_paths_df,
        ["landing_path"],
        "left_semi",
    )
    ordered_files = OrderedSequences.of(
        candidates_df, ["table_folder"], ["file_path"], drawn_from=table_files_df
    )
    offsets_df = ordered_files.scan(offset=sum_before(F.col("size_bytes"))).rows
    group_no = (
        F.call_function("div", F.col("offset"), F.lit(target_bytes - small_bytes)) + 1
    )
    return offsets_df.select(
        *table_files_df.columns, group_no.cast("int").alias("group_no")
    )
