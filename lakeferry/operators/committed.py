"""Filter out uncommitted rows written by failed or crashed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.operators.audit import RUN_ID
from lakeferry.operators.copies import deduplicate_by_key
from lakeferry.operators.joins import salted_lookup
from lakeferry.storage.ledger import succeeded


def filter_committed_rows(landed_df: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Return the landed rows whose run has a SUCCESS ledger row, even if the run also has a FAILED row.

    If the join shuffles and no run ID is a hot key, a downstream aggregation within runs needs no extra shuffle.
    """
    committed_run_ids = deduplicate_by_key(
        ledger_rows.where(succeeded()).select(F.col("run_id").alias(RUN_ID)), [RUN_ID]
    )
    return salted_lookup(
        landed_df, committed_run_ids, [RUN_ID], "left_semi", keep_together=True
    )
