"""Detect source schema drift between runs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.model import TableName
from lakeferry.operators.sequences import OrderedSequences, previous_row
from lakeferry.session import materialize, new_workspace, run_concurrently
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.increments import parse_schema
from lakeferry.storage.lake import Lake

_SCHEMA_CHANGE_SCHEMA = "old string, new string, column_name string, change string, old_type string, new_type string"


class ColumnChange(NamedTuple):
    column_name: str
    change: str
    old_type: str | None
    new_type: str | None


def detect_schema_drift(lake: Lake, table_name: TableName) -> DataFrame:
    """Return the columns ``added``, ``dropped`` or ``retyped`` in each committed run relative to the previous run.

    Consecutive runs are paired in Spark, and each distinct schema transition is compared once on the driver.
    """
    history_df = materialize(
        lake.history(table_name), new_workspace(lake.spark, "drift")
    )
    runs_df = _backfill_schemas(history_df).withColumn("table", F.lit(str(table_name)))
    lagged_df = (
        OrderedSequences.of(runs_df, ["table"], ["load_timestamp", "run_id"])
        .scan(before=previous_row("file_schema"))
        .rows
    )
    transitions_df = lagged_df.selectExpr(
        "run_id", "before.file_schema AS old", "file_schema AS new"
    ).where("old <> new")
    schema_pairs = transitions_df.select("old", "new").distinct().collect()
    changes = [
        (*pair, *change)
        for pair in schema_pairs
        for change in compare_schemas(*map(parse_schema, pair))
    ]
    return transitions_df.join(
        create_local_dataframe(lake.spark, _SCHEMA_CHANGE_SCHEMA, changes),
        ["old", "new"],
    ).drop("old", "new")


def compare_schemas(
    old_schema: StructType, new_schema: StructType
) -> Iterator[ColumnChange]:
    """Yield the differences between two schemas, ignoring column order."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old_schema, new_schema)
    )
    for name in old_types | new_types:
        old_type = old_types.get(name)
        new_type = new_types.get(name)
        if old_type != new_type:
            change = (
                "added"
                if old_type is None
                else "dropped" if new_type is None else "retyped"
            )
            yield ColumnChange(name, change, old_type, new_type)


def _backfill_schemas(history_df: DataFrame) -> DataFrame:
    """Read missing batch schemas from the Parquet files. :meth:`Lake.adopt` does this as a one-time backfill."""
    spark = history_df.sparkSession
    is_schema_missing = F.col("file_schema").isNull()

    def fill_schema(batch: Row) -> tuple:
        return (
            batch.run_id,
            batch.load_timestamp,
            batch.path,
            spark.read.parquet(batch.path).schema.json(),
        )

    backfilled_rows = run_concurrently(
        spark, fill_schema, history_df.where(is_schema_missing).collect()
    )
    return history_df.where(~is_schema_missing).union(
        create_local_dataframe(spark, history_df.schema, backfilled_rows)
    )
